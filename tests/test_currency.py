"""Each branch of the month-end as-of conversion, on hand-built lines and rates."""

from datetime import datetime as dt
from decimal import Decimal as D

from procurelens.operators.currency import latest_rates, rate_intervals
from procurelens.plans.purchase_orders import convert_po_values, rate_asof
from procurelens.sources.tables import INPUT_SCHEMAS

RATES = [
    ("EUR", dt(2020, 1, 1), D("1.10")),
    ("EUR", dt(2020, 2, 1), D("1.20")),
    ("EUR", dt(2020, 2, 29, 12, 0), D("1.25")),   # mid-day rate on the last day of February
    ("EUR", dt(2020, 3, 1), D("1.30")),
    ("EUR", dt(2020, 3, 1), D("1.35")),           # same date, higher multiplier wins
    ("EUR", None, D("9.99")),                     # undated rates are ignored
    ("GBP", dt(2020, 1, 15), None),               # a dated rate without multiplier
    ("JPY", dt(2021, 6, 1), D("0.009")),
]


def line(n, currency, value, created):
    return (1, f"PO{n}", "Vendor", "EMEA", "France", "Direct", "Cat", "Sub", created, currency,
            None if value is None else D(value), None)


LINES = {
    "usd": line(1, "USD", "100", dt(2020, 2, 10)),
    "blank": line(2, "", "100", dt(2020, 2, 10)),
    "none": line(3, None, "100", dt(2020, 2, 10)),
    "refund": line(4, "EUR", "-5", dt(2020, 2, 10)),
    "zero": line(5, "EUR", "0", dt(2020, 2, 10)),
    "later_in_month": line(6, "EUR", "100", dt(2020, 2, 10, 8, 0)),   # cutoff Feb 29 08:00
    "after_noon": line(7, "EUR", "100", dt(2020, 2, 3, 13, 0)),       # cutoff Feb 29 13:00
    "undated": line(8, "EUR", "100", None),
    "before_rates": line(9, "JPY", "100", dt(2020, 5, 5)),
    "unrated_currency": line(10, "ZAR", "100", dt(2020, 5, 5)),
    "null_multiplier": line(11, "GBP", "100", dt(2020, 2, 2)),
    "case_differs": line(12, "eur", "100", dt(2020, 2, 10)),
    "same_date_pair": line(13, "EUR", "100", dt(2020, 3, 15)),
    "null_value": line(14, "EUR", None, dt(2020, 3, 15)),
}


def convert(spark):
    po = spark.createDataFrame(list(LINES.values()), INPUT_SCHEMAS["po_lines"])
    rates = spark.createDataFrame(RATES, INPUT_SCHEMAS["fx_rates"])
    out = convert_po_values(po, rates).collect()
    assert len(out) == len(LINES)
    by_po = {r["PO_Number"]: r for r in out}
    return {name: by_po[row[1]] for name, row in LINES.items()}


def triple(r):
    return r["effective_at"], r["rate_multiplier"], r["Value_PO_converted"]


def test_conversion_branches(spark):
    r = convert(spark)
    for name in ["usd", "blank", "none", "refund", "zero", "null_value"]:
        assert triple(r[name]) == (None, None, None), name
    assert r["refund"]["Value_PO_USD"] == -5.0 and r["usd"]["Value_PO_USD"] == 100.0
    assert triple(r["later_in_month"]) == (dt(2020, 2, 1), 1.2, 100 * 1.2)
    assert triple(r["after_noon"]) == (dt(2020, 2, 29, 12, 0), 1.25, 100 * 1.25)
    assert triple(r["undated"]) == (dt(2020, 3, 1), 1.35, 100 * 1.35)
    assert triple(r["same_date_pair"]) == (dt(2020, 3, 1), 1.35, 100 * 1.35)
    for name in ["before_rates", "unrated_currency", "case_differs"]:
        assert triple(r[name]) == (None, 0.0, 0.0), name
        assert r[name]["Value_PO_USD"] == 0.0
    assert triple(r["null_multiplier"]) == (dt(2020, 1, 15), None, None)
    assert r["null_multiplier"]["Value_PO_USD"] == 100.0


def test_intervals_and_latest(spark):
    rates = spark.createDataFrame(RATES, INPUT_SCHEMAS["fx_rates"])
    iv = {(r[0], r[1]): (r[2], r[3]) for r in rate_intervals(rates).collect()}
    assert iv[("EUR", dt(2020, 2, 29, 12, 0))] == (dt(2020, 3, 1), D("1.25"))
    assert iv[("EUR", dt(2020, 3, 1))] == (None, D("1.35"))
    assert len(iv) == 6
    latest = {r[0]: (r[1], r[2]) for r in latest_rates(rates).collect()}
    assert latest == {"EUR": (dt(2020, 3, 1), D("1.35")), "GBP": (dt(2020, 1, 15), None),
                      "JPY": (dt(2021, 6, 1), D("0.009"))}


def test_rate_lookup_has_one_row_per_currency_and_cutoff(spark):
    po = spark.createDataFrame(list(LINES.values()), INPUT_SCHEMAS["po_lines"])
    rates = spark.createDataFrame(RATES, INPUT_SCHEMAS["fx_rates"])
    lookup = rate_asof(po, rates)
    assert lookup.count() == lookup.select("LINE_CURRENCY", "cutoff").distinct().count()
    rows = {(r[0], r[1]): (r[2], r[3]) for r in lookup.collect()}
    assert rows[("EUR", None)] == (dt(2020, 3, 1), 1.35)
    assert rows[("ZAR", dt(2020, 5, 31))] == (None, None)
