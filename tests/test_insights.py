"""Analyst views and conversion on small tables worked out by hand; all rows are made up."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelens import queries
from procurelens.functions.amounts import share_units
from procurelens.operators.currency import PO_COLUMNS, convert_currency
from procurelens.plans.insights import alias_coverage_gaps, supplier_price_variance, supplier_source_funnel
from tests.conftest import tables_dir


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame([("Acme", "ACME Ltd."), ("Acme", "ACME Ltd."), ("Acme", "Acme Group")],
                                 "ORG_NAME string, ORG_NAME_VARIATION string")


@pytest.fixture()
def sources(spark):
    raw = spark.createDataFrame([("ACME Ltd.",)] * 3 + [("Acme",), ("Newco",), (None,)], "name string")
    spend = spark.createDataFrame([("Acme",), ("Acme Group",)], "name string")
    return {"po": (raw, "name"), "spend": (spend, "name")}


def po_lines(spark, rows):
    table = spark.createDataFrame(rows, "ClientID long, LINE_CURRENCY string, Value_PO decimal(38,9), PO_CREATED_DATE timestamp_ntz")
    return table.select(*[F.col(c) if c in table.columns else F.lit("Acme" if "Supplier" in c else None).cast("string").alias(c)
                          for c in PO_COLUMNS])


def rates(spark):
    return spark.createDataFrame([("EUR", datetime(2023, 1, 1), Decimal("1.1")), ("EUR", datetime(2023, 12, 1), Decimal("2"))],
                                 "FROM_CUR string, EFFDT timestamp_ntz, RATE_MULT decimal(18,8)")


def test_coverage_gaps_leave_out_canonical_names(sources, aliases):
    assert [r.raw_name for r in alias_coverage_gaps(sources, aliases).collect()] == ["Newco"]


def test_funnel_counts_each_row_once(sources, aliases):
    rows = {r.supplier: (r.po_rows, r.spend_rows) for r in supplier_source_funnel(sources, aliases).collect()}
    assert rows == {"Acme": (4, 1), "Newco": (1, 0), "Acme Group": (0, 1)}


def test_price_variance_uses_only_true_usd_values(spark, aliases):
    day = datetime(2023, 5, 5)
    po = po_lines(spark, [(1, "USD", Decimal(10), day), (2, "EUR", Decimal(100), day), (2, "EUR", Decimal(-500), day),
                          (3, "ZAR", Decimal(70), day)])
    row = supplier_price_variance(po, aliases, rates(spark)).first()
    assert (row.lines, row.unvalued_lines, row.clients) == (4, 2, 2)
    assert row.client_price_ratio == pytest.approx(11)


@pytest.mark.parametrize("zone", ["UTC", "America/Asuncion"])
def test_conversion_ignores_clock_changes(spark, zone):
    """Clocks in Asuncion skipped midnight of 1 October 2023."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        po = po_lines(spark, [(1, "EUR", Decimal(100), datetime(2023, 10, 10))])
        assert convert_currency(po, rates(spark)).first().Value_PO_USD == pytest.approx(110)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_quality_flags_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = queries.qualified_spend(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert all(flag in pushed for flag in ("FLAG_AID_STATUS", "FLAG_PRIORITY", "FLAG_REMOVED_CLIENTS", "FLAG_SPEND_LEGIT"))


def test_share_of_a_total_near_zero_does_not_overflow(spark):
    row = spark.range(1).select(share_units(F.lit(1e7), F.lit(1e-6)).alias("a"), share_units(F.lit(-1e7), F.lit(1e-6)).alias("b"),
                                share_units(F.lit(1), F.lit(3)).alias("c")).first()
    assert row.a > 0 > row.b and row.c == 333333
