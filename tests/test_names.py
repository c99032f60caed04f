"""Name and amount rules on hand-built values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelens.functions.amounts import is_unparseable, parse_amount
from procurelens.functions.text import (
    collapse_country,
    collapse_region,
    fill_dimension,
    invalid_name_reason,
    is_padded,
    is_space_only,
    label_blank,
)

# Invented supplier names covering each rule.
NAMES = {
    "Velmor Tanquist Logistics": None,
    "Velmor Tanquist": None,
    "UNKNOWN": None,
    "Generic Supplier": "placeholder",
    "generic supplier co": "placeholder",
    "Latest Supplier": "placeholder",
    "DUMMY Vendor": "placeholder",
    "Acme Inc.": "characters",
    "AT&T": "characters",
    "3M": "characters",
    "12345": "characters",
    "Nestlé": "characters",
    "Quorvane-Delmark": "characters",
    "": None,
}


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_invalid_name_reasons(spark):
    got = one(spark, invalid_name_reason, list(NAMES))
    assert dict(zip(NAMES, got)) == NAMES


def test_blank_names(spark):
    values = [None, "", " ", " \t", " Acme", "Acme ", "Acme"]
    assert one(spark, is_space_only, values) == [None, False, True, True, False, False, False]
    assert one(spark, is_padded, values) == [None, False, False, False, True, True, False]
    assert one(spark, label_blank, values) == [None, "UNKNOWN", " ", " \t", " Acme", "Acme ", "Acme"]


def test_dimensions_and_geography(spark):
    values = [None, "", " ", "EMEA", "EMEA;APAC"]
    assert one(spark, fill_dimension, values) == ["UNAVAILABLE", "UNAVAILABLE", " ", "EMEA", "EMEA;APAC"]
    assert one(spark, collapse_region, values) == [None, "", " ", "EMEA", "Global"]
    assert one(spark, collapse_country, ["Germany;France", "Germany", None]) == ["Multiple", "Germany", None]


@pytest.mark.parametrize("text,value", [
    ("12.50", Decimal("12.50")), (" 12.50 ", Decimal("12.50")), ("-626.61", Decimal("-626.61")),
    ("21180", Decimal("21180")), ("+3", Decimal("3")), ("n/a", None), ("", None), (None, None),
    ("1,234.50", None), ("1e5", None), ("12.", None), ("abc", None)])
def test_amounts(spark, text, value):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(parse_amount(F.col("v")).alias("a"), is_unparseable(F.col("v")).alias("bad")).first()
    assert row["a"] == value
    assert row["bad"] == (text is not None and value is None)
