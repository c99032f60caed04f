"""Spend: qualified invoices and the suppliers making up the top of qualified spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.amounts import is_unparseable, parse_amount
from procurelens.operators.pareto import kept_shares, pareto_cut, spread_join, supplier_weights

# The quality flags an invoice must carry, compared exactly (a NULL flag fails).
QUALITY_FLAGS = {
    "FLAG_AID_STATUS": "Pass",
    "FLAG_PRIORITY": "Priority",
    "FLAG_REMOVED_CLIENTS": "Retained",
    "FLAG_SPEND_LEGIT": "Legitimate",
}

# Raw invoice columns and their standard spend names.
SPEND_NAMES = {
    "CUSTOMER_PARTY_ID": "Client_ID",
    "NORMALIZED_SUPPLIER_NAME": "Supplier_Name_Normalized",
    "TOTAL_SPEND": "Spend",
    "LOCATION_REGION": "Region",
    "LOCATION_COUNTRY": "Country",
    "PRACTICE_L1_2022": "Practice",
    "CATEGORY_L2_2022": "Category",
    "SUBCATEGORY_L3_2022": "Subcategory",
}
SPEND_COLUMNS = list(SPEND_NAMES.values())
KEY = "Supplier_Name_Normalized"
AMOUNT = "_amount"
SPREAD_BY = ["Client_ID", "Spend"]  # tells a supplier's invoices apart, and every consumer reads both


def qualified_with_amount(invoices: DataFrame) -> DataFrame:
    """Qualified invoices in standard columns plus the exact parsed amount ``_amount``."""
    passes = F.lit(True)
    for column, value in QUALITY_FLAGS.items():
        passes = passes & (F.col(column) == value)
    amount = parse_amount(F.col("TOTAL_SPEND"))
    return invoices.where(passes).select(
        F.col("CUSTOMER_PARTY_ID").cast("string").alias("Client_ID"),
        F.col("NORMALIZED_SUPPLIER_NAME").alias(KEY),
        amount.cast("double").alias("Spend"),
        *[F.col(raw).alias(std) for raw, std in list(SPEND_NAMES.items())[3:]],
        amount.alias(AMOUNT))


def qualified_spend(invoices: DataFrame) -> DataFrame:
    """Invoices passing the four quality flags, renamed, with the parsed amount as ``Spend``."""
    return qualified_with_amount(invoices).select(*SPEND_COLUMNS)


def unparseable_amounts(invoices: DataFrame) -> DataFrame:
    """Invoice rows whose amount text is present but not a plain number."""
    return invoices.where(is_unparseable(F.col("TOTAL_SPEND")))


def supplier_totals(invoices: DataFrame) -> DataFrame:
    """Qualified invoice rows, parsed rows and total parsed spend per supplier."""
    facts = qualified_with_amount(invoices).where(F.col(KEY).isNotNull())
    return facts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.count(AMOUNT).alias("parsed_rows"),
        F.coalesce(F.sum(AMOUNT), F.lit(0)).cast("double").alias("total_spend"))


def spend_cut(facts: DataFrame, digits: int = 4, threshold: float = 90.0) -> DataFrame:
    """The Pareto cut over ``qualified_with_amount`` rows; NULL-supplier spend counts in the total."""
    weights = supplier_weights(facts, KEY, AMOUNT)
    return pareto_cut(weights, KEY, threshold=threshold, digits=digits, null_in_total=True)


def pareto_suppliers(invoices: DataFrame) -> DataFrame:
    """Each supplier's share of qualified spend, running share and keep flag."""
    return spend_cut(qualified_with_amount(invoices)).select(
        KEY, F.col("weight").cast("double").alias("total_spend"), "share", "running_share", "kept")


def curate_spend(invoices: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Qualified invoices of the top suppliers with each supplier's ``Spend_Percentage``."""
    facts = qualified_with_amount(invoices)
    cut = spend_cut(facts, threshold=threshold)
    return spread_join(facts, kept_shares(cut, KEY, "Spend_Percentage"), KEY, SPREAD_BY).select(*SPEND_COLUMNS, "Spend_Percentage")


def coarse_spend_cut(invoices: DataFrame, threshold: float = 90.0) -> DataFrame:
    """As ``curate_spend`` with shares rounded to whole percent and no share column."""
    facts = qualified_with_amount(invoices)
    cut = spend_cut(facts, digits=0, threshold=threshold)
    return spread_join(facts, kept_shares(cut, KEY, "share"), KEY, SPREAD_BY, "left_semi").select(*SPEND_COLUMNS)
