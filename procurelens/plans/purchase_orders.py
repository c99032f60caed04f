"""Purchase orders: USD values and the suppliers holding the top of PO rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from procurelens.operators.aliases import normalize_names
from procurelens.operators.currency import PO_COLUMNS, convert_currency, rate_asof_lookup
from procurelens.operators.pareto import kept_shares, pareto_cut, spread_join, supplier_weights
from procurelens.operators.rows import duplicate_rows

RAW = "Supplier_Name_Original"
CONVERTED_COLUMNS = [*PO_COLUMNS, "effective_at", "rate_multiplier", "Value_PO_converted", "Value_PO_USD"]
# The curated PO table: its declared columns in order, then the dimensions the scorecard needs.
CURATED_PO_COLUMNS = [
    "ClientID", "PO_Number", RAW, "Supplier_Name_Normalized", "Region", "Country",
    "PO_CREATED_DATE", "LINE_CURRENCY", "Value_PO", "Value_PO_converted", "rate_multiplier",
    "effective_at", "PO_Date", "PO_Count_Percentage", "Practice", "Category", "Subcategory"]
EXACT = DecimalType(38, 9)


def convert_po_values(po: DataFrame, rates: DataFrame) -> DataFrame:
    """Every PO line valued in USD with the month-end as-of rate."""
    return convert_currency(po, rates).select(*CONVERTED_COLUMNS)


def rate_asof(po: DataFrame, rates: DataFrame) -> DataFrame:
    """The rate chosen per currency and month-end cutoff that eligible lines need."""
    return rate_asof_lookup(po, rates)


def po_cut(po: DataFrame, threshold: float = 90.0) -> DataFrame:
    """The Pareto cut by PO row count on raw supplier names."""
    return pareto_cut(supplier_weights(po, RAW), RAW, threshold=threshold)


def pareto_suppliers(po: DataFrame) -> DataFrame:
    return po_cut(po).select(RAW, F.col("weight").alias("po_rows"), "share", "running_share", "kept")


def join_kept_suppliers(po: DataFrame, aliases: DataFrame, threshold: float = 90.0) -> DataFrame:
    """PO lines of the top suppliers with their share and canonical names.

    The cut runs on raw names, and the kept ones are looked up in the aliases before they
    meet the lines, so the lines are joined once.
    """
    kept = kept_shares(po_cut(po, threshold), RAW, "PO_Count_Percentage")
    return spread_join(po, normalize_names(kept, RAW, aliases, "Supplier_Name_Normalized"), RAW, ["PO_Number"])


def curate_purchase_orders(po: DataFrame, aliases: DataFrame, rates: DataFrame,
                           threshold: float = 90.0) -> DataFrame:
    """PO lines of the top suppliers with canonical names, USD values and their share."""
    return convert_currency(join_kept_suppliers(po, aliases, threshold), rates).select(*CURATED_PO_COLUMNS)


def usd_by_supplier(po: DataFrame, aliases: DataFrame, rates: DataFrame) -> DataFrame:
    """PO count, line count and USD value per canonical supplier over all lines."""
    converted = convert_currency(po.where(F.col(RAW).isNotNull()), rates)
    named = normalize_names(converted, RAW, aliases, "Supplier_Name_Normalized")
    return named.groupBy("Supplier_Name_Normalized").agg(
        F.count_distinct("PO_Number").alias("po_count"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("Value_PO_USD").cast(EXACT)), F.lit(0)).cast("double").alias("value_usd"))


def fx_summary(po: DataFrame, rates: DataFrame) -> DataFrame:
    """Per line currency: lines, eligible, rated and unrated lines, original and USD totals."""
    converted = convert_currency(po, rates)
    rated = F.col("_eligible") & F.col("effective_at").isNotNull()
    return converted.groupBy("LINE_CURRENCY").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_eligible")).alias("eligible_lines"),
        F.count_if(rated).alias("rated_lines"),
        F.count_if(F.col("_eligible") & F.col("effective_at").isNull()).alias("unrated_lines"),
        F.coalesce(F.sum(F.col("Value_PO").cast(EXACT)), F.lit(0)).cast("double").alias("value_original"),
        F.coalesce(F.sum(F.col("Value_PO_USD").cast(EXACT)), F.lit(0)).cast("double").alias("value_usd"))


def rates_after_order(po: DataFrame, rates: DataFrame) -> DataFrame:
    """Per currency, dated rated lines whose rate took effect after the order was created."""
    converted = convert_currency(po, rates).where(
        F.col("_eligible") & F.col("PO_CREATED_DATE").isNotNull() & F.col("effective_at").isNotNull())
    late = F.col("effective_at") > F.col("PO_CREATED_DATE")
    micros = F.expr("timestampdiff(MICROSECOND, PO_CREATED_DATE, effective_at)")
    days = F.floor(micros / F.lit(86_400_000_000)).cast("long")
    return (converted.groupBy("LINE_CURRENCY").agg(
        F.count(F.lit(1)).alias("rated_lines"),
        F.count_if(late).alias("late_rated_lines"),
        F.max(F.when(late, days)).alias("max_days_after"))
        .where(F.col("late_rated_lines") > 0))


def duplicate_lines(po: DataFrame) -> DataFrame:
    """PO lines delivered more than once, with the number of copies."""
    return duplicate_rows(po.select(*PO_COLUMNS))
