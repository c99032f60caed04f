"""Purchase requisitions: stacked headers and lines, and the top suppliers by rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.operators.aliases import normalize_names
from procurelens.operators.pareto import kept_shares, pareto_cut, spread_join, supplier_weights
from procurelens.operators.rows import duplicate_rows, ordered_sample, stack_by_name

RAW = "Supplier_Name_Original"
STACKED_COLUMNS = ["ClientID", "PR_Number", RAW, "Supplier_Id", "Region", "Country", "Practice",
                   "Category", "Subcategory", "Value_PR_USD", "PR_Completion_Date", "PR_Line"]
# The curated PR table: its declared columns in order, then the dimensions the scorecard needs.
CURATED_PR_COLUMNS = ["ClientID", "PR_Number", RAW, "Supplier_Name_Normalized", "Region", "Country",
                      "Value_PR_USD", "PR_Completion_Date", "PR_Count_Percentage", "Practice",
                      "Category", "Subcategory"]


def stacked_requisitions(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headers and lines stacked by column name; repeats kept."""
    return stack_by_name(headers, details).select(*STACKED_COLUMNS)


def pr_cut(stacked: DataFrame, threshold: float = 90.0) -> DataFrame:
    return pareto_cut(supplier_weights(stacked, RAW), RAW, threshold=threshold)


def pareto_suppliers(headers: DataFrame, details: DataFrame) -> DataFrame:
    cut = pr_cut(stacked_requisitions(headers, details))
    return cut.select(RAW, F.col("weight").alias("pr_rows"), "share", "running_share", "kept")


def curate_requisitions(headers: DataFrame, details: DataFrame, aliases: DataFrame,
                        threshold: float = 90.0) -> DataFrame:
    """Stacked requisition rows of the top suppliers with canonical names and their share.

    The kept names are looked up in the aliases before they meet the rows, so the rows are joined once.
    """
    stacked = stacked_requisitions(headers, details)
    kept = kept_shares(pr_cut(stacked, threshold), RAW, "PR_Count_Percentage")
    named = spread_join(stacked, normalize_names(kept, RAW, aliases, "Supplier_Name_Normalized"), RAW, ["PR_Number"])
    return (named.withColumn("Value_PR_USD", F.col("Value_PR_USD").cast("double"))
            .select(*CURATED_PR_COLUMNS))


def duplicate_requisitions(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Stacked requisition rows delivered more than once, with the number of copies."""
    return duplicate_rows(stacked_requisitions(headers, details))


def header_sample(headers: DataFrame, n: int = 100) -> DataFrame:
    """A fixed sample: the first ``n`` headers by PR number, then the other columns."""
    return ordered_sample(headers, "PR_Number", n)


def leaderboard(headers: DataFrame) -> DataFrame:
    """Requisition count per supplier name, listed once for each vendor id the name carries.

    Counts are taken per (name, id) pair and added up over the name's pairs, so the
    header table is aggregated once and never joined back.
    """
    pairs = (headers.where(F.col(RAW).isNotNull())
             .groupBy(RAW, "Supplier_Id").agg(F.count("PR_Number").alias("_pair_count")))
    per_name = Window.partitionBy(RAW)
    return pairs.select(F.col(RAW).alias("Supplier"), "Supplier_Id",
                        F.sum("_pair_count").over(per_name).alias("supplier_pr_count"))
