"""The supplier scorecard: one row per supplier and dimension combination.

The spine is every distinct normalized supplier with its dimensions from the four
supplier lists (sourcing, spend, PO, PR). Metric blocks computed from the curated
tables are left-joined to it on the full grain, so a block without rows for a spine
row leaves NULLs and facts outside the spine are not counted. Names are then labelled
(``''`` becomes ``UNKNOWN``) and placeholder or non-alphabetic names are dropped; that
filter depends only on the name, so it runs on the spine before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.text import DIMS, GRAIN, fill_dimensions, invalid_name_reason, label_blank
from procurelens.operators.aliases import canonical_names, normalize_names
from procurelens.operators.metrics import (
    PROJECT_COHORTS,
    SAVINGS_COHORTS,
    SOURCING_TOTAL_COLUMNS,
    award_invite_rate,
    po_block,
    pr_block,
    sourcing_blocks,
    sourcing_facts,
    sourcing_marks,
    sourcing_money,
    spend_block,
)
from procurelens.operators.rows import may_match
from procurelens.session import materialize

NAME = "Supplier_Name_Normalized"
# Supplier list names in the stacked supplier_lists table and the presence flag of each.
LIST_FLAGS = {"S2C": "is_in_S2C", "Spend": "is_in_Spend", "P2PPO": "is_in_P2PPO", "P2PPR": "is_in_P2PPR"}

# The scorecard's declared columns in order, then the two award counts carried along.
SCORECARD_COLUMNS = [
    "Supplier_Name_Normalized", "Practice", "Category", "Subcategory", "Region", "Country",
    "is_normalized", "Total_Spend", "Spend_Clients_Num", "Average_Spend_per_Client_Num",
    "Spend_Invoice_Num", "Number_of_projects_S2C", "Number_of_clients_projects_exec_S2C",
    "Total_Spend_S2C", "Total_Addressable_Spend_S2C", "Total_Savings_S2C", "Percentage_Savings_S2C",
    "Average_Spend_Per_Project_S2C", "Average_Addressable_Spend_Per_Project_S2C",
    "Incumbent_Projects_Num_S2C", "Incumbent_Awarded_Projects_Num_S2C",
    "Incumbent_Unawarded_Projects_Num_S2C", "Unincumbent_Invited_Projects_Num_S2C",
    "Unincumbent_Projects_Num_S2C", "Unincumbent_Awarded_Projects_Num_S2C",
    "Unincumbent_Unwarded_Projects_Num_S2C", "Incumbent_Supplier_Spend_Percentage_S2C",
    "Incumbent_Awarded_Spend_Percentage_S2C", "Incumbent_Unawarded_Spend_Percentage_S2C",
    "Unincumbent_Supplier_Spend_Percentage_S2C", "Unincumbent_Awarded_Spend_Percentage_S2C",
    "Unincumbent_Unawarded_Spend_Percentage_S2C", "Awarded_Invited_Supplier_Percentage_S2C",
    "Total_PO_Num_P2P", "Total_PO_Client_Num_P2P", "Average_PO_per_Client_Num_P2P",
    "Total_PO_Value_Num_P2P", "Total_PR_Num_P2P", "Total_PR_Client_Num_P2P",
    "Average_PR_per_Client_Num_P2P", "Total_PR_Value_Num_P2P", "is_in_S2C", "is_in_Spend",
    "is_in_P2PPO", "is_in_P2PPR", "is_Outlier", "Cumulative_Spend", "is_Incumbent_Outlier",
    "is_Incumbent_Awarded_Outlier", "is_Incumbent_Unawarded_Outlier", "is_Unincumbent_Outlier",
    "is_Unincumbent_Awarded_Outlier", "is_Unincumbent_Unawarded_Outlier",
    "Awarded_Projects_Num_S2C", "Invited_Projects_Num_S2C",
]


def lists_from_curated(spend: DataFrame, s2c: DataFrame, po: DataFrame, pr: DataFrame) -> DataFrame:
    """The four supplier lists: each curated table's distinct names and dimensions, unchanged."""
    named = {
        "Spend": spend.withColumn("Supplier_Name", F.col("Supplier_Name_Normalized")),
        "P2PPO": po.withColumn("Supplier_Name", F.col("Supplier_Name_Original")),
        "P2PPR": pr.withColumn("Supplier_Name", F.col("Supplier_Name_Original")),
        "S2C": s2c.withColumn("Subcategory", F.col("Sub_Category")),
    }
    lists = [rows.select("Supplier_Name", *DIMS).distinct().select(F.lit(name).alias("list_name"), "*")
             for name, rows in named.items()]
    return lists[0].unionByName(lists[1]).unionByName(lists[2]).unionByName(lists[3])


def supplier_spine(lists: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct normalized supplier and dimensions from the four supplier lists."""
    raw = fill_dimensions(lists).select("Supplier_Name", *DIMS).distinct()
    return normalize_names(raw, "Supplier_Name", aliases, NAME).select(*GRAIN).distinct()


def normalized_flags(spine: DataFrame, aliases: DataFrame) -> DataFrame:
    """Whether each spine name is a canonical name of the alias table."""
    names = spine.where(F.col(NAME).isNotNull()).select(NAME).distinct()
    canon = canonical_names(aliases)
    return (names.join(canon, F.col(NAME) == F.col("canonical_name"), "left")
            .select(NAME, F.col("canonical_name").isNotNull().alias("is_normalized")))


def presence_flags(spine: DataFrame, lists: DataFrame, aliases: DataFrame) -> DataFrame:
    """Which supplier lists mention each spine name, under any dimensions."""
    names = spine.where(F.col(NAME).isNotNull()).select(NAME).distinct()
    mentioned = normalize_names(lists.select("list_name", "Supplier_Name").distinct(),
                                "Supplier_Name", aliases, NAME)
    per_name = mentioned.where(F.col(NAME).isNotNull()).groupBy(NAME).agg(
        *[F.bool_or(F.col("list_name") == list_name).alias(flag) for list_name, flag in LIST_FLAGS.items()])
    joined = names.join(per_name, NAME, "left")
    return joined.select(NAME, *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in LIST_FLAGS.values()])


def invalid_names(spine: DataFrame) -> DataFrame:
    """Spine names (``''`` read as ``UNKNOWN``) the name filter drops, with the reason."""
    names = spine.where(F.col(NAME).isNotNull()).select(label_blank(F.col(NAME)).alias(NAME)).distinct()
    return (names.select(NAME, invalid_name_reason(F.col(NAME)).alias("reason"))
            .where(F.col("reason").isNotNull()))


def award_on_spine(spine: DataFrame, award: DataFrame) -> DataFrame:
    """The award rate of each spine row's supplier and subcategory."""
    return spine.join(award, [NAME, "Subcategory"], "left").select(
        *GRAIN, "Awarded_Projects_Num_S2C", "Invited_Projects_Num_S2C",
        "Awarded_Invited_Supplier_Percentage_S2C")


def cumulative_spend(spine: DataFrame, spend: DataFrame, s2c: DataFrame, po: DataFrame,
                     pr: DataFrame) -> DataFrame:
    """Spend, sourcing, PO and PR totals added up for each spine row (a missing block adds 0)."""
    joined = (spine.join(spend, GRAIN, "left").join(s2c, GRAIN, "left")
              .join(po, GRAIN, "left").join(pr, GRAIN, "left"))
    return joined.select(*GRAIN, _cumulative().alias("Cumulative_Spend"))


def _cumulative():
    parts = ["Total_Spend", "Total_Spend_S2C", "Total_PO_Value_Num_P2P", "Total_PR_Value_Num_P2P"]
    total = F.lit(0.0)
    for p in parts:
        total = total + F.coalesce(F.col(p), F.lit(0.0))
    return total


def savings_outliers(spine: DataFrame, s2c: DataFrame) -> DataFrame:
    """Whether total savings exceed total addressable spend; false without sourcing data."""
    joined = spine.join(s2c.select(*GRAIN, "_savings_outlier"), GRAIN, "left")
    return joined.select(*GRAIN, F.coalesce(F.col("_savings_outlier"), F.lit(False)).alias("is_Outlier"))


def supplier_scorecard(spend: DataFrame, s2c: DataFrame, po: DataFrame, pr: DataFrame,
                       aliases: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """The 55-column scorecard from the four curated tables, the aliases and supplier lists.

    Without ``lists`` the suppliers are those of the curated tables.
    """
    if lists is None:
        lists = lists_from_curated(spend, s2c, po, pr)
    spine = materialize(supplier_spine(lists, aliases), "supplier-spine")
    labelled = (spine.where(F.col(NAME).isNotNull())
                .withColumn("_label", label_blank(F.col(NAME)))
                .where(invalid_name_reason(F.col("_label")).isNull()))

    # Most facts belong to no row of the spine. They are left out before the blocks shuffle them.
    def on_spine(facts: DataFrame) -> DataFrame:
        return may_match(fill_dimensions(facts), labelled, GRAIN)

    # The award rate is one of all dimensions of a supplier and subcategory, so it needs more rows than the blocks.
    # Three blocks read these marks, each with other columns; written once, they are computed once.
    facts = may_match(sourcing_facts(s2c), labelled, [NAME, "Subcategory"])
    marks = materialize(sourcing_marks(facts), "sourcing-marks")
    sourcing = sourcing_blocks(on_spine(marks), sourcing_money(on_spine(facts)))
    name_flags = normalized_flags(spine, aliases).join(presence_flags(spine, lists, aliases), NAME)

    # Name-level and (supplier, subcategory)-level columns join the narrow spine first,
    # so only the spine is repartitioned for them; the grain blocks then join on the
    # grain, which their aggregations are already partitioned by.
    keyed = (labelled
             .join(award_invite_rate(marks), [NAME, "Subcategory"], "left")
             .join(name_flags, NAME, "left"))
    joined = (keyed
              .join(spend_block(on_spine(spend)), GRAIN, "left")
              .join(sourcing, GRAIN, "left")
              .join(po_block(on_spine(po)), GRAIN, "left")
              .join(pr_block(on_spine(pr)), GRAIN, "left"))
    derived = {
        "is_Outlier": F.coalesce(F.col("_savings_outlier"), F.lit(False)),
        "Cumulative_Spend": _cumulative(),
    }
    out = joined.withColumns(derived).withColumn(NAME, F.col("_label"))
    return out.select(*SCORECARD_COLUMNS)


__all__ = [
    "LIST_FLAGS",
    "PROJECT_COHORTS",
    "SAVINGS_COHORTS",
    "SCORECARD_COLUMNS",
    "SOURCING_TOTAL_COLUMNS",
    "award_on_spine",
    "cumulative_spend",
    "invalid_names",
    "normalized_flags",
    "presence_flags",
    "savings_outliers",
    "supplier_scorecard",
    "supplier_spine",
]
