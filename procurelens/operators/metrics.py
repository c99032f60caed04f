"""Per-grain metric blocks of the supplier scorecard.

The grain is the normalized supplier name plus practice, category, subcategory,
region and country. Every block groups fact rows by the grain after missing or empty
dimensions are labelled ``UNAVAILABLE``. Money is summed exactly as decimals and
turned into doubles at the end; ratios divide doubles and are NULL on a zero
denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from procurelens.functions.amounts import safe_ratio
from procurelens.functions.text import GRAIN, fill_dimensions

EXACT = DecimalType(38, 9)


def _exact_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c.cast(EXACT)), F.lit(0).cast(EXACT))


def spend_block(spend: DataFrame) -> DataFrame:
    """Total spend, distinct clients, invoice rows and spend per client per grain."""
    facts = fill_dimensions(spend)
    block = facts.groupBy(*GRAIN).agg(
        _exact_sum(F.col("Spend")).alias("_total"),
        F.count_distinct("Client_ID").alias("Spend_Clients_Num"),
        F.count(F.lit(1)).alias("Spend_Invoice_Num"))
    return block.select(
        *GRAIN, F.col("_total").cast("double").alias("Total_Spend"), "Spend_Clients_Num",
        "Spend_Invoice_Num",
        safe_ratio(F.col("_total"), F.col("Spend_Clients_Num")).alias("Average_Spend_per_Client_Num"))


def _document_block(facts: DataFrame, doc: str, value: str, prefix: str) -> DataFrame:
    # The rows of a document meet once. There it is counted for the first of its clients, so sums per
    # client give both distinct counts and no row is shuffled once for each of them.
    distinct_rows = (fill_dimensions(facts).select(*GRAIN, "ClientID", doc, value)
                     .repartition(*GRAIN, doc).distinct())
    first = F.row_number().over(Window.partitionBy(*GRAIN, doc).orderBy("ClientID")) == 1
    per_client = distinct_rows.withColumn("_counted", first & F.col(doc).isNotNull()).groupBy(*GRAIN, "ClientID").agg(
        F.count_if("_counted").alias("_documents"), _exact_sum(F.col(value)).alias("_value"))
    block = per_client.groupBy(*GRAIN).agg(
        F.sum("_documents").alias(f"Total_{prefix}_Num_P2P"),
        F.count("ClientID").alias(f"Total_{prefix}_Client_Num_P2P"),
        F.sum("_value").alias("_total"))
    return block.select(
        *GRAIN, f"Total_{prefix}_Num_P2P", f"Total_{prefix}_Client_Num_P2P",
        F.col("_total").cast("double").alias(f"Total_{prefix}_Value_Num_P2P"),
        safe_ratio(F.col(f"Total_{prefix}_Num_P2P"), F.col(f"Total_{prefix}_Client_Num_P2P"))
        .alias(f"Average_{prefix}_per_Client_Num_P2P"))


def po_block(po: DataFrame) -> DataFrame:
    """Distinct POs, distinct clients, total value and POs per client per grain.

    The value is the converted value when present (a converted 0.0 wins), else the
    original; identical (grain, client, PO, value) rows count once.
    """
    facts = po.withColumn("_value", F.coalesce(F.col("Value_PO_converted"), F.col("Value_PO")))
    return _document_block(facts, "PO_Number", "_value", "PO")


def pr_block(pr: DataFrame) -> DataFrame:
    """Distinct PRs, distinct clients, total value and PRs per client per grain."""
    return _document_block(pr, "PR_Number", "Value_PR_USD", "PR")


def sourcing_facts(s2c: DataFrame) -> DataFrame:
    """Curated sourcing rows renamed to the grain, dimensions filled, unnamed rows dropped."""
    renamed = (s2c.withColumnRenamed("Supplier_Name", "Supplier_Name_Normalized")
               .withColumnRenamed("Sub_Category", "Subcategory")
               .where(F.col("Supplier_Name_Normalized").isNotNull()))
    return fill_dimensions(renamed)


# Project-count cohorts: output column and row predicate over I = Incumbent_status,
# A = Award_status and R = RFP_Invite_status (a NULL flag matches nothing).
PROJECT_COHORTS = [
    ("Incumbent_Projects_Num_S2C", "Incumbent_status = 1"),
    ("Incumbent_Awarded_Projects_Num_S2C", "Incumbent_status = 1 AND Award_status = 1"),
    ("Incumbent_Unawarded_Projects_Num_S2C", "Incumbent_status = 1 AND Award_status = 0"),
    ("Unincumbent_Invited_Projects_Num_S2C", "Incumbent_status = 0 AND RFP_Invite_status = 1"),
    ("Unincumbent_Projects_Num_S2C", "Incumbent_status = 0"),
    ("Unincumbent_Awarded_Projects_Num_S2C", "Incumbent_status = 0 AND Award_status = 1"),
    ("Unincumbent_Unwarded_Projects_Num_S2C", "Incumbent_status = 0 AND Award_status = 0"),
]

# Savings cohorts: savings-ratio column, outlier column and row predicate.
SAVINGS_COHORTS = [
    ("Incumbent_Supplier_Spend_Percentage_S2C", "is_Incumbent_Outlier", "Incumbent_status = 1"),
    ("Incumbent_Awarded_Spend_Percentage_S2C", "is_Incumbent_Awarded_Outlier",
     "Incumbent_status = 1 AND Award_status = 1"),
    ("Incumbent_Unawarded_Spend_Percentage_S2C", "is_Incumbent_Unawarded_Outlier",
     "Incumbent_status = 1 AND Award_status = 0"),
    ("Unincumbent_Supplier_Spend_Percentage_S2C", "is_Unincumbent_Outlier", "Incumbent_status = 0"),
    ("Unincumbent_Awarded_Spend_Percentage_S2C", "is_Unincumbent_Awarded_Outlier",
     "Incumbent_status = 0 AND Award_status = 1"),
    ("Unincumbent_Unawarded_Spend_Percentage_S2C", "is_Unincumbent_Unawarded_Outlier",
     "Incumbent_status = 0 AND Award_status = 0"),
]
AWARDED = "Award_status = 1"
INVITED = "RFP_Invite_status = 1"


def _flag(predicate: str) -> Column:
    return F.coalesce(F.expr(predicate), F.lit(False))


# Every row condition that a project is counted for has one bit in its marks.
MARKS = {condition: 1 << i for i, condition in enumerate([*[c for _, c in PROJECT_COHORTS], AWARDED, INVITED])}


def _marked(marks: Column, condition: str) -> Column:
    return marks.bitwiseAND(F.lit(MARKS[condition])) != 0


def sourcing_marks(facts: DataFrame) -> DataFrame:
    """One row per grain, project and client with the conditions that any of its rows meets.

    Exact distinct counts of projects and clients follow from these rows, which carry one number
    besides their keys.
    """
    marks = sum((F.when(_flag(condition), F.lit(bit)).otherwise(F.lit(0)) for condition, bit in MARKS.items()), F.lit(0))
    return facts.groupBy(*GRAIN, "ProjectID", "ClientID").agg(F.bit_or(marks).alias("_marks"))


def sourcing_money(facts: DataFrame) -> DataFrame:
    """Per grain the summed spend, and savings and addressable spend of all rows and of each savings cohort.

    The cohorts depend on two flags only. Rows are first added up per grain and flags, so a task holds
    three sums per group, not two for each cohort.
    """
    flags = ["Incumbent_status", "Award_status"]
    sums = facts.groupBy(*GRAIN, *flags).agg(
        _exact_sum(F.col("Total_Spend_Project_USD")).alias("_spend"),
        _exact_sum(F.col("Addressable_Spend_USD")).alias("_addressable"),
        _exact_sum(F.col("Project_savings_USD")).alias("_savings"))
    aggs = [F.sum(c).alias(c) for c in ("_spend", "_addressable", "_savings")]
    for i, (_, _, predicate) in enumerate(SAVINGS_COHORTS):
        aggs += [F.sum(F.when(_flag(predicate), F.col(c))).alias(f"_s{i}{c}") for c in ("_savings", "_addressable")]
    return sums.groupBy(*GRAIN).agg(*aggs)


def savings_cohorts() -> list[Column]:
    """Savings ratio and outlier flag of each savings cohort, from ``sourcing_money``; NULL for a cohort without rows."""
    columns = []
    for i, (ratio, outlier, _) in enumerate(SAVINGS_COHORTS):
        savings, addressable = F.col(f"_s{i}_savings"), F.col(f"_s{i}_addressable")
        columns += [safe_ratio(savings, addressable).alias(ratio), (savings > addressable).alias(outlier)]
    return columns


def project_cohorts(marks: DataFrame) -> DataFrame:
    """Distinct projects per grain, in all and in each project cohort; NULL for a cohort without rows."""
    per_project = marks.groupBy(*GRAIN, "ProjectID").agg(F.bit_or("_marks").alias("_marks"))
    counts = [F.when(_marked(F.bit_or("_marks"), condition),
                     F.count_if(_marked(F.col("_marks"), condition) & F.col("ProjectID").isNotNull())).alias(name)
              for name, condition in PROJECT_COHORTS]
    return per_project.groupBy(*GRAIN).agg(F.count("ProjectID").alias("Number_of_projects_S2C"), *counts)


def sourcing_blocks(marks: DataFrame, money: DataFrame) -> DataFrame:
    """All per-grain sourcing metrics: totals, ratios, cohort counts, ratios and outliers.

    ``marks`` are the rows of ``sourcing_marks``, ``money`` those of ``sourcing_money``.
    """
    clients = marks.groupBy(*GRAIN).agg(F.count_distinct("ClientID").alias("Number_of_clients_projects_exec_S2C"))
    projects = F.col("Number_of_projects_S2C")
    return money.join(project_cohorts(marks), GRAIN).join(clients, GRAIN).select(
        *GRAIN,
        projects,
        "Number_of_clients_projects_exec_S2C",
        F.col("_spend").cast("double").alias("Total_Spend_S2C"),
        F.col("_addressable").cast("double").alias("Total_Addressable_Spend_S2C"),
        F.col("_savings").cast("double").alias("Total_Savings_S2C"),
        safe_ratio(F.col("_savings"), F.col("_addressable")).alias("Percentage_Savings_S2C"),
        safe_ratio(F.col("_spend"), projects).alias("Average_Spend_Per_Project_S2C"),
        safe_ratio(F.col("_addressable"), projects).alias("Average_Addressable_Spend_Per_Project_S2C"),
        *[name for name, _ in PROJECT_COHORTS],
        *savings_cohorts(),
        (F.col("_savings") > F.col("_addressable")).alias("_savings_outlier"))


SOURCING_TOTAL_COLUMNS = [
    "Number_of_projects_S2C", "Number_of_clients_projects_exec_S2C", "Total_Spend_S2C",
    "Total_Addressable_Spend_S2C", "Total_Savings_S2C", "Percentage_Savings_S2C",
    "Average_Spend_Per_Project_S2C", "Average_Addressable_Spend_Per_Project_S2C"]


def award_invite_rate(marks: DataFrame) -> DataFrame:
    """Awarded over invited distinct projects per supplier and subcategory.

    Only (supplier, subcategory) pairs with an award appear. The invited count is NULL
    when there is none, and the rate may exceed 1. ``marks`` are the rows of ``sourcing_marks``.
    """
    per_project = (marks.where(F.col("ProjectID").isNotNull())
                   .groupBy("Supplier_Name_Normalized", "Subcategory", "ProjectID")
                   .agg(F.bit_or("_marks").alias("_marks")))
    pairs = (per_project.groupBy("Supplier_Name_Normalized", "Subcategory")
             .agg(F.count_if(_marked(F.col("_marks"), AWARDED)).alias("Awarded_Projects_Num_S2C"),
                  F.count_if(_marked(F.col("_marks"), INVITED)).alias("_invited"))
             .where(F.col("Awarded_Projects_Num_S2C") > 0))
    invited = F.when(F.col("_invited") > 0, F.col("_invited"))
    return pairs.select(
        "Supplier_Name_Normalized", "Subcategory", "Awarded_Projects_Num_S2C",
        invited.alias("Invited_Projects_Num_S2C"),
        safe_ratio(F.col("Awarded_Projects_Num_S2C"), invited).alias("Awarded_Invited_Supplier_Percentage_S2C"))
