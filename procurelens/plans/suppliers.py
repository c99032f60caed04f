"""Supplier views across sources: master records, shortlists for open projects, buying outside awards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from procurelens.functions.amounts import safe_ratio
from procurelens.functions.text import collapse_region, fill_dimension, invalid_name_reason
from procurelens.operators.aliases import clean_aliases, normalize_names
from procurelens.operators.currency import PO_COLUMNS, convert_currency
from procurelens.operators.sourcing import project_id_text
from procurelens.plans.spend import qualified_spend

EXACT = DecimalType(38, 9)
MAIN = ["Practice", "Category", "Subcategory"]
SHORTLIST = 10


def _usable(name: Column) -> Column:
    """Names that stand for a supplier: present, no placeholder, letters and spaces only."""
    return (name != "") & invalid_name_reason(name).isNull()


def _distinct_aliases(aliases: DataFrame) -> DataFrame:
    return clean_aliases(aliases).distinct()


def supplier_master(invoices: DataFrame, po: DataFrame, requisitions: DataFrame, detail: DataFrame,
                    summary: DataFrame, aliases: DataFrame) -> DataFrame:
    """One record per supplier: spellings, clients and the dimensions most of its rows have.

    Rows are first counted per name, client and dimensions, so a supplier with a large share of all
    rows is combined before any shuffle. ``requisitions`` are the stacked headers and lines. Ties for the
    main dimensions go to the first in code-point order.
    """
    def counted(df: DataFrame, name: str, client: str, subcategory: str = "Subcategory") -> DataFrame:
        return (df.select(F.col(name).alias("raw"), F.col(client).cast("string").alias("client"),
                          fill_dimension(F.col("Practice")).alias("Practice"), fill_dimension(F.col("Category")).alias("Category"),
                          fill_dimension(F.col(subcategory)).alias("Subcategory"))
                .where(F.col("raw").isNotNull()).groupBy("raw", "client", *MAIN).agg(F.count(F.lit(1)).alias("rows")))

    projects = summary.distinct().withColumnRenamed("ProjectID", "_project")
    sourced = (detail.select("ORIG_Supplier_Name", project_id_text(F.col("ProjectID")).alias("_id"))
               .join(projects, F.col("_id") == F.col("_project"), "left"))
    raw = (counted(po, "Supplier_Name_Original", "ClientID").unionByName(counted(requisitions, "Supplier_Name_Original", "ClientID"))
           .unionByName(counted(sourced, "ORIG_Supplier_Name", "ClientID", "Sub_Category")))
    spend = counted(qualified_spend(invoices), "Supplier_Name_Normalized", "Client_ID").withColumn("supplier", F.col("raw"))
    rows = (normalize_names(raw, "raw", _distinct_aliases(aliases), "supplier").unionByName(spend)
            .where(_usable(F.col("supplier"))))
    heads = rows.groupBy("supplier").agg(F.count_distinct("raw").alias("spellings"), F.count_distinct("client").alias("clients"))
    main = (rows.groupBy("supplier", *MAIN).agg(F.sum("rows").alias("rows"))
            .groupBy("supplier").agg(F.min(F.struct((-F.col("rows")).alias("order"), *MAIN)).alias("main")))
    return heads.join(main, "supplier").select(
        F.col("supplier").alias("Supplier_Name_Normalized"), "spellings", "clients", *[f"main.{name}" for name in MAIN],
        (-F.col("main.order")).alias("main_rows"))


def supplier_shortlist(summary: DataFrame, detail: DataFrame, aliases: DataFrame, size: int = SHORTLIST) -> DataFrame:
    """For each project in progress, the suppliers with the best award record that are not in it yet.

    Suppliers are ranked once per subcategory and region. A project with ``m`` suppliers finds its
    ``size`` among the first ``size + m`` of that ranking, so it looks up just those places.
    """
    projects = summary.select("ProjectID", "Project_status", F.col("Sub_Category").alias("Subcategory"),
                              collapse_region(F.col("Region")).alias("Region")).distinct()
    subjects = projects.where(F.col("Subcategory") != "")
    open_projects = subjects.where(F.col("Project_status") == "In Progress").drop("Project_status")
    members = (normalize_names(detail.select(project_id_text(F.col("ProjectID")).alias("ProjectID"), "ORIG_Supplier_Name", "Award_status"),
                               "ORIG_Supplier_Name", _distinct_aliases(aliases), "Supplier_Name")
               .where(_usable(F.col("Supplier_Name"))).groupBy("ProjectID", "Supplier_Name")
               .agg(F.bool_or(F.coalesce(F.col("Award_status") == 1, F.lit(False))).alias("awarded")))

    awards = members.where("awarded").join(subjects.where(F.col("Project_status") == "Completed"), "ProjectID")
    record = awards.groupBy("Subcategory", "Supplier_Name").agg(F.count_distinct("ProjectID").alias("awarded_projects"))
    regional = awards.groupBy("Subcategory", "Supplier_Name", F.col("Region").alias("_region")).agg(
        F.count_distinct("ProjectID").alias("_regional"))
    place = Window.partitionBy("Subcategory", "Region").orderBy(F.desc("awarded_projects"), F.desc("regional_awards"), "Supplier_Name")
    # NULL regions are a group of their own; an unused text stands for them in joins.
    key = F.coalesce("Region", F.lit("\0")).alias("_key")
    ranking = (open_projects.select("Subcategory", "Region").distinct().join(record, "Subcategory")
               .join(regional.withColumnRenamed("Subcategory", "_s").withColumnRenamed("Supplier_Name", "_n"),
                     (F.col("Subcategory") == F.col("_s")) & (F.col("Supplier_Name") == F.col("_n")) & (F.col("Region") == F.col("_region")), "left")
               .withColumn("regional_awards", F.coalesce("_regional", F.lit(0)).cast("long"))
               .select("Subcategory", key, "Supplier_Name", "awarded_projects", "regional_awards", F.row_number().over(place).alias("_place")))

    sizes = members.groupBy("ProjectID").agg(F.count(F.lit(1)).alias("_members"))
    places = (open_projects.join(sizes, "ProjectID", "left")
              .withColumn("_place", F.explode(F.sequence(F.lit(1), F.coalesce("_members", F.lit(0)).cast("int") + size)))
              .select("ProjectID", "Subcategory", "Region", key, "_place"))
    candidates = places.join(ranking, ["Subcategory", "_key", "_place"]).join(
        members.select("ProjectID", "Supplier_Name"), ["ProjectID", "Supplier_Name"], "left_anti")
    position = F.row_number().over(Window.partitionBy("ProjectID", "Subcategory", "Region").orderBy("_place"))
    return (candidates.withColumn("position", position.cast("long")).where(F.col("position") <= size)
            .select("ProjectID", "Subcategory", "Region", "position", "Supplier_Name", "awarded_projects", "regional_awards"))


def award_compliance(detail: DataFrame, summary: DataFrame, po: DataFrame, rates: DataFrame, aliases: DataFrame) -> DataFrame:
    """How much of a client's order value goes to the winners of its awards in the subcategory.

    Two spellings are one supplier if any canonical name is common to both. Order lines are summed per
    client, subcategory and spelling before names are looked up, so several aliases count no line
    twice. A foreign line without a rate has no value and is counted in ``unvalued_lines``.
    """
    keys = ["ClientID", "Subcategory"]
    projects = summary.select("ProjectID", "ClientID", fill_dimension(F.col("Sub_Category")).alias("Subcategory")).distinct()
    awards = (detail.where(F.col("Award_status") == 1).select(project_id_text(F.col("ProjectID")).alias("ProjectID"), "ORIG_Supplier_Name")
              .distinct().join(projects, "ProjectID").select(*keys, F.col("ORIG_Supplier_Name").alias("raw")).distinct())
    lines = convert_currency(po.select(*PO_COLUMNS).distinct(), rates)
    home = F.coalesce(F.col("LINE_CURRENCY").isin("", "USD"), F.lit(True))
    value = F.when(home, F.col("Value_PO")).when(F.col("effective_at").isNotNull(), F.col("Value_PO_converted")).cast(EXACT)
    bought = (lines.select(F.col("ClientID").cast("string").alias("ClientID"), fill_dimension(F.col("Subcategory")).alias("Subcategory"),
                           F.col("Supplier_Name_Original").alias("raw"), value.alias("value"))
              .groupBy(*keys, "raw").agg(F.count(F.lit(1)).alias("lines"), F.count("value").alias("valued"), F.sum("value").alias("usd")))

    def named(df: DataFrame) -> DataFrame:
        known = normalize_names(df.where(F.col("raw") != "").select(*keys, "raw"), "raw", _distinct_aliases(aliases), "supplier")
        return known.where(F.col("supplier") != "")

    winners = named(awards).select(*keys, "supplier").distinct()
    inside = named(bought).join(winners, [*keys, "supplier"], "left_semi").select(*keys, "raw").distinct().withColumn("inside", F.lit(True))
    totals = bought.join(inside, [*keys, "raw"], "left").groupBy(*keys).agg(
        F.sum("lines").alias("lines"), (F.sum("lines") - F.sum("valued")).alias("unvalued_lines"),
        F.sum(F.when(F.col("inside"), F.col("usd"))).alias("awarded"), F.sum(F.when(F.col("inside").isNull(), F.col("usd"))).alias("other"))
    zero = F.lit(0).cast(EXACT)
    result = awards.select(*keys).distinct().join(totals, keys, "left").withColumns(
        {"awarded": F.coalesce("awarded", zero), "other": F.coalesce("other", zero)})
    total = F.col("awarded") + F.col("other")
    return result.select(*keys, *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("lines", "unvalued_lines")],
                         F.col("awarded").cast("double").alias("awarded_usd"), F.col("other").cast("double").alias("other_usd"),
                         F.when(total > 0, safe_ratio(F.col("awarded"), total)).alias("awarded_share"))
