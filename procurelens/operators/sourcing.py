"""Sourcing projects, their suppliers and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.text import collapse_country, collapse_region
from procurelens.operators.aliases import normalize_names

SUMMARY_COLUMNS = ["ClientID", "Project_status", "Project_type", "Region", "Country", "Practice",
                   "Category", "Sub_Category", "Total_Spend_Project_USD", "Addressable_Spend_USD"]
DETAIL_COLUMNS = ["Incumbent_status", "Preferred_status", "RFP_Invite_status", "Invited_Reason",
                  "Participated_status", "Participated_Reason", "Award_status", "Award_Reason",
                  "Total_awarded_spend_USD", "Project_savings_USD"]
CONTACT_COLUMNS = ["Supplier_Contact_Name", "Supplier_Contact_Email", "Supplier_Contact_Phone",
                   "Supplier_Contact_Location"]
CURATED_SOURCING_COLUMNS = ["ProjectID", *SUMMARY_COLUMNS, "Supplier_Name", *DETAIL_COLUMNS,
                            *CONTACT_COLUMNS]


def project_id_text(c):
    """A numeric project id written as plain decimal text, the summary's key format."""
    return c.cast("string")


def join_project_suppliers(detail: DataFrame, summary: DataFrame, contacts: DataFrame,
                           aliases: DataFrame) -> DataFrame:
    """The curated sourcing rows: each supplier row with its project and contacts.

    Supplier rows are left-joined to every summary row of their project (by id text),
    then to every contact of the project, so repeated summary rows and several contacts
    multiply rows. The alias lookup runs first, on the fewest rows. Both joins use the id
    text, so the supplier rows are shuffled once for the two. A region or country listing
    several values becomes ``Global`` or ``Multiple``.
    """
    # These tables grow with the supplier rows and take many times their file size in memory. Spark goes
    # by the file size and would give every task a whole copy, so the joins are told to sort.
    summary, contacts, aliases = (df.hint("merge") for df in (summary, contacts, aliases))
    named = normalize_names(detail, "ORIG_Supplier_Name", aliases, "Supplier_Name")
    named = named.withColumn("_pid", project_id_text(F.col("ProjectID")))
    projects = summary.withColumnRenamed("ProjectID", "_s_pid")
    people = contacts.withColumn("_c_pid", project_id_text(F.col("ProjectID"))).drop("ProjectID")
    joined = (named.join(projects, F.col("_pid") == F.col("_s_pid"), "left")
              .join(people, F.col("_pid") == F.col("_c_pid"), "left"))
    return joined.select(
        F.col("_pid").alias("ProjectID"),
        "ClientID", "Project_status", "Project_type",
        collapse_region(F.col("Region")).alias("Region"),
        collapse_country(F.col("Country")).alias("Country"),
        "Practice", "Category", "Sub_Category", "Total_Spend_Project_USD", "Addressable_Spend_USD",
        "Supplier_Name", *DETAIL_COLUMNS, *CONTACT_COLUMNS)


def join_projects(summary: DataFrame, detail: DataFrame, contacts: DataFrame) -> DataFrame:
    """Project summary rows with their supplier rows and contacts, driven from the summary.

    Projects without suppliers or contacts keep one row with NULLs on that side.
    """
    suppliers = detail.withColumnRenamed("ProjectID", "_d_pid")
    people = contacts.withColumnRenamed("ProjectID", "_c_pid")
    return (summary.join(suppliers, F.col("ProjectID") == project_id_text(F.col("_d_pid")), "left")
            .join(people, F.col("ProjectID") == project_id_text(F.col("_c_pid")), "left")
            .drop("_d_pid", "_c_pid"))


def supplier_coverage(summary: DataFrame, detail: DataFrame, contacts: DataFrame) -> DataFrame:
    """Rows each raw supplier name contributes to ``join_projects``.

    The joined rows are never built: a supplier row matching ``n`` summary rows of a
    project with ``k`` contacts contributes ``n * max(k, 1)`` rows.
    """
    summary_rows = summary.groupBy(F.col("ProjectID").alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    contact_rows = contacts.groupBy(project_id_text(F.col("ProjectID")).alias("_pid")).agg(
        F.count(F.lit(1)).alias("_k"))
    rows = (detail.where(F.col("ORIG_Supplier_Name").isNotNull())
            .select("ORIG_Supplier_Name", project_id_text(F.col("ProjectID")).alias("_pid"))
            .join(summary_rows, "_pid")
            .join(contact_rows, "_pid", "left"))
    return rows.groupBy(F.col("ORIG_Supplier_Name").alias("Supplier_Name")).agg(
        F.sum(F.col("_n") * F.coalesce(F.col("_k"), F.lit(1))).alias("rows"))


def orphan_suppliers(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Supplier rows of projects missing from the summary, per project id."""
    known = summary.select(F.col("ProjectID").alias("_pid")).distinct()
    orphans = (detail.withColumn("_pid", project_id_text(F.col("ProjectID")))
               .join(known, "_pid", "left_anti"))
    return orphans.groupBy("ProjectID").agg(
        F.count(F.lit(1)).alias("supplier_rows"),
        F.count_distinct("ORIG_Supplier_Name").alias("suppliers"))


def contact_fanout(contacts: DataFrame, detail: DataFrame) -> DataFrame:
    """Projects with two or more contacts and the extra rows the contact join adds."""
    many = (contacts.groupBy("ProjectID").agg(F.count(F.lit(1)).alias("contacts"))
            .where(F.col("contacts") >= 2))
    supplier_rows = detail.groupBy("ProjectID").agg(F.count(F.lit(1)).alias("supplier_rows"))
    joined = many.join(supplier_rows, "ProjectID", "left")
    rows = F.coalesce(F.col("supplier_rows"), F.lit(0)).cast("long")
    return joined.select("ProjectID", "contacts", rows.alias("supplier_rows"),
                         (rows * (F.col("contacts") - 1)).alias("extra_rows"))


def multi_geo_projects(summary: DataFrame) -> DataFrame:
    """Projects whose region or country lists several values, with their labels."""
    multi = F.col("Region").contains(";") | F.col("Country").contains(";")
    return (summary.where(F.coalesce(multi, F.lit(False)))
            .select("ProjectID", "Region", "Country").distinct()
            .select("ProjectID", "Region", "Country",
                    collapse_region(F.col("Region")).alias("Region_label"),
                    collapse_country(F.col("Country")).alias("Country_label")))


def award_rate_by_client(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Share of each client's projects with an invitation that end in an award to an invited supplier.

    One row per ``ClientID`` and ``Subcategory`` with an invitation. Rows are first reduced to one
    per project, so repeated rows change nothing and a large client is combined map-side.
    """
    invited = (detail.where(F.col("RFP_Invite_status") == 1)
               .groupBy(F.col("ProjectID").cast("string").alias("_project"))
               .agg(F.max(F.coalesce(F.col("Award_status") == 1, F.lit(False))).alias("_awarded")))
    projects = summary.select(
        "ProjectID", "ClientID",
        F.coalesce(F.nullif(F.col("Sub_Category"), F.lit("")), F.lit("UNAVAILABLE")).alias("Subcategory")).distinct()
    return (projects.join(invited, F.col("ProjectID") == F.col("_project"))
            .groupBy("ClientID", "Subcategory")
            .agg(F.count(F.lit(1)).alias("invited_projects"), F.count_if("_awarded").alias("awarded_projects"))
            .withColumn("award_rate", F.col("awarded_projects") / F.col("invited_projects")))
