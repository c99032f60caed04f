"""Analyst views built on the curated data: wallet share, currency exposure, breadth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from procurelens.functions.dates import month_start
from procurelens.functions.text import DIMS
from procurelens.operators.aliases import clean_aliases, normalize_names
from procurelens.operators.currency import DOMESTIC_CURRENCY, convert_currency
from procurelens.plans.spend import AMOUNT, KEY, qualified_with_amount

EXACT = DecimalType(38, 9)
# Sources whose supplier names are canonical on arrival.
NORMALIZED_SOURCES = {"spend"}


def spend_by_client_supplier(invoices: DataFrame) -> DataFrame:
    """Qualified spend per client and supplier with the supplier's share of the client's spend.

    The share is a fraction of the client's total over all its named suppliers, NULL when
    that total is 0. Per-pair and per-client totals are both map-side combined aggregates
    joined on the client, so a large client never gathers its invoices on one task.
    """
    facts = qualified_with_amount(invoices).where(F.col(KEY).isNotNull())
    pairs = facts.groupBy("Client_ID", KEY).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum(AMOUNT), F.lit(0)).alias("_spend"))
    clients = pairs.groupBy("Client_ID").agg(F.sum("_spend").alias("_client_total"))
    return pairs.join(clients, "Client_ID").select(
        "Client_ID", KEY, "invoices", F.col("_spend").cast("double").alias("spend"),
        F.try_divide(F.col("_spend").cast("double"), F.col("_client_total").cast("double")).alias("share_of_client"))


def fx_exposure_by_month(po: DataFrame, rates: DataFrame) -> DataFrame:
    """Foreign-currency PO lines per currency and creation month with their USD value.

    Counts the lines valued at 0.0 for lack of a rate, so missing rates are visible.
    Lines without a creation date fall in a NULL month.
    """
    converted = convert_currency(po, rates).where(F.col("_eligible"))
    return converted.groupBy(
        "LINE_CURRENCY", month_start(F.col("PO_CREATED_DATE")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("effective_at").isNull()).alias("unrated_lines"),
        F.coalesce(F.sum(F.col("Value_PO").cast(EXACT)), F.lit(0)).cast("double").alias("value_original"),
        F.coalesce(F.sum(F.col("Value_PO_USD").cast(EXACT)), F.lit(0)).cast("double").alias("value_usd"))


def supplier_breadth(spine: DataFrame) -> DataFrame:
    """Per normalized supplier: how many practices, categories, subcategories, regions and
    countries it appears under in the scorecard spine (``UNAVAILABLE`` not counted)."""
    named = spine.where(F.col("Supplier_Name_Normalized").isNotNull())
    return named.groupBy("Supplier_Name_Normalized").agg(
        F.count(F.lit(1)).alias("grain_rows"),
        *[F.count_distinct(F.when(F.col(d) != "UNAVAILABLE", F.col(d))).alias(f"{d.lower()}_count")
          for d in DIMS])


def _tagged_names(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    parts = [df.select(F.col(column).alias("raw_name"), F.lit(tag).alias("source"))
             for tag, (df, column) in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def alias_coverage_gaps(sources: dict[str, tuple[DataFrame, str]], aliases: DataFrame) -> DataFrame:
    """Supplier names that are neither a known variation nor a canonical name, with their rows per source.

    ``sources`` maps a source tag to a table and its raw-name column. Rows are counted per
    (name, source) map-side before the names meet the aliases, so a name with a large share of the
    rows is never gathered on one task.
    """
    tags = list(sources)
    counts = (_tagged_names(sources).where(F.col("raw_name").isNotNull())
              .groupBy("raw_name").agg(*[F.count_if(F.col("source") == t).alias(f"{t}_rows") for t in tags]))
    known = clean_aliases(aliases).select(
        F.explode(F.array("ORG_NAME_VARIATION", "ORG_NAME")).alias("raw_name")).distinct()
    total = sum((F.col(f"{t}_rows") for t in tags), F.lit(0))
    # An anti join would be moved below the counts, where it sorts every row by name.
    return (counts.join(known.withColumn("_known", F.lit(True)), "raw_name", "left").where(F.col("_known").isNull())
            .drop("_known").withColumn("total_rows", total.cast("long")))


def supplier_source_funnel(sources: dict[str, tuple[DataFrame, str]], aliases: DataFrame) -> DataFrame:
    """Rows per canonical supplier in each source, side by side.

    Raw names are mapped through the distinct alias pairs, so repeated alias rows count no
    row twice; names in ``NORMALIZED_SOURCES`` are canonical already and stay as they are.
    """
    tags = list(sources)
    per_name = (_tagged_names(sources).where(F.col("raw_name").isNotNull())
                .groupBy("raw_name").agg(*[F.count_if(F.col("source") == t).alias(f"{t}_rows") for t in tags]))
    pairs = clean_aliases(aliases).distinct()
    named = normalize_names(per_name, "raw_name", pairs, "supplier").withColumns(
        {f"{t}_rows": F.lit(0).cast("long") for t in tags if t in NORMALIZED_SOURCES})
    canonical = per_name.withColumn("supplier", F.col("raw_name")).withColumns(
        {f"{t}_rows": F.lit(0).cast("long") for t in tags if t not in NORMALIZED_SOURCES})
    rows = sum((F.col(f"{t}_rows") for t in tags), F.lit(0))
    return (named.unionByName(canonical).where(rows > 0).groupBy("supplier")
            .agg(*[F.sum(f"{t}_rows").alias(f"{t}_rows") for t in tags]))


def supplier_price_variance(po: DataFrame, aliases: DataFrame, rates: DataFrame) -> DataFrame:
    """How differently a supplier's PO lines are valued across clients, per subcategory.

    Over all PO lines with a supplier name, mapped to canonical names (one row per matching
    alias row). Only lines in USD or converted at a known rate have a value; the others
    are counted in ``unvalued_lines`` and ``clients`` counts clients with a valued line. Per (supplier, subcategory, client) the average USD
    line value; per (supplier, subcategory) the line and client counts, the smallest,
    largest and average line value, and the highest over the lowest client average (NULL
    with fewer than two clients or a non-positive lowest average). Subcategory NULL or
    ``''`` is ``UNAVAILABLE``. Both levels are map-side combined aggregations.
    """
    converted = convert_currency(po.where(F.col("Supplier_Name_Original").isNotNull()), rates)
    named = normalize_names(converted, "Supplier_Name_Original", aliases, "Supplier_Name_Normalized")
    has_value = (F.col("LINE_CURRENCY") == DOMESTIC_CURRENCY) | (
        F.col("effective_at").isNotNull() & F.col("rate_multiplier").isNotNull())
    lines = named.select("Supplier_Name_Normalized",
                         F.coalesce(F.nullif(F.col("Subcategory"), F.lit("")), F.lit("UNAVAILABLE")).alias("Subcategory"),
                         "ClientID", F.when(has_value, F.col("Value_PO_USD").cast(EXACT)).alias("_usd"))
    keys = ["Supplier_Name_Normalized", "Subcategory"]
    per_client = lines.groupBy(*keys, "ClientID").agg(
        F.count(F.lit(1)).alias("_lines"), F.count("_usd").alias("_valued"), F.sum("_usd").alias("_total"),
        F.min("_usd").alias("_min"), F.max("_usd").alias("_max"))
    client_avg = F.when(F.col("ClientID").isNotNull(),
                        F.try_divide(F.col("_total").cast("double"), F.col("_valued").cast("double")))
    per_pair = per_client.withColumn("_client_avg", client_avg).groupBy(*keys).agg(
        F.sum("_lines").alias("lines"),
        (F.sum("_lines") - F.sum("_valued")).alias("unvalued_lines"),
        F.count("_client_avg").alias("clients"),
        F.min("_min").cast("double").alias("min_line_usd"),
        F.max("_max").cast("double").alias("max_line_usd"),
        F.try_divide(F.sum("_total").cast("double"), F.sum("_valued").cast("double")).alias("avg_line_usd"),
        F.min("_client_avg").alias("_low"), F.max("_client_avg").alias("_high"))
    ratio = F.when((F.col("clients") >= 2) & (F.col("_low") > 0), F.col("_high") / F.col("_low"))
    return per_pair.select(*keys, "lines", "unvalued_lines", "clients", "min_line_usd", "max_line_usd", "avg_line_usd",
                           ratio.alias("client_price_ratio"))
