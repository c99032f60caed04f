"""Every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per input table (``invoice_spend.parquet``,
``po_lines.parquet`` and so on). Each function reads what it needs, checks the columns
and types, and returns a lazy DataFrame; nothing runs until the caller acts on it,
except where a job must write (curated tables, streams) or iterate (graph closure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.text import GRAIN, fill_dimensions
from procurelens.operators import aliases as alias_ops
from procurelens.operators.currency import latest_rates as newest_rates
from procurelens.operators.currency import rate_intervals
from procurelens.operators.metrics import (
    PROJECT_COHORTS,
    SAVINGS_COHORTS,
    SOURCING_TOTAL_COLUMNS,
    po_block,
    pr_block,
    project_cohorts,
    savings_cohorts,
    sourcing_blocks,
    sourcing_facts,
    sourcing_marks,
    sourcing_money,
    spend_block,
)
from procurelens.operators.metrics import award_invite_rate as award_rate_block
from procurelens.operators.rows import blank_name_counts, profile
from procurelens.operators.sourcing import award_rate_by_client as client_award_rate
from procurelens.operators.sketches import approx_distinct, large_suppliers
from procurelens.operators.name_search import suggest_aliases as closest_canonical_names
from procurelens.plans import insights, payments, suppliers
from procurelens.plans import purchase_orders as po_plans
from procurelens.plans.award_model import award_outcome_model as score_award_outcomes
from procurelens.plans.refresh import PUBLISHED, refresh_tables, rows_written
from procurelens.plans import requisitions as pr_plans
from procurelens.plans import scorecard as sc
from procurelens.plans import sourcing as s2c_plans
from procurelens.plans import spend as spend_plans
from procurelens.session import lasting_folder, run_folder
from procurelens.sources.catalog import name_inputs, profile_columns, publish, read_named
from procurelens.sources.tables import INPUT_SCHEMAS, OUTPUT_SCHEMAS, read_table, stream_table, table_exists
from procurelens.streaming import (
    read_spend_totals,
    start_curate_sourcing,
    start_dedupe_po_lines,
    start_po_conversion,
    start_spend_totals,
)

class _Tables:
    """Input tables of one query run, each read and checked once however often used."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self._read = spark, root, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

    def get(self, name: str) -> DataFrame | None:
        """The table, or None where it is not delivered."""
        return self[name] if name in self._read or table_exists(self.spark, self.root, name) else None




# Spend ---------------------------------------------------------------------------------

def _qualified_spend(t: _Tables) -> DataFrame:
    return spend_plans.qualified_spend(t["invoice_spend"])


def _unparseable_spend_amounts(t: _Tables) -> DataFrame:
    return spend_plans.unparseable_amounts(t["invoice_spend"])


def _spend_supplier_totals(t: _Tables) -> DataFrame:
    return spend_plans.supplier_totals(t["invoice_spend"])


def _spend_pareto_suppliers(t: _Tables) -> DataFrame:
    return spend_plans.pareto_suppliers(t["invoice_spend"])


def _curate_spend(t: _Tables) -> DataFrame:
    return spend_plans.curate_spend(t["invoice_spend"])


def _coarse_spend_cut(t: _Tables) -> DataFrame:
    return spend_plans.coarse_spend_cut(t["invoice_spend"])


# Purchase orders -----------------------------------------------------------------------

def _convert_po_values(t: _Tables) -> DataFrame:
    return po_plans.convert_po_values(t["po_lines"], t["fx_rates"])


def _latest_rates(t: _Tables) -> DataFrame:
    return newest_rates(t["fx_rates"])


def _rate_validity_intervals(t: _Tables) -> DataFrame:
    return rate_intervals(t["fx_rates"])


def _po_rate_asof(t: _Tables) -> DataFrame:
    return po_plans.rate_asof(t["po_lines"], t["fx_rates"])


def _po_fx_summary(t: _Tables) -> DataFrame:
    return po_plans.fx_summary(t["po_lines"], t["fx_rates"])


def _po_usd_by_supplier(t: _Tables) -> DataFrame:
    return po_plans.usd_by_supplier(t["po_lines"], t["org_aliases"],
                                    t["fx_rates"])


def _po_duplicate_rows(t: _Tables) -> DataFrame:
    return po_plans.duplicate_lines(t["po_lines"])


def _po_rates_after_order(t: _Tables) -> DataFrame:
    return po_plans.rates_after_order(t["po_lines"], t["fx_rates"])


def _po_pareto_suppliers(t: _Tables) -> DataFrame:
    return po_plans.pareto_suppliers(t["po_lines"])


def _curate_purchase_orders(t: _Tables) -> DataFrame:
    return po_plans.curate_purchase_orders(t["po_lines"], t["org_aliases"],
                                           t["fx_rates"])


def _po_metrics_by_grain(t: _Tables) -> DataFrame:
    return po_block(_curate_purchase_orders(t))


# Requisitions --------------------------------------------------------------------------

def _stacked_requisitions(t: _Tables) -> DataFrame:
    return pr_plans.stacked_requisitions(t["pr_headers"], t["pr_details"])


def _pr_duplicate_rows(t: _Tables) -> DataFrame:
    return pr_plans.duplicate_requisitions(t["pr_headers"], t["pr_details"])


def _pr_pareto_suppliers(t: _Tables) -> DataFrame:
    return pr_plans.pareto_suppliers(t["pr_headers"], t["pr_details"])


def _curate_requisitions(t: _Tables) -> DataFrame:
    return pr_plans.curate_requisitions(t["pr_headers"], t["pr_details"],
                                        t["org_aliases"])


def _pr_metrics_by_grain(t: _Tables) -> DataFrame:
    return pr_block(_curate_requisitions(t))


def _pr_header_sample(t: _Tables) -> DataFrame:
    return pr_plans.header_sample(t["pr_headers"])


def _requisition_leaderboard(t: _Tables) -> DataFrame:
    return pr_plans.leaderboard(t["pr_headers"])


# Sourcing ------------------------------------------------------------------------------

def _curate_sourcing(t: _Tables) -> DataFrame:
    return s2c_plans.curate_sourcing(t["sourcing_suppliers"], t["sourcing_projects"],
                                     t["sourcing_contacts"], t["org_aliases"])


def _sourcing_coverage(t: _Tables) -> DataFrame:
    return s2c_plans.supplier_coverage(t["sourcing_projects"], t["sourcing_suppliers"],
                                       t["sourcing_contacts"])


def _multi_geo_projects(t: _Tables) -> DataFrame:
    return s2c_plans.multi_geo_projects(t["sourcing_projects"])


def _sourcing_orphan_suppliers(t: _Tables) -> DataFrame:
    return s2c_plans.orphan_suppliers(t["sourcing_suppliers"], t["sourcing_projects"])


def _contact_fanout(t: _Tables) -> DataFrame:
    return s2c_plans.contact_fanout(t["sourcing_contacts"], t["sourcing_suppliers"])


def _sourcing_facts(t: _Tables) -> DataFrame:
    return sourcing_facts(_curate_sourcing(t))


def _sourcing_blocks(t: _Tables) -> DataFrame:
    facts = _sourcing_facts(t)
    return sourcing_blocks(sourcing_marks(facts), sourcing_money(facts))


def _sourcing_totals_by_grain(t: _Tables) -> DataFrame:
    return _sourcing_blocks(t).select(*GRAIN, *SOURCING_TOTAL_COLUMNS)


def _cohort_project_counts(t: _Tables) -> DataFrame:
    return project_cohorts(sourcing_marks(_sourcing_facts(t))).select(*GRAIN, *[n for n, _ in PROJECT_COHORTS])


def _cohort_savings_ratios(t: _Tables) -> DataFrame:
    return sourcing_money(_sourcing_facts(t)).select(*GRAIN, *savings_cohorts()).select(*GRAIN, *[r for r, _, _ in SAVINGS_COHORTS])


def _cohort_outliers(t: _Tables) -> DataFrame:
    return sourcing_money(_sourcing_facts(t)).select(*GRAIN, *savings_cohorts()).select(*GRAIN, *[o for _, o, _ in SAVINGS_COHORTS])


def _award_invite_rate(t: _Tables) -> DataFrame:
    return award_rate_block(sourcing_marks(_sourcing_facts(t)))


# Aliases and names ---------------------------------------------------------------------

def _clean_aliases(t: _Tables) -> DataFrame:
    return alias_ops.clean_aliases(t["org_aliases"])


def _alias_conflicts(t: _Tables) -> DataFrame:
    return alias_ops.alias_conflicts(t["org_aliases"])


def _raw_name_sources(t: _Tables) -> list[tuple[str, DataFrame, str]]:
    return [
        ("po_lines", t["po_lines"], "Supplier_Name_Original"),
        ("pr_headers", t["pr_headers"], "Supplier_Name_Original"),
        ("pr_details", t["pr_details"], "Supplier_Name_Original"),
        ("sourcing_suppliers", t["sourcing_suppliers"], "ORIG_Supplier_Name"),
    ]


def _supplier_name_map(t: _Tables) -> DataFrame:
    raw = None
    for _, df, column in _raw_name_sources(t):
        names = df.select(F.col(column).alias("raw_name"))
        raw = names if raw is None else raw.unionByName(names)
    raw = raw.where(F.col("raw_name").isNotNull()).distinct()
    return alias_ops.name_map(raw, t["org_aliases"])


def _alias_match_rates(t: _Tables) -> DataFrame:
    aliases = t["org_aliases"]
    parts = [alias_ops.match_rates(df, column, aliases, source)
             for source, df, column in _raw_name_sources(t)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _alias_chain_closure(t: _Tables) -> DataFrame:
    return alias_ops.alias_chain_closure(t["org_aliases"])


def _supplier_name_clusters(t: _Tables) -> DataFrame:
    return alias_ops.name_clusters(t["org_aliases"])


def _blank_supplier_rows(t: _Tables) -> DataFrame:
    sources = [("invoice_spend", "NORMALIZED_SUPPLIER_NAME"), ("po_lines", "Supplier_Name_Original"),
               ("pr_headers", "Supplier_Name_Original"), ("pr_details", "Supplier_Name_Original"),
               ("sourcing_suppliers", "ORIG_Supplier_Name"), ("supplier_lists", "Supplier_Name")]
    parts = [blank_name_counts(t[table].select(column), column, table) for table, column in sources]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _table_profile(t: _Tables) -> DataFrame:
    return profile({name: read_table(t.spark, t.root, name, check=False) for name in INPUT_SCHEMAS})


# Scorecard -----------------------------------------------------------------------------

def _supplier_spine(t: _Tables) -> DataFrame:
    return sc.supplier_spine(t["supplier_lists"], t["org_aliases"])


def _normalized_name_flags(t: _Tables) -> DataFrame:
    return sc.normalized_flags(_supplier_spine(t), t["org_aliases"])


def _source_presence_flags(t: _Tables) -> DataFrame:
    return sc.presence_flags(_supplier_spine(t), t["supplier_lists"],
                             t["org_aliases"])


def _invalid_supplier_names(t: _Tables) -> DataFrame:
    return sc.invalid_names(_supplier_spine(t))


def _spend_metrics_by_grain(t: _Tables) -> DataFrame:
    return spend_block(_curate_spend(t))


def _award_rate_by_grain(t: _Tables) -> DataFrame:
    return sc.award_on_spine(_supplier_spine(t), _award_invite_rate(t))


def _supplier_cumulative_spend(t: _Tables) -> DataFrame:
    return sc.cumulative_spend(_supplier_spine(t), _spend_metrics_by_grain(t),
                               _sourcing_totals_by_grain(t), _po_metrics_by_grain(t),
                               _pr_metrics_by_grain(t))


def _savings_outlier_flags(t: _Tables) -> DataFrame:
    return sc.savings_outliers(_supplier_spine(t), _sourcing_blocks(t))


def _supplier_scorecard(t: _Tables) -> DataFrame:
    return sc.supplier_scorecard(_curate_spend(t), _curate_sourcing(t),
                                 _curate_purchase_orders(t), _curate_requisitions(t),
                                 t["org_aliases"], t.get("supplier_lists"))


# Published tables: written to a new folder, then read by their catalog name -----------------

def _publish(t: _Tables, target: str, df: DataFrame) -> DataFrame:
    return publish(df, PUBLISHED[target], run_folder(t.spark, PUBLISHED[target]), OUTPUT_SCHEMAS[target])


# Public queries: each reads its tables once -------------------------------------

def qualified_spend(spark: SparkSession, root: str) -> DataFrame:
    """Invoices passing all four quality flags, in standard spend columns with the parsed amount."""
    return _qualified_spend(_Tables(spark, root))

def unparseable_spend_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Invoice rows whose amount text is present but not a plain number, for correction at the source."""
    return _unparseable_spend_amounts(_Tables(spark, root))

def spend_supplier_totals(spark: SparkSession, root: str) -> DataFrame:
    """Qualified invoice rows, parsed rows and total parsed spend per supplier name."""
    return _spend_supplier_totals(_Tables(spark, root))

def spend_pareto_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's share and running share of qualified spend and whether it is in the top 90%."""
    return _spend_pareto_suppliers(_Tables(spark, root))

def curate_spend(spark: SparkSession, root: str) -> DataFrame:
    """The curated spend table: qualified invoices of the top-90% suppliers with their share."""
    t = _Tables(spark, root)
    return _publish(t, "spend", _curate_spend(t))

def coarse_spend_cut(spark: SparkSession, root: str) -> DataFrame:
    """Qualified invoices of the top-90% suppliers when shares are rounded to whole percent."""
    return _coarse_spend_cut(_Tables(spark, root))

def convert_po_values(spark: SparkSession, root: str) -> DataFrame:
    """Every PO line with its month-end as-of exchange rate and USD value."""
    return _convert_po_values(_Tables(spark, root))

def latest_rates(spark: SparkSession, root: str) -> DataFrame:
    """The newest exchange rate of each currency, used for lines without a creation date."""
    return _latest_rates(_Tables(spark, root))

def rate_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Exchange rates as non-overlapping validity intervals per currency."""
    return _rate_validity_intervals(_Tables(spark, root))

def po_rate_asof(spark: SparkSession, root: str) -> DataFrame:
    """The rate chosen for each currency and month-end cutoff that foreign PO lines need."""
    return _po_rate_asof(_Tables(spark, root))

def po_fx_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per line currency: converted, zero-valued and unconverted lines with original and USD totals."""
    return _po_fx_summary(_Tables(spark, root))

def po_usd_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """PO count, line count and USD value per canonical supplier over all PO lines."""
    return _po_usd_by_supplier(_Tables(spark, root))

def po_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """PO lines delivered more than once, with the number of copies."""
    return _po_duplicate_rows(_Tables(spark, root))

def po_rates_after_order(spark: SparkSession, root: str) -> DataFrame:
    """Per currency, dated lines valued with a rate that took effect after the order date."""
    return _po_rates_after_order(_Tables(spark, root))

def po_pareto_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Each raw supplier name's share and running share of PO rows and whether it is in the top 90%."""
    return _po_pareto_suppliers(_Tables(spark, root))

def curate_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """The curated PO table: lines of the top-90% suppliers with canonical names and USD values."""
    t = _Tables(spark, root)
    return _publish(t, "po", _curate_purchase_orders(t))

def po_metrics_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard's PO block: distinct POs and clients and total value per grain."""
    return _po_metrics_by_grain(_Tables(spark, root))

def stacked_requisitions(spark: SparkSession, root: str) -> DataFrame:
    """Requisition headers and lines stacked by column name."""
    return _stacked_requisitions(_Tables(spark, root))

def pr_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stacked requisition rows delivered more than once, with the number of copies."""
    return _pr_duplicate_rows(_Tables(spark, root))

def pr_pareto_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Each raw supplier name's share and running share of requisition rows."""
    return _pr_pareto_suppliers(_Tables(spark, root))

def curate_requisitions(spark: SparkSession, root: str) -> DataFrame:
    """The curated PR table: stacked rows of the top-90% suppliers with canonical names."""
    t = _Tables(spark, root)
    return _publish(t, "pr", _curate_requisitions(t))

def pr_metrics_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard's PR block: distinct requisitions and clients and total value per grain."""
    return _pr_metrics_by_grain(_Tables(spark, root))

def pr_header_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 requisition headers in a fixed order, for inspection."""
    return _pr_header_sample(_Tables(spark, root))

def requisition_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Requisition count per supplier name, listed once per vendor id the name carries."""
    return _requisition_leaderboard(_Tables(spark, root))

def curate_sourcing(spark: SparkSession, root: str) -> DataFrame:
    """The curated sourcing table: project supplier rows with project summary, contacts and names."""
    t = _Tables(spark, root)
    return _publish(t, "s2c", _curate_sourcing(t))

def sourcing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows each supplier contributes to the summary-driven project, supplier and contact join."""
    return _sourcing_coverage(_Tables(spark, root))

def multi_geo_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects listing several regions or countries, with the labels the curated table uses."""
    return _multi_geo_projects(_Tables(spark, root))

def sourcing_orphan_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Supplier rows of projects missing from the project summary, per project."""
    return _sourcing_orphan_suppliers(_Tables(spark, root))

def contact_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Projects with several contacts and the extra curated rows the contact join adds."""
    return _contact_fanout(_Tables(spark, root))

def sourcing_totals_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard's sourcing totals and ratios per grain."""
    return _sourcing_totals_by_grain(_Tables(spark, root))

def cohort_project_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct projects per grain in the incumbent, award and invitation cohorts."""
    return _cohort_project_counts(_Tables(spark, root))

def cohort_savings_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Savings over addressable spend per grain in the incumbent and award cohorts."""
    return _cohort_savings_ratios(_Tables(spark, root))

def cohort_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Whether savings exceed addressable spend per grain in each savings cohort."""
    return _cohort_outliers(_Tables(spark, root))

def award_invite_rate(spark: SparkSession, root: str) -> DataFrame:
    """Awarded over invited projects per supplier and subcategory, for suppliers with an award."""
    return _award_invite_rate(_Tables(spark, root))

def clean_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Alias rows with both the variation and the canonical name present."""
    return _clean_aliases(_Tables(spark, root))

def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Name variations mapped to more than one canonical name."""
    return _alias_conflicts(_Tables(spark, root))

def supplier_name_map(spark: SparkSession, root: str) -> DataFrame:
    """Every raw supplier name with the canonical name or names the alias lookup gives it."""
    return _supplier_name_map(_Tables(spark, root))

def alias_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per source, rows whose supplier name the alias table recognizes."""
    return _alias_match_rates(_Tables(spark, root))

def alias_chain_closure(spark: SparkSession, root: str) -> DataFrame:
    """Alias chains followed to the names that link nowhere further, with hop counts."""
    return _alias_chain_closure(_Tables(spark, root))

def supplier_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of names linked by alias rows, labelled by their smallest name."""
    return _supplier_name_clusters(_Tables(spark, root))

def blank_supplier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per source table, rows whose supplier name is NULL, empty, blank or padded."""
    return _blank_supplier_rows(_Tables(spark, root))

def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every input table."""
    return _table_profile(_Tables(spark, root))

def supplier_spine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalized suppliers with their dimensions from the four supplier lists."""
    return _supplier_spine(_Tables(spark, root))

def normalized_name_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each spine supplier name is a canonical alias name."""
    return _normalized_name_flags(_Tables(spark, root))

def source_presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Which supplier lists (sourcing, spend, PO, PR) mention each spine supplier."""
    return _source_presence_flags(_Tables(spark, root))

def invalid_supplier_names(spark: SparkSession, root: str) -> DataFrame:
    """Spine names the scorecard's name filter drops, with the reason."""
    return _invalid_supplier_names(_Tables(spark, root))

def spend_metrics_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard's spend block: spend, clients, invoices and spend per client per grain."""
    return _spend_metrics_by_grain(_Tables(spark, root))

def award_rate_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """The award-to-invitation rate placed on every spine row."""
    return _award_rate_by_grain(_Tables(spark, root))

def award_rate_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Awarded over invited projects per client and subcategory."""
    t = _Tables(spark, root)
    return client_award_rate(t["sourcing_suppliers"], t["sourcing_projects"])

def supplier_cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend, sourcing, PO and PR totals added up per spine row."""
    return _supplier_cumulative_spend(_Tables(spark, root))

def savings_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether total savings exceed total addressable spend per spine row."""
    return _savings_outlier_flags(_Tables(spark, root))

def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The 55-column supplier scorecard built from the four curated tables."""
    return _supplier_scorecard(_Tables(spark, root))

def build_supplier_lists(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard's supplier lists derived from the curated tables, published as a table."""
    t = _Tables(spark, root)
    lists = sc.lists_from_curated(_curate_spend(t), _curate_sourcing(t), _curate_purchase_orders(t), _curate_requisitions(t))
    return publish(lists, "derived_supplier_lists", run_folder(spark, "supplier-lists"), INPUT_SCHEMAS["supplier_lists"])


def refresh_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the four curated tables and the scorecard; rows written per table."""
    inputs = {name: read_table(spark, root, name) for name in INPUT_SCHEMAS
              if name != "supplier_lists" or table_exists(spark, root, name)}
    return rows_written(refresh_tables(inputs, run_folder(spark, "curated")))


def publish_catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the curated tables and the scorecard from inputs read by catalog name; their columns."""
    name_inputs(spark, root)
    inputs = {name: read_named(spark, name) for name in INPUT_SCHEMAS}
    return profile_columns(refresh_tables(inputs, run_folder(spark, "published")))


# Streams: each continues where its last run over the same tables stopped, takes in all files
# that have arrived since, and reads the sink -------------------------------------------------

FILES_PER_BATCH = 256


def stream_convert_po_values(spark: SparkSession, root: str) -> DataFrame:
    """Streamed PO lines valued in USD, run to completion into a sink table."""
    t, base = _Tables(spark, root), lasting_folder(spark, "stream-convert-po", root)
    query = start_po_conversion(stream_table(spark, root, "po_lines", FILES_PER_BATCH), t["fx_rates"],
                                f"{base}/sink", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/sink")


def stream_dedupe_po_lines(spark: SparkSession, root: str) -> DataFrame:
    """Streamed PO lines passed once each, however late a copy arrives."""
    base = lasting_folder(spark, "stream-dedupe-po", root)
    query = start_dedupe_po_lines(stream_table(spark, root, "po_lines", FILES_PER_BATCH), f"{base}/sink", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/sink")


def stream_spend_supplier_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-supplier qualified spend totals kept up to date from a stream of invoices."""
    base = lasting_folder(spark, "stream-spend-totals", root)
    query = start_spend_totals(stream_table(spark, root, "invoice_spend", FILES_PER_BATCH), f"{base}/totals", f"{base}/checkpoint")
    query.awaitTermination()
    return read_spend_totals(spark, f"{base}/totals")


def stream_curate_sourcing(spark: SparkSession, root: str) -> DataFrame:
    """Curated sourcing rows built as project supplier records stream in."""
    t, base = _Tables(spark, root), lasting_folder(spark, "stream-curate-sourcing", root)
    query = start_curate_sourcing(stream_table(spark, root, "sourcing_suppliers", FILES_PER_BATCH), t["sourcing_projects"],
                                  t["sourcing_contacts"], t["org_aliases"], f"{base}/sink", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/sink")


# Approximate aggregates ------------------------------------------------------------------

def approx_distinct_clients_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of distinct spend clients per grain."""
    spend = fill_dimensions(_curate_spend(_Tables(spark, root)))
    return approx_distinct(spend, GRAIN, "Client_ID", "clients_estimate")


def approx_distinct_projects_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of distinct sourcing projects per grain."""
    return approx_distinct(_sourcing_facts(_Tables(spark, root)), GRAIN, "ProjectID", "projects_estimate")


def approx_top_spend_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers holding a large share of qualified spend, with their totals."""
    facts = spend_plans.qualified_with_amount(_Tables(spark, root)["invoice_spend"])
    totals = (facts.where(F.col(spend_plans.KEY).isNotNull()).groupBy(spend_plans.KEY)
              .agg(F.coalesce(F.sum(spend_plans.AMOUNT), F.lit(0)).alias("_total")))
    grand = facts.agg(F.coalesce(F.sum(spend_plans.AMOUNT), F.lit(0)).alias("grand_total"))
    top = large_suppliers(totals, spend_plans.KEY, "_total", grand)
    return top.select(spend_plans.KEY, F.col("_total").cast("double").alias("total_spend"))


# Models ----------------------------------------------------------------------------------

def award_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """A logistic-regression award model scoring every supplier of every project."""
    return score_award_outcomes(_curate_sourcing(_Tables(spark, root)))


# Analyst views ---------------------------------------------------------------------------

def spend_by_client_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Qualified spend per client and supplier with the supplier's share of the client's spend."""
    return insights.spend_by_client_supplier(_Tables(spark, root)["invoice_spend"])


def po_fx_exposure_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-currency PO lines per currency and month with USD value and unrated lines."""
    t = _Tables(spark, root)
    return insights.fx_exposure_by_month(t["po_lines"], t["fx_rates"])


def supplier_category_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, how many practices, categories, subcategories, regions and countries it spans."""
    return insights.supplier_breadth(_supplier_spine(_Tables(spark, root)))


def _name_sources(t: _Tables) -> dict:
    return {"sourcing": (t["sourcing_suppliers"], "ORIG_Supplier_Name"),
            "po": (t["po_lines"], "Supplier_Name_Original"),
            "pr": (pr_plans.stacked_requisitions(t["pr_headers"], t["pr_details"]), "Supplier_Name_Original"),
            "spend": (t["invoice_spend"], "NORMALIZED_SUPPLIER_NAME")}


def alias_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Raw supplier names the alias table does not recognize, with their rows per source."""
    t = _Tables(spark, root)
    return insights.alias_coverage_gaps(_name_sources(t), t["org_aliases"])


def supplier_source_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows per canonical supplier in sourcing, PO, requisitions and spend, side by side."""
    t = _Tables(spark, root)
    return insights.supplier_source_funnel(_name_sources(t), t["org_aliases"])


def supplier_price_variance(spark: SparkSession, root: str) -> DataFrame:
    """PO line values per canonical supplier and subcategory, and their spread across clients."""
    t = _Tables(spark, root)
    return insights.supplier_price_variance(t["po_lines"], t["org_aliases"], t["fx_rates"])


# Suppliers across sources ----------------------------------------------------------------

def suggest_aliases(spark: SparkSession, root: str) -> DataFrame:
    """For raw names the alias table does not know, the closest canonical names by spelling."""
    t = _Tables(spark, root)
    return closest_canonical_names(_supplier_name_map(t).select("raw_name"), _clean_aliases(t))


def supplier_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per supplier: its spellings, clients and main dimensions across all sources."""
    t = _Tables(spark, root)
    return suppliers.supplier_master(t["invoice_spend"], t["po_lines"], _stacked_requisitions(t), t["sourcing_suppliers"],
                                     t["sourcing_projects"], t["org_aliases"])


def supplier_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """For each project in progress, the ten best suppliers by award record that are not in it yet."""
    t = _Tables(spark, root)
    return suppliers.supplier_shortlist(t["sourcing_projects"], t["sourcing_suppliers"], t["org_aliases"])


def award_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Order value per client and subcategory that goes to the winners of its awards, and to others."""
    t = _Tables(spark, root)
    return suppliers.award_compliance(t["sourcing_suppliers"], t["sourcing_projects"], t["po_lines"], t["fx_rates"], t["org_aliases"])


def duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices probably booked before under a lower id, to stop or recover double payments."""
    t = _Tables(spark, root)
    return payments.duplicate_invoices(t["supplier_invoices"], t["org_aliases"])


def invoice_order_match(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced against ordered value per purchase order, to stop payments above an order or without one."""
    t = _Tables(spark, root)
    return payments.invoice_order_match(t["supplier_invoices"], t["po_lines"])


def spend_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly invoiced spend per subcategory with the rolling year and its change."""
    t = _Tables(spark, root)
    return payments.spend_trend(t["supplier_invoices"])


def yearly_top_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers within the top 90% of each year's invoiced spend, and who entered or left since the year before."""
    t = _Tables(spark, root)
    return payments.yearly_top_suppliers(t["supplier_invoices"], t["org_aliases"])


def savings_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Subcategories in which a client spends but never sourced, with the savings achieved there by others."""
    t = _Tables(spark, root)
    return payments.savings_opportunities(t["invoice_spend"], t["sourcing_projects"], t["sourcing_suppliers"])


def bid_rivals(spark: SparkSession, root: str) -> DataFrame:
    """How often each two suppliers bid in the same projects and who won."""
    t = _Tables(spark, root)
    return payments.bid_rivals(t["sourcing_suppliers"], t["org_aliases"])
