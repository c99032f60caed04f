"""Physical plan shape and invariants that must hold at any scale."""

import pytest
from pyspark.sql import functions as F

from procurelens import queries
from procurelens.functions.text import DIMS, GRAIN
from procurelens.operators.metrics import pr_block
from tests.conftest import tables_dir

ROOT = tables_dir("sf0.01")
BATCH_QUERIES = [
    "curate_spend", "curate_purchase_orders", "curate_requisitions", "curate_sourcing",
    "supplier_scorecard", "convert_po_values", "sourcing_coverage", "requisition_leaderboard",
    "po_usd_by_supplier", "spend_metrics_by_grain", "approx_distinct_clients_by_grain",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, name):
    # The curated tables' queries return written rows; what matters is the plan that makes them.
    rows = (getattr(queries, f"_{name}")(queries._Tables(spark, ROOT)) if name.startswith("curate_")
            else getattr(queries, name)(spark, ROOT))
    plan = plan_text(rows)
    assert "Join" in plan or "Aggregate" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_conversion_joins_are_equi_joins(spark):
    plan = plan_text(queries.convert_po_values(spark, ROOT))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark):
    df = queries.spend_supplier_totals(spark, ROOT)
    plan = plan_text(df)
    assert "LOCATION_REGION" not in plan and "CUSTOMER_PARTY_ID" not in plan


def test_conversion_keeps_row_count(spark):
    assert queries.convert_po_values(spark, ROOT).count() == spark.read.parquet(f"{ROOT}/po_lines.parquet").count()


def test_spine_is_unique_on_grain(spark):
    spine = queries.supplier_spine(spark, ROOT)
    assert spine.count() == spine.select(*GRAIN).distinct().count()


@pytest.mark.parametrize("name", ["spend_pareto_suppliers", "po_pareto_suppliers", "pr_pareto_suppliers"])
def test_kept_shares_total_at_most_threshold(spark, name):
    cut = getattr(queries, name)(spark, ROOT)
    total = cut.where("kept").agg(F.sum("share")).first()[0]
    assert total is not None and 0 < total <= 90.0 + 1e-9


def test_results_do_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in queries.spend_pareto_suppliers(spark, ROOT).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in queries.spend_pareto_suppliers(spark, ROOT).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_scorecard_columns_and_flags(spark):
    card = queries.supplier_scorecard(spark, ROOT)
    assert len(card.columns) == 55
    flags = ["is_normalized", "is_in_S2C", "is_in_Spend", "is_in_P2PPO", "is_in_P2PPR", "is_Outlier", "Cumulative_Spend"]
    nulls = card.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in flags]).first()
    assert all(v == 0 for v in nulls)
    assert card.where(F.col("Supplier_Name_Normalized").isNull() | (F.col("Supplier_Name_Normalized") == "")).count() == 0


@pytest.mark.parametrize("job", ["spend", "requisitions", "orders"])
def test_no_task_gets_all_rows_of_a_large_supplier(spark, scratch, job):
    """Four files, a supplier with half of all rows, and no table small enough to broadcast."""
    from procurelens.plans import purchase_orders, requisitions, spend
    from procurelens.sources.tables import INPUT_SCHEMAS, read_table
    table, key, out, document = {
        "spend": ("invoice_spend", "NORMALIZED_SUPPLIER_NAME", "Supplier_Name_Normalized", "TOTAL_SPEND"),
        "requisitions": ("pr_headers", "Supplier_Name_Original", "Supplier_Name_Original", "PR_Number"),
        "orders": ("po_lines", "Supplier_Name_Original", "Supplier_Name_Original", "PO_Number")}[job]
    rows = read_table(spark, ROOT, table).withColumn("n", F.monotonically_increasing_id())
    rows = rows.withColumns({key: F.when(F.col("n") % 2 == 0, "Hot Supplier").otherwise(F.col(key)), document: (F.col("n") % 5000).cast("string")})
    rows.drop("n").repartition(4).write.parquet(f"{scratch}/{table}.parquet")
    hot = read_table(spark, scratch, table)
    # Small partitions would be merged into one task; at real sizes they are not.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        if job == "spend":
            kept = spend.curate_spend(hot, threshold=99.9)
        else:
            aliases = read_table(spark, ROOT, "org_aliases")
            kept = (requisitions.curate_requisitions(hot, spark.createDataFrame([], INPUT_SCHEMAS["pr_details"]), aliases) if job == "requisitions"
                    else purchase_orders.join_kept_suppliers(hot, aliases))
        tasks = [row["count"] for row in kept.where(F.col(out) == "Hot Supplier").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks) > 1000 and max(tasks) <= sum(tasks) / 2


@pytest.mark.parametrize("name", ["cohort_savings_ratios", "cohort_outliers"])
def test_savings_cohorts_hold_no_row_per_client(spark, name):
    assert "ClientID" not in plan_text(getattr(queries, name)(spark, ROOT))


def test_names_are_counted_before_they_meet_the_aliases(spark):
    optimized = queries.alias_coverage_gaps(spark, ROOT)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Join ") == 1
    assert optimized.index("Join ") < optimized.index("Union")


def test_documents_and_clients_are_counted_without_copying_rows(spark):
    rows = [("A", "1", "x", 5.0), ("A", "1", "x", 5.0), ("A", "2", "x", 5.0), ("A", None, "y", 1.0), ("A", "2", None, 2.0), ("A", "2", None, None)]
    facts = spark.createDataFrame(rows, "Supplier_Name_Normalized string, ClientID string, PR_Number string, Value_PR_USD double")
    block = pr_block(facts.withColumns({d: F.lit("") for d in DIMS}))
    assert "Expand" not in plan_text(block)
    row = block.first()
    assert (row.Total_PR_Num_P2P, row.Total_PR_Client_Num_P2P, row.Total_PR_Value_Num_P2P) == (2, 2, 13.0)
