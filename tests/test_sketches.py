"""Approximate aggregates stay within their error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from procurelens import queries
from procurelens.functions.text import GRAIN
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_clients_within_bounds(spark, scale):
    root = tables_dir(scale)
    approx = queries.approx_distinct_clients_by_grain(spark, root)
    exact = queries.spend_metrics_by_grain(spark, root).select(*GRAIN, "Spend_Clients_Num")
    joined = exact.join(approx, GRAIN, "full").collect()
    assert joined and all(r["clients_estimate"] is not None and r["Spend_Clients_Num"] is not None for r in joined)
    for r in joined:
        e, a = r["Spend_Clients_Num"], r["clients_estimate"]
        assert (a == e) if e < 20 else abs(a - e) <= 0.05 * e


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_projects_within_bounds(spark, scale):
    root = tables_dir(scale)
    approx = queries.approx_distinct_projects_by_grain(spark, root)
    exact = queries.sourcing_totals_by_grain(spark, root).select(*GRAIN, "Number_of_projects_S2C")
    joined = exact.join(approx, GRAIN, "full").collect()
    assert joined
    for r in joined:
        e, a = r["Number_of_projects_S2C"], r["projects_estimate"]
        assert (a == e) if e < 20 else abs(a - e) <= 0.05 * e


def test_distinct_estimate_on_large_groups(spark):
    from procurelens.operators.sketches import approx_distinct
    df = spark.range(0, 600_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7).cast("string").alias("v"))
    for r in approx_distinct(df, ["g"], "v", "n").collect():
        assert abs(r["n"] - 200_000) <= 0.05 * 200_000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_suppliers_respect_share_bounds(spark, scale):
    root = tables_dir(scale)
    top = {r[0]: r[1] for r in queries.approx_top_spend_suppliers(spark, root).collect()}
    cut = queries.spend_pareto_suppliers(spark, root).collect()
    grand = sum(r["total_spend"] for r in cut) + (
        queries.qualified_spend(spark, root).where("Supplier_Name_Normalized IS NULL")
        .agg(F.coalesce(F.sum("Spend"), F.lit(0.0))).first()[0])
    exact = {r["Supplier_Name_Normalized"]: r["total_spend"] for r in cut}
    assert top
    for name, total in exact.items():
        if total >= 0.01 * grand:
            assert name in top
        if total < 0.005 * grand:
            assert name not in top
    for name, estimate in top.items():
        assert abs(estimate - exact[name]) <= 0.01 * abs(exact[name])
