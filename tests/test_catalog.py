"""Published tables: one whole copy under each name, whatever happened before."""

import os

import duckdb
import pytest

from procurelens import queries
from procurelens.plans.refresh import PUBLISHED, refresh_tables
from procurelens.sources import catalog
from procurelens.sources.tables import INPUT_SCHEMAS, OUTPUT_SCHEMAS, read_table
from tests.conftest import tables_dir

SMALL = tables_dir("sf0.001")


def folder_of(tables: str, without: str, scratch: str) -> str:
    """A tables folder with links to all tables of another but one."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in INPUT_SCHEMAS:
        if name != without:
            os.symlink(os.path.join(tables, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("query,target", [("curate_spend", "spend"), ("curate_purchase_orders", "po"),
                                          ("curate_requisitions", "pr"), ("curate_sourcing", "s2c")])
def test_each_curated_table_is_published_and_replaced(spark, query, target):
    getattr(queries, query)(spark, tables_dir("sf0.01"))
    rows = getattr(queries, query)(spark, SMALL).count()
    table = spark.table(PUBLISHED[target])
    assert table.count() == rows > 0
    assert table.schema == OUTPUT_SCHEMAS[target]


def test_a_stopped_run_leaves_the_published_copy(spark, scratch, monkeypatch):
    inputs = {name: read_table(spark, SMALL, name) for name in INPUT_SCHEMAS}
    before = {target: table.count() for target, table in refresh_tables(inputs, f"{scratch}/first").items()}
    reader = spark.table("curated_purchase_orders")

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr("procurelens.plans.scorecard.supplier_scorecard", stop)
    with pytest.raises(KeyboardInterrupt):  # four tables are written by now
        refresh_tables(inputs | {"po_lines": inputs["po_lines"].limit(0)}, f"{scratch}/second")
    monkeypatch.undo()
    assert {target: spark.table(name).count() for target, name in PUBLISHED.items()} == before
    refresh_tables(inputs | {"po_lines": inputs["po_lines"].limit(0)}, f"{scratch}/third")
    assert spark.table("curated_purchase_orders").count() == 0
    assert reader.count() == before["po"]  # whoever was reading reads on


def test_inputs_are_checked_before_anything_is_written(spark, scratch):
    root = folder_of(SMALL, "supplier_lists", scratch)
    read_table(spark, SMALL, "supplier_lists").drop("Country").write.parquet(f"{root}/supplier_lists.parquet")
    before = spark.table("curated_spend").inputFiles() if spark.catalog.tableExists("curated_spend") else None
    for job in (queries.refresh_all_snapshots, queries.publish_catalog_tables):
        with pytest.raises(ValueError, match="supplier_lists: missing column Country"):
            job(spark, root)
    assert before == (spark.table("curated_spend").inputFiles() if before else None)


def test_published_columns(spark):
    found = queries.publish_catalog_tables(spark, SMALL).collect()
    assert [(row.target, row.column_name, row.data_type) for row in found] == [
        (target, field.name, field.dataType.simpleString()) for target in PUBLISHED for field in OUTPUT_SCHEMAS[target]]
    assert len(OUTPUT_SCHEMAS["scorecard"]) == 55
    for target, name in PUBLISHED.items():
        files = [path.removeprefix("file://") for path in spark.table(name).inputFiles()]
        for row in found:
            if row.target == target:
                assert row.filled == duckdb.sql(f'SELECT count("{row.column_name}") FROM read_parquet({files})').fetchall()[0][0]
    assert spark.table("supplier_scorecard").count() == queries.supplier_scorecard(spark, SMALL).count()


def test_scorecard_without_delivered_lists(spark, scratch):
    root = folder_of(SMALL, "supplier_lists", scratch)
    card = queries.supplier_scorecard(spark, root)
    queries.build_supplier_lists(spark, root).write.parquet(f"{root}/supplier_lists.parquet")
    assert sorted(map(str, card.collect())) == sorted(map(str, queries.supplier_scorecard(spark, root).collect()))


def test_tables_of_others_are_not_taken_over(spark, monkeypatch, scratch):
    class Owned:
        tableType = "MANAGED"

    rates = read_table(spark, SMALL, "fx_rates")
    catalog.publish(rates, "taken", f"{scratch}/a", rates.schema)
    monkeypatch.setattr(type(spark.catalog), "getTable", lambda self, name: Owned)
    with pytest.raises(ValueError, match="taken exists and is not an external table"):
        catalog.publish(rates, "taken", f"{scratch}/b", rates.schema)
