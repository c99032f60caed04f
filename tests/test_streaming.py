"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from procurelens import queries
from procurelens.plans.purchase_orders import convert_po_values
from procurelens.plans.sourcing import curate_sourcing
from procurelens.plans.spend import supplier_totals
from procurelens.sources.tables import INPUT_SCHEMAS, read_table, table_path
from procurelens.streaming import (
    start_curate_sourcing,
    start_dedupe_po_lines,
    start_po_conversion,
    read_spend_totals,
    start_spend_totals,
)
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

ROOT = tables_dir("odd")


def _split(name: str, folder: str, parts: int) -> list[str]:
    """Write table ``name`` as ``parts`` files, the last one repeating a slice of the first."""
    table = pq.read_table(table_path(ROOT, name))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        piece = table.slice(i * step, step)
        if i == parts - 1:
            piece = pa.concat_tables([piece, table.slice(0, 50)])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _stage(name, scratch, parts=4):
    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    files = _split(name, staging, parts)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    return files, incoming


def _deliver(files, incoming):
    for f in files:
        os.link(f, os.path.join(incoming, os.path.basename(f)))


def _stream(spark, name, incoming):
    return (spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFilesPerTrigger", 1)
            .parquet(incoming))


def _expected_lines(spark, files):
    return spark.read.schema(INPUT_SCHEMAS["po_lines"]).parquet(*files)


def test_po_conversion_resumes_exactly_once(spark, scratch):
    files, incoming = _stage("po_lines", scratch)
    rates = read_table(spark, ROOT, "fx_rates")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _deliver(files[:2], incoming)
    start_po_conversion(_stream(spark, "po_lines", incoming), rates, sink, ckpt).awaitTermination()
    _deliver(files[2:], incoming)
    start_po_conversion(_stream(spark, "po_lines", incoming), rates, sink, ckpt).awaitTermination()
    expected = convert_po_values(_expected_lines(spark, files), rates).collect()
    assert_same_rows([tuple(r) for r in spark.read.parquet(sink).collect()], [tuple(r) for r in expected])


def test_dedupe_passes_each_line_once(spark, scratch):
    files, incoming = _stage("po_lines", scratch)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _deliver(files[:3], incoming)
    start_dedupe_po_lines(_stream(spark, "po_lines", incoming), sink, ckpt).awaitTermination()
    _deliver(files[3:], incoming)
    start_dedupe_po_lines(_stream(spark, "po_lines", incoming), sink, ckpt).awaitTermination()
    expected = _expected_lines(spark, files).distinct().collect()
    out = spark.read.parquet(sink)
    assert out.count() == out.distinct().count()
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in expected])


def test_spend_totals_keep_state_across_restart(spark, scratch):
    files, incoming = _stage("invoice_spend", scratch)
    table, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    _deliver(files[:2], incoming)
    start_spend_totals(_stream(spark, "invoice_spend", incoming), table, ckpt).awaitTermination()
    _deliver(files[2:], incoming)
    start_spend_totals(_stream(spark, "invoice_spend", incoming), table, ckpt).awaitTermination()
    invoices = spark.read.schema(INPUT_SCHEMAS["invoice_spend"]).parquet(*files)
    expected = supplier_totals(invoices).collect()
    got = read_spend_totals(spark, table).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
    # a batch written again after a restart changes nothing
    newest = spark.read.parquet(table).where("batch = (SELECT max(batch) FROM parquet.`%s`)" % table)
    spark.createDataFrame(newest.collect(), newest.schema).write.mode("append").parquet(table)
    assert_same_rows([tuple(r) for r in read_spend_totals(spark, table).collect()], [tuple(r) for r in expected])


def test_curate_sourcing_stream_matches_batch(spark, scratch):
    files, incoming = _stage("sourcing_suppliers", scratch)
    summary = read_table(spark, ROOT, "sourcing_projects")
    contacts = read_table(spark, ROOT, "sourcing_contacts")
    aliases = read_table(spark, ROOT, "org_aliases")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _deliver(files[:1], incoming)
    start_curate_sourcing(_stream(spark, "sourcing_suppliers", incoming), summary, contacts, aliases,
                          sink, ckpt).awaitTermination()
    _deliver(files[1:], incoming)
    start_curate_sourcing(_stream(spark, "sourcing_suppliers", incoming), summary, contacts, aliases,
                          sink, ckpt).awaitTermination()
    detail = spark.read.schema(INPUT_SCHEMAS["sourcing_suppliers"]).parquet(*files)
    expected = curate_sourcing(detail, summary, contacts, aliases).collect()
    assert_same_rows([tuple(r) for r in spark.read.parquet(sink).collect()], [tuple(r) for r in expected])


def test_stream_table_reads_file_and_folder_tables(spark, scratch):
    from procurelens.sources.tables import stream_table
    folder_root = os.path.join(scratch, "tables")
    os.makedirs(os.path.join(folder_root, "po_lines.parquet"))
    _split_into(table_path(ROOT, "po_lines"), os.path.join(folder_root, "po_lines.parquet"), 3)
    for root in (ROOT, folder_root):
        sink, ckpt = os.path.join(scratch, f"sink-{len(root)}"), os.path.join(scratch, f"ckpt-{len(root)}")
        start_dedupe_po_lines(stream_table(spark, root, "po_lines"), sink, ckpt).awaitTermination()
        expected = read_table(spark, ROOT, "po_lines").distinct().count()
        assert spark.read.parquet(sink).count() == expected


def _split_into(path: str, folder: str, parts: int) -> None:
    table = pq.read_table(path)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("query", ["stream_convert_po_values", "stream_dedupe_po_lines"])
def test_stream_queries_continue_where_they_stopped(spark, scratch, query):
    """A second run takes in only the file that arrived since the first."""
    lines = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "po_lines.parquet")).dropDuplicates().orderBy("PO_Number")
    total = lines.count()
    spark.read.parquet(os.path.join(tables_dir("sf0.001"), "fx_rates.parquet")).write.parquet(f"{scratch}/fx_rates.parquet")
    lines.limit(50).coalesce(1).write.parquet(f"{scratch}/po_lines.parquet")
    run = getattr(queries, query)
    assert run(spark, scratch).count() == 50
    lines.exceptAll(spark.read.parquet(f"{scratch}/po_lines.parquet")).coalesce(1).write.mode("append").parquet(f"{scratch}/po_lines.parquet")
    assert run(spark, scratch).count() == total
    assert run(spark, scratch).count() == total
