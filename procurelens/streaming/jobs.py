"""Streaming jobs over PO lines, invoices and sourcing supplier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procurelens.operators.currency import PO_COLUMNS
from procurelens.plans.purchase_orders import convert_po_values
from procurelens.plans.sourcing import curate_sourcing
from procurelens.plans.spend import AMOUNT, KEY, qualified_with_amount

AVAILABLE_NOW = {"availableNow": True}


def _keep_state_on_disk(df: DataFrame) -> None:
    """Use RocksDB for the state of the next query, so that it may outgrow executor memory."""
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass",
                             "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _append(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start(sink))


def start_po_conversion(lines: DataFrame, rates: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving PO line, valued in USD, to the Parquet table ``sink``.

    The rates are a static table; each line is looked up in its small, month-keyed
    interval table with a stream-static join, so no state is kept.
    """
    return _append(convert_po_values(lines, rates), sink, checkpoint, trigger)


def start_dedupe_po_lines(lines: DataFrame, sink: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct PO line to ``sink`` the first time it arrives.

    The set of lines seen so far is streaming state in the checkpoint, kept without a
    watermark because a copy may arrive at any time.
    """
    _keep_state_on_disk(lines)
    return _append(lines.select(*PO_COLUMNS).dropDuplicates(PO_COLUMNS), sink, checkpoint, trigger)


def start_spend_totals(invoices: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep qualified invoice counts and spend per supplier up to date in ``table``.

    Per-supplier totals are streaming state. Every micro-batch appends the new totals of the suppliers
    it changed, marked with its number; ``read_spend_totals`` takes each supplier's newest. A
    batch repeated after a restart appends the same totals again, which changes nothing.
    """
    _keep_state_on_disk(invoices)
    facts = qualified_with_amount(invoices).where(F.col(KEY).isNotNull())
    totals = facts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.count(AMOUNT).alias("parsed_rows"),
        F.sum(AMOUNT).alias("_total"))

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.select(KEY, "invoice_rows", "parsed_rows",
                      F.coalesce(F.col("_total"), F.lit(0)).cast("double").alias("total_spend"),
                      F.lit(batch_id).cast("long").alias("batch")).write.mode("append").parquet(table))

    return (totals.writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def read_spend_totals(spark: SparkSession, table: str) -> DataFrame:
    """The newest totals of every supplier in a table that ``start_spend_totals`` keeps."""
    newest = F.max_by(F.struct("invoice_rows", "parsed_rows", "total_spend"), "batch")
    return spark.read.parquet(table).groupBy(KEY).agg(newest.alias("newest")).select(KEY, "newest.*")


def start_curate_sourcing(detail: DataFrame, summary: DataFrame, contacts: DataFrame,
                          aliases: DataFrame, sink: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append curated sourcing rows for arriving project supplier records to ``sink``.

    Summary, contacts and aliases are static tables joined to the stream.
    """
    return _append(curate_sourcing(detail, summary, contacts, aliases), sink, checkpoint, trigger)
