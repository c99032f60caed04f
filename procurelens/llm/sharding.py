"""Shards of near-equal bytes by a k-d tree over document metadata.

Documents are points with one coordinate per metadata dimension: language and length. The
tree halves the table again and again at the weighted median of the widest dimension, the
weight being bytes, until every leaf holds one shard's share. Similar documents therefore
meet in the same shards, and copies too, as long as they fit.

The medians come from byte sums per cell of a fixed grid, aggregated over all documents,
so only the bounded grid reaches the driver. The finished tree is one CASE expression:
placing a document takes neither join nor shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import materialize

DIMENSIONS = ("lang", "length")
# Bits of a cell's parts: language, length (four steps per doubling), text slice and, for
# cells too heavy for the medians, document slice.
LANG_BITS, LENGTH_BITS, TEXT_BITS, DOC_BITS = 6, 8, 8, 8


def _hashed(bits: int, *columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << bits))


def _packed(first: str, second: str, bits: int) -> Column:
    """Order along one dimension, ties broken by the other, the text and the document."""
    return (((F.col(first) * (1 << bits) + F.col(second)) * (1 << TEXT_BITS) + F.col("_text_slice"))
            * (1 << DOC_BITS) + F.col("_doc_slice"))


def with_coordinates(docs: DataFrame, doc_id: str, text: str, lang: str) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 16 for the record) and the coordinates of the tree."""
    body = F.coalesce(F.col(text), F.lit(""))
    return (docs.withColumn("size", F.octet_length(body).cast("long") + 16)
            .withColumns({"_lang": _hashed(LANG_BITS, F.col(lang)),
                          "_length": F.floor(4 * F.log2(F.col("size"))).cast("long"),
                          "_text_slice": _hashed(TEXT_BITS, body, F.lit(1)),
                          "_doc_slice": _hashed(DOC_BITS, F.col(doc_id), F.lit(2))})
            .withColumns({"_by_lang": _packed("_lang", "_length", LENGTH_BITS),
                          "_by_length": _packed("_length", "_lang", LANG_BITS)}))


def byte_cells(placed: DataFrame, shards: int) -> dict[str, np.ndarray]:
    """Bytes of every cell; cells above 1/64 of a shard are cut by document.

    Bounded by the grid: at most 64 x 64 x shards cells are heavy.
    """
    grid = placed.groupBy((F.col("_by_lang") - F.col("_doc_slice")).alias("cell")).agg(F.sum("size").alias("size"))
    sizes = grid.toPandas()
    heavy = sizes[sizes["size"] > max(sizes["size"].sum() / shards / 64, 1)]["cell"].tolist() if len(sizes) else []
    cells = placed.withColumn("cell", F.col("_by_lang") - F.col("_doc_slice"))
    marks = placed.sparkSession.createDataFrame([(c,) for c in heavy], "heavy long")
    cells = cells.join(F.broadcast(marks), F.col("cell") == F.col("heavy"), "left").withColumn(
        "_rest", F.when(F.col("heavy").isNull(), F.col("_doc_slice")).otherwise(0))
    cells = (cells.groupBy((F.col("_by_lang") - F.col("_rest")).alias("lang"),
                           (F.col("_by_length") - F.col("_rest")).alias("length"))
             .agg(F.sum("size").alias("size")).toPandas())
    return {name: cells[name].to_numpy(np.int64) for name in ("lang", "length", "size")}


def shard_expression(cells: dict[str, np.ndarray], shards: int) -> Column:
    """The tree as an expression that gives each document's shard, numbered along the leaves."""
    shifts = {"lang": LENGTH_BITS + TEXT_BITS + DOC_BITS, "length": LANG_BITS + TEXT_BITS + DOC_BITS}
    spans = {d: max(1, np.ptp(cells[d] >> shifts[d])) if len(cells[d]) else 1 for d in DIMENSIONS}

    def split(rows: np.ndarray, first: int, count: int) -> Column:
        if count == 1 or len(rows) < 2:
            return F.lit(first)
        widest = max(DIMENSIONS, key=lambda d: np.ptp(cells[d][rows] >> shifts[d]) / spans[d])
        rows = rows[np.argsort(cells[widest][rows], kind="stable")]
        left = count // 2
        sums = np.cumsum(cells["size"][rows])
        cut = int(np.abs(sums[:-1] - sums[-1] * left / count).argmin()) + 1
        return F.when(F.col(f"_by_{widest}") < int(cells[widest][rows[cut]]), split(rows[:cut], first, left)).otherwise(
            split(rows[cut:], first + left, count - left))

    return split(np.arange(len(cells["size"])), 0, shards).cast("int")


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang", slot_rows: int = 20_000) -> DataFrame:
    """Every row with ``size`` (long), ``shard`` (0 to ``shards`` - 1) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Shards hold near-equal bytes;
    a shard stays empty only if there are fewer documents than shards. NULL texts count
    as empty and NULL languages as one language. Columns named like the added ones are replaced.

    Slots are numbered in random groups of about ``slot_rows`` rows, each starting where
    the previous group's count ends, so no task handles a whole shard.
    """
    names = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    placed = with_coordinates(docs.select(names), doc_id, text, lang).withColumn(
        "_order", F.xxhash64(doc_id, text, F.lit(3)))
    slim = materialize(placed.select("size", "_doc_slice", "_by_lang", "_by_length", "_order"), "coordinates")
    shard = shard_expression(byte_cells(slim, shards), shards)
    group = F.pmod("_order", F.lit(max(64, -(-slim.count() // (shards * slot_rows)))))
    offsets = (slim.groupBy(shard.alias("_shard"), group.alias("_in_shard")).count()
               .selectExpr("_shard", "_in_shard",
                           "sum(count) over (partition by _shard order by _in_shard) - count as _offset"))
    numbered = placed.withColumns({"shard": shard, "_group": group}).withColumn("_place", F.row_number().over(
        Window.partitionBy("shard", "_group").orderBy(doc_id, "_order")))
    return (numbered.join(offsets, (F.col("shard") == F.col("_shard")) & (F.col("_group") == F.col("_in_shard")))
            .withColumn("slot", F.col("_offset") + F.col("_place") - 1)
            .select(*names, "size", "shard", "slot"))
