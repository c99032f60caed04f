"""Exact top-k search by inner product, with a ball tree per shard of vectors.

Vectors are spread over shards of a few thousand, each held as a ball tree: nodes know the
centre and radius of their vectors, so ``query . centre + |query| x radius`` bounds every
score inside. A search opens nodes in order of that bound and stops when no bound reaches
the k-th best score so far. Every query first searches its own shard; the k-th score found there
travels with it to all others, so most of their nodes are never opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import materialize

SHARD_VECTORS = 8192
QUERY_BLOCK = 8192
LEAF = 64


class BallTree:
    """Vectors in tree order with the bounds of every node; integer scores are exact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.nodes: list[tuple[int, int, int, int]] = []  # start, end, left, right
        centres, radii = [], []
        order = np.arange(len(ids))

        def build(start: int, end: int) -> int:
            own = vectors[order[start:end]].astype(float)
            centre = own.mean(axis=0)
            node = len(self.nodes)
            self.nodes.append((start, end, -1, -1))
            centres.append(centre)
            radii.append(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
            if end - start > LEAF:
                one = own[((own - centre) ** 2).sum(axis=1).argmax()]
                two = own[((own - one) ** 2).sum(axis=1).argmax()]
                order[start:end] = order[start:end][np.argsort(own @ (two - one), kind="stable")]
                middle = (start + end) // 2
                self.nodes[node] = (start, end, build(start, middle), build(middle, end))
            return node

        build(0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, query: np.ndarray, own_id: int, k: int, least: int) -> list[tuple[int, int]]:
        """Up to k (score, -id) of at least ``least``, without the vector ``own_id``."""
        bounds = self.centres @ query + np.sqrt((query.astype(float) ** 2).sum()) * self.radii
        bounds += 1e-9 * np.abs(bounds) + 1e-6  # rounding never hides a tie
        queue, best = [(-bounds[0], 0)], []
        while queue and -queue[0][0] >= least:
            start, end, left, right = self.nodes[heapq.heappop(queue)[1]]
            if left >= 0:
                for child in (left, right):
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            scores = self.vectors[start:end] @ query
            for i in np.flatnonzero((scores >= least) & (self.ids[start:end] != own_id)):
                item = (int(scores[i]), -int(self.ids[start + i]))
                (heapq.heappush if len(best) < k else heapq.heappushpop)(best, item)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def _matrix(rows: list[bytes]) -> np.ndarray:
    vectors = [np.frombuffer(x, np.int64) for x in rows]
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best matches of a group of queries among the vectors of one shard."""
    found = []
    if queries.num_rows and vectors.num_rows:
        tree = BallTree(vectors["other"].to_numpy(), _matrix(vectors["other_vector"].to_pylist()))
        width = tree.vectors.shape[1]
        for query_id, packed, least in zip(*(queries[c].to_pylist() for c in ("id", "vector", "least")), strict=True):
            query = np.zeros(width, np.int64)
            values = np.frombuffer(packed, np.int64)[:width]
            query[:len(values)] = values
            found += [(query_id, -vec_id, score) for score, vec_id in tree.search(query, query_id, k, least)]
    columns = list(zip(*found, strict=True)) or [[], [], []]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})


def quantized(vectors: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """(``id``, ``vector`` of whole numbers floor(scale x)) of rows whose components are all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vec_id).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def top_vectors(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024,
                vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, ties to the smaller id.

    ``queries`` is a condition on ``vec_id`` that picks the query rows; a query's own id is
    never its candidate. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    Vectors that are NULL or hold NULL or non-finite components take no part; shorter vectors
    count as padded with zeros.

    Query blocks meet every shard, so the work is queries x vectors at worst, cut by the
    bounds; no task holds more than one shard and one block. Vectors and queries are only ever
    shuffled, never broadcast: their copies for all shards outgrow any one machine.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, np.int64).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "vector": pa.array(packed, pa.binary())})

    rows = materialize(quantized(vectors, vec_id, vector, scale).mapInArrow(pack, "id long, vector binary"), "vectors")
    shards = max(1, -(-rows.count() // SHARD_VECTORS))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    asked = rows.withColumnRenamed("id", vec_id).where(queries).select(F.col(vec_id).alias("id"), "vector").dropDuplicates(["id"])
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def search(asked: DataFrame, where: Column, block: Column, blocks: int) -> DataFrame:
        """Search the shards ``where`` for each query, ``block`` by block."""
        left = asked.select(F.explode(where).alias("shard"), block.alias("block"), "id", "vector", "least")
        right = rows.select(shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                            F.col("id").alias("other"), F.col("vector").alias("other_vector"))
        return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
            lambda one, other: _search(one, other, k), "query_id long, vec_id long, score long")

    # A query starts in the shard that holds it, which spreads the queries over all shards.
    first = materialize(search(asked.withColumn("least", F.lit(-2**62)), F.array(shard), F.lit(0), 1), "first-scores")
    floor = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"))
    asked = asked.join(floor, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", F.coalesce("floor", F.lit(-2**62)).alias("least"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != shard)
    rest = search(asked, others, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"), blocks)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
