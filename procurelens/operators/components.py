"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    Alternates two contractions until nothing changes: every node's larger neighbours
    are re-linked to its smallest neighbour, then its smaller neighbours are. Chains
    shrink by a constant factor each round, so the number of rounds grows with the
    logarithm of the longest chain. Each round is one aggregation and one join per
    contraction; no node's neighbours are gathered in one place.

    Links with a NULL end or equal ends are ignored. Returns ``node`` and
    ``component``, one row per node that has a link.
    """
    edges = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        larger = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                  .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = (larger.join(lowest, "u").where(F.col("v") != F.col("low"))
                   .select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = materialize(
            smaller.unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _summary(edges: DataFrame) -> tuple:
    """Row count and order-free digest, to tell whether a round changed anything."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
