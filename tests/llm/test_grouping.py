"""Groups found through shared keys, against numbers whose groups are known."""

from __future__ import annotations

from pyspark.sql import functions as F

from procurelens.llm.grouping import group_similar


def groups_of(items, reach, likely=None):
    found = group_similar(items, lambda pairs: pairs.where(F.abs(F.col("a") - F.col("b")) <= reach), likely)
    return {row.id: row.group for row in found.collect()}


def test_all_links_of_one_crowded_key_are_found(spark):
    # Pairs (0, 1), (10, 11), ... are close; all items share every key.
    ids = [n * 10 + i for n in range(60) for i in (0, 1)]
    items = spark.createDataFrame([(i, [7, 8], 0) for i in ids], "id long, keys array<long>, mark int")
    groups = groups_of(items, 1)
    assert set(groups) == set(ids)
    assert {frozenset(i for i in ids if groups[i] == g) for g in groups.values()} == {
        frozenset((n * 10, n * 10 + 1)) for n in range(60)}


def test_unshared_keys_unlikely_pairs_and_no_items_give_no_groups(spark):
    schema = "id long, keys array<long>, mark int"
    apart = spark.createDataFrame([(1, [1], 0), (2, [2], 0)], schema)
    assert groups_of(apart, 5) == {}
    assert groups_of(apart.limit(0), 5) == {}
    together = spark.createDataFrame([(1, [3], 0), (2, [3], 1), (3, [3], 1)], schema)
    assert set(groups_of(together, 5, lambda one, other: one == other)) == {2, 3}
