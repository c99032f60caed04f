"""Groups of similar items found through shared bucket keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.operators.components import connected_components
from procurelens.session import materialize

# The first round takes this many keys of each item, which settles large groups cheaply.
FIRST_KEYS = 4
# Leaders per key in each round; what they leave open is then compared in full.
LEADERS = [1, 1, 256]
# With a function for the open keys, the leaders that settle large groups are enough.
FEW_LEADERS = [1, 1]
# Items of a key that one task compares with the others.
TOGETHER = 1000


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` (written, of narrow rows) marked for broadcast if it has few rows, else as it is.

    Saves shuffling a table of texts to pick a few of them; larger picks use a shuffled join.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def group_similar(items: DataFrame, verify: Callable[[DataFrame], DataFrame],
                  likely: Callable[[Column, Column], Column] | None = None,
                  among: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Connect items that share a key and pass ``verify``.

    ``items`` holds one row per item: ``id`` (long), ``keys`` (array of long) and ``mark``, a
    small value that ``likely``, if given, compares for two items before any pair is formed.
    ``verify`` takes distinct pairs (``a``, ``b``) and returns those that are similar.

    Items are ranked by how many others share their first keys: copies of one original rank
    below it. Every round picks leaders of each key by rank and compares them with the key's
    lower-ranked items of other groups, so a key with n items costs a multiple of n comparisons,
    and next to none once its items are connected.

    Keys whose other items still lie in several groups are then compared in full. ``among``, if
    given, keeps that affordable: it takes ``id``, ``group`` and ``mark`` of all items of these
    keys and returns the pairs (``a``, ``b``) of different groups that may be similar.

    Returns (``id``, ``group``) for every item in a group of two or more.
    """
    first = items.select("id", F.explode(F.slice("keys", 1, FIRST_KEYS)).alias("key"))
    shared = first.groupBy("key").agg(F.count(F.lit(1)).alias("others")).where("others > 1")
    reach = first.join(shared, "key").groupBy("id").agg(F.sum("others").alias("reach"))
    items = materialize(items.join(reach, "id", "left").withColumn(
        "rank", F.struct((-F.coalesce("reach", F.lit(0))).alias("reach"), "id")).drop("reach"), "ranked")

    groups = tried = None

    def placed(keys: Column) -> DataFrame:
        own = items.withColumn("group", F.col("id")) if groups is None else (
            items.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id")))
        return own.select("id", "rank", "group", "mark", F.explode(keys).alias("key"))

    def compare(members: DataFrame, leaders: DataFrame, same: Column) -> None:
        """Verify each leader with the members that ``same`` gives it, and connect the similar ones."""
        wanted = same & (F.col("leader.group") != F.col("group")) & (F.col("leader.rank") < F.col("rank"))
        if likely:
            wanted &= likely(F.col("leader.mark"), F.col("mark"))
        pairs = members.join(leaders, wanted).select(
            F.greatest("id", "leader.rank.id").alias("a"), F.least("id", "leader.rank.id").alias("b")).distinct()
        connect(pairs)

    def connect(pairs: DataFrame) -> None:
        nonlocal groups, tried
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        tried = pairs if tried is None else tried.unionByName(pairs)
        if not pairs.isEmpty():
            found = materialize(verify(pairs), "similar")
            if not found.isEmpty():
                groups = materialize(_merged(groups, found), "groups")

    for turn, leaders_per_key in enumerate(FEW_LEADERS if among else LEADERS):
        members = placed(F.slice("keys", 1, FIRST_KEYS) if turn == 0 else F.col("keys"))
        part = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(leaders_per_key))
        leaders = materialize(
            members.groupBy("key", part.alias("part"))
            .agg(F.min(F.struct("rank", "group", "mark")).alias("leader"),
                 F.min("group").alias("low"), F.max("group").alias("high"),
                 (F.min("id") < F.max("id")).alias("crowded"))
            .groupBy("key").agg(F.collect_list("leader").alias("leaders"), F.min("low").alias("low"),
                                F.max("high").alias("high"), F.max("crowded").alias("crowded"))
            .where("low < high")
            .select(F.col("key").alias("led"), "crowded", F.explode("leaders").alias("leader")), "leaders")
        compare(members, leaders, F.col("key") == F.col("led"))

    if among:
        # A key's leader has met all its other items, so only those can hold an untried pair.
        heads = leaders.select("led", F.col("leader.rank.id").alias("head"))
        others = placed(F.col("keys")).join(heads, (F.col("key") == F.col("led")) & (F.col("id") != F.col("head")))
        open_keys = others.groupBy("led").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        members = materialize(others.join(open_keys.select("led"), "led", "left_semi")
                              .select("id", "group", "mark").dropDuplicates(["id"]), "crowded")
        if not members.isEmpty():
            connect(among(members))
        return items.select("id", F.col("id").alias("group")).limit(0) if groups is None else groups

    crowded = leaders.where("crowded").select(F.col("led").alias("key")).distinct()
    if not crowded.isEmpty():
        members = placed(F.col("keys")).join(crowded, "key", "left_semi")
        members = materialize(members, "members")
        sizes = (members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).cast("int").alias("parts"),
                                            F.min("group").alias("low"), F.max("group").alias("high"))
                 .where("low < high").select("key", "parts"))
        members = materialize(members.join(sizes, "key"), "members")
        leaders = members.select(F.col("key").alias("led"), F.pmod(F.xxhash64("id"), F.col("parts")).alias("led_part"),
                                 F.struct("rank", "group", "mark").alias("leader"))
        members = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        compare(members, leaders, (F.col("key") == F.col("led")) & (F.col("part") == F.col("led_part")))
    return items.select("id", F.col("id").alias("group")).limit(0) if groups is None else groups


def _merged(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``groups`` after connecting the items of ``links``; only the linked groups are worked on."""
    if groups is not None:
        for end in ("a", "b"):
            links = (links.join(groups.select(F.col("id").alias(end), F.col("group").alias("_group")), end, "left")
                     .withColumn(end, F.coalesce("_group", end)).drop("_group"))
    joined = connected_components(links, "a", "b").select(
        F.col("node").alias("group"), F.col("component").alias("_new"))
    if groups is None:
        return joined.select(F.col("group").alias("id"), F.col("_new").alias("group"))
    # An item without a group so far is linked under its own id.
    alone = joined.join(groups.select(F.col("id").alias("group")), "group", "left_anti")
    return (groups.join(joined, "group", "left").select("id", F.coalesce("_new", "group").alias("group"))
            .unionByName(alone.select(F.col("group").alias("id"), F.col("_new").alias("group"))))
