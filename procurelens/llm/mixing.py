"""Training mixtures: documents of several sources drawn to target shares of words.

A source's documents lie in a fixed random order and are cut into blocks of about equal
words. A source whose target exceeds its size repeats: whole passes, then the first blocks
of the order up to the target. A splitting tree deals these blocks to the output shards:
each node halves its shards and draws, without replacement, how many blocks of every source
go left (a multivariate hypergeometric draw), so each shard gets its exact quota and the
sources mix evenly everywhere. Each source then hands its blocks out in permuted order.

Everything is DataFrame expressions over per-source and per-block sums; documents
themselves are never sorted or shuffled, each finds its blocks from its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
# A document's place in its source's random order is a number below this.
PLACES = 1 << 40
# Each block has this many parts; the mixture ends a source between two parts.
PARTS = 64
# Documents picked one by one, per source, to come closer to its target.
FILLERS = 3
PRIME = 2_147_483_647


def source_targets(sizes: DataFrame, weights: list[int], share: float, most_passes: int) -> DataFrame:
    """Words to take from each source, for ``sizes`` of (``source``, ``source_size``).

    Sources in code-point order, NULL last, take ``weights`` in turn. Together they get
    ``share`` times all words. A target stops at ``most_passes`` times its source's size and
    the rest is shared by weight among the others until none is above; that fixed point is
    min(cap, level x weight), found in one pass over the sources ordered by cap / weight.
    """
    everywhere = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(everywhere) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_passes)))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level if this source and all later ones stay below their caps; the largest is the fixed point.
    level = (F.sum("source_size").over(whole) * F.lit(share)
             - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (capped.withColumn("level", F.max(level).over(whole))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def _uniform(*seeds: Column) -> Column:
    return F.pmod(F.xxhash64(*seeds), F.lit(1 << 40)) / float(1 << 40)


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split per-source block quotas among shards by the tree.

    ``quotas`` is one row with ``blocks``, an array of counts per source. Returns one row
    per shard with its own ``blocks``; the shards' totals differ by one at most.
    """
    nodes = quotas.select(F.lit(0).alias("first"), F.lit(shards).alias("count"), "blocks")
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("blocks", F.lit(0).cast("long"), lambda s, b: s + b)
        left = F.floor(F.col("count") / 2)

        def draw(state: Column, source: Column) -> Column:
            """Of one source's blocks, those that fall among the places left on the left side."""
            start = F.struct(F.lit(0).cast("long").alias("taken"), state["places"].alias("places"), state["rest"].alias("rest"))

            def one(s: Column, block: Column) -> Column:
                hit = (_uniform(F.lit(seed), F.col("first"), F.col("count"), s["rest"]) * s["rest"] < s["places"]).cast("long")
                return F.struct((s["taken"] + hit).alias("taken"), (s["places"] - hit).alias("places"), (s["rest"] - 1).alias("rest"))

            done = F.aggregate(F.array_repeat(F.lit(0), source.cast("int")), start, one)
            return F.transform(F.array(done), lambda d: F.struct(
                F.concat(state["drawn"], F.array(d["taken"])).alias("drawn"), d["places"].alias("places"), d["rest"].alias("rest")))[0]

        start = F.struct(F.array().cast("array<long>").alias("drawn"),
                         F.floor(total * left / F.col("count")).cast("long").alias("places"), total.alias("rest"))
        drawn = nodes.withColumn("left", F.aggregate("blocks", start, draw)["drawn"]).withColumn("half", left.cast("int"))
        sides = F.array(
            F.struct(F.col("first"), F.col("half").alias("count"), F.col("left").alias("blocks")),
            F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("count") - F.col("half")).alias("count"),
                     F.zip_with("blocks", "left", lambda b, x: b - x).alias("blocks")))
        nodes = drawn.select(F.inline(sides)).where("count > 0")
    return nodes.select(F.col("first").alias("shard"), "blocks")


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, most_passes: int = 2,
                shards: int = 16, shard_blocks: int = 64, seed: int = 7,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every row with its part in the mixture.

    Adds ``size`` (words), ``source_size``, ``target`` (words to take from its source),
    ``copies`` (times the mixture holds the document) and ``places``, one (``shard``,
    ``position``) per copy; sorting a shard by ``position`` shuffles it. Documents are taken
    whole; a source's words miss its target by less than its documents differ in length. NULL texts count no words; rows with a
    NULL source form a source. The same input always gives the same mixture. Columns named
    like the added ones are replaced.
    """
    added = ("size", "source_size", "target", "copies", "places")
    rows = docs.drop(*added).withColumns({
        "size": F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long"),
        "_place": F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(PLACES))})
    slim = materialize(rows.select(F.col(source).alias("_source"), "size", "_place"), "sizes")
    sizes = slim.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    block_words = F.greatest(F.sum("target").over(everything) / float(shards * shard_blocks), F.lit(1.0))
    plan = materialize(
        source_targets(sizes, weights, share, most_passes).withColumns({
            "passes": F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long"),
            "blocks": F.ceil(F.col("source_size") / block_words).cast("long") + 1})
        .withColumn("need", F.col("target") - F.col("passes") * F.col("source_size")), "targets")

    # After its whole passes each source gives the parts that fit its target, then a few
    # later documents, each the one whose words come nearest to what is missing.
    same = F.col("_source").eqNullSafe(F.col("source"))

    def part_of(blocks: str) -> Column:
        return F.floor(F.col("_place") / float(PLACES) * F.col(blocks) * PARTS).cast("long")

    part = part_of("blocks")
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
    ends = (slim.join(plan, same).groupBy("source", "need", part.alias("part")).agg(F.sum("size").alias("words"))
            .withColumn("upto", upto).where(F.col("upto") <= F.col("need"))
            .groupBy(F.col("source").alias("_source")).agg(F.max("part").alias("last"), F.max("upto").alias("have")))
    plan = materialize(plan.join(ends, same, "left").select(
        *plan.columns, F.coalesce(F.col("last") + 1, F.lit(0)).alias("parts"),
        (F.col("need") - F.coalesce("have", F.lit(0))).alias("missing"),
        F.array().cast("array<long>").alias("fillers")), "cuts")
    off = F.abs(F.col("size") - F.col("missing"))
    for _ in range(FILLERS):
        free = (part >= F.col("parts")) & (off < F.col("missing")) & ~F.array_contains("fillers", F.col("_place"))
        best = (slim.join(plan, same).where(free).groupBy(F.col("source").alias("_source"))
                .agg(F.min_by(F.struct("_place", "size"), off).alias("best")))
        plan = materialize(plan.join(best, same, "left").select(
            *plan.drop("missing", "fillers").columns,
            (F.col("missing") - F.coalesce("best.size", F.lit(0))).alias("missing"),
            F.array_compact(F.array_append("fillers", F.col("best._place"))).alias("fillers")), "cuts")
    plan = plan.withColumn("quota", F.col("passes") * F.col("blocks") + F.ceil(F.col("parts") / PARTS) + F.size("fillers"))

    ordered = F.array_sort(F.collect_list(F.struct(F.col("source").isNull(), "source", "quota")))
    quotas = plan.agg(ordered.alias("all")).select(F.col("all.quota").alias("blocks"))
    dealt = (deal_blocks(quotas, shards, seed)
             .select("shard", F.posexplode("blocks").alias("rank", "count"))
             .groupBy("rank").agg(F.flatten(F.transform(
                 F.array_sort(F.collect_list(F.struct("shard", "count"))),
                 lambda s: F.array_repeat(s["shard"], s["count"].cast("int")))).alias("shards")))
    plan = materialize(
        plan.drop("_source").withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1)
        .join(dealt, "rank").select("source_size", "target", *[
            F.col(c).alias(f"_{c}") for c in ("source", "passes", "blocks", "parts", "fillers", "quota", "shards")]), "mixture")
    part = part_of("_blocks")

    def placed(copy: Column) -> Column:
        block = copy * F.col("_blocks") + F.floor(part / PARTS)
        turn = F.pmod(block * PRIME + seed, F.col("_quota"))
        return F.struct(F.col("_shards")[turn.cast("int")].alias("shard"),
                        F.xxhash64(F.lit(seed), F.col("_place"), copy).alias("position"))

    once_more = (part < F.col("_parts")) | F.array_contains("_fillers", F.col("_place"))
    copies = F.col("_passes") + once_more.cast("long")
    mixed = rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn("copies", copies)
    return (mixed.withColumn("places", F.transform(
                F.filter(F.sequence(F.lit(0), F.lit(most_passes)), lambda i: i < F.col("copies")), placed))
            .select(*docs.drop(*added).columns, *added))
