"""Names that differ in a few letters, found without comparing every two names.

Two names at most ``k`` edits apart become equal when at most ``k`` characters of each are deleted. Up
to ``DELETED`` edits, names therefore meet on what deletions leave of them. That is nearly the whole
name, so frequent words ("group", "logistics") bring nobody together and the work grows with the number of names.

Longer names may differ in more edits and would leave too many remainders. They share all but
``k * GRAM`` of their grams (stretches of ``GRAM`` characters, margins included). Each name's grams are ordered
from the rarest to the commonest; the first ``k * GRAM + 1`` of both then hold a common one.

Only names that meet in one of these ways are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import materialize

# Names of up to 29 characters are close with at most two edits.
DELETED, SHORT = 2, 29
GRAM = 5
MARGIN = "\x01" * (GRAM - 1)


def _remainders(names: DataFrame) -> DataFrame:
    """(``id``, ``left``): hashes of every short name and of what it is without one or two characters."""
    def without(text: Column, at: Column) -> Column:
        return F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1))

    def places(start: Column) -> Column:
        return F.filter(F.sequence(start, F.length("name") + 1), lambda at: at <= F.length("name"))

    name = F.col("name")
    one = F.transform(places(F.lit(1)), lambda at: F.xxhash64(without(name, at)))
    # The later character goes first, so the place of the earlier one stays valid.
    two = F.flatten(F.transform(places(F.lit(2)), lambda late: F.transform(
        F.sequence(F.lit(1), late - 1), lambda early: F.xxhash64(without(without(name, late), early)))))
    none = F.array().cast("array<bigint>")
    edits = F.floor(F.length("name") / 9)  # a close partner may be one edit longer
    left = F.concat(F.array(F.xxhash64(name)), F.when(edits >= 1, one).otherwise(none), F.when(edits >= DELETED, two).otherwise(none))
    return names.where(F.length("name") <= SHORT).select(
        F.xxhash64("name").alias("id"), F.explode_outer(left).alias("left"))  # the inner form would compute every array twice


def _grams(names: DataFrame) -> DataFrame:
    """(``name``, ``gram``) of every name; a gram that a name has twice counts as two."""
    grams = F.transform(F.sequence(F.lit(1), F.length("name") + GRAM - 1), lambda i: F.substr("margined", i, F.lit(GRAM)))
    return (names.select("name", F.explode(grams.alias("grams")).alias("text")).groupBy("name", "text").count()
            .select("name", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"), "text")
            .select("name", F.concat_ws("\x02", "text", "copy").alias("gram")))


def _rarest(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """The grams that any name close to another must share one of."""
    # A partner k edits away has at most 10 k characters, or this name has; either way 9 k is at most this name's length.
    edits = F.floor(F.length("name") / 9)
    rank = F.row_number().over(Window.partitionBy("name").orderBy("count", "gram"))
    return grams.join(counts, "gram").withColumn("rank", rank).where(F.col("rank") <= edits * GRAM + 1).select("name", "gram")


def closest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct text of ``names`` the close texts of ``known`` with the fewest edits.

    Both have one column, ``name``. Edits are single characters inserted, deleted or replaced; two
    texts are close if ten times their edits is at most the length of the longer one. Returns
    ``name``, ``closest`` and ``edits``; ties give several rows. NULLs are ignored.
    """
    def margined(df: DataFrame) -> DataFrame:
        return df.where(F.col("name").isNotNull()).distinct().withColumn("margined", F.concat(F.lit(MARGIN), "name", F.lit(MARGIN)))

    names, known = materialize(margined(names), "names"), materialize(margined(known), "known-names")
    # Remainders take far more room than their names; without the hint Spark may broadcast them.
    met = (_remainders(names).join(_remainders(known).withColumnRenamed("id", "other").hint("merge"), "left")
           .select("id", "other").distinct())
    short = (met.join(names.select(F.xxhash64("name").alias("id"), "name"), "id")
             .join(known.select(F.xxhash64("name").alias("other"), F.col("name").alias("closest")), "other").select("name", "closest"))

    # More than DELETED edits need one name above SHORT; the other is at most a tenth shorter.
    left, right = [_grams(df.where(F.length("name") >= SHORT + 1 - (SHORT + 1) // 10)) for df in (names, known)]
    counts = left.unionByName(right).groupBy("gram").count()
    long = (_rarest(left, counts).join(_rarest(right, counts).withColumnRenamed("name", "closest"), "gram")
            .where(F.greatest(F.length("name"), F.length("closest")) > SHORT).select("name", "closest"))
    pairs = (short.unionByName(long).withColumn("most", F.floor(F.greatest(F.length("name"), F.length("closest")) / 10).cast("int"))
             .where(F.abs(F.length("name") - F.length("closest")) <= F.col("most"))
             .select("name", "closest", "most").distinct())
    edits = pairs.select("name", "closest", "most", F.levenshtein("name", "closest").cast("long").alias("edits"))
    close = edits.where(F.col("edits") <= F.col("most"))
    fewest = close.groupBy("name").agg(F.min("edits").alias("edits"))
    return close.join(fewest, ["name", "edits"]).select("name", "closest", "edits")


def suggest_aliases(raw_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Proposals for names the alias table does not know: the closest canonical names by spelling.

    ``raw_names`` has the column ``raw_name``, ``aliases`` the usable alias rows. A name that equals
    a canonical name or a variation exactly is known. Letter case costs no edit.
    """
    known = aliases.select(F.explode(F.array("ORG_NAME", "ORG_NAME_VARIATION")).alias("raw_name")).distinct()
    unknown = (raw_names.where(F.col("raw_name") != "").select("raw_name").distinct().join(known, "raw_name", "left_anti")
               .withColumn("name", F.lower("raw_name")))
    canonical = aliases.select(F.col("ORG_NAME").alias("suggested_name")).distinct().withColumn("closest", F.lower("suggested_name"))
    found = closest_names(unknown.select("name"), canonical.select(F.col("closest").alias("name")))
    return unknown.join(found, "name").join(canonical, "closest").select("raw_name", "suggested_name", "edits")
