"""Spelling variants: words one letter apart, and the common form each rare one stands for.

Every word gets an end mark and is written in all its rotations, so that any letter comes last in
one of them. What stands before that letter is the word with the letter skipped: words that
differ in it alone share this prefix, and a word without the letter is the prefix itself. With
the rotations sorted by prefix, all words one replaced, inserted or deleted letter apart stand
together, and one pass over each group finds every word's best neighbour. A group holds one word
per letter of the alphabet at most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"  # Latin letters, accented ones included
END = "\0"


def count_words(docs: DataFrame, text: str = "text", pattern: str = LETTERS) -> DataFrame:
    """(``word``, ``n``) of all matches of ``pattern``, with A-Z lower-cased; NULL texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(pattern).findall
        for batch in batches:
            words: Counter[str] = Counter()
            for value in batch.column(0):
                # Lower-casing the bytes leaves all but A-Z as they are.
                words.update(find((value.as_py() or "").encode().lower().decode()))
            yield pa.record_batch({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (n, word) for every word with others one letter apart.

    ``words`` holds each ``word`` once with its count ``n``. The best neighbour has the largest
    ``n``; of equals the first in code-point order wins. A word holding the character U+0000 has no
    neighbours.
    """
    place, ended = F.col("place"), F.concat("word", F.lit(END))
    rotations = (
        words.where(~F.contains("word", F.lit(END)))
        .select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("place"))
        .withColumns({"rotation": F.concat(ended.substr(place + 1, F.length("word") + 1), ended.substr(F.lit(1), place))}))
    # The last letter skipped; the end mark stays. A whole rotation lacks no letter.
    skipped = rotations.where(place <= F.length("word")).select(
        "word", "n", F.expr("left(rotation, length(word))").alias("prefix"), F.expr("right(rotation, 1)").alias("letter"))
    whole = rotations.select("word", "n", F.col("rotation").alias("prefix"), F.lit("").alias("letter"))
    group = Window.partitionBy("prefix")
    sorted_group = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("rank"), "word")
    # A word with a doubled letter ("aab") gives the same word ("ab") whichever of the two is skipped;
    # only the first counts, so the word that repeats the prefix's last letter and the whole one are no pair here.
    repeats = F.col("letter") == F.expr("right(prefix, 1)")
    ranked = (
        skipped.unionByName(whole).withColumn("repeats", repeats)
        .withColumns({"size": F.count(F.lit(1)).over(group), "whole": F.count_if(F.col("letter") == "").over(group),
                      "repeated": F.count_if("repeats").over(group),
                      "first": F.first(F.struct(entry.alias("entry"), "letter", "repeats")).over(sorted_group),
                      "second": F.nth_value(F.struct(entry.alias("entry"), "letter", "repeats"), 2).over(sorted_group),
                      "third": F.nth_value(F.struct(entry.alias("entry"), "letter", "repeats"), 3).over(sorted_group)})
        .where(F.col("size") > 1))

    def allowed(other):
        apart = (other["letter"] != F.col("letter")) & ~(F.col("repeats") & (other["letter"] == "")) & ~(
            other["repeats"] & (F.col("letter") == ""))
        return F.when(apart, other["entry"])

    barred = F.when(F.col("repeats"), F.col("whole")).when(F.col("letter") == "", F.col("repeated")).otherwise(0)
    return (ranked.select("word", (F.col("size") - 1 - barred).alias("others"),
                          F.coalesce(*[allowed(F.col(name)) for name in ("first", "second", "third")]).alias("best"))
            .where(F.col("others") > 0)
            .groupBy("word").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.rank")).alias("n"), "best.word").alias("best")))


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``words``.

    ``words`` holds each ``word`` once with its count ``n``; rows without a word are left out. A
    word's ``form`` is its best neighbour if that occurs ``ratio`` times as often or more, else
    NULL. ``root`` is where following forms ends, the word itself if it has none. Forms always occur
    more often, so there are no cycles, and paths are as long as the logarithm of the largest count.
    """
    words = materialize(words.where(F.col("word").isNotNull()).select("word", "n"), "words")
    near = near_words(words)
    is_form = F.col("best.n") >= ratio * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")), "variants")
    # Each round follows twice as many steps as the one before.
    steps = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        steps = joined.select("word", "root")
        if joined.where(F.col("further").isNotNull()).isEmpty():
            break
    return (found.join(steps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
