"""Repeated phrases: against trying every period at every word, whole and in tiles."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelens.llm import phrase_runs

SCHEMA = "doc_id long, text string, runs string, key string"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing every word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start + period >= max(24, 3 * period):
                    found.setdefault((start, i - start + period), period)  # smaller periods come first
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def stuttering(dice: random.Random, length: int) -> list[str]:
    """Words made up for the test, with phrases said many times over, some with a word changed."""
    words: list[str] = []
    while len(words) < length:
        phrase = [dice.choice("abcd") for _ in range(dice.choice([1, 2, 3, 5, 8, 13, 40, 90]))]
        words += (phrase * dice.choice([1, 1, 2, 3, 4, 9]))[:dice.randint(1, 400)]
        if dice.random() < 0.3:
            words[dice.randrange(len(words))] = "x"
    return words[:length]


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_the_plain_search(seed):
    dice = random.Random(seed)
    texts = [stuttering(dice, dice.choice([0, 1, 23, 24, 60, 300, 900])) for _ in range(8)]
    codes = [np.array([ord(word) for word in text], np.int64) for text in texts]
    number, start, end, period = phrase_runs.find_runs(codes)
    keep = end - start >= np.maximum(24, 3 * period)
    found = sorted(zip(number[keep].tolist(), start[keep].tolist(), (end - start)[keep].tolist(), period[keep].tolist(), strict=True))
    assert found == sorted((i, *run) for i, text in enumerate(texts) for run in plain_runs(text))


def test_long_texts_in_tiles_equal_the_plain_search(spark):
    dice = random.Random(7)
    texts = [stuttering(dice, length) for length in (900, 1500, 1500, 100, 30)]
    texts += [texts[0], ["a"] * 700, [str(i) for i in range(600)]]
    table = spark.createDataFrame([(i, " \n".join(text), "", "") for i, text in enumerate(texts)], SCHEMA)
    rows = phrase_runs.find_repeated_phrases(table, long_text=400, tile_words=128).collect()
    assert len(rows) == len(texts)
    for row in rows:
        runs = plain_runs(texts[row.doc_id])
        assert [(run.start, run.length, run.period) for run in row.runs or []] == runs
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.said_once == " ".join(word for i, word in enumerate(texts[row.doc_id]) if i not in again)


def test_odd_rows(spark):
    rows = [(1, None, "x", "k"), (2, "", None, None), (None, " \n\t", "x", "k"), (3, "a " * 24, "x", "k"), (3, "a " * 24, "x", "k"),
            (4, "A a " * 11 + "A", "x", "k"), (5, "b " * 30_000, "x", "k"), (5, "b " * 30_000, None, "k")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = phrase_runs.find_repeated_phrases(table)
    assert found.columns == ["doc_id", "text", "key", "runs", "said_once"]
    results = sorted((row.doc_id or 0, [tuple(run) for run in row.runs], row.said_once) for row in found.withColumn("runs", F.coalesce("runs", F.array())).collect())
    assert results == [(0, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 24, 1)], "a"), (3, [(0, 24, 1)], "a"),
                       (4, [], " ".join(["A a"] * 11 + ["A"])), (5, [(0, 30_000, 1)], "b"), (5, [(0, 30_000, 1)], "b")]
    assert phrase_runs.find_repeated_phrases(table.limit(0)).count() == 0
