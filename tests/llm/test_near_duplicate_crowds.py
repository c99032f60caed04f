"""Near duplicates in crowded neighbourhoods, against comparing every two texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from procurelens.llm.near_duplicates import near_duplicate_classes, pairs_by_rare_shingles


def crowd(texts: int, seed: int) -> list[str]:
    """Texts made up for the test: one original with few to many words replaced in each copy."""
    dice = random.Random(seed)
    original = [f"w{dice.randrange(10_000)}" for _ in range(150)]
    copies = []
    for _ in range(texts):
        words = list(original)
        for _ in range(dice.randrange(1, 12)):
            words[dice.randrange(150)] = f"x{dice.randrange(10_000)}"
        copies.append(" ".join(words))
    return copies


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def similarity(one: Counter, other: Counter) -> float:
    both = (one & other).total()
    return both / (one.total() + other.total() - both)


def test_links_of_a_crowd_are_found(spark):
    texts = crowd(250, 3) + crowd(50, 4)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {row.doc_id: row.class_id for row in near_duplicate_classes(rows).collect()}
    sets = [shingles(t) for t in texts]
    # Rare shingles weigh up to a fifth more, so pairs just around 0.8 may fall on either side.
    links = [(a, b) for a, b in combinations(range(300), 2) if similarity(sets[a], sets[b]) >= 0.83]
    assert len(links) > 200
    assert all(classes[a] == classes[b] for a, b in links)
    assert not {classes[i] for i in range(250)} & {classes[i] for i in range(250, 300)}
    lonely = [i for i in range(300) if all(similarity(sets[i], sets[j]) < 0.77 for j in range(300) if j != i)]
    assert lonely and all(classes[i] == i for i in lonely)


def test_rare_shingles_lose_no_similar_pair(spark):
    sets = [shingles(t) for t in crowd(80, 5)]
    groups = [i % 7 if i % 2 else 0 for i in range(80)]
    rows = [(i, hash(key), float(n), float(s.total())) for i, s in enumerate(sets) for key, n in s.items()]
    found = pairs_by_rare_shingles(
        spark.createDataFrame([(i, g, 0) for i, g in enumerate(groups)], "id long, group long, mark int"),
        spark.createDataFrame(rows, "id long, key long, weight double, total double"), 0.8, lambda one, other: F.lit(True))
    found = {(row.a, row.b) for row in found.collect()}
    wanted = {(b, a) for a, b in combinations(range(80), 2) if groups[a] != groups[b] and similarity(sets[a], sets[b]) >= 0.8}
    assert wanted and wanted <= found
    assert len(found) < sum(groups[a] != groups[b] for a, b in combinations(range(80), 2)) / 2
