"""Spelling variants against comparing every two words."""

import random

import pytest

from procurelens.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in words.items():
        near = sorted((-words[other], other) for other in words if one_apart(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        found[word] = (form, n, len(near), words.get(form))
    roots = {}
    for word in words:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {word: (form, roots[word], *rest) for word, (form, *rest) in found.items()}


@pytest.mark.parametrize("seed", range(4))
def test_variants_equal_comparing_all_words(spark, seed):
    dice = random.Random(seed)
    words = {"".join(dice.choice("abàé") for _ in range(dice.randint(1, 6))): dice.choice([3, 3, 4, 7, 8, 16, 40, 900]) for _ in range(700)}
    words |= {"": 5, "𝒳a": 9, "a": 2, "aaaaaaa": 3}
    rows = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    assert {row.word: tuple(row)[1:] for row in rows} == plain_variants(words)


def test_words_of_odd_texts(spark):
    rows = [(1, "Été ÉTÉ été, a1b a\nB"), (1, None), (None, ""), (2, "A-b x×y")]
    counted = spelling.count_words(spark.createDataFrame(rows, "word int, text string"))
    assert {row.word: row.n for row in counted.collect()} == {"Été": 1, "ÉtÉ": 1, "été": 1, "a": 3, "b": 3, "x×y": 1}
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(empty).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling.group_variants(empty).count() == 0
    odd = spelling.group_variants(spark.createDataFrame([(None, 4), ("a\0b", 3), ("a\0c", 9)], "word string, n long"))
    assert {row.word: row.n_near for row in odd.collect()} == {"a\0b": 0, "a\0c": 0}
