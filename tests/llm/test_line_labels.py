"""Quality rules: counts and labels against trying everything, and accuracy on held-out documents."""

import itertools
import random

import numpy as np
import pytest

from procurelens.llm import line_labels, quality


def plain_counts(text: str) -> tuple:
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text) if w]
    lines = text.split("\n")
    worded = [any(c not in " \t\n\x0b\f\r" for c in line) for line in lines]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(has and line in lines[:i] for i, (line, has) in enumerate(zip(lines, worded, strict=True))), len(repeated))


@pytest.mark.parametrize("seed", range(40))
def test_counts_equal_the_plain_count(seed):
    dice = random.Random(seed)
    pieces = ["a", "b", "é", "A", "#x", "<|>", " ", " ", "\n", "\t", "\n\n", "\x0b", "a b c ", " ", "\x1c"]
    text = "".join(dice.choice(pieces) for _ in range(dice.choice([0, 3, 40, 200])))
    assert line_labels.text_counts(text) == plain_counts(text)


@pytest.mark.parametrize("seed", range(20))
def test_labels_equal_the_best_of_all_labellings(seed):
    dice = np.random.default_rng(seed)
    lengths = dice.integers(1, 8, 5)
    first = np.concatenate([[0], np.cumsum(lengths)])
    scores, change = dice.normal(size=first[-1]), dice.normal(size=(2, 2))
    labels = line_labels.viterbi(scores, change, first)
    for begin, end in itertools.pairwise(first):
        def total(way, own=scores[begin:end]):
            return sum(s for s, w in zip(own, way, strict=True) if w) + sum(change[a, b] for a, b in itertools.pairwise(way))
        assert tuple(labels[begin:end]) == max(itertools.product([0, 1], repeat=end - begin), key=total)


def test_neighbours_count_within_a_text_only():
    features, first = np.array([[1.0], [10.0], [100.0]]), np.array([0, 2, 3])
    scores = line_labels.line_scores(features, first, np.array([0.5, 1.0, 2.0, 3.0]))
    assert scores.tolist() == [0.5 + 1 + 30, 0.5 + 10 + 2, 0.5 + 100]


def made_up(seed: int, good: bool) -> str:
    """Prose or junk made up for the test, junk with a clean line above and below."""
    dice = random.Random(seed)
    def line():
        return " ".join("".join(dice.choice("aeilnorst") for _ in range(dice.randint(2, 8))) for _ in range(14)).capitalize() + "."
    lines = [line() for _ in range(8)]
    return "\n".join(lines if good else [lines[0], *[x.replace(" ", "### ") for x in lines[1:-1]], lines[-1]])


def test_held_out_documents_and_odd_rows(spark):
    rows = [(i, made_up(i, i % 2 == 0), "x", True) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, kept boolean")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(80)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    judged = line_labels.apply_rules(docs, model).collect()
    assert all(row.kept == (row.doc_id % 2 == 0) and not row.base_failed for row in judged)
    odd = [(1, None, "", None), (1, None, "", None), (None, "", "", None), (2, " \n", "", None), (3, "a b c " * 30, "", None),
           (4, "\n".join(made_up(i, True) for i in range(0, 400, 2)), "", None)]
    kept = {row.doc_id: (row.base_failed, row.kept) for row in line_labels.apply_rules(spark.createDataFrame(odd, docs.schema), model).collect()}
    assert kept == {1: (True, False), None: (True, False), 2: (True, False), 3: (True, False), 4: (False, True)}
    assert line_labels.apply_rules(docs.limit(0), model).count() == 0
