"""Quality rules: plain counts over a text's words, and its lines labelled content or boilerplate.

The lines of a text are a sequence: a linear-chain conditional random field scores each line by its
own surface and that of its neighbours, and each change between content and boilerplate. Viterbi
decoding finds the most likely labels of all lines together. A document stays if it passes the
counts and enough of its words stand in content lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.quality import line_features
from procurelens.llm.text_arrays import buffers, pieces

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
CONTENT_SHARE = 0.5
WINDOW = 3


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text.

    Words are separated by ASCII white space. A duplicate line has a word and equals an earlier line. A
    repeated word lies in a window of three words that the text has twice or more, its first
    occurrence included.
    """
    raw = text.encode()
    words = raw.split()
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for start, window in enumerate(windows):
            if times[window] > 1:
                repeated += start + WINDOW - max(start, covered)
                covered = start + WINDOW
    return len(words), len(b"".join(words).decode()), symbols, len(lines) - len(set(lines)), repeated


def line_scores(features: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each line's score for content against boilerplate, from its own features and its neighbours'."""
    own, above, below = (features @ weights[1:].reshape(3, -1).T).T
    score = weights[0] + own
    later = np.ones(len(features), bool)
    later[first[:-1]] = False
    later = np.flatnonzero(later)  # lines with another above them
    score[later] += above[later - 1]
    score[later - 1] += below[later]
    return score


def viterbi(scores: np.ndarray, change: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The most likely labels (True for content) of the lines of all texts; ties go to content.

    ``scores`` is each line's score for content, ``change[a, b]`` that of label b after a, ``first``
    each text's first line (one more than texts; every text has a line).
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    best = np.stack([np.zeros(len(scores)), scores], axis=1)  # of all labellings up to a line, by its label
    came = np.zeros((len(scores), 2), bool)  # the label before, on the best way to a label
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
    for step in range(1, len(active)):
        at = begin[:active[step]] + step
        ways = best[at - 1][:, :, None] + change
        came[at] = ways[:, 1] >= ways[:, 0]
        best[at] += ways.max(axis=1)
    content = best[:, 1] >= best[:, 0]
    for step in range(len(active) - 1, 0, -1):
        at = begin[:active[step]] + step
        content[at - 1] = came[at, content[at].astype(int)]
    return content


def apply_rules(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Every row with its counts, ``content_share``, ``base_failed`` and ``kept``.

    ``model`` holds the field's ``weights`` and ``change`` scores as ``quality.fit_quality`` learns them
    from labelled documents. ``base_failed`` marks texts below 50 words and those with more than half
    of their words repeated; NULL and empty texts fail too. ``content_share`` is the share of the
    text's bytes in content lines, line feeds included. Columns with the names of the results are replaced. Select the
    columns needed before the call, as rows pass through Python.
    """
    results = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
               "n_repeat_words": "long", "content_share": "double"}
    docs = docs.drop(*results, "base_failed", "kept")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(text))
            shares = [np.zeros(0)]
            for lo, hi in pieces(offsets):
                features, size, first = line_features(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                content = viterbi(line_scores(features, first, model["weights"]), model["change"], first)
                shares.append(np.add.reduceat(content * (size + 1), first[:-1]) / np.add.reduceat(size + 1, first[:-1]))
            counts = np.array([text_counts(x.as_py() or "") for x in batch.column(text)], np.int64).reshape(-1, 5)
            yield pa.record_batch({name: batch.column(name) for name in batch.schema.names}
                                  | dict(zip(results, [*counts.T.copy(), np.concatenate(shares)], strict=True)))

    schema = docs.withColumns({name: F.lit(0).cast(kind) for name, kind in results.items()}).schema
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (docs.mapInArrow(label, schema).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= CONTENT_SHARE)))
