"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad; its state depends on the surface of the line and its two
neighbours (letter case, digits, symbols, word lengths, repetition) and on the states
beside it. Forward-backward gives each line's probability of being good, and a document's
score is their mean weighted by line length. Training takes a document's label for all its
lines. No feature uses the language, the source or the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.text_arrays import buffers, pieces, span_hashes, word_spans

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_STOPS = np.isin(_CODES, list(b".,;:'\"-?()"))
_SYMBOL = (_CODES > 32) & (_CODES < 127) & ~_UPPER & ~_DIGIT & ~_STOPS & ~((_CODES >= 97) & (_CODES <= 122))
FEATURES = 11


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and each text's first line (one more than texts).

    A text has one line more than line feeds, so an empty text has one empty line.
    """
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds, offsets[1:]]))
    first = np.searchsorted(feeds, offsets) + np.arange(len(offsets))
    size = (ends - starts).astype(float)

    def share(of: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.sqrt(of / np.maximum(total, 1))

    def bytes_in(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return (sums[ends] - sums[starts]).astype(float)

    word_starts, word_ends, _ = word_spans(data, offsets)
    words = span_hashes(data, word_starts, word_ends)
    line = np.searchsorted(starts, word_starts, "right") - 1
    count = np.bincount(line, minlength=len(starts)).astype(float)
    again = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    keys = np.unique((line.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    distinct = np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=len(starts))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    lines = span_hashes(data, starts, ends) ^ text.astype(np.uint64)
    _, same, times = np.unique(lines, return_inverse=True, return_counts=True)
    values = [np.log1p(size) / 5, size == 0, share(bytes_in(_UPPER), size), share(bytes_in(_DIGIT), size),
              share(bytes_in(_SYMBOL), size), share(bytes_in(_STOPS), size),
              (size / np.maximum(count, 1)).clip(0, 40) / 10, share(np.bincount(line[1:][again], minlength=len(starts)), count),
              share(count - distinct, count), (times[same] > 1), np.log1p(count) / 5]
    return np.stack(values, axis=1).astype(np.float32), size, first


def _with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A constant, the line's own features and those of the lines above and below in its text."""
    above, below = np.zeros_like(features), np.zeros_like(features)
    above[1:], below[:-1] = features[:-1], features[1:]
    above[first[:-1]] = 0
    below[first[1:] - 1] = 0
    return np.hstack([np.ones((len(features), 1), np.float32), features, above, below])


def _marginals(emission: np.ndarray, change: np.ndarray, first: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``emission`` is each line's score for good against bad, ``change`` the 2 x 2 transition
    scores. Returns each line's probability of being good and the expected transitions.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    own = np.stack([np.zeros(len(emission)), emission], axis=1)
    own = np.exp(own - own.max(axis=1, keepdims=True))
    step = np.exp(change)
    forward, backward = own.copy(), np.ones_like(own)
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
    for t in range(len(active)):
        at = begin[:active[t]] + t
        if t:
            forward[at] *= forward[at - 1] @ step
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = begin[:active[t]] + t
        backward[at - 1] = (own[at] * backward[at]) @ step.T
        backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
    good = forward * backward
    good = good[:, 1] / good.sum(axis=1)
    later = np.ones(len(emission), bool)
    later[first[:-1]] = False
    later = np.flatnonzero(later)
    pairs = forward[later - 1][:, :, None] * step * (own[later] * backward[later])[:, None, :]
    return good, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 250) -> dict[str, np.ndarray]:
    """Weights that maximise the likelihood of the labels; without labels most lines count as good."""
    weights, change = np.zeros(1 + 3 * FEATURES), np.zeros((2, 2))
    weights[0] = np.log((labels.sum() + 10) / ((1 - labels).sum() + 1))
    if not len(labels):
        return {"weights": weights, "change": change}
    x, truth = _with_neighbours(features, first), np.repeat(labels, np.diff(first)).astype(float)
    lines = np.diff(first)
    share = np.repeat(1 / lines, lines)  # every document counts the same
    steps = np.zeros((2, 2))
    for label in (0, 1):
        steps[label, label] = (lines - 1)[labels == label].sum()
    params = np.concatenate([weights, change.ravel()])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for i in range(1, rounds + 1):
        good, seen = _marginals(x @ params[:-4], params[-4:].reshape(2, 2), first)
        slope = np.concatenate([x.T @ ((truth - good) * share), (steps - seen).ravel() / max(lines.mean(), 1)]) / len(labels)
        slope -= 1e-5 * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return {"weights": params[:-4], "change": params[-4:].reshape(2, 2)}


def fit_quality(docs: DataFrame, labels: DataFrame, most_documents: int = 8000,
                doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> dict[str, np.ndarray]:
    """Fit the field on labelled documents.

    ``labels`` holds ``doc_id`` and ``label`` (1 good, 0 bad; NULL rows are ignored). At most
    ``most_documents`` of them are used, a fixed random choice; their line features, not their
    texts, come to the driver.
    """
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(most_documents))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            for lo, hi in pieces(offsets):
                features, _, first = line_features(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                yield pa.record_batch({"id": batch.column("id")[lo:hi], "label": batch.column("label")[lo:hi],
                                       "lines": [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]})

    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("_id"))
            .select("id", F.col("_label").alias("label"), "text")
            .mapInArrow(extract, "id long, label int, lines binary").toArrow().sort_by([("id", "ascending"), ("label", "ascending")]))
    lines = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["lines"].to_pylist()]
    first = np.cumsum([0, *map(len, lines)])
    features = np.concatenate(lines) if lines else np.zeros((0, FEATURES), np.float32)
    return fit(features, first, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Every row with ``score``, from 0 (bad) to 1 (good); NULL texts count as empty.

    A column named ``score`` is replaced. Select the columns needed before the call, as rows
    pass through Python.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(text))
            scores = [np.zeros(0)]
            for lo, hi in pieces(offsets):
                features, size, first = line_features(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                good, _ = _marginals(_with_neighbours(features, first) @ model["weights"], model["change"], first)
                scores.append(np.add.reduceat(good * (size + 1), first[:-1]) / np.add.reduceat(size + 1, first[:-1]))
            yield pa.record_batch({name: batch.column(name) for name in batch.schema.names} | {"score": np.concatenate(scores)})

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
