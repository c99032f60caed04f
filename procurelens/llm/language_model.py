"""Log-probabilities of documents under a smoothed bigram model, as a weighted automaton.

Each word seen in training is a state. From state v an arc reads w if "v w" was seen, with
probability (c(v w) + b(v) p(w)) / (c(v) + b(v)); any other word takes the failure arc to the
empty state, of weight b(v) / (c(v) + b(v)), and is read there with p(w). p is the add-one
estimate over single words, so all probabilities of a state sum to one. b(v) is a multiple of the
number of different words expected after v when words are independent. Scoring walks each
document once from left to right, carrying the state.

The model has as many states and arcs as the corpus has words and bigrams, too many for one
task. Documents are therefore written in chunks of a few megabytes. Each chunk sends its
distinct n-grams, as packed sorted hashes cut into ranges, to be counted range by range over
the whole corpus, and gets back the counts of exactly those n-grams: the part of the
automaton that its documents can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.text_arrays import buffers, mix, pieces, span_hashes, word_spans
from procurelens.session import materialize

CHUNK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20
# How strongly a state falls back on single words; see b(v) above.
BACKOFF = 5.0
# Bigrams are told apart by 44 bits of hash, words by 64.
WORD_BITS, BIGRAM_BITS = 64, 44

_END = np.uint64(0x5DEECE66D1234567)
_CONTEXT = np.uint64(0xA24BAED4963EE407)
CHUNK = "chunk string, ids binary, held_out binary, ends binary, texts binary, bytes long"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack documents (id, held_out, text) into rows of about CHUNK_BYTES."""
    packer = zstandard.ZstdCompressor(3)
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        ids = pa.array(batch.column("id")).fill_null(np.iinfo(np.int64).min).to_numpy()
        held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
        for lo, hi in pieces(offsets, CHUNK_BYTES):
            body = data[offsets[lo]:offsets[hi]]
            yield pa.record_batch({
                "chunk": [uuid.uuid4().hex], "ids": [ids[lo:hi].tobytes()], "held_out": [held_out[lo:hi].tobytes()],
                "ends": [(offsets[lo:hi + 1] - offsets[lo]).tobytes()], "texts": [packer.compress(body.tobytes())],
                "bytes": [len(body)]})


class Chunk:
    """The token stream of one chunk: every document's words, then one end token."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.held_out = np.frombuffer(row["held_out"], bool)
        offsets = np.frombuffer(row["ends"], np.int64)
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["texts"]), np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
        hashes, counts = [], []
        for lo, hi in pieces(offsets):
            part = data[offsets[lo]:offsets[hi]]
            starts, ends, first = word_spans(part, offsets[lo:hi + 1] - offsets[lo])
            hashes.append(span_hashes(part, starts, ends))
            counts.append(np.diff(first))
        self.lengths = np.concatenate(counts) + 1
        self.first = np.concatenate([[0], np.cumsum(self.lengths)])
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        tokens = np.full(self.first[-1], _END)
        is_word = np.ones(len(tokens), bool)
        is_word[self.first[1:] - 1] = False
        tokens[is_word] = np.concatenate(hashes)
        # The token before a document's first is the end of the one before, or _END: the start state.
        state = np.concatenate([[_END], tokens[:-1]])
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.bigrams, self.bigram = np.unique(mix(state * _CONTEXT + tokens) >> np.uint64(WORD_BITS - BIGRAM_BITS), return_inverse=True)

    def training_counts(self) -> tuple[np.ndarray, np.ndarray]:
        train = ~self.held_out[self.document]
        return (np.bincount(self.word[train], minlength=len(self.words)).astype(np.uint32),
                np.bincount(self.bigram[train], minlength=len(self.bigrams)).astype(np.uint32))


def _cuts(keys: np.ndarray, bits: int, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of the key space starts in sorted ``keys``."""
    edges = np.array([(r << bits) // ranges for r in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _pack(keys: np.ndarray) -> bytes:
    gaps = np.diff(keys)
    return keys[:1].tobytes() + gaps.astype(np.uint32 if len(gaps) and gaps.max() < 2**32 else np.uint64).tobytes()


def _unpack(packed: bytes, count: int) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint64 if len(packed) == 8 * count else np.uint32, offset=8).astype(np.uint64)
    return np.cumsum(np.concatenate([np.frombuffer(packed, np.uint64, 1), gaps]), dtype=np.uint64)


def _send(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of each chunk with their training counts, one row per range; words first."""
    for batch in batches:
        for row in batch.to_pylist():
            chunk = Chunk(row)
            out: dict[str, list] = {"range": [], "chunk": [], "keys": [], "counts": []}
            parts = zip((chunk.words, chunk.bigrams), chunk.training_counts(), (WORD_BITS, BIGRAM_BITS), strict=True)
            for kind, (keys, counts, bits) in enumerate(parts):
                cuts = _cuts(keys, bits, ranges)
                for r in np.flatnonzero(np.diff(cuts)):
                    own = slice(cuts[r], cuts[r + 1])
                    out["range"].append(kind * ranges + int(r))
                    out["keys"].append(_pack(keys[own]))
                    out["counts"].append(counts[own].tobytes())
            out["chunk"] = [row["chunk"]] * len(out["range"])
            yield pa.record_batch(out | {"range": pa.array(out["range"], pa.int32())})


def _count(group: pa.Table) -> pa.Table:
    """Corpus counts of one range's n-grams, returned to every chunk in the order it sent them.

    The first row also carries the number of distinct trained n-grams per power of two of
    their count, and the sum of those counts.
    """
    counts = [np.frombuffer(x, np.uint32) for x in group["counts"].to_pylist()]
    keys = np.concatenate([_unpack(k, len(c)) for k, c in zip(group["keys"].to_pylist(), counts, strict=True)])
    _, at = np.unique(keys, return_inverse=True)
    totals = np.bincount(at, np.concatenate(counts))
    seen = totals[totals > 0]
    level = np.log2(seen).astype(int)
    spread = np.concatenate([np.bincount(level, minlength=64), np.bincount(level, seen, minlength=64)]).astype(np.int64)
    back = np.split(totals[at].astype(np.uint32), np.cumsum([len(c) for c in counts])[:-1])
    return pa.table({"range": group["range"], "chunk": group["chunk"], "counts": [x.tobytes() for x in back],
                     "spread": pa.array([spread.tolist()] + [None] * (len(back) - 1), pa.list_(pa.int64()))})


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every document under the model of all documents that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability by add-one counts of
    single words) and ``score`` (log10 probability by the automaton). Words are runs without ASCII
    white space, A-Z folded. NULL texts count as empty: one end token.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"))
    chunks = materialize(rows.mapInArrow(_chunks, CHUNK), "text-chunks")
    ranges = max(64, -(-(chunks.agg(F.sum("bytes")).first()[0] or 0) // RANGE_BYTES))
    counted = materialize(
        chunks.mapInArrow(lambda batches: _send(batches, ranges), "range int, chunk string, keys binary, counts binary")
        .groupBy("range").applyInArrow(_count, "range int, chunk string, counts binary, spread array<long>"), "counts")
    spread = (counted.where((F.col("range") < ranges) & F.col("spread").isNotNull())
              .select(F.posexplode("spread")).groupBy("pos").agg(F.sum("col").alias("n")).collect())
    totals = np.zeros(128)
    for row in spread:
        totals[row.pos] = row.n
    types, tokens = totals[:64], totals[64:]
    score = _scorer(types, tokens, ranges)
    result = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    return (chunks.groupBy("chunk").cogroup(counted.drop("spread").groupBy("chunk")).applyInArrow(score, result))


def _scorer(types: np.ndarray, tokens: np.ndarray, ranges: int):
    """Function that scores one chunk with its part of the automaton.

    ``types`` and ``tokens`` count distinct and running words per power of two of frequency.
    """
    trained, vocabulary = int(tokens.sum()), int(types.sum())
    chance = tokens / np.maximum(types, 1) / max(trained, 1)
    seen = np.concatenate([[0], np.logspace(0, 13, 400)])
    followers = BACKOFF * (types * -np.expm1(-np.outer(seen, chance))).sum(axis=1)

    def score(chunks: pa.Table, counted: pa.Table) -> pa.Table:
        chunk = Chunk(chunks.to_pylist()[0])
        counts = [np.frombuffer(x, np.uint32) for x in counted.sort_by("range")["counts"].to_pylist()]
        counts = np.concatenate(counts).astype(float)
        words, arcs = counts[:len(chunk.words)], counts[len(chunk.words):]
        single = (words + 1) / (trained + vocabulary + 1)
        fall = np.maximum(np.interp(words, seen, followers), 1.0)

        end = int(np.searchsorted(chunk.words, _END))
        state = np.concatenate([[end], chunk.word[:-1]])
        arc = (arcs[chunk.bigram] + fall[state] * single[chunk.word]) / (words[state] + fall[state])
        begin = chunk.first[:-1]
        return pa.table({
            "doc_id": pa.array(chunk.ids, mask=chunk.ids == np.iinfo(np.int64).min), "held_out": chunk.held_out,
            "n_tokens": chunk.lengths.astype(np.int64),
            "n_known": np.add.reduceat((words[chunk.word] > 0).astype(np.int64), begin),
            "train_tokens": np.full(len(begin), trained, np.int64),
            "base_score": np.add.reduceat(np.log10(single)[chunk.word], begin),
            "score": np.add.reduceat(np.log10(arc), begin)})

    return score
