"""Benchmark items that occur, exactly or edited, inside documents.

Items are cut into overlapping pieces, so long quotations of part of an item are found too: every quotation of
120 characters holds a whole piece.
By the q-gram lemma, a piece of n characters within k edits of a text region shares at least
n - q + 1 - kq of its q-grams with it, all within k diagonals of each other. For every
document, shared q-grams are counted in overlapping diagonal bands; only bands that reach
the bound are aligned, by edit distance within the band.

Texts are compared as UTF-8 bytes with A-Z folded and every stretch of white space and ASCII
punctuation as one space; an edit is one byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.text_arrays import PUNCTUATION, WHITE_SPACE, buffers, mix, pieces

Q = 12
# Long pieces tell how far a copy was edited; short ones find quotations of part of an item.
PIECE = 200
PIECE_LENGTHS = [200, 80]
EDIT_SHARE = 0.05
# Items searched for at once; bounds the index that a task holds to tens of megabytes.
ITEMS_TOGETHER = 4096
FILTER_BITS = 22

_PLAIN = np.array([32 if (WHITE_SPACE | PUNCTUATION)[b] else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def plain_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in the form that is compared, with their new offsets."""
    folded = _PLAIN[data]
    space = folded == 32
    keep = np.ones(len(folded), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    sums = np.concatenate([[0], np.cumsum(keep)])
    return folded[keep], sums[offsets]


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from every position."""
    count = max(0, len(data) - Q + 1)
    if not count:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    head = np.ndarray(count, "<u8", data, 0, (1,))
    tail = np.ndarray(count, "<u8", data, Q - 8, (1,))
    return mix(head * np.uint64(0x9E3779B97F4A7C15) + tail)


def _starts(size: int, length: int) -> list[int]:
    """Where the pieces of this length start, each half a piece after the one before."""
    return [*range(0, max(1, size - length), length // 2), *([size - length] if size > length else [])]


class PieceIndex:
    """The q-grams of all pieces of a set of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.pieces: list[tuple[int, bytes]] = []
        for item_id, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            whole = plain_texts(data, np.array([0, len(data)]))[0].tobytes().strip()
            if len(whole) >= Q:
                self.pieces += [(item_id, piece) for piece in dict.fromkeys(
                    whole[start:start + length] for length in PIECE_LENGTHS for start in _starts(len(whole), length))]
        self.length = np.array([len(p) for _, p in self.pieces], np.int64)
        self.edits = (self.length * EDIT_SHARE).astype(np.int64)
        # Short pieces allow only as many edits as leave some q-grams untouched.
        self.edits = np.minimum(self.edits, np.maximum(self.length - Q, 0) // Q)
        self.bound = np.maximum(1, self.length - Q + 1 - self.edits * Q)
        grams = [_grams(np.frombuffer(p, np.uint8)) for _, p in self.pieces]
        sizes = [len(g) for g in grams]
        keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.piece = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def regions(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Distinct (text, piece, first diagonal of band) rows whose band reaches the bound."""
        grams = _grams(data)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, grams[at], side) for side in ("left", "right"))
        times = high - low
        hit = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        piece = self.piece[hit]
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + Q <= offsets[text + 1]
        text, piece, diagonal = text[inside], piece[inside], (at - self.place[hit])[inside] + PIECE
        width = self.edits[piece] + 1
        bands = np.concatenate([np.stack([text, piece, (diagonal // width - i) * width], axis=1) for i in (0, 1)])
        bands, counts = np.unique(bands, axis=0, return_counts=True) if len(bands) else (bands, np.zeros(0, np.int64))
        return bands[counts >= self.bound[bands[:, 1]]] - [0, 0, PIECE]


def edits_within(piece: bytes, region: bytes, most: int) -> int | None:
    """Fewest edits that turn ``piece`` into some part of ``region``, or None above ``most``."""
    if piece in region:
        return 0
    text, steps = np.frombuffer(region, np.uint8), np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, byte in enumerate(piece, 1):
        change = np.minimum(row[1:] + 1, row[:-1] + (text != byte))
        row = np.minimum.accumulate(np.concatenate([[i], change]) - steps) + steps
        if row.min() > most:
            return None
    return int(row.min())


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every row with ``leaks``: the (``item_id``, ``edits``) of benchmark items found in it.

    An item counts when it, or any 80-byte piece of a longer one, occurs with at most 5%
    edits; ``edits`` is that of the longest, then closest piece found. NULL texts hold nothing; items that are
    NULL or shorter than 12 bytes are not searched for, as they occur by chance. A column
    named ``leaks`` is replaced. All documents are searched for all items, 4,096 items at a
    time; only those are sent to the tasks.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    blocks = -(-items.count() // ITEMS_TOGETHER)
    out = docs.drop("leaks").withColumn("leaks", F.array().cast("array<struct<item_id: long, edits: int>>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast([(row.id, row.text) for row in rows])
        out = out.mapInArrow(lambda batches, index=index: _find(batches, text, PieceIndex(index.value)), out.schema)
    return out


def _find(batches: Iterator[pa.RecordBatch], text: str, index: PieceIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers(batch.column(text))
        found = {}
        for lo, hi in pieces(offsets):
            body, ends = plain_texts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
            for row, piece, start in index.regions(body, ends):
                item, words = index.pieces[piece]
                most = int(index.edits[piece])
                best = found.setdefault(lo + int(row), {})
                # Of an item's pieces found, the longest and then the closest counts.
                rank = best.get(item, (0, 0))
                if (-len(words), 0) < rank:
                    region = body[max(start - most, ends[row]):min(start + len(words) + 3 * most + 2, ends[row + 1])].tobytes()
                    edits = edits_within(words, region, most)
                    if edits is not None and (-len(words), edits) < rank:
                        best[item] = (-len(words), edits)
        leaks = batch.column("leaks").to_pylist()
        for row, items in found.items():
            leaks[row] = leaks[row] + [{"item_id": i, "edits": e} for i, (_, e) in sorted(items.items())]
        columns = {name: batch.column(name) for name in batch.schema.names}
        yield pa.record_batch(columns | {"leaks": pa.array(leaks, batch.schema.field("leaks").type)})
