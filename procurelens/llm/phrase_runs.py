"""Stretches of text that say the same phrase over and over, and the text with each said once.

A run is a stretch of words that repeats with some smallest period (words that many places apart
are equal), at least three periods and 24 words long, and as long as it can be. Periods are
searched by octave. Boundaries are set so densely that every run of an octave starts a doubled
phrase at one of them; from there the Z-functions of the words after and before the boundary tell
how far the repetition reaches. Words are compared through 64-bit hashes of word sequences.

Long texts are cut into overlapping tiles, larger ones for longer periods. Tiles are solved on
their own, on any machine, and the fragments of a run are then put together per text and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.llm.text_arrays import buffers, mix, pieces

LEAST_WORDS = 24
LEAST_PERIODS = 3
LONG_TEXT = 1 << 15  # characters from which a text is cut into tiles
TILE_WORDS = 4096  # in the smallest tiles, those for the shortest periods
BYTES_AT_ONCE = 1 << 20  # of texts split into words together
PAIRS_AT_ONCE = 1 << 18  # of boundaries and periods compared together

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@lru_cache(maxsize=1)
def _powers(length: int) -> np.ndarray:
    steps = np.full(length, 0x9E3779B97F4A7C15, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=1)
def _least_factors(length: int) -> np.ndarray:
    """The smallest prime factor of every number below ``length`` (itself for primes and 1)."""
    factors = np.arange(length)
    for prime in range(2, int(length**0.5) + 1):
        if factors[prime] == prime:
            multiples = factors[prime * prime::prime]
            multiples[multiples == np.arange(prime * prime, length, prime)] = prime
    return factors


class _Words:
    """A row of word codes whose stretches can be compared in constant time."""

    def __init__(self, codes: np.ndarray):
        self.powers = _powers(1 << int(len(codes)).bit_length())
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)) * self.powers[:len(codes)],
                  out=self.sums[1:])

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` on equal those from the later ``b`` on."""
        return (self.sums[a + length] - self.sums[a]) * self.powers[b - a] == self.sums[b + length] - self.sums[b]

    def doubled(self, end: int, step: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """(boundary, period): phrases of ``low`` to ``high - 1`` words said twice from a multiple of ``step`` on."""
        found, width = [], min(high - low, PAIRS_AT_ONCE)
        for shortest in range(low, high, width):
            periods = np.arange(shortest, min(shortest + width, high))
            for first in range(0, end, step * max(1, PAIRS_AT_ONCE // width)):
                starts = np.arange(first, min(end, first + step * max(1, PAIRS_AT_ONCE // width)), step)
                shape = (len(starts), len(periods))
                middle = as_strided(self.sums[first + shortest:], shape, (8 * step, 8))
                after = as_strided(self.sums[first + 2 * shortest:], shape, (8 * step, 16))
                row, column = np.nonzero((middle - self.sums[starts][:, None]) * self.powers[periods] == after - middle)
                found.append((starts[row], periods[column]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def primitive(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the phrase doubled at ``at`` is not itself a repeated shorter phrase."""
        rest, whole = period.copy(), np.ones(len(at), bool)
        factors = _least_factors(1 << int(period.max(initial=1)).bit_length())
        while (rest > 1).any():
            shorter = period // factors[rest]
            whole &= (rest == 1) | ~self.same(at, at + shorter, 2 * period - shorter)
            rest //= factors[rest]
        return whole

    def reach(self, at: np.ndarray, period: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """How many words before and after ``at`` equal the words one period later."""
        before, after = np.zeros_like(at), np.zeros_like(at)
        step = 1 << int(end).bit_length()
        while step:
            more = np.minimum(before + step, at)
            before = np.where((before + step <= at) & self.same(at - more, at - more + period, more), more, before)
            more = np.minimum(after + step, end - at - period)
            after = np.where((after + step <= end - at - period) & self.same(at, at + period, more), more, after)
            step //= 2
        return before, after


def find_runs(texts: list[np.ndarray], low: int = 1, high: int | None = None) -> tuple[np.ndarray, ...]:
    """Runs with a period from ``low`` to ``high - 1`` in texts given as arrays of word codes.

    Returns text number, start, end and period of each run. Runs of 24 words and three periods
    are all found; shorter ones may be among them.
    """
    order = np.argsort([-len(text) for text in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    longest = int(lengths.max(initial=0))
    high = min(high or longest, longest // LEAST_PERIODS + 1)
    # Between two texts, and after the last, stand codes that occur nowhere else.
    new = max((int(text.max(initial=0)) for text in texts), default=0) + 1
    parts = [part for place, i in enumerate(order) for part in (texts[i], [new + place])]
    words = _Words(np.concatenate([*parts, new + len(texts) + np.arange(2 * high + 16)]).astype(np.int64))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    found = []
    octave = 8
    while low < high:
        # A run has 24 words at least, so boundaries eight words apart do for all shorter periods.
        texts_of_size = int(np.searchsorted(-lengths, -max(LEAST_WORDS, LEAST_PERIODS * low), "right"))
        while octave <= low:
            octave *= 2
        top = min(octave, high)
        if texts_of_size:
            at, period = words.doubled(int(begins[texts_of_size]), max(8, octave // 2), low, top)
            whole = words.primitive(at, period)
            at, period = at[whole], period[whole]
            before, after = words.reach(at, period, int(begins[-1]))
            found.append(np.stack([at - before, at + period + after, period]))
        low = top
    if not found:
        return tuple(np.zeros((4, 0), np.int64))
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    place = np.searchsorted(begins, start, "right") - 1
    return order[place], start - begins[place], end - begins[place], period


def _long_enough(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    return end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)


def _said_once(words: list[bytes], runs: list[dict]) -> str:
    """The words outside runs and those of each run's first period, unless another run repeats them."""
    if runs:
        kept = np.ones(len(words), bool)
        for run in runs:
            kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
        words = [word for word, keep in zip(words, kept.tolist(), strict=True) if keep]
    return b" ".join(words).decode()


def _split(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """The batch in slices of about ``BYTES_AT_ONCE`` of text, each with the words of its rows."""
    texts = pa.compute.struct_field(batch.column("row"), text)
    _, offsets = buffers(texts)
    for first, last in pieces(offsets, BYTES_AT_ONCE):
        yield (batch.slice(first, last - first),
               [(x or "").encode().split() for x in texts.slice(first, last - first).to_pylist()])


def _coded(texts: list[list[bytes]]) -> list[np.ndarray]:
    codes: dict[bytes, int] = {}
    return [np.array([codes.setdefault(word, len(codes)) for word in text], np.int64) for text in texts]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _with_runs(batch: pa.RecordBatch, runs: list[list[dict]], texts: list[list[bytes]]) -> pa.RecordBatch:
    once = [_said_once(words, found) for words, found in zip(texts, runs, strict=True)]
    return pa.record_batch({"row": batch.column("row"), "runs": pa.array(runs, _RUNS), "said_once": pa.array(once, pa.string())})


def find_repeated_phrases(docs: DataFrame, text: str = "text", long_text: int = LONG_TEXT,
                          tile_words: int = TILE_WORDS) -> DataFrame:
    """Every row with ``runs`` and ``said_once``.

    ``runs`` holds each run's first word (from 0), its length and its period in words, by start,
    then period. ``said_once`` holds the words joined by single spaces, without those that any run
    contains after its first period. Words are separated by ASCII white space; letter case counts. A
    NULL or empty text has no runs and an empty ``said_once``. Rows keep all their columns, equal rows
    get equal results, and columns already named ``runs`` or ``said_once`` are replaced. Texts of
    ``long_text`` characters and more are cut into tiles of ``tile_words`` words and more; neither
    number changes the result.
    """
    docs = docs.drop("runs", "said_once")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    body = F.coalesce(F.col("row")[text], F.lit(""))
    schema = rows.select("row", F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("said_once")).schema

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _split(batch, text):
                runs: list[list[dict]] = [[] for _ in words]
                number, start, end, period = find_runs(_coded(words))
                keep = _long_enough(start, end, period)
                for i, s, e, p in zip(*(x[keep].tolist() for x in (number, start, end, period)), strict=True):
                    runs[i].append({"start": s, "length": e - s, "period": p})
                yield _with_runs(part, runs, words)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _split(batch, text):
                yield _with_runs(part, [x or [] for x in part.column("runs").to_pylist()], words)

    short = rows.where(F.length(body) < long_text).mapInArrow(solve, schema)
    long = rows.where(F.length(body) >= long_text).withColumn("key", F.sha2(body, 256))
    # Copies of a text are solved once.
    runs = runs_of_long_texts(long.select("key", body.alias("text")).dropDuplicates(["key"]), tile_words)
    return (short.unionByName(long.join(runs, "key", "left").select("row", "runs").mapInArrow(collapse, schema))
            .select("row.*", "runs", "said_once"))


def tiles(words: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(lowest and highest period searched, first word, end) of every tile of a text, the smallest of ``size`` words.

    Neighbours share three of the longest periods, so that each stretch that makes a run lies
    whole in some tile.
    """
    low = 1
    while LEAST_PERIODS * low <= words:
        start = 0
        while True:
            yield low, size // 8 - 1, start, min(start + size, words)
            if start + size >= words:
                break
            start += size - LEAST_PERIODS * size // 8
        low, size = size // 8, 2 * size


def runs_of_long_texts(texts: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """(``key``, ``runs``) of the texts that have runs; ``texts`` holds each ``key`` once."""
    tile_schema = pa.schema([("key", pa.string()), ("low", pa.int64()), ("high", pa.int64()), ("start", pa.int64()),
                             ("width", pa.int64()), ("codes", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                [codes] = _coded([text.as_py().encode().split()])
                codes = codes.astype(np.uint16 if codes.max(initial=0) < 1 << 16 else np.uint32)
                yield pa.RecordBatch.from_pylist(
                    [{"key": key, "low": low, "high": high, "start": start, "width": codes.itemsize, "codes": codes[start:end].tobytes()}
                     for low, high, start, end in tiles(len(codes), tile_words)], tile_schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                codes = np.frombuffer(tile["codes"], f"u{tile['width']}").astype(np.int64)
                _, start, end, period = find_runs([codes], tile["low"], tile["high"] + 1)
                yield pa.record_batch([pa.array([tile["key"]] * len(start), pa.string()), pa.array(period),
                                       pa.array(start + tile["start"]), pa.array(end + tile["start"])],
                                      ["key", "period", "start", "end"])

    fragments = (texts.mapInArrow(cut, "key string, low long, high long, start long, width long, codes binary")
                 .repartition("key", "low", "start").mapInArrow(solve, "key string, period long, start long, end long"))
    # Two runs of one period share fewer words than the period; fragments of one run share more.
    along = Window.partitionBy("key", "period").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.coalesce(reached, F.lit(-1)) < F.col("start") + F.col("period")).cast("long")
    length = F.max("end") - F.min("start")
    return (fragments.withColumn("begins", begins).withColumn("run", F.sum("begins").over(along))
            .groupBy("key", "period", "run").agg(F.min("start").alias("start"), length.alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))
