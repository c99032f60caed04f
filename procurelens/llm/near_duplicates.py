"""Near-duplicate documents by weighted MinHash.

Each text is the weighted set of its five-word shingles: a shingle weighs its count in the
text times its inverse document frequency. Improved consistent weighted sampling draws 64
samples from the set; two texts draw the same sample with a probability equal to their
weighted Jaccard similarity. Samples are hashed in 16 bands of 4, texts sharing a band are
candidates unless far too few of their 64 samples agree, and the similarity of candidates is then computed exactly from their texts.

Words are runs of characters other than white space and ASCII punctuation, A-Z folded. A
text of fewer than five words is one shingle; a text without words equals only texts of the
same characters, NULL counting as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from procurelens.llm.grouping import broadcast_if_small, group_similar
from procurelens.llm.text_arrays import (PUNCTUATION, WHITE_SPACE, buffers, mix, pieces,
                                         span_hashes, word_spans)
from procurelens.session import materialize

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 16, 4
# A sketch keeps one byte of each sample, eight to a long.
SKETCH_LONGS = BANDS * BAND_SAMPLES // 8
# Document frequencies are counted in this many hashed cells, over all documents.
FREQUENCY_CELLS = 1 << 18
# How far a shingle unique to one text outweighs one found in every text.
RARITY = 0.2

_WORDS = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_KEY = np.uint64(2**48 - 1)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct (text index << 48 | 48-bit shingle hash) and each one's count."""
    starts, ends, first = word_spans(data, offsets, WHITE_SPACE | PUNCTUATION)
    counts = np.diff(first)
    words = np.concatenate([span_hashes(data, starts, ends), np.zeros(SHINGLE_WORDS, np.uint64)])
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(text))
    hashes = np.zeros(len(text), np.uint64)
    for i in range(SHINGLE_WORDS):
        hashes += np.where(left > i, words[i:i + len(text)], np.uint64(0)) * _WORDS[i]
    whole = (left >= SHINGLE_WORDS) | (np.arange(len(text)) == first[text])
    wordless = np.flatnonzero(counts == 0)
    raw = span_hashes(data, offsets[wordless], offsets[wordless + 1])
    keys = np.concatenate([text[whole], wordless]).astype(np.uint64) << np.uint64(48)
    keys |= mix(np.concatenate([hashes[whole], raw])) & _KEY
    return np.unique(keys, return_counts=True)


def _cells(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)


def shingle_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """Weight factor of each frequency cell: 1 for shingles in all texts, 1 + RARITY for unique ones.

    Counts every document. Tasks send one packed block of counts per 4,096 cells, so what
    is shuffled and the result (1 MB) do not grow with the texts.
    """
    block = 4096

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FREQUENCY_CELLS, np.int64), 0
        for batch in batches:
            data, offsets = buffers(batch.column(0))
            rows += batch.num_rows
            for lo, hi in pieces(offsets):
                keys, _ = _shingles(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                total += np.bincount(_cells(keys), minlength=FREQUENCY_CELLS)
        if rows:
            parts = [part.tobytes() for part in total.astype(np.int32).reshape(-1, block)]
            yield pa.record_batch({"block": pa.array(range(len(parts)), pa.int32()),
                                   "counts": parts, "texts": [rows] * len(parts)})

    def add(key: tuple, parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int32).astype(np.int64) for x in parts["counts"].to_pylist())
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "counts": [total.tobytes()],
                         "texts": [sum(parts["texts"].to_pylist())]})

    schema = "block int, counts binary, texts long"
    rows = (docs.select(text).mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema)
            .orderBy("block").collect())
    if not rows:
        return np.ones(FREQUENCY_CELLS, np.float32)
    counts = np.concatenate([np.frombuffer(row.counts, np.int64) for row in rows]).astype(float)
    texts = rows[0].texts
    own = np.clip(counts - np.median(counts), 1, texts)  # less what rare shingles add to each cell
    return (1 + RARITY * np.log(texts / own) / max(np.log(texts), 1)).astype(np.float32)


def _gamma_quantiles(steps: int) -> np.ndarray:
    """Quantiles of Gamma(2, 1), whose distribution function is 1 - (1 + x) exp(-x)."""
    grid = np.linspace(0, 30, 300_001)
    return np.interp((np.arange(steps) + 0.5) / steps, 1 - (1 + grid) * np.exp(-grid), grid)


def _band_keys(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Consistent weighted samples of each text: one key per band, then the longs of the sketch."""
    gamma = _gamma_quantiles(1 << 16).astype(np.float32)
    log_gamma = np.log(gamma)
    log_weight = np.log(weights).astype(np.float32)
    firsts = np.flatnonzero(np.diff(keys >> np.uint64(48), prepend=np.uint64(2**63)))
    low, shingle = np.uint64(0xFFFF), mix(keys & _KEY)
    seeds = np.random.default_rng(17).integers(1, 2**63, BANDS * BAND_SAMPLES, dtype=np.uint64) | np.uint64(1)
    bands = np.zeros((BANDS + SKETCH_LONGS, len(firsts)), np.uint64)
    for i, seed in enumerate(seeds):
        draw = mix(shingle * seed)
        r = gamma[draw & low]
        shift = ((draw >> np.uint64(32)) & low).astype(np.float32) / np.float32(65536)
        t = np.floor(log_weight / r + shift)
        rank = log_gamma[(draw >> np.uint64(16)) & low] - r * (t - shift + 1) + np.float32(64)
        sample = np.maximum(rank, 0).view(np.uint32).astype(np.uint64) << np.uint64(32)
        sample |= mix(draw + t.astype(np.int64).view(np.uint64)) >> np.uint64(32)
        drawn = np.minimum.reduceat(sample, firsts)
        bands[i // BAND_SAMPLES] = mix(bands[i // BAND_SAMPLES] * seed + drawn + np.uint64(i))
        bands[BANDS + i // 8] |= (mix(drawn) & np.uint64(255)) << np.uint64(8 * (i % 8))
    return bands


def band_keys(docs: DataFrame, text: str, rarity: Broadcast) -> DataFrame:
    """``docs`` (columns other than ``text`` pass through) with ``bands``, an array of keys and then the sketch."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(text))
            bands = [np.zeros((BANDS + SKETCH_LONGS, 0), np.uint64)]
            for lo, hi in pieces(offsets):
                keys, counts = _shingles(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                bands.append(_band_keys(keys, counts * rarity.value[_cells(keys)]))
            flat = pa.array(np.concatenate(bands, axis=1).T.ravel().view(np.int64))
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * (BANDS + SKETCH_LONGS), flat)
            kept = {name: batch.column(name) for name in batch.schema.names if name != text}
            yield pa.record_batch(kept | {"bands": lists})

    schema = docs.drop(text).schema.add("bands", ArrayType(LongType()))
    return docs.mapInArrow(sample, schema)


def differing_samples(one: Column, other: Column) -> Column:
    """Number of samples in which two sketches differ."""
    total = F.lit(0)
    for i in range(SKETCH_LONGS):
        bits = one[i].bitwiseXOR(other[i])
        for shift in (4, 2, 1):  # gathers each byte's bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        total += F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return total


def weighted_shingles(texts: DataFrame, rarity: Broadcast) -> DataFrame:
    """One row per text (``id``) and distinct shingle: ``key``, ``weight`` and the text's ``total`` weight."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            ids = batch.column("id").to_numpy()
            for lo, hi in pieces(offsets):
                keys, counts = _shingles(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                text = (keys >> np.uint64(48)).astype(np.int64)
                weights = counts * rarity.value[_cells(keys)].astype(float)
                yield pa.record_batch({"id": ids[lo + text], "key": (keys & _KEY).view(np.int64), "weight": weights,
                                       "total": np.bincount(text, weights, hi - lo)[text]})

    return texts.select("id", "text").mapInArrow(weigh, "id long, key long, weight double, total double")


def pairs_by_rare_shingles(members: DataFrame, shingles: DataFrame, similarity: float,
                           likely: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs (``a``, ``b``) of ``members`` of different groups that can reach this similarity.

    Each text lists its shingles by the number of members that have them, rare ones first.
    What two texts share lies at or after their first common shingle, so both must still have
    enough weight left there. A text with too many shingles of its own thus meets nobody,
    however crowded its neighbourhood is. No pair of this similarity is lost.
    """
    shared = shingles.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    onward = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("key"))
    keys = (shingles.join(shared, "key").withColumn("left", F.sum("weight").over(onward) + 1e-6)
            .where(F.col("left") >= F.col("total") * similarity).select("id", "key", "left", "total")
            .join(members, "id"))
    keys = materialize(keys, "rare-shingles")
    # The largest group of a shingle is only compared with the others, never with itself.
    largest = (keys.groupBy("key", "group").count().groupBy("key")
               .agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select("key", "largest"))
    few = keys.join(largest, "key").where(F.col("group") != F.col("largest"))
    one, other = few.alias("one"), keys.alias("other")
    enough = (F.col("one.total") + F.col("other.total")) * (similarity / (1 + similarity))
    met = one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.group") != F.col("other.group"))
                   & ((F.col("one.id") > F.col("other.id")) | (F.col("other.group") == F.col("one.largest")))
                   & (F.least("one.left", "other.left") >= enough) & likely(F.col("one.mark"), F.col("other.mark")))
    return met.select(F.greatest("one.id", "other.id").alias("a"), F.least("one.id", "other.id").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, rarity: Broadcast, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``, ``text_a``, ``text_b``) of at least this weighted Jaccard similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data_a, offsets_a), (data_b, offsets_b) = buffers(batch.column("text_a")), buffers(batch.column("text_b"))
            keep = np.zeros(batch.num_rows, bool)
            for lo, hi in pieces(offsets_a + offsets_b):
                keys, weights = [], []
                for data, offsets in ((data_a, offsets_a), (data_b, offsets_b)):
                    key, count = _shingles(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                    keys.append(key)
                    weights.append(count * rarity.value[_cells(key)].astype(float))
                total = sum(np.bincount((k >> np.uint64(48)).astype(np.int64), w, hi - lo)
                            for k, w in zip(keys, weights, strict=True))
                common, at_a, at_b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
                both = np.bincount((common >> np.uint64(48)).astype(np.int64),
                                   np.minimum(weights[0][at_a], weights[1][at_b]), hi - lo)
                keep[lo:hi] = both >= similarity * (total - both) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           similarity: float = 0.8) -> DataFrame:
    """The class of every document: one row per input row.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text, NULL as empty), ``class_id``
    (smallest doc_id of the class; NULL if all are) and ``class_hash``, the text hash of
    the class's first document. Texts of equal hash are copies and are compared as one.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rarity = spark.sparkContext.broadcast(shingle_rarity(docs, text))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("text_hash"))
    rows = materialize(band_keys(rows, "text", rarity), "bands")
    items = materialize(rows.select(F.col("text_hash").alias("id"), F.slice("bands", 1, BANDS).alias("keys"),
                                    F.slice("bands", BANDS + 1, SKETCH_LONGS).alias("mark"))
                        .dropDuplicates(["id"]), "distinct-texts")
    # Four standard deviations above what two texts of just this similarity differ in.
    samples = BANDS * BAND_SAMPLES
    most = samples * (1 - similarity) + 4 * (samples * similarity * (1 - similarity)) ** 0.5 + 1

    def enough_alike(one: Column, other: Column) -> Column:
        return differing_samples(one, other) <= most

    def texts_of(wanted: DataFrame) -> DataFrame:
        first = rows.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
        sources = broadcast_if_small(materialize(
            first.join(wanted, F.col("id") == F.col("text_hash"))
            .select(F.col("id").alias("source"), F.col("first_id").alias("source_id")), "candidates"))
        texts = (docs.select(F.col(doc_id).alias("first_id"), body.alias("text"), F.xxhash64(body).alias("id"))
                 .join(sources, (F.col("id") == F.col("source")) & F.col("first_id").eqNullSafe(F.col("source_id")))
                 .select("id", "text").dropDuplicates(["id"]))
        return materialize(texts, "candidate-texts")

    def verify(pairs: DataFrame) -> DataFrame:
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        sides = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
        return similar_pairs(sides, rarity, similarity)

    def among(members: DataFrame) -> DataFrame:
        shingles = materialize(weighted_shingles(texts_of(members.select("id")), rarity), "shingles")
        return pairs_by_rare_shingles(members, shingles, similarity, enough_alike)

    groups = group_similar(items, verify, enough_alike, among).withColumnRenamed("id", "text_hash")
    texts = (rows.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
             .join(groups, "text_hash", "left").withColumn("group", F.coalesce("group", "text_hash")))
    heads = texts.groupBy("group").agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_hash")).alias("head"))
    classes = texts.join(heads, "group").select(
        "text_hash", F.col("head.first_id").alias("class_id"), F.col("head.text_hash").alias("class_hash"))
    return rows.select("doc_id", "text_hash").join(classes, "text_hash").select(
        "doc_id", "text_hash", "class_id", "class_hash")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         similarity: float = 0.8) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest ``doc_id``.

    Repeated rows of that document count as copies; one stays. Columns are unchanged.
    """
    classes = near_duplicate_classes(docs, doc_id, text, similarity)
    kept = classes.select(F.col("class_id").alias("_class_id"), F.col("class_hash").alias("_class_hash")).distinct()
    body = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    marked = docs.withColumns({"_text_hash": body, "_kept_id": F.col(doc_id)})
    return (marked.join(kept, (F.col("_text_hash") == F.col("_class_hash"))
                        & F.col("_kept_id").eqNullSafe(F.col("_class_id")), "left_semi")
            .dropDuplicates(["_text_hash", "_kept_id"]).drop("_text_hash", "_kept_id"))
