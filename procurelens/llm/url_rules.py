"""Allow and block rules for URLs, looked up in a sorted array of rule digests.

A rule is a host, a path and a verdict. It fits a URL when the URL's host is the rule's
host or a subdomain of it and the URL's path starts with the rule's path; of all rules that
fit, the longest (host and path together, then host) decides.

The digests (64-bit xxhash of host + path) are sorted and written to files that every
executor gets once and memory-maps, so its Python workers share one copy. Each URL probes
its host suffixes and path prefixes by binary search over the whole batch, and the stored
rule text confirms every hit, so a digest collision cannot decide.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_url_parts(df: DataFrame, url: str) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for NULL or without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return df.withColumns({"host": F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER),
                           "path": F.regexp_extract(text, parts, 2)})


def _write_index(rules: list[tuple[str, str]]) -> str:
    """Write the sorted digests and the rule texts in their order; returns the file stem."""
    texts = [rule.encode() for rule, _ in rules]
    digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
    order = np.argsort(digests, kind="stable")
    stem = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="url-rules-")), uuid.uuid4().hex)
    np.save(f"{stem}-digests.npy", digests[order])
    np.save(f"{stem}-ends.npy", np.cumsum([0, *(len(texts[i]) for i in order)]))
    np.save(f"{stem}-texts.npy", np.frombuffer(b"".join(texts[i] for i in order) or b"\0", np.uint8))
    np.save(f"{stem}-verdicts.npy", np.array([rules[i][1] for i in order]))
    return stem


PARTS = ("digests", "ends", "texts", "verdicts")


def judge_urls(df: DataFrame, url: str, rules: DataFrame, default: str = "allow",
               rules_per_index: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host + path of the deciding rule, or NULL) and ``verdict``.

    ``rules`` has string columns ``host``, ``path`` and ``verdict``; NULL counts as empty, a
    repeated rule takes its first verdict in text order, and URLs without a fitting rule get
    ``default``. Rows and other columns stay as they are; columns of the four names are
    replaced. Select the columns needed before the call, as rows pass through Python.

    Rules are indexed ``rules_per_index`` at a time (about 60 MB), one after the other over
    the same rows, so the list may outgrow memory.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    text = F.concat(F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER), F.coalesce("path", F.lit("")))
    unique = (rules.select(text.alias("rule"), "verdict", F.length(F.coalesce("path", F.lit(""))).alias("n"))
              .groupBy("rule").agg(F.min("verdict").alias("verdict"), F.first("n").alias("n")))
    lengths = [row.n for row in unique.select("n").distinct().collect()]
    indexes = -(-unique.count() // rules_per_index)
    out = with_url_parts(df.drop("rule", "verdict"), url).withColumns(
        {"rule": F.lit(None).cast("string"), "verdict": F.lit(default), "_rule_host": F.lit(0)})
    for part in range(indexes):
        some = unique.where(F.pmod(F.xxhash64("rule"), F.lit(indexes)) == part)
        stem = _write_index([(row.rule, row.verdict) for row in some.collect()])
        for name in PARTS:
            context.addFile(f"{stem}-{name}.npy")
        out = out.mapInArrow(_prober(os.path.basename(stem), lengths), out.schema)
    return out.drop("_rule_host")


def _prober(stem: str, lengths: list[int]):
    """Function that improves ``rule`` and ``verdict`` of each batch from one index."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, ends, texts, verdicts = (np.load(SparkFiles.get(f"{stem}-{name}.npy"), mmap_mode="r") for name in PARTS)
        for batch in batches:
            keys, rows, ranks = [], [], []
            for row, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                while host:
                    for n in lengths:
                        if n <= len(path):
                            keys.append(f"{host}{path[:n]}".encode())
                            rows.append(row)
                            ranks.append((len(host) + n, len(host)))
                    host = host.partition(".")[2]
            wanted = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
            places = np.searchsorted(digests, wanted)
            found = np.flatnonzero((places < len(digests)) & (digests[np.minimum(places, len(digests) - 1)] == wanted)) if len(digests) else []
            rule, verdict, hosts = (batch.column(c).to_pylist() for c in ("rule", "verdict", "_rule_host"))
            best = {}
            for i in found:
                at = int(places[i])
                while at < len(digests) and digests[at] == wanted[i]:
                    if texts[ends[at]:ends[at + 1]].tobytes() == keys[i] and ranks[i] > best.get(rows[i], (len(rule[rows[i]] or ""), hosts[rows[i]])):
                        best[rows[i]] = ranks[i]
                        rule[rows[i]], verdict[rows[i]] = keys[i].decode(), str(verdicts[at])
                        hosts[rows[i]] = ranks[i][1]
                    at += 1
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.record_batch(columns | {"rule": pa.array(rule, pa.string()), "verdict": pa.array(verdict, pa.string()),
                                             "_rule_host": pa.array(hosts, pa.int32())})
    return probe
