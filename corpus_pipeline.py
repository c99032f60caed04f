"""From raw documents to shards of a training corpus.

Each stage takes the documents that the one before kept and applies one operator of
``procurelens.llm``: low-quality texts go, one document of each near-duplicate group stays,
documents quoting benchmark items go, sources are mixed to their target weights (documents
may then occur twice), and the result is dealt to shards. Stages are written as Parquet and read
again, so a failed run repeats no finished stage and no plan spans two of them.

Every function takes ``(spark, docs, sf_dir)``; ``sf_dir`` holds the labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import benchmark_leaks, mixing, near_duplicates, quality, sharding
from procurelens.llm.queries import GOOD_SCORE, SOURCE_WEIGHTS, quality_model, read
from procurelens.session import materialize

SHARDS = 40


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    model = quality_model(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where(F.col("score") >= GOOD_SCORE).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    marked = benchmark_leaks.mark_leaks(docs, read(spark, sf_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: each document as often as its source's target asks for."""
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS)
    return mixed.withColumn("_place", F.explode("places")).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard and its slot in the shard."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
