"""The operators applied to the tables of a folder, each as (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import (benchmark_leaks, language_model, line_labels, mixing,
                             near_duplicates, page_text, quality, sharding, top_vectors, url_rules)

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
SOURCE_WEIGHTS = [3, 1, 2]
GOOD_SCORE = 0.7


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mixture of 1.5 times all words, sources weighing 3, 1, 2 in turn."""
    mixed = mixing.mix_sources(read(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "copies", "places")


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(read(spark, tables_dir, "documents")).select("doc_id", "class_id")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, "url", rules).select("page_id", "host", "path", "rule", "verdict")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of near-equal bytes."""
    docs = read(spark, tables_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    docs = sharding.shard_documents(docs, shards=40)
    return docs.select("doc_id", "size", "text_crc32",
                       F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                       F.lit(None).cast("int").alias("grown_shard"))


def _remainder(doc_id: str, divisor: int):
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(divisor))


def quality_model(docs: DataFrame, labels: DataFrame) -> dict:
    """The quality model, fitted without the quarter of documents held out for testing."""
    return quality.fit_quality(docs, labels.where(_remainder("doc_id", 4) != 2))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    docs = read(spark, tables_dir, "documents")
    model = quality_model(docs, read(spark, tables_dir, "labels"))
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    return (quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = page_text.extract_main_text(read(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, by inner product, of every vector whose id is divisible by 100."""
    return top_vectors.top_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the edits of the closest match."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    marked = benchmark_leaks.mark_leaks(docs, read(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out of training."""
    return language_model.score_documents(read(spark, tables_dir, "documents"), _remainder("doc_id", 7) == 2)


def ruled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts for the quality rules, and whether it stays."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    ruled = line_labels.apply_rules(docs, quality_model(docs, read(spark, tables_dir, "labels")))
    return ruled.drop("text")
