"""Named catalog tables: reading inputs by name and replacing published tables.

A published table is an external Parquet table. Each run writes a folder of its own with Spark's
writer and, once all of it is written, lets the name read that folder. Whoever reads by name finds
one whole copy at any time: a run that stops half-way changes nothing, and the next one starts
afresh. No earlier file is deleted, so readers of the copy before finish undisturbed; folders
that no name reads any more can be removed by whoever manages the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from procurelens.sources.tables import INPUT_SCHEMAS, conform, require_columns, table_path


def name_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the catalog table ``name`` read the Parquet data under ``path``.

    A table whose files the catalog itself owns is never taken over: that raises ``ValueError``.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            return
        spark.sql(f"DROP TABLE {name}")  # of an external table this forgets the name and keeps the files
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def name_inputs(spark: SparkSession, root: str, names: list[str] | None = None) -> None:
    """Enter the Parquet datasets of a tables folder in the catalog, each under its own name."""
    for name in names or INPUT_SCHEMAS:
        path = table_path(root, name)
        name_table(spark, name, path, spark.read.parquet(path).schema)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Read an input by its catalog name, checked and projected to its declared columns."""
    return require_columns(spark.table(name), INPUT_SCHEMAS[name.split(".")[-1]], name)


def write_new(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write ``df`` with the columns and types of ``schema`` to the new folder ``path``; the written rows."""
    conform(df, schema).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def publish(df: DataFrame, name: str, path: str, schema: StructType) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and let ``name`` read it; the published table."""
    write_new(df, path, schema)
    name_table(df.sparkSession, name, path, schema)
    return df.sparkSession.table(name)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its type and how many of its values are not NULL."""
    parts = []
    for target, df in tables.items():
        counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(df.schema)])
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col(f"c{i}").alias("filled")) for i, f in enumerate(df.schema)])
        parts.append(counts.select(F.lit(target).alias("target"), F.inline(columns)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
