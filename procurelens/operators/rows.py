"""Row-level table operators: stacking, repeated deliveries, profiles, samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.text import is_padded, is_space_only


# The bits in which ``may_match`` marks keys, and how many of them one row of its lookup holds.
KEY_BITS, ROW_BITS = 1 << 26, 1 << 15


def stack_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both tables matched by column name; a missing column is NULL."""
    return first.unionByName(second, allowMissingColumns=True)


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) occurring twice or more."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) >= 2))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(len(df.columns)).cast("long").alias("columns"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def blank_name_counts(df: DataFrame, name: str, source: str) -> DataFrame:
    """Rows of one source whose supplier name is NULL, empty, only space or padded."""
    c = F.col(name)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).alias("null_rows"),
        F.count_if(c == "").alias("empty_rows"),
        F.count_if(F.coalesce(is_space_only(c), F.lit(False))).alias("space_rows"),
        F.count_if(F.coalesce(is_padded(c), F.lit(False))).alias("padded_rows"),
    ).select(F.lit(source).alias("source"), "*")


def ordered_sample(df: DataFrame, first: str, n: int) -> DataFrame:
    """The first ``n`` rows ordered by ``first`` then every other column, NULLs last."""
    keys = [F.col(first).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in df.columns if c != first]
    return df.orderBy(*keys).limit(n)


def sort_rows(df: DataFrame, key: str, descending: bool = False) -> DataFrame:
    """Rows ordered by one column, NULLs last; a range-partitioned global sort."""
    c = F.col(key)
    return df.orderBy(c.desc_nulls_last() if descending else c.asc_nulls_last())


def may_match(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` occur in ``other``, and a few whose keys only share a bit with one.

    Meant for rows that an aggregation by ``keys`` would shuffle although a later join with ``other``
    drops them. The keys of ``other`` are marked in a bitmap of at most 8 MB, however many
    they are, so ``df`` stays where it is. The more keys, the more other rows pass.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(KEY_BITS))
    part, place = F.floor(bit / ROW_BITS).cast("int"), bit % ROW_BITS
    marked = other.select(part.alias("_marked_part"), place.alias("_place")).groupBy("_marked_part").agg(
        F.bitmap_construct_agg("_place").alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return df.join(F.broadcast(marked), (part == F.col("_marked_part")) & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_semi")
