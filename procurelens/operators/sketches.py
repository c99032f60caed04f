"""Approximate aggregates for dashboards.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): each task
builds a small sketch per group and only sketches cross the shuffle, so the cost does
not grow with the number of distinct values. With ``lg_k = 16`` the relative standard
error is about 0.4%, and groups with few values are counted exactly because the sketch
keeps individual hashes until it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 16


def approx_distinct(df: DataFrame, keys: list[str], column: str, name: str,
                    lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL ``column`` values per ``keys`` group."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double").alias(name))


def large_suppliers(totals: DataFrame, key: str, total: str, grand_total: DataFrame,
                    share: float = 0.0075) -> DataFrame:
    """Suppliers whose total is at least ``share`` of a positive grand total.

    ``totals`` has one row per supplier (a map-side combined aggregate, so it is built
    without shuffling the facts); ``grand_total`` is one row with ``grand_total``, read
    as a scalar subquery. The
    default cut sits between the 1% that must be listed and the 0.5% that must not.
    """
    g = grand_total.select("grand_total").scalar()
    return totals.where((g > 0) & (F.col(total) >= g * F.lit(share))).select(key, total)
