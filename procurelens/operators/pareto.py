"""Pareto cut: the suppliers that together make up the top share of a total.

A supplier's weight is its summed amount or its row count. Its share is weight over the
grand total times 100, rounded half-to-even to ``digits`` decimals. Suppliers are ordered
by weight descending, then key ascending, and the rounded shares are accumulated. A
supplier is kept when its share is positive and the running share is at most the
threshold, so the supplier that crosses the threshold and every later one are dropped.

The running share needs a global order. Instead of one window over every supplier on a
single task, suppliers are put in buckets by a monotone function of their rounded share
(the sign and the binary magnitude of the integer share units), so that every bucket
holds a contiguous stretch of the global order. Each bucket is sorted on its own task,
and the units of all earlier buckets come from a tiny per-bucket aggregate. Suppliers
whose share rounds to zero add nothing to the running share, so they are spread over
many small window partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.amounts import share_units

_GRAND = "_grand_total"  # the grand total, a scalar subquery evaluated once
_UNITS = "_units"
_BUCKET = "_bucket"

# Bucket order along the global order: buckets before the zero-share suppliers,
# the zero-share suppliers, buckets after them.
_FRONT, _ZERO, _BACK = 100, 200, 300
ZERO_SPREAD = 1024
# Join keys over which the facts of one supplier are dealt.
JOIN_SPREAD = 16


def supplier_weights(facts: DataFrame, key: str, amount: str | None = None,
                     name: str = "weight") -> DataFrame:
    """One row per ``key`` value, NULL included: summed ``amount`` (0 if none) or row count."""
    agg = (F.coalesce(F.sum(amount), F.lit(0)) if amount else F.count(F.lit(1)))
    return facts.groupBy(key).agg(agg.alias(name))


def pareto_cut(weights: DataFrame, key: str, weight: str = "weight",
               threshold: float = 90.0, digits: int = 4,
               null_in_total: bool = False) -> DataFrame:
    """Share, running share and keep flag for every non-NULL ``key`` of ``weights``.

    ``weights`` has one row per key value (see ``supplier_weights``). The grand total is
    the sum of all weights; the weight of the NULL key counts in it only when
    ``null_in_total`` is set. Returns ``key``, ``weight``, ``share``, ``running_share``
    and ``kept``; share and running share are NULL when the grand total is 0.
    """
    scale = 10 ** digits
    limit = int(round(threshold * scale))
    named = F.col(key).isNotNull()
    # Conditional sums and a late NULL-key filter keep every use of ``weights`` on the
    # same plan, so the weights are aggregated once and the shuffle is reused.
    counted = F.col(weight) if null_in_total else F.when(named, F.col(weight))
    grand = weights.agg(F.coalesce(F.sum(counted), F.lit(0))).scalar()

    units = F.col(_UNITS)
    sign = F.signum(F.col(_GRAND).cast("double")).cast("long")
    magnitude = F.floor(F.log2(F.abs(units).cast("double")))
    bucket = (F.when(units.isNull(), F.lit(None))
               .when(units * sign > 0, F.lit(_FRONT) - magnitude)
               .when(units == 0, F.lit(_ZERO))
               .otherwise(F.lit(_BACK) + magnitude))
    rows = (weights.withColumn(_GRAND, grand)
            .withColumn(_UNITS, F.when(named, share_units(F.col(weight), F.col(_GRAND), digits)))
            .withColumn(_BUCKET, bucket.cast("int"))
            .drop(_GRAND))

    # Units per bucket, at most 2 x 64 magnitudes plus the zero bucket, gathered into one
    # small array; each row adds up the buckets before its own.
    per_bucket = (rows.where(F.col(_BUCKET).isNotNull())
                  .groupBy(_BUCKET).agg(F.sum(_UNITS).alias("units"))
                  .agg(F.collect_list(F.struct(F.col(_BUCKET).alias("bucket"), "units")))
                  .scalar())
    offset = F.aggregate(F.filter(F.col("_buckets"), lambda b: b["bucket"] < F.col(_BUCKET)),
                         F.lit(0).cast("long"), lambda acc, b: acc + b["units"])

    # Zero-share suppliers add nothing to the running share, so their order does not
    # matter: spreading them over many window partitions keeps a long tail of tiny
    # suppliers from landing on one task.
    flat = F.col(_BUCKET).isNull() | (F.col(_BUCKET) == _ZERO)
    spread = F.when(flat, F.pmod(F.hash(F.col(key)), F.lit(ZERO_SPREAD))).otherwise(F.lit(0))
    in_bucket = (Window.partitionBy(_BUCKET, "_spread")
                 .orderBy(F.col(weight).desc(), F.col(key).asc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.col("_offset") + F.sum(_UNITS).over(in_bucket)
    # The NULL key is dropped after the window, where the filter cannot travel down
    # into the weights and split them into two aggregations.
    return (rows.withColumn("_buckets", per_bucket)
            .withColumns({"_offset": F.when(F.col(_BUCKET).isNotNull(), offset), "_spread": spread})
            .drop("_buckets")
            .select(
                key,
                weight,
                (units / F.lit(float(scale))).alias("share"),
                (running / F.lit(float(scale))).alias("running_share"),
                F.coalesce((units > 0) & (running <= F.lit(limit)), F.lit(False)).alias("kept"))
            .where(named))


def spread_join(facts: DataFrame, lookup: DataFrame, key: str, by: list[str], how: str = "inner") -> DataFrame:
    """Join facts to a small table on ``key`` without gathering a frequent key's facts on one task.

    The facts of a key are dealt over ``JOIN_SPREAD`` join keys by a hash of the columns ``by``, and
    each row of ``lookup`` stands under all of them, so every fact meets the same rows as in a plain join.
    """
    dealt = facts.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(JOIN_SPREAD)).cast("int"))
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SPREAD - 1))))
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def kept_shares(cut: DataFrame, key: str, share_name: str) -> DataFrame:
    """The kept suppliers of ``cut`` with their share as ``share_name``."""
    return cut.where("kept").select(key, F.col("share").alias(share_name))
