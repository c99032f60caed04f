"""Exchange rates and the month-end as-of conversion of PO lines.

A rate holds from its effective date until the next effective date of the same
currency. A PO line is valued with the latest rate of its currency dated on or before
the last day of its creation month (at the creation time of day), or with the newest
rate when the line has no creation date. Lines in USD, in no currency, or with an
amount not above zero are not converted. An eligible line without any rate is valued
at 0.0.

The as-of lookup is an equi-join: every bounded rate interval is listed under each
calendar month it touches, so a line finds its interval by (currency, month of its
cutoff) plus a range check among the few intervals of that month. Open-ended (newest)
rates form a second lookup with one row per currency. Both lookups grow with the
number of rates, not with the PO lines, so the lines are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.dates import month_end_cutoff, month_start

DOMESTIC_CURRENCY = "USD"


def rate_intervals(rates: DataFrame) -> DataFrame:
    """One row per dated (currency, effective date): the highest multiplier and ``valid_to``.

    ``valid_to`` is the next effective date of the currency, NULL for the newest.
    Undated rates are ignored. The interval is ``EFFDT`` inclusive to ``valid_to`` exclusive.
    """
    per_date = (rates.where(F.col("EFFDT").isNotNull())
                .groupBy("FROM_CUR", "EFFDT").agg(F.max("RATE_MULT").alias("RATE_MULT")))
    following = Window.partitionBy("FROM_CUR").orderBy("EFFDT")
    return per_date.select("FROM_CUR", "EFFDT",
                           F.lead("EFFDT").over(following).alias("valid_to"), "RATE_MULT")


def latest_rates(rates: DataFrame) -> DataFrame:
    """The newest rate of each currency (ties to the highest multiplier)."""
    return rate_intervals(rates).where(F.col("valid_to").isNull()).select("FROM_CUR", "EFFDT", "RATE_MULT")


def fx_eligible(currency: Column, amount: Column) -> Column:
    """True when the line needs conversion: a foreign currency and an amount above zero."""
    return F.coalesce(currency.isNotNull() & ~currency.isin("", DOMESTIC_CURRENCY) & (amount > 0),
                      F.lit(False))


def attach_rates(df: DataFrame, currency: str, cutoff: str, eligible: Column | None,
                 rates: DataFrame) -> DataFrame:
    """Add ``_eff_at`` and ``_rate`` (decimal): the rate in force at ``cutoff``.

    A NULL cutoff takes the newest rate. Rows where ``eligible`` is false get NULLs.
    """
    intervals = rate_intervals(rates)
    bounded = (intervals.where(F.col("valid_to").isNotNull())
               .select(F.col("FROM_CUR").alias("_b_cur"), F.col("EFFDT").alias("_b_eff"),
                       F.col("valid_to").alias("_b_to"), F.col("RATE_MULT").alias("_b_rate"),
                       F.explode(F.sequence(month_start(F.col("EFFDT")), month_start(F.col("valid_to")),
                                            F.expr("INTERVAL 1 MONTH"))).alias("_b_month")))
    newest = intervals.where(F.col("valid_to").isNull()).select(
        F.col("FROM_CUR").alias("_n_cur"), F.col("EFFDT").alias("_n_eff"),
        F.col("RATE_MULT").alias("_n_rate"))

    cut, cur = F.col(cutoff), F.col(currency)
    gate = eligible if eligible is not None else F.lit(True)
    keyed = df.withColumn("_cut_month", month_start(cut))
    first = keyed.join(
        bounded,
        (cur == F.col("_b_cur")) & (F.col("_cut_month") == F.col("_b_month")) & gate
        & (F.col("_b_eff") <= cut) & (cut < F.col("_b_to")),
        "left")
    second = first.join(
        newest,
        (cur == F.col("_n_cur")) & gate & F.col("_b_eff").isNull()
        & (cut.isNull() | (F.col("_n_eff") <= cut)),
        "left")
    from_bounded = F.col("_b_eff").isNotNull()
    return (second
            .withColumn("_eff_at", F.when(from_bounded, F.col("_b_eff")).otherwise(F.col("_n_eff")))
            .withColumn("_rate", F.when(from_bounded, F.col("_b_rate")).otherwise(F.col("_n_rate")))
            .drop("_cut_month", "_b_cur", "_b_eff", "_b_to", "_b_rate", "_b_month",
                  "_n_cur", "_n_eff", "_n_rate"))


PO_COLUMNS = ["ClientID", "PO_Number", "Supplier_Name_Original", "Region", "Country", "Practice",
              "Category", "Subcategory", "PO_CREATED_DATE", "LINE_CURRENCY", "Value_PO", "PO_Date"]


def convert_currency(po: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``effective_at``, ``rate_multiplier``, ``Value_PO_converted`` and ``Value_PO_USD``.

    Eligible with a rate: the rate's date, the multiplier and amount times multiplier
    (NULL when the multiplier is NULL). Eligible without a rate: NULL, 0.0, 0.0.
    Not eligible: all NULL. ``Value_PO_USD`` is the converted value, else the original.
    ``Value_PO`` becomes double; every other column passes through. Row count is kept.
    """
    eligible = fx_eligible(F.col("LINE_CURRENCY"), F.col("Value_PO"))
    lines = (po.withColumn("_eligible", eligible)
             .withColumn("_cutoff", month_end_cutoff(F.col("PO_CREATED_DATE"))))
    rated = attach_rates(lines, "LINE_CURRENCY", "_cutoff", F.col("_eligible"), rates)
    has_rate = F.col("_eff_at").isNotNull()
    value = F.col("Value_PO").cast("double")
    converted = F.when(F.col("_eligible"),
                       F.when(has_rate, value * F.col("_rate").cast("double")).otherwise(F.lit(0.0)))
    return (rated
            .withColumn("effective_at", F.when(F.col("_eligible") & has_rate, F.col("_eff_at")))
            .withColumn("rate_multiplier", F.when(
                F.col("_eligible"), F.when(has_rate, F.col("_rate").cast("double")).otherwise(F.lit(0.0))))
            .withColumn("Value_PO_converted", converted)
            .withColumn("Value_PO", value)
            .withColumn("Value_PO_USD", F.coalesce(F.col("Value_PO_converted"), F.col("Value_PO")))
            .drop("_cutoff", "_eff_at", "_rate"))


def rate_asof_lookup(po: DataFrame, rates: DataFrame) -> DataFrame:
    """The chosen rate per distinct (currency, month-end cutoff) among eligible lines."""
    keys = (po.where(fx_eligible(F.col("LINE_CURRENCY"), F.col("Value_PO")))
            .select("LINE_CURRENCY", month_end_cutoff(F.col("PO_CREATED_DATE")).alias("cutoff"))
            .distinct())
    return (attach_rates(keys, "LINE_CURRENCY", "cutoff", None, rates)
            .select("LINE_CURRENCY", "cutoff", F.col("_eff_at").alias("effective_at"),
                    F.col("_rate").cast("double").alias("rate_multiplier")))
