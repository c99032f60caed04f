"""Amounts, shares and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
AMOUNT_TYPE = DecimalType(38, 9)
# Ten billion times the whole at four decimals; sums of such shares still fit a long.
MOST_UNITS = 1e12


def strip_space(c: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_amount(text: Column) -> Column:
    """Read amount text as ``decimal(38,9)``; NULL when it is not a plain number.

    ``'n/a'``, ``''`` and ``'1,234.50'`` give NULL; ``' 12.50 '`` gives 12.50.
    """
    stripped = strip_space(text)
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast(AMOUNT_TYPE))


def is_unparseable(text: Column) -> Column:
    """True for non-NULL amount text that is not a plain number."""
    return text.isNotNull() & ~F.coalesce(strip_space(text).rlike(PLAIN_NUMBER), F.lit(False))


def share_units(part: Column, total: Column, digits: int = 4) -> Column:
    """``part / total * 100`` rounded half-to-even to ``digits`` decimals, in integer units.

    The share itself is ``units / 10**digits``. Computed on doubles; NULL when the total
    is 0. Integer units let running shares be summed exactly. With a total close to 0 a
    share can exceed any integer; it then stops at ``MOST_UNITS``.
    """
    percent = F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)
    units = F.rint(percent * F.lit(float(10 ** digits)))
    return (F.when(units > MOST_UNITS, MOST_UNITS).when(units < -MOST_UNITS, -MOST_UNITS)
            .otherwise(units).cast("long"))


def safe_ratio(x: Column, y: Column) -> Column:
    """``x / y`` on doubles; NULL when either is NULL or ``y`` is 0."""
    return F.try_divide(x.cast("double"), y.cast("double"))
