"""Date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end_cutoff(ts: Column) -> Column:
    """The last day of ``ts``'s month at the same time of day (NULL stays NULL)."""
    return F.timestamp_add("DAY", F.datediff(F.last_day(ts), ts), ts)


def month_start(ts: Column) -> Column:
    """Midnight on the first day of ``ts``'s month, whatever the session time zone."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")
