"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function takes a streaming DataFrame (and static tables where the job
joins them), starts a query writing to a sink and returns the ``StreamingQuery``. The
checkpoint folder holds the source offsets and any state, so a restarted query
resumes where it stopped: the file sink's commit log keeps every row
exactly once, and totals written twice are read once.
"""

from procurelens.streaming.jobs import (
    read_spend_totals,
    start_curate_sourcing,
    start_dedupe_po_lines,
    start_po_conversion,
    start_spend_totals,
)

__all__ = ["read_spend_totals", "start_curate_sourcing", "start_dedupe_po_lines", "start_po_conversion", "start_spend_totals"]
