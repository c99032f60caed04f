"""Procurement analytics on Spark.

Turns invoices, purchase orders, requisitions and sourcing projects into curated tables
and a supplier scorecard. Every job is a composition of DataFrame operations so that
Catalyst and adaptive execution plan the work; nothing is pulled through the driver.

Layout:

- ``sources``: table schemas, checked reads, published catalog tables.
- ``functions``: column expressions (amount parsing, shares, names, dates).
- ``operators``: reusable DataFrame operators (Pareto cut, alias lookup, as-of rates,
  sourcing joins, metric blocks, graph closure, sketches).
- ``plans``: the curated-table jobs and the scorecard.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``queries``: every job as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
