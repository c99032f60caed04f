"""Rebuild the four curated tables and then the scorecard from them.

All inputs are read and checked before anything is written. The five tables go to one new folder;
their names read it once all are written (see ``procurelens.sources.catalog``), so a rerun after a stop
rewrites all five and no reader sees old and new tables mixed for longer than the renaming takes.
The scorecard reads the four tables just written, which also cuts the lineage of its large plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from procurelens.plans import purchase_orders, requisitions, scorecard, sourcing, spend
from procurelens.sources.catalog import name_table, write_new
from procurelens.sources.tables import OUTPUT_SCHEMAS

# The catalog name of each published table.
PUBLISHED = {"spend": "curated_spend", "po": "curated_purchase_orders", "pr": "curated_requisitions",
             "s2c": "curated_sourcing", "scorecard": "supplier_scorecard"}


def refresh_tables(inputs: Mapping[str, DataFrame], folder: str, names: Mapping[str, str] = PUBLISHED) -> dict[str, DataFrame]:
    """Write the five tables under the new ``folder`` and publish them as ``names``.

    ``inputs`` holds every input table by name; without ``supplier_lists`` the scorecard's suppliers
    are those of the curated tables. Returns the published tables by target.
    """
    t = inputs
    curated = {
        "spend": spend.curate_spend(t["invoice_spend"]),
        "po": purchase_orders.curate_purchase_orders(t["po_lines"], t["org_aliases"], t["fx_rates"]),
        "pr": requisitions.curate_requisitions(t["pr_headers"], t["pr_details"], t["org_aliases"]),
        "s2c": sourcing.curate_sourcing(t["sourcing_suppliers"], t["sourcing_projects"],
                                        t["sourcing_contacts"], t["org_aliases"]),
    }
    path = {target: f"{folder.rstrip('/')}/{target}" for target in names}
    written = {target: write_new(df, path[target], OUTPUT_SCHEMAS[target]) for target, df in curated.items()}
    card = scorecard.supplier_scorecard(written["spend"], written["s2c"], written["po"], written["pr"],
                                        t["org_aliases"], t.get("supplier_lists"))
    write_new(card, path["scorecard"], OUTPUT_SCHEMAS["scorecard"])
    spark = card.sparkSession
    for target, name in names.items():
        name_table(spark, name, path[target], OUTPUT_SCHEMAS[target])
    return {target: spark.table(name) for target, name in names.items()}


def rows_written(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``target`` and ``rows`` of each published table."""
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([(target, df.count()) for target, df in tables.items()], "target string, rows bigint")
