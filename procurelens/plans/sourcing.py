"""Sourcing: the curated project-supplier table and its diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from procurelens.operators.sourcing import (
    CURATED_SOURCING_COLUMNS,
    contact_fanout,
    join_project_suppliers,
    multi_geo_projects,
    orphan_suppliers,
    supplier_coverage,
)

__all__ = [
    "CURATED_SOURCING_COLUMNS",
    "contact_fanout",
    "curate_sourcing",
    "multi_geo_projects",
    "orphan_suppliers",
    "supplier_coverage",
]


def curate_sourcing(detail: DataFrame, summary: DataFrame, contacts: DataFrame,
                    aliases: DataFrame) -> DataFrame:
    """The 26-column table of sourcing projects, their suppliers and contacts."""
    return join_project_suppliers(detail, summary, contacts, aliases).select(*CURATED_SOURCING_COLUMNS)
