"""Checked reads and declared types."""

import os

import pytest

from procurelens.sources.tables import INPUT_SCHEMAS, read_table, require_columns
from tests.conftest import tables_dir


def test_missing_and_mistyped_columns_are_reported(spark):
    df = spark.createDataFrame([(1, "x")], "ORG_NAME long, other string")
    with pytest.raises(ValueError) as err:
        require_columns(df, INPUT_SCHEMAS["org_aliases"], "org_aliases")
    assert "ORG_NAME is bigint" in str(err.value) and "missing column ORG_NAME_VARIATION" in str(err.value)


def test_read_projects_to_declared_columns(spark):
    df = read_table(spark, tables_dir("sf0.001"), "po_lines")
    assert df.schema == INPUT_SCHEMAS["po_lines"]


def test_conform_casts_and_orders(spark):
    from pyspark.sql.types import StructType, StructField, DoubleType, StringType
    from procurelens.sources.tables import conform
    schema = StructType([StructField("b", DoubleType()), StructField("a", StringType())])
    out = conform(spark.createDataFrame([(1, 2)], "a int, b int"), schema)
    assert out.schema == schema and out.first() == (2.0, "1")
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1,)], "a int"), schema)


def test_summary_driven_join_counts_match_coverage(spark):
    from procurelens.operators.sourcing import join_projects, supplier_coverage
    root = tables_dir("odd")
    summary, detail, contacts = (read_table(spark, root, n) for n in
                                 ["sourcing_projects", "sourcing_suppliers", "sourcing_contacts"])
    joined = (join_projects(summary, detail, contacts).where("ORIG_Supplier_Name IS NOT NULL")
              .groupBy("ORIG_Supplier_Name").count().collect())
    coverage = {r[0]: r[1] for r in supplier_coverage(summary, detail, contacts).collect()}
    assert {r[0]: r[1] for r in joined} == coverage
