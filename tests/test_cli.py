"""The command line and the opt-in sort."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from procurelens.__main__ import _query_names, main
from procurelens.operators.rows import sort_rows
from tests.conftest import tables_dir


def test_list_names_every_query(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "supplier_scorecard" in out and "curate_spend" in out
    assert len(out.strip().splitlines()) == len(_query_names())


def test_run_writes_to_a_new_folder_only(spark, scratch):
    target = os.path.join(scratch, "rates")
    main(["run", "latest_rates", "--tables", tables_dir("sf0.001"), "--out", target])
    assert spark.read.parquet(target).count() == 10
    with pytest.raises(AnalysisException):
        main(["run", "latest_rates", "--tables", tables_dir("sf0.001"), "--out", target])
    assert spark.read.parquet(target).count() == 10


def test_sort_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("c",)], "k string")
    assert [r[0] for r in sort_rows(df, "k").collect()] == ["a", "b", "c", None]
    assert [r[0] for r in sort_rows(df, "k", descending=True).collect()] == ["c", "b", "a", None]
    assert sort_rows(df, "k").where(F.col("k").isNull()).count() == 1


def test_run_can_sort_before_showing(spark, capsys):
    main(["run", "latest_rates", "--tables", tables_dir("sf0.001"), "--sort", "FROM_CUR", "--desc", "--show", "3"])
    out = capsys.readouterr().out
    rows = [line.split("|")[1].strip() for line in out.splitlines() if line.startswith("|")][1:]
    assert rows == sorted(rows, reverse=True) and len(rows) == 3
