"""Every query that has reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from procurelens import queries, sql
from tests.compare import assert_same_rows, duckdb_connection
from tests.conftest import tables_dir

NAMES = sql.available()


@pytest.mark.parametrize("name", ["convert_po_values", "po_rates_after_order", "po_fx_exposure_by_month",
                                  "spend_pareto_suppliers"])
def test_results_do_not_depend_on_session_zone_or_ansi(spark, name):
    root = tables_dir("sf0.01")
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        actual = [tuple(r) for r in getattr(queries, name)(spark, root).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert_same_rows(actual, duckdb_connection(root).sql(sql.load(name)).fetchall(), name)
