"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from procurelens.sources.tables import EXTRA_SCHEMAS, INPUT_SCHEMAS, table_path


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*INPUT_SCHEMAS, *EXTRA_SCHEMAS]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, int):
            out.append((2, v))
        elif isinstance(v, float):
            out.append((2, float(f"{v:.10g}")))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Both results hold the same rows, in any order; floats compared approximately."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row width differs"
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{label}: row {i} differs:\n  got      {ra}\n  expected {re_}")
