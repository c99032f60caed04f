"""Pareto cut against a direct single-machine computation of the same rule."""

import numpy as np
from decimal import Decimal
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from procurelens.operators.pareto import pareto_cut


def brute_force(weights: dict, null_weight=Decimal(0), null_in_total=False, digits=4, threshold=90.0):
    total = sum(weights.values(), Decimal(0)) + (null_weight if null_in_total else Decimal(0))
    order = sorted(weights, key=lambda k: (-weights[k], k))
    out, running = {}, 0
    limit = round(threshold * 10 ** digits)
    for k in order:
        if float(total) == 0:
            out[k] = (None, None, False)
            continue
        units = int(np.rint(float(weights[k]) / float(total) * 100.0 * 10 ** digits))
        running += units
        out[k] = (units / 10 ** digits, running / 10 ** digits, units > 0 and running <= limit)
    return out


def run_cut(spark, weights, null_weight=None, **kw):
    rows = [(k, w) for k, w in weights.items()]
    if null_weight is not None:
        rows.append((None, null_weight))
    df = spark.createDataFrame(rows, "k string, weight decimal(38,9)")
    return {r["k"]: (r["share"], r["running_share"], r["kept"]) for r in pareto_cut(df, "k", **kw).collect()}


def check(spark, weights, null_weight=None, **kw):
    got = run_cut(spark, weights, null_weight, **kw)
    want = brute_force(weights, null_weight or Decimal(0), kw.get("null_in_total", False),
                       kw.get("digits", 4), kw.get("threshold", 90.0))
    assert got.keys() == want.keys()
    for k in want:
        gs, gr, gk = got[k]
        ws, wr, wk = want[k]
        assert gk == wk, (k, got[k], want[k])
        assert (gs is None) == (ws is None) and (gs is None or abs(gs - ws) < 1e-12)
        assert (gr is None) == (wr is None) and (gr is None or abs(gr - wr) < 1e-9)


def test_exactly_ninety_is_kept_and_the_crossing_supplier_is_not(spark):
    # shares 50, 40, 10: running 50, 90, 100
    got = run_cut(spark, {"a": Decimal(50), "b": Decimal(40), "c": Decimal(10)})
    assert got["a"][2] and got["b"][2] and not got["c"][2]
    assert got["b"][1] == 90.0


def test_one_supplier_above_threshold_keeps_nobody(spark):
    got = run_cut(spark, {"big": Decimal(95), "small": Decimal(5)})
    assert not any(v[2] for v in got.values())


def test_ties_break_by_name_and_rounded_shares_accumulate(spark):
    check(spark, {n: Decimal(1) for n in ["d", "b", "a", "c", "e", "f", "g", "h", "i", "j", "k"]})
    check(spark, {"x": Decimal("0.3"), "y": Decimal("0.3"), "z": Decimal("0.4"), "tiny": Decimal("0.0000001")})


def test_zero_total_gives_null_shares(spark):
    got = run_cut(spark, {"a": Decimal(5), "b": Decimal(-5)})
    assert all(v == (None, None, False) for v in got.values())


def test_null_supplier_counts_in_total_only_when_asked(spark):
    check(spark, {"a": Decimal(30), "b": Decimal(30)}, Decimal(40), null_in_total=True)
    check(spark, {"a": Decimal(30), "b": Decimal(30)}, Decimal(40), null_in_total=False)


def test_refunds_and_negative_total(spark):
    check(spark, {"a": Decimal(-50), "b": Decimal(-30), "c": Decimal(10), "d": Decimal(0)})
    check(spark, {"a": Decimal(100), "b": Decimal(-30), "c": Decimal(10), "d": Decimal("0.00001")})


def test_whole_percent_shares_drop_small_suppliers(spark):
    check(spark, {"a": Decimal(60), "b": Decimal(30), "c": Decimal("0.4"), "d": Decimal("9.6")}, digits=0)


weights_strategy = st.dictionaries(
    st.text(alphabet="abcdefgh ", min_size=1, max_size=4),
    st.one_of(st.integers(-20, 200), st.sampled_from([0, 1, 1, 2, 5, 1000])).map(Decimal),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(weights=weights_strategy)
def test_matches_brute_force_on_random_weights(spark, weights):
    check(spark, weights)


def test_long_tail_spreads_without_changing_results(spark):
    weights = {f"s{i:05d}": Decimal(1 + (i % 7 == 0) * 5000) for i in range(3000)}
    check(spark, weights)
    got = run_cut(spark, weights)
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in got.items()], "k string, share double, run double")
    assert df.where(F.col("share").isNull()).count() == 0
