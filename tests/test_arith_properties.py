"""Exact arithmetic against Python fractions over many generated pairs, in one Spark job each."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from dosewise.functions import floor_div, round_ratio_half_up

PAIRS = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=300)


def _half_away(q: Fraction, decimals: int) -> float:
    scaled = q * 10**decimals
    n = abs(scaled)
    whole = int(n)
    if n - whole >= Fraction(1, 2):
        whole += 1
    return (whole if scaled >= 0 else -whole) / 10**decimals


@settings(max_examples=15, deadline=None)
@given(PAIRS, st.sampled_from([0, 1, 2]))
def test_round_half_away_from_zero_is_exact(spark, pairs, decimals):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(round_ratio_half_up("a", "b", decimals)).collect()]
    assert got == [_half_away(Fraction(a, b), decimals) for a, b in pairs]


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_floor_div_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    assert [r[0] for r in df.select(floor_div("a", "b")).collect()] == [a // b for a, b in pairs]


def test_dimension_join_is_broadcast_at_run_time(spark, tables):
    from dosewise.plans import reports
    from dosewise.sources.tables import read_table

    df = reports.daily_rate_per_centre(read_table(spark, tables, "daily_summary"), read_table(spark, tables, "sites"))
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()
