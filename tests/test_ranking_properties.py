"""Ranking operators against Python sorting on generated, randomly partitioned rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dosewise.operators.ranking import number_rows, top_k_per_group

ROWS = st.lists(st.tuples(st.sampled_from(["n", "c", "s", "x"]), st.integers(0, 50), st.text("abc", max_size=3)),
                min_size=0, max_size=120, unique_by=lambda r: (r[1], r[2], r[0]))


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 7))
def test_number_rows_is_gap_free_in_order(spark, data, parts):
    df = spark.createDataFrame(data, "g string, v int, k string").repartition(parts)
    got = number_rows(df, [F.desc("v"), F.asc("k"), F.asc("g")]).collect()
    ordered = sorted(data, key=lambda r: (-r[1], r[2], r[0]))
    assert sorted((r["line_no"], r["g"], r["v"], r["k"]) for r in got) == [
        (i + 1, g, v, k) for i, (g, v, k) in enumerate(ordered)
    ]


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 4), st.integers(1, 7))
def test_top_k_per_group(spark, data, k, parts):
    df = spark.createDataFrame(data, "g string, v int, k string").repartition(parts)
    got = sorted((r["g"], r["rank"], r["v"], r["k"]) for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("k")], k).collect())
    want = []
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))[:k]
        want += [(g, i + 1, v, kk) for i, (_, v, kk) in enumerate(members)]
    assert got == sorted(want)
