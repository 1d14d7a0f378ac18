"""Feed current state and release merges against a brute-force reckoning on generated versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dosewise.plans import feed_table, ingest
from tests import rows

UTC = dt.timezone.utc
BASE = dt.datetime(2021, 7, 1, tzinfo=UTC)

VERSION = st.tuples(
    st.sampled_from(["2021-06-01", "2021-06-01T00:00:00.000Z", "2021-06-02", "2021-07-15"]),
    st.sampled_from(["X1", "X2"]), st.sampled_from(["S1", "S2"]), st.integers(0, 6), st.integers(0, 4),
)


def _frame(spark, versions):
    return rows.site_doses(spark, *[
        dict(admin_date=d, site_code=site, supplier=sup, reported_at=BASE + dt.timedelta(hours=h), male_doses=m)
        for d, site, sup, h, m in versions
    ])


def _brute(versions):
    keys = {}
    for d, site, sup, h, m in versions:
        key = (d[:10], site, sup)
        keys.setdefault(key, set()).add((h, m))
    return {k: (max(v)[1], max(v)[0], len(v)) for k, v in keys.items()}


def _as_dict(df):
    return {(str(r["admin_day"]), r["site_code"], r["supplier"]):
            (r["male_doses"], int((r["reported_at"].replace(tzinfo=UTC) - BASE).total_seconds() // 3600), r["versions"])
            for r in df.collect()}


@settings(max_examples=12, deadline=None)
@given(st.lists(VERSION, min_size=1, max_size=25))
def test_current_state_equals_brute_force(spark, versions):
    assert _as_dict(ingest.site_doses_current_state(_frame(spark, versions))) == _brute(versions)


@settings(max_examples=6, deadline=None)
@given(st.lists(VERSION, min_size=1, max_size=25), st.integers(0, 7))
def test_merge_of_a_later_release_equals_the_full_state(spark, versions, cutoff_hours):
    feed = _frame(spark, versions)
    cutoff = F.lit(BASE + dt.timedelta(hours=cutoff_hours))
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-merge-prop-"), "state")
    feed_table.export(ingest.site_doses_current_state(feed.where(F.col("reported_at") < cutoff)), path)
    merged = feed_table.merge_increment(spark, path, feed.where(F.col("reported_at") >= cutoff))
    assert _as_dict(merged) == _brute(versions)
    again = feed_table.merge_increment(spark, path, feed.where(F.col("reported_at") >= cutoff))
    assert _as_dict(again) == _brute(versions)
