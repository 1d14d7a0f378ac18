"""Feed streams: a stop and restart gives the same final tables as one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dosewise.plans.ingest import site_doses_current_state
from dosewise.sources.tables import read_table
from dosewise.streaming import jobs
from dosewise.streaming.feed_stream import CurrentStateSink
from tests import rows

UTC = dt.timezone.utc


def _feed_files(spark, tables, folder, parts=4):
    """The feed split into consecutive report-time ranges, written one file after another."""
    feed = read_table(spark, tables, "site_doses")
    bounds = feed.select(F.percentile_approx(F.unix_micros("reported_at"), [i / parts for i in range(1, parts)])).first()[0]
    ranges, lower = [], None
    for upper in list(bounds) + [None]:
        part = feed
        if lower is not None:
            part = part.where(F.unix_micros("reported_at") > lower)
        if upper is not None:
            part = part.where(F.unix_micros("reported_at") <= upper)
        ranges.append(part)
        lower = upper
    return feed, ranges


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def stream_case(spark, small_tables):
    root = tempfile.mkdtemp(prefix="dosewise-stream-")
    feed, parts = _feed_files(spark, small_tables, root)
    return root, feed, parts


@pytest.mark.parametrize("job", ["current_state", "running_first", "daily", "hours"])
def test_stop_and_restart_gives_the_uninterrupted_result(spark, stream_case, job):
    root, feed, parts = stream_case
    run = {
        "current_state": jobs.site_doses_current_state_stream,
        "running_first": jobs.running_first_doses_stream,
        "daily": jobs.daily_doses_stream,
        "hours": jobs.doses_by_report_hour_stream,
    }[job]
    source_a, source_b = os.path.join(root, f"{job}_a"), os.path.join(root, f"{job}_b")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source_a)
    whole = run(spark, source_a, os.path.join(root, f"{job}_whole"), 1)
    # Interrupted run: the first half of the files, a stop, then the rest with the same checkpoint.
    work = os.path.join(root, f"{job}_resumed")
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(source_b)
    run(spark, source_b, work, 1)
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(source_b)
    resumed = run(spark, source_b, work, 1)
    _same(whole, resumed)
    if job == "current_state":
        _same(whole, site_doses_current_state(feed))


def test_replayed_batch_is_not_applied_twice(spark):
    root = tempfile.mkdtemp(prefix="dosewise-replay-")
    sink = CurrentStateSink(state_path=os.path.join(root, "state"), quarantine_path=os.path.join(root, "q"))
    at = dt.datetime(2021, 7, 2, tzinfo=UTC)
    batch = rows.site_doses(spark, dict(admin_date="2021-07-01", reported_at=at, male_doses=3),
                            dict(admin_date="2021-07-01", site_code="X2", reported_at=at, male_doses=4),
                            dict(admin_date="oops"))
    sink(batch, 0)
    sink(batch, 0)
    from dosewise.plans.feed_table import read_state

    state = read_state(spark, sink.state_path).collect()
    assert sorted((r["site_code"], r["versions"]) for r in state) == [("X1", 1), ("X2", 1)]
    assert spark.read.parquet(sink.quarantine_path).count() == 1


def test_late_rows_never_count(spark):
    root = tempfile.mkdtemp(prefix="dosewise-late-")
    on_time = dt.datetime(2021, 7, 15, 23, 59, tzinfo=UTC)
    late = dt.datetime(2021, 7, 16, 0, 0, tzinfo=UTC)
    # Made-up feed rows around the fourteen-day lateness limit.
    feed = rows.site_doses(
        spark,
        dict(admin_date="2021-07-01", reported_at=on_time, male_doses=5),
        dict(admin_date="2021-07-01", reported_at=late, male_doses=50),
        dict(admin_date="2021-07-01", site_code="X2", reported_at=late, male_doses=7),
    )
    source = os.path.join(root, "source")
    feed.coalesce(1).write.parquet(source)
    got = jobs.daily_doses_stream(spark, source, os.path.join(root, "work"), 1).collect()
    assert [(r["area_code"], r["admin_day"], r["doses"], r["feed_keys"]) for r in got] == [
        ("A1", dt.date(2021, 7, 1), 5, 1)
    ]
    assert spark.read.parquet(os.path.join(root, "work", "late")).count() == 2


def test_quarantine_stream_keeps_reasons(spark):
    root = tempfile.mkdtemp(prefix="dosewise-quarantine-")
    # Made-up broken feed rows.
    feed = rows.site_doses(spark, dict(admin_date="2021-07-01"), dict(admin_date="x"),
                           dict(admin_date="2021-07-01", first_doses=None), dict(admin_date="2021-07-01", male_doses=-1))
    source = os.path.join(root, "source")
    feed.coalesce(1).write.parquet(source)
    got = jobs.quarantine_bad_feed_rows_stream(spark, source, os.path.join(root, "work"), 1)
    assert got.columns == ["admin_date", "site_code", "reported_at", "reason"]
    assert sorted(r["reason"] for r in got.collect()) == ["bad_date", "missing_value", "negative_count"]
    assert spark.read.parquet(os.path.join(root, "work", "valid")).count() == 1


@pytest.mark.parametrize("stop", ["_write", "_publish"])
def test_a_batch_that_stops_before_it_is_published_loses_nothing(spark, monkeypatch, stop):
    from dosewise.plans.feed_table import read_state
    from dosewise.sinks.versions import VersionedTable
    from dosewise.streaming.feed_stream import RunningTotal, read_running_total

    root = tempfile.mkdtemp(prefix="dosewise-partial-")
    total = RunningTotal(os.path.join(root, "totals"), ["area_code"], {"first_doses": lambda p: F.col(p + "first_doses")})
    sink = CurrentStateSink(state_path=os.path.join(root, "state"), quarantine_path=os.path.join(root, "q"), totals=[total], most_folders=2)
    at = dt.datetime(2021, 7, 2, tzinfo=UTC)
    state = lambda: sorted((r["site_code"], r["first_doses"]) for r in read_state(spark, sink.state_path).collect())
    first_doses = lambda: read_running_total(spark, total, sink.state_path).collect()[0]["first_doses"]
    # Made-up batches; the second has rows in a month that already holds older ones.
    sink(rows.site_doses(spark, dict(admin_date="2021-06-30", reported_at=at, first_doses=3), dict(admin_date="2021-07-01", reported_at=at, first_doses=4)), 0)
    batch = rows.site_doses(spark, dict(admin_date="2021-07-01", site_code="X2", reported_at=at, first_doses=5),
                            dict(admin_date="2021-07-01", reported_at=at.replace(day=3), first_doses=6))
    working = getattr(VersionedTable, stop)

    def stopped(self, *args):
        if stop == "_write":
            working(self, *args)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, stop, stopped)
        sink(batch, 1)
    assert state() == [("X1", 3), ("X1", 4)] and first_doses() == 7
    sink(batch, 1)
    sink(batch, 1)
    assert state() == [("X1", 3), ("X1", 6), ("X2", 5)] and first_doses() == 14
    # A third folder is one too many, so the state is written as a whole.
    sink(rows.site_doses(spark, dict(admin_date="2021-08-01", reported_at=at, first_doses=1)), 2)
    assert state() == [("X1", 1), ("X1", 3), ("X1", 6), ("X2", 5)] and first_doses() == 15
    assert len(VersionedTable(spark, sink.state_path, None, (), "").version().folders) == 1
