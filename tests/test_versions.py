"""Versioned tables: every load adds a version, earlier ones stay as they were."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import time

import pytest

from dosewise.plans import feed_table, ingest
from dosewise.sinks.partitioned import write_by_month
from tests import rows

UTC = dt.timezone.utc


def _row(day, month, male, site="X1"):
    return dict(admin_date=f"2021-{day}", site_code=site, male_doses=male, reported_at=dt.datetime(2021, month, 20, tzinfo=UTC))


def _doses(df):
    return sorted((r["site_code"], str(r["admin_day"]), r["male_doses"], r["versions"]) for r in df.collect())


def test_releases_make_versions_that_stay_readable(spark):
    root = tempfile.mkdtemp(prefix="dosewise-versions-")
    path, bad = os.path.join(root, "state"), os.path.join(root, "bad")
    # Made-up releases: new rows, then a correction with a new site, then only a broken row.
    first = [_row("01-05", 1, 3), _row("01-06", 1, 4)]
    second = [_row("01-05", 2, 7), _row("02-01", 2, 1, "X2")]
    third = [dict(admin_date="no date")]
    load = lambda recs, name: feed_table.load_release(spark, path, rows.site_doses(spark, *recs), name, bad)
    assert [load(first, "a"), load(second, "b"), load(second, "b"), load(third, "c")] == [1, 2, 2, 3]
    for version, upto in ((1, first), (2, first + second), (3, first + second)):
        whole = ingest.site_doses_current_state(rows.site_doses(spark, *upto))
        assert _doses(feed_table.read_state(spark, path, version)) == _doses(whole)
    assert _doses(feed_table.read_state(spark, path)) == _doses(feed_table.read_state(spark, path, 3))
    got = sorted(tuple(r) for r in feed_table.describe_versions(spark, path).collect())
    assert got == [(1, "a", 2, 7, 2), (2, "b", 3, 12, 2), (3, "c", 3, 12, 0)]
    assert spark.read.parquet(os.path.join(bad, "c")).count() == 1

    table = feed_table.state_table(spark, path)
    files = set(glob.glob(os.path.join(path, "_rows", "*", "*", "*.parquet")))
    assert table.compact() == 4 and len(table.version().folders) == 1
    assert _doses(table.read()) == _doses(table.read(3))
    assert files < set(glob.glob(os.path.join(path, "_rows", "*", "*", "*.parquet")))
    with pytest.raises(ValueError, match="no version 9"):
        table.read(9)


def test_another_load_cannot_take_the_same_number(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-versions-"), "state")
    table = feed_table.state_table(spark, path)
    state = ingest.site_doses_current_state(rows.site_doses(spark, _row("01-05", 1, 3)))
    table.load(state)
    latest = table.version()
    with pytest.raises(RuntimeError, match="another load"):
        table._publish(latest)
    assert table.version() == latest
    with pytest.raises(FileExistsError, match="has versions"):
        write_by_month(state, path, "admin_day", ["site_code"])


def test_a_load_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    table = feed_table.state_table(spark, os.path.join(tempfile.mkdtemp(prefix="dosewise-versions-"), "state"))
    state = ingest.site_doses_current_state(rows.site_doses(spark, _row("01-05", 1, 3), _row("01-06", 1, 4)))
    before = shuffled()
    table._write(state, 1)
    # Spark removes the files in the background.
    ends = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < ends:
        time.sleep(0.2)
    assert not left
