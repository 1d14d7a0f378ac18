"""How often feed rows move between tasks, and that results do not depend on it."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from dosewise.operators import current_state, validation
from dosewise.plans import feed_table, ingest, quality
from tests import rows

UTC = dt.timezone.utc


def _row(site, day, male):
    return dict(admin_date="2021-01-05", site_code=site, male_doses=male, reported_at=dt.datetime(2021, 1, day, tzinfo=UTC))


def _shuffles(df):
    return re.findall(r"\bExchange (\w+)", df._jdf.queryExecution().executedPlan().toString())


def test_rows_move_once_and_busy_keys_are_reduced_first(spark, monkeypatch):
    # Made-up feed: one key with many copies and a correction, one with a single row.
    feed = rows.site_doses(spark, *[_row("X1", 6, 3)] * 5, _row("X1", 7, 4), _row("X2", 6, 1))
    plain = ingest.site_doses_current_state(feed)
    assert len(_shuffles(plain)) == 1
    assert len(_shuffles(quality.restated_keys(feed.withColumnRenamed("admin_date", "admin_day")))) == 1
    monkeypatch.setattr(current_state, "BUSY_ROWS", 3)
    split = ingest.site_doses_current_state(feed)
    assert len(_shuffles(split)) > 1
    for state in (plain, split):
        assert sorted((r["site_code"], r["male_doses"], r["versions"]) for r in state.collect()) == [("X1", 4, 2), ("X2", 1, 1)]


def test_the_state_is_stored_without_sorting_it_again(spark):
    feed = rows.site_doses(spark, _row("X1", 6, 3), _row("X1", 7, 4), _row("X2", 6, 1))
    state = ingest.site_doses_current_state(feed, with_month=True)
    ordered = state.sortWithinPartitions("month_start", *current_state.FEED_KEY)
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan


def test_changes_are_stored_without_sorting_them_again(spark):
    stored = ingest.site_doses_current_state(rows.site_doses(spark, _row("X1", 6, 3), _row("X2", 6, 1)))
    # Made-up increment: a repeated stored row, two corrections, one of them twice, and a new site.
    feed = rows.site_doses(spark, _row("X1", 6, 3), _row("X1", 7, 4), _row("X1", 8, 5), _row("X1", 8, 5), _row("X3", 7, 2))
    typed, _ = validation.validate_site_doses(feed)
    changes = feed_table.pending_changes(stored.localCheckpoint(), typed, {"was": F.col("prev_male_doses")})
    got = sorted((r["site_code"], r["male_doses"], r["versions"], r["was"]) for r in changes.collect())
    assert got == [("X1", 5, 3, 3), ("X3", 2, 1, None)]
    ordered = changes.sortWithinPartitions("month_start", *current_state.FEED_KEY)
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == plan.count("Exchange ") == 1


def test_an_increment_is_counted_once_for_its_months_and_its_size(spark, monkeypatch):
    typed, _ = validation.validate_site_doses(rows.site_doses(spark, _row("X1", 6, 3), _row("X2", 6, 1)))
    table = feed_table.state_table(spark, os.path.join(tempfile.mkdtemp(prefix="dosewise-moves-"), "state"))
    with monkeypatch.context() as patch:
        patch.setattr(type(typed), "count", lambda self: pytest.fail("the rows were counted again"))
        changes = feed_table.changes_to(table, typed)
    assert sorted(r["site_code"] for r in changes.collect()) == ["X1", "X2"]


def test_stored_rows_count_for_the_number_of_tasks(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-moves-"), "state")
    feed_table.merge_increment(spark, path, rows.site_doses(spark, *[_row(f"X{i}", 6, 3) for i in range(20)]))
    typed, _ = validation.validate_site_doses(rows.site_doses(spark, *[_row(f"X{i}", 7, 4) for i in range(5)]))
    monkeypatch.setattr(current_state, "TASK_ROWS", 1)
    default = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        changes = feed_table.changes_to(feed_table.state_table(spark, path), typed)
        plan = changes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
    # Spark may not join tasks whose number is given.
    assert re.findall(r"Exchange rangepartitioning\(.*, (\d+)\), (\w+)", plan) == [("25", "REPARTITION_BY_NUM")]


def test_a_load_keeps_the_keys_that_it_replaces(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-moves-"), "state")
    feed_table.merge_increment(spark, path, rows.site_doses(spark, _row("X1", 6, 3), _row("X2", 6, 1)))
    merged = feed_table.merge_increment(spark, path, rows.site_doses(spark, _row("X1", 7, 4), _row("X3", 7, 2)))
    assert sorted((r["site_code"], r["male_doses"]) for r in merged.collect()) == [("X1", 4), ("X2", 1), ("X3", 2)]
    table = feed_table.state_table(spark, path)
    assert [r["site_code"] for r in table._replaced([table.version().changed]).collect()] == ["X1"]


def test_repeats_are_counted_by_digest(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("a1:b", "c"), ("a", "b1:c")], "x string, y string")
    found = quality.repeat_counts(df, "t")
    assert tuple(found.first()) == ("t", 5, 4, 1, 1)
    assert "hashpartitioning(x#" not in found._jdf.queryExecution().executedPlan().toString()
