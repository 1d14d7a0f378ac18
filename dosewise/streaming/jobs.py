"""Stream jobs over a feed folder: run until the folder is drained, return the result table.

Each job takes the source folder and a work folder holding its checkpoint
and outputs. Calling a job again with the same work folder resumes from the
checkpoint; files already processed are not read again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.plans import feed_table
from dosewise.streaming.feed_stream import (
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    CurrentStateSink,
    QuarantineSink,
    RunningTotal,
    read_batches,
    read_hours,
    read_running_total,
    start_current_state,
    start_hourly_monitor,
    start_quarantine,
)

ON_TIME_DAYS = 15  # rows reported up to fourteen days after the day of administration count


def _paths(work_dir: str, *names: str) -> list[str]:
    return [posixpath.join(work_dir.rstrip("/"), n) for n in names]


def _doses(prefix: str):
    return F.col(prefix + "male_doses") + F.col(prefix + "female_doses")


def site_doses_current_state_stream(spark: SparkSession, source_dir: str, work_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the feed's current state up to date from the stream; return the state table."""
    state, quarantine, checkpoint = _paths(work_dir, "state", "quarantine", "checkpoint")
    sink = CurrentStateSink(state_path=state, quarantine_path=quarantine)
    start_current_state(spark, source_dir, checkpoint, sink, max_files_per_trigger).awaitTermination()
    return feed_table.read_state(spark, state)


def running_first_doses_stream(spark: SparkSession, source_dir: str, work_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running first doses per area over the current version of every key."""
    state, quarantine, totals, checkpoint = _paths(work_dir, "state", "quarantine", "totals", "checkpoint")
    total = RunningTotal(totals, ["area_code"], {"first_doses": lambda p: F.col(p + "first_doses")})
    sink = CurrentStateSink(state_path=state, quarantine_path=quarantine, totals=[total])
    start_current_state(spark, source_dir, checkpoint, sink, max_files_per_trigger).awaitTermination()
    return read_running_total(spark, total, state).select("area_code", "first_doses", F.col("feed_keys").cast("long"))


def daily_doses_stream(spark: SparkSession, source_dir: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily doses per area from on-time versions only; late rows kept in a side table."""
    state, quarantine, late, totals, checkpoint = _paths(work_dir, "state", "quarantine", "late", "totals", "checkpoint")
    total = RunningTotal(totals, ["area_code", "admin_day"], {"doses": _doses})
    sink = CurrentStateSink(state_path=state, quarantine_path=quarantine, late_path=late,
                            on_time_days=ON_TIME_DAYS, totals=[total])
    start_current_state(spark, source_dir, checkpoint, sink, max_files_per_trigger).awaitTermination()
    return read_running_total(spark, total, state).select("area_code", "admin_day", "doses", F.col("feed_keys").cast("long"))


def doses_by_report_hour_stream(spark: SparkSession, source_dir: str, work_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows, doses and late rows received per UTC hour."""
    hours, checkpoint = _paths(work_dir, "hours", "checkpoint")
    start_hourly_monitor(spark, source_dir, checkpoint, hours, max_files_per_trigger).awaitTermination()
    return read_hours(spark, hours)


def quarantine_bad_feed_rows_stream(spark: SparkSession, source_dir: str, work_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Failing rows diverted with their reason; valid rows are passed on to their own table."""
    valid, quarantine, checkpoint = _paths(work_dir, "valid", "quarantine", "checkpoint")
    sink = QuarantineSink(valid_path=valid, quarantine_path=quarantine)
    start_quarantine(spark, source_dir, checkpoint, sink, max_files_per_trigger).awaitTermination()
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)
