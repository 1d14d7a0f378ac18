"""Streaming jobs over the per-site feed, read as files arriving in a folder.

Every job keeps its progress in a checkpoint folder and survives stops and
restarts: Spark replays an unfinished micro-batch, and every write below is
idempotent per batch (a replay replaces what the first attempt wrote), so no
row is lost and none is applied twice.

* :class:`CurrentStateSink` upserts each batch into a month-partitioned
  current-state table, optionally keeping running totals per group as
  per-batch deltas.
* :func:`start_hourly_monitor` counts rows received per UTC hour with a
  streaming window aggregate.
* :func:`start_quarantine` diverts rows failing validation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dosewise.functions.dates import admin_day, day_start_micros, utc_date
from dosewise.operators.validation import FEED_COUNTS, FEED_REQUIRED, failure_reason, validate_site_doses
from dosewise.plans import feed_table
from dosewise.schemas import SITE_DOSES
from dosewise.session import checkpoint_dir
from dosewise.sinks.partitioned import path_exists, write_batch_partition
from dosewise.sinks.versions import REPLACES, VersionedTable

QUARANTINE_COLUMNS = ("admin_date", "site_code", "reported_at", "reason")


def read_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream with the declared schema; files are taken oldest first."""
    reader = spark.readStream.schema(SITE_DOSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(stream: DataFrame, checkpoint: str, available_now: bool, **writer) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if "foreach_batch" in writer:
        w = w.foreachBatch(writer["foreach_batch"])
    if "output_mode" in writer:
        w = w.outputMode(writer["output_mode"])
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=writer.get("interval", "1 minute"))
    return w.start()


Measure = Callable[[str], Column]


@dataclass
class RunningTotal:
    """A running total per group over the current version of every key.

    Each measure maps a column prefix to a Column, so the same expression
    reads a new version (prefix ``""``) and the version it replaces
    (prefix ``prev_``).
    """

    path: str
    group_cols: list[str]
    measures: dict[str, Measure] = field(default_factory=dict)


@dataclass
class CurrentStateSink:
    """foreachBatch target keeping the feed's current state and optional running totals.

    Per batch: rows failing validation go to ``quarantine_path``; with
    ``on_time_days`` set, a row counts only when reported before
    ``admin_day + on_time_days`` at 00:00 UTC, and other rows go to
    ``late_path``. Keys with a newer version are found against the stored
    state and written as its next version, which readers see once it is
    complete. A batch that stops before that is replayed against the same
    state, and a replay after success finds nothing newer and writes nothing.
    After ``most_folders`` batches the state is written as a whole again.
    """

    state_path: str
    quarantine_path: str
    late_path: str | None = None
    on_time_days: int | None = None
    totals: list[RunningTotal] = field(default_factory=list)
    most_folders: int | None = 100

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch's files are read again for every use, which costs less than a copy of its rows.
        typed, bad = validate_site_doses(batch)
        write_batch_partition(bad, self.quarantine_path, batch_id)
        if self.on_time_days is not None:
            on_time = F.unix_micros("reported_at") < day_start_micros("admin_day", self.on_time_days)
            write_batch_partition(typed.where(~on_time), self.late_path, batch_id)
            typed = typed.where(on_time)
        table = feed_table.state_table(spark, self.state_path)
        previous = {name: value for i, total in enumerate(self.totals) for name, value in _replaced_values(total, i).items()}
        changes = feed_table.changes_to(table, typed, previous)
        folder = table.stage(changes)
        if folder is None:
            return
        # Deltas belong to the version that this batch publishes, and count from then on.
        for i, total in enumerate(self.totals):
            deltas = _deltas(table.staged(folder, changes.schema), total, i)
            write_batch_partition(deltas, total.path, table.version().number + 1)
        table.publish(folder)
        if self.most_folders and len(table.version().folders) > self.most_folders:
            table.compact()


def _replaced_values(total: RunningTotal, i: int) -> dict[str, Column]:
    """What the total needs of replaced rows, under names of its own."""
    prev = feed_table.PREVIOUS_PREFIX
    groups = {c: F.col(prev + c) for c in total.group_cols}
    return {f"_{i}_{name}": value for name, value in (groups | {n: m(prev) for n, m in total.measures.items()}).items()}


def _deltas(changes: DataFrame, total: RunningTotal, i: int) -> DataFrame:
    """Per-group change of a running total: the new version added, the replaced one taken off."""
    new = changes.select(*total.group_cols, *[m("").alias(n) for n, m in total.measures.items()], F.lit(1).alias("feed_keys"))
    replaced = changes.where(REPLACES).select(
        *[F.col(f"_{i}_{c}").alias(c) for c in total.group_cols],
        *[(-F.col(f"_{i}_{n}")).alias(n) for n in total.measures], F.lit(-1).alias("feed_keys"),
    )
    return new.unionByName(replaced).groupBy(*total.group_cols).agg(
        *[F.sum(n).alias(n) for n in total.measures], F.sum("feed_keys").alias("feed_keys")
    )


def read_running_total(spark: SparkSession, total: RunningTotal, state_path: str) -> DataFrame:
    """Current value of a running total: the sum per group of all deltas up to the published state."""
    published = feed_table.state_table(spark, state_path).version().number
    deltas = spark.read.parquet(total.path).where(F.col("batch_id") <= published)
    summed = deltas.groupBy(*total.group_cols).agg(
        *[F.sum(n).alias(n) for n in total.measures], F.sum("feed_keys").alias("feed_keys")
    )
    return summed.where(F.col("feed_keys") > 0)


def start_current_state(spark: SparkSession, source_dir: str, checkpoint: str, sink: CurrentStateSink,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the upserting stream; with ``available_now`` it stops once the folder is drained."""
    stream = read_feed_stream(spark, source_dir, max_files_per_trigger)
    return _start(stream, checkpoint, available_now, foreach_batch=sink)


# --- hourly arrival monitor ---------------------------------------------------------


HOUR_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("feed_rows", T.LongType()),
    T.StructField("doses_received", T.LongType()), T.StructField("late_rows", T.LongType()),
    T.StructField("hour_day", T.DateType()),
])


def hour_table(spark: SparkSession, path: str) -> VersionedTable:
    """Counts per hour; a version holds the hours that its batch changed."""
    return VersionedTable(spark, path, HOUR_SCHEMA, ("hour_start",), "hour_day")


@dataclass
class HourlySink:
    """Adds each batch's updated hour counts to the hour table; rows of other hours stay as they are."""

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.select(
            F.col("window.start").alias("hour_start"), "feed_rows", "doses_received", "late_rows"
        ).withColumn("hour_day", utc_date("hour_start"))
        hour_table(batch.sparkSession, self.path).load(rows.hint("rebalance"))


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Rows, doses and late rows per UTC hour of arrival, as a streaming aggregate.

    No watermark: the state holds one row per hour seen (about 24 a day,
    whatever the feed volume), so a file arriving out of order is still
    counted in its hour instead of being discarded.
    """
    lag = F.datediff(utc_date("reported_at"), admin_day("admin_date", strict=False))
    late = F.coalesce(lag > 1, F.lit(False))
    return (
        stream.groupBy(F.window("reported_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("feed_rows"),
            F.sum(F.col("male_doses") + F.col("female_doses")).alias("doses_received"),
            F.count(F.when(late, 1)).alias("late_rows"),
        )
    )


def start_hourly_monitor(spark: SparkSession, source_dir: str, checkpoint: str, hours_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    stream = read_feed_stream(spark, source_dir, max_files_per_trigger)
    return _start(hourly_counts(stream), checkpoint, available_now, foreach_batch=HourlySink(hours_path),
                  output_mode="update")


def read_hours(spark: SparkSession, hours_path: str) -> DataFrame:
    return hour_table(spark, hours_path).read().select("hour_start", "feed_rows", "doses_received", "late_rows")


# --- quarantine of failing rows ----------------------------------------------------


@dataclass
class QuarantineSink:
    """Splits each batch into valid rows (passed on unchanged) and quarantined rows with a reason."""

    valid_path: str
    quarantine_path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_dir(batch.sparkSession)
        tagged = batch.withColumn("reason", failure_reason(FEED_REQUIRED, FEED_COUNTS)).checkpoint()
        write_batch_partition(tagged.where(F.col("reason").isNull()).drop("reason"), self.valid_path, batch_id)
        write_batch_partition(tagged.where(F.col("reason").isNotNull()), self.quarantine_path, batch_id)


def start_quarantine(spark: SparkSession, source_dir: str, checkpoint: str, sink: QuarantineSink,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    stream = read_feed_stream(spark, source_dir, max_files_per_trigger)
    return _start(stream, checkpoint, available_now, foreach_batch=sink)


QUARANTINE_SCHEMA = T.StructType(list(SITE_DOSES.fields) + [T.StructField("reason", T.StringType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows a per-batch side table holds, without the batch column; empty when nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
