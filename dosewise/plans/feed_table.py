"""The current state of the per-site feed as a stored, month-partitioned table.

``export`` writes the current state with one folder per administration
month. ``merge_increment`` upserts a later release of the feed: a key takes
the increment's latest version when it is newer than the stored row, and new
keys are inserted. Only such rows are written, as the table's next version
(see :mod:`dosewise.sinks.versions`). A second merge of the same increment
finds nothing newer and publishes nothing. ``load_release`` does the same for
named releases, each of which makes a version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.operators.current_state import FEED_KEY, FEED_STATE_COLUMNS, MONTH_AND_KEY, deal_by_key, ranked_versions
from dosewise.operators.validation import validate_site_doses
from dosewise.sinks.files import write_table
from dosewise.sinks.partitioned import MONTH_COL, month_summary, read_by_month, rows_by_month, write_by_month
from dosewise.sinks.versions import REPLACES, VersionedTable

STATE_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.DateType() if c == "admin_day"
            else T.TimestampType() if c == "reported_at"
            else T.IntegerType() if c == "versions"
            else T.LongType() if c.endswith("_doses") or c == "istat_code"
            else T.StringType(),
            True,
        )
        for c in FEED_STATE_COLUMNS
    ]
)

# Order of rows inside each written file: the one in which the current state comes, so it is not sorted again.
_CLUSTER = list(FEED_KEY)


def export(state: DataFrame, path: str, whole: bool = False) -> DataFrame:
    """Write the current state by month; return rows and doses per month folder of the table.

    Months that ``state`` does not hold stay in the table unless it is
    replaced as a ``whole``. The summary is read from the stored table, so
    the state is not computed a second time.
    """
    write_by_month(state.select(*FEED_STATE_COLUMNS, *[c for c in state.columns if c == MONTH_COL]), path, "admin_day", _CLUSTER, whole)
    stored = read_by_month(state.sparkSession, path, STATE_SCHEMA)
    return month_summary(stored).select(MONTH_COL, "feed_rows", "doses")


def state_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored current state with its versions."""
    return VersionedTable(spark, path, STATE_SCHEMA, FEED_KEY, "admin_day")


def read_state(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The stored current state, or an earlier version of it."""
    return state_table(spark, path).read(version)


def changes_to(table: VersionedTable, typed_rows: DataFrame, previous: dict[str, Column] | None = None) -> DataFrame:
    """The :func:`pending_changes` of incoming rows to a stored table, of which only the months of those rows are read."""
    rows = rows_by_month(typed_rows, "admin_day")
    version, months = table.version(), list(rows)
    return pending_changes(table.read(version, months), typed_rows, previous, sum(rows.values()) + table.size(version, months))


PREVIOUS_PREFIX = "prev_"


def pending_changes(stored: DataFrame, typed_increment: DataFrame, previous: dict[str, Column] | None = None,
                    n: int | None = None) -> DataFrame:
    """Increment keys whose latest version is newer than the stored row, or that are new.

    Takes validated rows. ``versions`` of an updated key adds the
    increment's distinct newer versions to the stored count, so stored rows
    that the increment repeats do not count again. ``replaces`` tells whether
    the key had a stored row. ``previous`` names values of that row to come
    along (null for a new key), as Columns over its columns with the prefix
    ``prev_``, so callers can turn a change into deltas of running totals.
    ``n`` is the number of incoming and stored rows, which are counted without it.

    The increment moves once, together with the stored keys, and is sorted
    once. A stored key has no ``_row`` and so comes before the key's new rows.
    """
    previous, prev = previous or {}, PREVIOUS_PREFIX
    others = [c for c in FEED_STATE_COLUMNS if c not in (*FEED_KEY, "reported_at", "versions")]
    before = stored.select(*FEED_KEY, *[F.col(c).alias(prev + c) for c in FEED_STATE_COLUMNS])
    before = before.select(*FEED_KEY, F.struct(
        F.col(prev + "reported_at").alias("reported_at"), F.col(prev + "versions").alias("versions"),
        *[value.alias(name) for name, value in previous.items()],
    ).alias("_stored"))
    rows = typed_increment.select(*FEED_KEY, F.struct("reported_at", *others).alias("_row"))
    both = rows.unionByName(before, allowMissingColumns=True)
    both = deal_by_key(both, both.count() if n is None else n)
    so_far = Window.partitionBy(*MONTH_AND_KEY).orderBy("_row")
    known = ranked_versions(both).withColumn("_stored", F.max("_stored").over(so_far))
    newer = known.where("_row is not null and (_stored is null or _row.reported_at > _stored.reported_at)")
    last = newer.groupBy(*MONTH_AND_KEY).agg(F.min("_rank").alias("_first"), F.max(F.struct("_row", "_rank", "_stored")).alias("_last"))
    latest = last.select(*MONTH_AND_KEY, (F.col("_last._rank") - F.col("_first") + 1).alias("_n"), "_last._row", "_last._stored")
    versions = (F.col("_n") + F.coalesce("_stored.versions", F.lit(0))).cast("int")
    return latest.select(
        *[F.col(c) if c in FEED_KEY else versions.alias(c) if c == "versions" else F.col(f"_row.{c}").alias(c) for c in FEED_STATE_COLUMNS],
        F.col("_stored").isNotNull().alias(REPLACES), *[F.col(f"_stored.{name}").alias(name) for name in previous], MONTH_COL,
    )


def merge_increment(spark: SparkSession, path: str, increment_feed: DataFrame) -> DataFrame:
    """Upsert an increment of raw feed rows into the stored current state; return the table."""
    typed, _ = validate_site_doses(increment_feed)
    table = state_table(spark, path)
    folder = table.stage(changes_to(table, typed))
    if folder:
        table.publish(folder)
    return table.read()


def load_release(spark: SparkSession, path: str, release_feed: DataFrame, release: str, quarantine_path: str) -> int:
    """Load the raw rows of one release as the next version of the stored state; return its number.

    Loading the latest release again changes nothing, and completes it if it
    was stopped. A release without new rows makes a version too. Failing rows
    go to a folder of the release in ``quarantine_path``.
    """
    table = state_table(spark, path)
    latest = table.version()
    if latest.label == release:
        return latest.number
    typed, bad = validate_site_doses(release_feed)
    write_table(bad, f"{quarantine_path.rstrip('/')}/{release}")
    return table.load(changes_to(table, typed), release)


def describe_versions(spark: SparkSession, path: str) -> DataFrame:
    """Keys, doses and changed keys of every stored version, read from the table."""
    table = state_table(spark, path)
    named = spark.createDataFrame([(n, table.version(n).label) for n in table.numbers()], "version int, release string")
    spans = table.history().groupBy("since", "until", "changed").agg(
        F.count(F.lit(1)).alias("keys"), F.sum(F.col("male_doses") + F.col("female_doses")).alias("doses")
    ).where("until > since")
    each = spans.withColumn("version", F.explode(F.sequence("since", F.col("until") - 1)))
    counted = each.groupBy("version").agg(
        F.sum("keys").alias("feed_keys"), F.sum("doses").alias("doses"),
        F.sum(F.when(F.col("changed") & (F.col("since") == F.col("version")), F.col("keys")).otherwise(0)).alias("changed_keys"),
    )
    return named.join(counted, "version", "left").na.fill(0, ["feed_keys", "doses", "changed_keys"])


def _export_sql() -> str:
    from dosewise.plans.ingest import FEED_CURRENT_STATE_CTE

    return f"""
WITH {FEED_CURRENT_STATE_CTE}
SELECT date_trunc('month', admin_day)::DATE AS month_start, count(*)::BIGINT AS feed_rows,
       sum(male_doses + female_doses)::BIGINT AS doses
FROM feed_state GROUP BY 1
"""


EXPORT_CURRENT_STATE_BY_MONTH_SQL = _export_sql()
