"""Current state of versioned tables: one row per key, the latest version wins.

Feed rows are dealt by ranges of their key and reduced where they are. There
they are sorted once, by month, key and values: a key's last row is its latest
version, and its rank the number of distinct ones. The result keeps that order,
in which month folders are written, so a task holds its wide rows only once.
Keys with a large share of all rows are reduced before they move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions import month_start
from dosewise.sinks.partitioned import MONTH_COL

FEED_KEY = ("admin_day", "site_code", "supplier", "age_band")
FEED_STATE_COLUMNS = (
    "admin_day", "site_code", "supplier", "age_band", "area_code", "area_name",
    "nuts1_code", "nuts2_code", "istat_code", "male_doses", "female_doses",
    "first_doses", "second_doses", "prior_infection_doses", "booster_doses",
    "reported_at", "versions",
)
SUMMARY_KEY = ("admin_day", "area_code")
#: The feed key in the order in which month folders are written.
MONTH_AND_KEY = (MONTH_COL, *FEED_KEY)

#: A key is busy with this share of all rows, and at least so many.
BUSY_SHARE, BUSY_ROWS = 0.005, 100_000
#: Large tables are dealt over so many tasks that each gets about this many rows, which it can sort in memory.
TASK_ROWS = 500_000
#: Rows for more tasks than this are sorted before they move, on disk if they are many. So tasks first grow to four times their rows.
UNSORTED_TASKS = 200


def deal_by_key(rows: DataFrame, n: int) -> DataFrame:
    """``n`` rows dealt by ranges of their feed key.

    Without a number of tasks Spark joins small ones by their compressed
    size. Feed rows in order shrink so well that such a task would have to
    sort on disk, so only tables with few rows for each core leave it to Spark.
    """
    tasks = max(min(n // TASK_ROWS, UNSORTED_TASKS), n // (4 * TASK_ROWS))
    given = [tasks] if tasks > rows.sparkSession.sparkContext.defaultParallelism else []
    return rows.repartitionByRange(*given, *FEED_KEY)


def ranked_versions(rows: DataFrame) -> DataFrame:
    """``rows`` with their month and, as ``_rank``, the number of distinct values of ``_row`` up to theirs within their feed key."""
    by_value = Window.partitionBy(*MONTH_AND_KEY).orderBy("_row")
    return rows.withColumn(MONTH_COL, month_start("admin_day")).withColumn("_rank", F.dense_rank().over(by_value))


def reduce_by_key(rows: DataFrame, reduce: Callable[[DataFrame], DataFrame],
                  reduce_dealt: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``reduce`` over all rows of each feed key, in one shuffle of the rows.

    Busy keys would keep single tasks at work, so Spark reduces theirs
    before the shuffle. ``reduce_dealt`` gives the same result for the other
    keys, whose rows are together already.
    """
    reduce_dealt = reduce_dealt or reduce
    key = F.xxhash64(*FEED_KEY)
    n, top = rows.select(key.alias("key")).agg(F.count("key"), F.expr("approx_top_k(key, 100, 8192)")).first()
    busy = [t["item"] for t in top or [] if t["count"] >= max(BUSY_ROWS, BUSY_SHARE * n)]
    if not busy:
        return reduce_dealt(deal_by_key(rows, n))
    return reduce_dealt(deal_by_key(rows.where(~key.isin(busy)), n)).unionByName(reduce(rows.where(key.isin(busy))))


def latest_versions(typed_feed: DataFrame, with_month: bool = False) -> DataFrame:
    """Site feed current state from validated rows (``admin_day`` already typed).

    With ``with_month`` each row has the month of its folder too, so the
    state can be stored by month without sorting it again.

    ``versions`` counts the distinct rows of a key. The kept row has the
    latest ``reported_at``; ties at the latest instant resolve to the row
    with the largest values, so the result never depends on row order.
    """
    others = [c for c in FEED_STATE_COLUMNS if c not in FEED_KEY and c not in ("versions", "reported_at")]

    def latest(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates().groupBy(*FEED_KEY).agg(
            F.max("_row").alias("_row"), F.count(F.lit(1)).cast("int").alias("versions")
        ).select(month_start("admin_day").alias(MONTH_COL), *FEED_KEY, "_row", "versions")

    def latest_dealt(rows: DataFrame) -> DataFrame:
        last = ranked_versions(rows).groupBy(*MONTH_AND_KEY).agg(F.max(F.struct("_row", "_rank")).alias("_last"))
        return last.select(*MONTH_AND_KEY, "_last._row", F.col("_last._rank").alias("versions"))

    state = reduce_by_key(typed_feed.select(*FEED_KEY, F.struct("reported_at", *others).alias("_row")), latest, latest_dealt)
    return state.select(
        *[F.col(c) if c in FEED_KEY or c == "versions" else F.col(f"_row.{c}").alias(c) for c in FEED_STATE_COLUMNS],
        *([MONTH_COL] if with_month else []),
    )


def latest_columns(typed_feed: DataFrame, *columns: str) -> DataFrame:
    """The feed key and only ``columns`` of each key's latest version, in one aggregate.

    Metrics need a few of the feed's columns, so only those move. Exact
    repeats do not matter for the latest version and are not removed first.
    All values of a key come from the same row; if different rows tie at the
    latest instant, which one is left open.
    """
    return typed_feed.groupBy(*FEED_KEY).agg(*[F.max_by(c, "reported_at").alias(c) for c in columns])


def summary_current_state(typed_summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, conflicts)`` for the daily summary keyed by day and area.

    Exact repeats (including rows differing only in the date's text form)
    count once. A key whose remaining rows still differ is a conflict: its
    rows go to ``conflicts`` and the key is not returned.
    """
    cols = typed_summary.columns
    distinct_rows = typed_summary.dropDuplicates()
    others = [c for c in cols if c not in SUMMARY_KEY]
    per_key = distinct_rows.groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct(*others)).alias("_row")
    )
    clean = per_key.where(F.col("_n") == 1).select(
        *[F.col(c) if c in SUMMARY_KEY else F.col(f"_row.{c}").alias(c) for c in cols]
    )
    conflict_keys = per_key.where(F.col("_n") > 1).select(*SUMMARY_KEY)
    conflicts = typed_summary.join(conflict_keys, list(SUMMARY_KEY), "left_semi")
    return clean, conflicts
