"""Top-k per group and gap-free numbering of ordered rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.session import checkpoint_dir


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """At most ``k`` rows per group in ``order_cols`` order, ranked 1..k; ties add no rows.

    ``row_number() <= k`` lets Catalyst insert a group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order_cols: list[Column], name: str = "line_no") -> DataFrame:
    """Number rows 1..n in a global order without moving them into one task.

    The rows are range-partitioned and sorted, tagged with their partition
    and position, and checkpointed so the order is fixed. Per-partition row
    counts (one row per partition) give each partition its offset.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_cols)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + local_index + 1).cast("int")
    )
    return numbered.drop("_pid", "_mid", "_off")
