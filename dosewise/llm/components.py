"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links in one partition; a small graph needs few tasks.
PARTITION_LINKS = 200_000


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (root) of every node in ``links`` (a, b), with a < b.

    Each round ties every node's larger, then smaller neighbours to its
    smallest one, until nothing changes: a logarithmic number of rounds in
    practice. Only two numbers a round reach the driver. The smallest
    neighbours are stored before the join, so a node with very many links can
    be split over tasks.
    """
    tied = links.select("a", "b").distinct().checkpoint()
    before = _state(tied)
    few = before[0] // PARTITION_LINKS + 1
    # Rounds never add links, so the first count bounds every later table.
    tied = tied.coalesce(few)
    while True:
        around = tied.union(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low")).coalesce(few).checkpoint()
        larger = around.where("b > a").join(smallest, F.col("a") == F.col("node")).select(F.col("low").alias("a"), "b").distinct()
        below = larger.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
        joined = larger.join(below, F.col("b") == F.col("node"))
        tied = (
            joined.select(F.col("low").alias("a"), F.col("a").alias("b")).where("a < b")
            .union(below.select(F.col("low").alias("a"), F.col("node").alias("b")))
            .distinct().coalesce(few).checkpoint()
        )
        after = _state(tied)
        if after == before:
            break
        before = after
    return tied.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        tied.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )
