"""Result writers. Every writer replaces the output of an earlier run at its path, and only that
(see :mod:`dosewise.sinks.guard`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.sinks.guard import claim, mark


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing an earlier run, and return the stored table.

    Reading the stored table back cuts the lineage: later actions on the
    result never recompute the job.
    """
    claim(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    mark(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_apart(df: DataFrame, path: str, column: str, *values: str) -> DataFrame:
    """Like :func:`write_table`, with a folder for the rows of each of the ``values`` of ``column``.

    Each folder is written by itself, in a pass over ``df``: writing them
    together would sort all rows of a task first.
    """
    claim(df.sparkSession, path)
    for value in values:
        df.where(F.col(column) == value).drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
    mark(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_single_text_file(numbered_lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows as exactly one text file, in ``line_no`` order.

    Gathering into one task is what a single-file report requires; the rows
    are already aggregated report lines. No ``_SUCCESS`` marker is written,
    so the folder holds the one file.
    """
    claim(numbered_lines.sparkSession, path)
    (
        numbered_lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .text(path)
    )
    mark(numbered_lines.sparkSession, path)
