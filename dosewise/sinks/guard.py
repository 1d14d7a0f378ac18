"""Output folders the library may replace.

A writer replaces a folder only when it is new or was written by this
library before. Each finished write leaves a hidden marker file in the folder.
While a write runs, another hidden file beside the folder says so; it outlives
a killed run, whose half-written folder can then be replaced. A folder holding
anything else is refused instead of being overwritten, so a wrong output path
never deletes data the library did not produce.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = ".dosewise-output"


def _fs(spark: SparkSession, path: str):
    """File system, folder, the marker in it and the one beside it."""
    of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = of(path)
    beside = of(folder.getParent(), f".{folder.getName()}{MARKER}")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder, of(folder, MARKER), beside


def claim(spark: SparkSession, path: str) -> None:
    """Announce a write to ``path``; raise unless it is absent, empty or a folder this library wrote."""
    fs, folder, inside, beside = _fs(spark, path)
    if fs.exists(folder):
        if not fs.getFileStatus(folder).isDirectory():
            raise FileExistsError(f"output path {path} is a file, not an output folder")
        if not fs.exists(inside) and not fs.exists(beside) and len(fs.listStatus(folder)) > 0:
            raise FileExistsError(f"refusing to replace {path}: it holds data this library did not write")
    fs.create(beside, True).close()


def mark(spark: SparkSession, path: str) -> None:
    """Leave the marker in a folder just written, and end the announcement made by :func:`claim`."""
    fs, _, inside, beside = _fs(spark, path)
    fs.create(inside, True).close()
    fs.delete(beside, False)
