"""Campaign tables read from a folder, with their declared schemas.

A table is ``<name>.parquet`` in the folder or, when that is absent,
``<name>.csv`` (a headed CSV file or folder of files, read with the same
declared schema and strict value conversion).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from dosewise.schemas import TABLES


def table_path(tables_dir: str, name: str, suffix: str = "parquet") -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.{suffix}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One published table as a DataFrame, with its declared schema, no inference."""
    parquet = table_path(tables_dir, name)
    csv = table_path(tables_dir, name, "csv")
    if not _exists(spark, parquet) and _exists(spark, csv):
        from dosewise.sources.csv_files import read_published_table

        return read_published_table(spark, csv, name)
    return spark.read.schema(TABLES[name]).parquet(parquet)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
