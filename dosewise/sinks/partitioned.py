"""Tables stored as one folder per calendar month, replaced month by month.

A rerun rewrites only the month folders it touches (dynamic partition
overwrite); every other folder stays as it is. Each task writes a file for
every month it has rows of, so rows should come dealt by ranges of their day,
as the current state does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.functions import month_start
from dosewise.sinks.guard import claim, mark

MONTH_COL = "month_start"


def write_by_month(df: DataFrame, path: str, day_col: str, cluster_cols: list[str], whole: bool = False) -> None:
    """Store ``df`` with one folder per month of ``day_col``, replacing only those months.

    With ``whole`` the table is replaced and no other month stays. Rows that
    have their month already and come in its order are not sorted again.
    """
    claim(df.sparkSession, path)
    if not whole and path_exists(df.sparkSession, f"{path.rstrip('/')}/_versions"):
        raise FileExistsError(f"{path} has versions, which keep its month folders; load changes into it or replace it as a whole")
    staged = with_month(df, day_col).sortWithinPartitions(F.col(MONTH_COL), *[F.col(c) for c in cluster_cols])
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(MONTH_COL)
        .parquet(path)
    )
    mark(df.sparkSession, path)


def with_month(df: DataFrame, day_col: str) -> DataFrame:
    """``df`` with the month of each row's folder, if it has none yet."""
    return df if MONTH_COL in df.columns else df.withColumn(MONTH_COL, month_start(day_col))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_by_month(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a month-partitioned table back with its declared schema plus the month column.

    A table not written yet reads as empty.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(MONTH_COL, T.DateType(), True)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows in their own ``batch_id`` folder.

    Writing the same batch again replaces its folder, so a replayed batch is
    never counted twice.
    """
    claim(df.sparkSession, path)
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
    mark(df.sparkSession, path)


def month_summary(table: DataFrame) -> DataFrame:
    """Rows and doses stored in each month folder."""
    return table.groupBy(MONTH_COL).agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.sum(F.col("male_doses") + F.col("female_doses")).alias("doses"),
    )


def rows_by_month(df: DataFrame, day_col: str) -> dict:
    """Number of rows in each calendar month of ``day_col``; at most one entry per month of the campaign."""
    return dict(df.groupBy(month_start(day_col).alias("m")).count().collect())
