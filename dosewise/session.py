"""Session helpers: a tuned local session for development and the folders jobs write to."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "dosewise.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "dosewise", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with settings the jobs are written for.

    Adaptive execution stays on so shuffle partitions coalesce at runtime and
    skewed joins split; the session time zone is UTC because feed timestamps
    are UTC instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Checkpoint files of finished jobs are removed once their DataFrames are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, activated on the context.

    Jobs cut long lineages with ``DataFrame.checkpoint()``, which needs a
    reliable folder every executor can reach. The folder comes from the
    session's ``spark.checkpoint.dir``; without one the job refuses to run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query made here as soon as it has run.

    Spark otherwise keeps them until the driver's garbage collector happens
    to find the query, so a job of many loads fills the disk with all of them.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def output_dir(spark: SparkSession, name: str) -> str:
    """Default output folder for job ``name``.

    ``dosewise.output.dir`` names the root; without it the outputs go to an
    ``outputs`` folder inside the session's checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = posixpath.join(checkpoint_dir(spark).rstrip("/"), "outputs")
    return posixpath.join(root.rstrip("/"), name)
