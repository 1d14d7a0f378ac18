"""Stored tables that grow by changes and whose earlier versions stay readable.

A load writes only the rows that are new or changed, into a folder of its own.
A small file then lists the folders that make up the next version. Readers go
by these files, so they see a version once it is complete, and a load that
stops halfway leaves nothing but an unlisted folder. No file is ever replaced.

Beside its rows a load keeps the keys whose earlier rows it replaces. They are
few beside the table as a rule, so readers leave the replaced rows out without
moving the others. :meth:`compact` makes a version with a single folder again. A table written by
:func:`dosewise.sinks.partitioned.write_by_month` can be such a first folder:
it counts as version 0 until the first load.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.functions import month_start
from dosewise.session import shuffle_files_removed
from dosewise.sinks.guard import claim, mark
from dosewise.sinks.partitioned import MONTH_COL, read_by_month, with_month

#: The table's own folder as part of a version.
PLAIN = "."
_ROWS, _REPLACED, _VERSIONS = "_rows", "_replaced", "_versions"
#: Optional column of loaded rows: whether the table has an earlier row of the key. Without it, all may have one.
REPLACES = "replaces"


@dataclass(frozen=True)
class Version:
    """One version: its number, the folders it is read from, the one of them with its changes, and what the load was called."""

    number: int
    folders: tuple[str, ...]
    changed: str | None = None
    label: str | None = None


class VersionedTable:
    """A table of ``schema`` at ``path`` with one current row per ``key``, stored by month of ``day_col``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: tuple[str, ...], day_col: str) -> None:
        self.spark, self.path, self.schema, self.key, self.day_col = spark, path.rstrip("/"), schema, key, day_col

    def _fs(self, *names: str):
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.path, *names))
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def numbers(self) -> list[int]:
        """All published versions in order."""
        fs, where = self._fs(_VERSIONS)
        if not fs.exists(where):
            return []
        names = [f.getPath().getName() for f in fs.listStatus(where)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_")))

    def version(self, number: int | None = None) -> Version:
        """A published version, by default the latest."""
        numbers = self.numbers()
        if number is None:
            if not numbers:
                fs, months = self._fs(f"{MONTH_COL}=*")
                return Version(0, (PLAIN,) if fs.globStatus(months) else ())
            number = numbers[-1]
        if number not in numbers:
            raise ValueError(f"{self.path} has no version {number}")
        fs, where = self._fs(_VERSIONS, f"{number}.json")
        file = fs.open(where)
        known = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        file.close()
        return Version(number, tuple(known["folders"]), known["changed"], known["label"])

    def _folders(self, folders: tuple[str, ...]) -> DataFrame:
        """Rows of load folders, with the name of their load, which rises from load to load."""
        full = T.StructType([*self.schema.fields, T.StructField("load", T.StringType()), T.StructField(MONTH_COL, T.DateType())])
        if not folders:
            return self.spark.createDataFrame([], full)
        base = posixpath.join(self.path, _ROWS)
        return self.spark.read.schema(full).option("basePath", base).parquet(*[posixpath.join(base, f"load={f}") for f in folders])

    def read(self, version: Version | int | None = None, months: list | None = None) -> DataFrame:
        """The rows of a version, by default the latest, or only those of the given ``months``."""
        if not isinstance(version, Version):
            version = self.version(version)
        if not version.folders:
            return self.spark.createDataFrame([], self.schema)
        rows, later = self._stored(version, months), list(version.folders[1:])
        if not later:
            return rows.select(*self.schema.names)
        gone = self._replaced(later).withColumnRenamed("load", "_by")
        same = [rows[k] == gone[k] for k in self.key]
        return rows.join(gone, [*same, rows["load"] < gone["_by"]], "left_anti").select(*self.schema.names)

    def size(self, version: Version, months: list | None = None) -> int:
        """Number of rows in the folders of a version, replaced ones included. Only the files' footers are read."""
        return self._stored(version, months).groupBy().count().first()[0] if version.folders else 0

    def _stored(self, version: Version, months: list | None) -> DataFrame:
        """All rows in the folders of a version with the name of their load, replaced ones included."""
        first, *later = version.folders
        rows = read_by_month(self.spark, self.path, self.schema) if first == PLAIN else self._folders((first,))
        rows = rows.withColumn("load", F.lit(first))
        if later:
            rows = rows.unionByName(self._folders(tuple(later)))
        return rows if months is None else rows.where(F.col(MONTH_COL).isin(months))

    def _replaced(self, folders: list[str]) -> DataFrame:
        """Keys whose earlier rows were replaced, with the load that did it."""
        fields = [*(self.schema[k] for k in self.key), T.StructField("load", T.StringType())]
        base = posixpath.join(self.path, _REPLACED)
        paths = [posixpath.join(base, f"load={f}") for f in folders]
        return self.spark.read.schema(T.StructType(fields)).option("basePath", base).parquet(*paths)

    def history(self) -> DataFrame:
        """Every stored row once, with the versions that have it: from ``since`` up to, not including, ``until``.

        ``changed`` tells whether the row's load was one of changes.
        """
        versions = [self.version(n) for n in self.numbers()]
        since, until = {}, {}
        for v in versions:
            for f in v.folders:
                since.setdefault(f, v.number)
                until[f] = v.number + 1
        changes = {v.changed for v in versions} - {None}
        # All rows may move here, so they take their load's place in the order of loads along instead of its name.
        order = sorted(since)
        place = F.create_map(*[F.lit(x) for pair in enumerate(order) for x in reversed(pair)])[F.col("load")].alias("_load")
        of_load = lambda values, load: F.get(F.array(*[F.lit(v) for v in values]), load)
        rows = self._folders(tuple(since.keys() - {PLAIN}))
        if PLAIN in since:
            rows = rows.unionByName(read_by_month(self.spark, self.path, self.schema).withColumn("load", F.lit(PLAIN)))
        rows = rows.select(*self.schema.names, place)
        if changes:
            gone = self._replaced(sorted(changes)).select(*self.key, place).groupBy(*self.key).agg(F.collect_set("_load").alias("_by"))
            rows = rows.join(gone, list(self.key), "left")
        else:
            rows = rows.withColumn("_by", F.array().cast("array<int>"))
        first, end = [since[f] for f in order], [until[f] for f in order]
        replaced = of_load(first, F.array_min(F.filter("_by", lambda by: by > F.col("_load"))))
        return rows.select(
            *self.schema.names, of_load(first, F.col("_load")).alias("since"),
            F.least(of_load(end, F.col("_load")), replaced).alias("until"),
            of_load([f in changes for f in order], F.col("_load")).alias("changed"),
        )

    def load(self, rows: DataFrame | None, label: str | None = None) -> int:
        """Publish the next version, in which ``rows`` are new or replace those of their keys; return its number.

        Without ``rows`` the next version has those of the latest one.
        """
        return self.publish(None if rows is None else self.stage(rows), label)

    def stage(self, rows: DataFrame) -> str | None:
        """Write the rows of the next version without publishing it; return their folder, or None if there are no rows."""
        folder = self._write(rows, self.version().number + 1)
        return None if self.staged(folder, self.schema).isEmpty() else folder

    def staged(self, folder: str, schema: T.StructType) -> DataFrame:
        """Rows of a staged folder. Columns that they had beside the table's can be read here."""
        return self.spark.read.schema(schema).parquet(posixpath.join(self.path, _ROWS, f"load={folder}"))

    def publish(self, folder: str | None, label: str | None = None) -> int:
        """Publish the next version: the latest one with the changes of a staged folder."""
        latest = self.version()
        return self._publish(Version(latest.number + 1, (*latest.folders, *([folder] if folder else [])), folder, label))

    def compact(self) -> int:
        """Publish the latest version again as one folder, which is faster to read; earlier versions keep theirs."""
        latest = self.version()
        rows = self.read(latest).withColumns({REPLACES: F.lit(False), MONTH_COL: month_start(self.day_col)})
        rows = rows.hint("rebalance", F.col(MONTH_COL))
        return self._publish(Version(latest.number + 1, (self._write(rows, latest.number + 1),), None, latest.label))

    def _write(self, rows: DataFrame, number: int) -> str:
        claim(self.spark, self.path)
        folder = f"{number:08d}.{uuid.uuid4().hex}"
        if REPLACES not in rows.columns:
            rows = rows.withColumn(REPLACES, F.lit(True))
        staged = with_month(rows, self.day_col).sortWithinPartitions(MONTH_COL, *self.key)
        with shuffle_files_removed(self.spark):
            staged.write.partitionBy(MONTH_COL).parquet(posixpath.join(self.path, _ROWS, f"load={folder}"))
            keys = self.staged(folder, rows.schema).where(REPLACES).select(*self.key)
            keys.hint("rebalance").write.parquet(posixpath.join(self.path, _REPLACED, f"load={folder}"))
        mark(self.spark, self.path)
        return folder

    def _publish(self, version: Version) -> int:
        """Write the version's file under another name first, so that it appears complete."""
        fs, draft = self._fs(_VERSIONS, f".{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({"folders": version.folders, "changed": version.changed, "label": version.label}).encode()))
        out.close()
        _, final = self._fs(_VERSIONS, f"{version.number}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another load has published version {version.number} of {self.path}")
        return version.number
