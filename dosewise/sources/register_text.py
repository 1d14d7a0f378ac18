"""The site register as published text, one DataFrame row per line.

The text is comma-separated in chunks, each with its own header line and
parted by empty lines. Two readings are supported: positional splitting at
every comma (as the original jobs read it) and CSV parsing that honours
double-quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.schemas import REGISTER_TEXT_COLUMNS

_FIELDS = ", ".join(f"{name} string" for name in (*REGISTER_TEXT_COLUMNS, "_wrong"))
#: Quotes inside quotes are doubled, blanks count, and fields may have any length. ``_wrong`` has lines with more or fewer fields.
_CSV = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "maxCharsPerColumn": "-1", "maxColumns": "1000000", "columnNameOfCorruptRecord": "_wrong"}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as ``(line_no, line)`` rows, ``line_no`` unique and increasing in file order.

    Numbers come from ``monotonically_increasing_id``: splits are read in
    file order and numbered within each split, so no task sees the whole
    file and the numbers are ordered though not consecutive.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Data lines only: every copy of the first line and every empty line drop.

    The header is the line with the smallest ``line_no``. It is found with a
    global min aggregate (one row) and removed with a broadcast anti join, so
    the lines themselves never leave their partitions.
    """
    first = lines.agg(F.min_by("line", "line_no").alias("_header"))
    kept = lines.join(F.broadcast(first), F.col("line") == F.col("_header"), "left_anti")
    return kept.where(F.col("line") != "").select("line_no", "line")


def split_positional(lines: DataFrame, width: int = 8) -> DataFrame:
    """Split each line at every comma, quotes ignored, into ``field_0 .. field_{width-1}``."""
    pieces = F.split(F.col("line"), ",", -1)
    fields = [F.get(pieces, i).alias(f"field_{i}") for i in range(width)]
    return lines.select("line_no", F.size(pieces).cast("int").alias("n_fields"), *fields)


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse register data lines as quoted CSV into typed rows.

    Returns ``(parsed, rejected)``. A line parses when every quoted field
    ends with a quote, there are exactly 8 fields and ``istat_code`` is a whole
    number in 64-bit range. In a field that does not start with a quote,
    quotes are ordinary text. A line with a million commas has too many fields,
    wherever they stand. Rejected lines keep ``line_no``, ``line`` and a
    ``reason``.
    """
    values = {name: F.coalesce(F.col(f"_f.{name}"), F.lit("")) for name in REGISTER_TEXT_COLUMNS}
    istat = F.when(values["istat_code"].rlike("^[+-]?[0-9]+$"), values["istat_code"].try_cast("long"))
    # A quote that is never closed takes in the rest of the line.
    last = F.replace(values[REGISTER_TEXT_COLUMNS[-1]], F.lit('"'), F.lit('""'))
    count = lambda char: F.length("line") - F.length(F.translate("line", char, ""))
    wrong = F.col("_f").isNull() | F.col("_f._wrong").isNotNull()
    reason = (
        F.when(wrong & (count('"') % 2 == 1) | F.endswith("line", F.concat(F.lit(',"'), last)), F.lit("bad_quoting"))
        .when(wrong, F.lit("wrong_field_count"))
        .when(istat.isNull(), F.lit("bad_istat_code"))
    )
    staged = lines.select("line_no", "line", F.when(count(",") < int(_CSV["maxColumns"]), F.from_csv("line", _FIELDS, _CSV)).alias("_f")).withColumn("reason", reason)
    typed = {**values, "istat_code": istat, "site_type": F.nullif(values["site_type"], F.lit(""))}
    parsed = staged.where(F.col("reason").isNull()).select("line_no", *[typed[n].alias(n) for n in REGISTER_TEXT_COLUMNS])
    return parsed, staged.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
