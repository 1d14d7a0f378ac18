"""CSV files as the campaign publishes them.

The published files are comma-separated UTF-8 with a header line. Readers
take a declared schema (no inference), drop every repeated copy of the
header, and can split at every comma regardless of quotes, as line-splitting
readers of these files do. A value that does not convert to its declared
type fails the job, and so does a missing value in a required column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise import schemas


def _checked_cast(text: Column, name: str, dtype: T.DataType, required: bool) -> Column:
    if isinstance(dtype, T.StringType):
        value = text
        bad = F.lit(False)
    else:
        value = text.try_cast(dtype)
        bad = text.isNotNull() & value.isNull()
    missing = text.isNull() if required else F.lit(False)
    message = F.concat(F.lit(f"bad value in column {name}: "), F.coalesce(text, F.lit("<missing>")))
    return F.when(bad | missing, F.raise_error(message)).otherwise(value).alias(name)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    quote_aware: bool = True,
    required: tuple[str, ...] = (),
) -> DataFrame:
    """Read a headed CSV file (or folder) with a declared schema.

    Fields are read as text and converted afterwards. Columns go by position,
    whatever the header calls them. Every line equal to the header is dropped,
    wherever it stands, and blank lines are skipped.
    ``quote_aware=False`` splits at every comma, quotes being ordinary
    characters.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    reader = spark.read.schema(text_schema).option("mode", "PERMISSIVE")
    # Leading and trailing blanks are part of the text (legacy spellings differ by them).
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if quote_aware:
        reader = reader.option("quote", '"').option("escape", '"')
    else:
        reader = reader.option("quote", "\u0000")
    raw = reader.option("header", True).csv(path)
    header = reader.option("header", False).csv(path).where(F.col("_metadata.file_block_start") == 0).first()
    if header:
        # Copies of the header further down read as rows with its fields.
        copy = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.lit(v)) for n, v in header.asDict().items()])
        raw = raw.where(~copy)
    return raw.select(*[_checked_cast(F.col(f.name), f.name, f.dataType, f.name in required) for f in schema.fields])


def read_published_table(spark: SparkSession, path: str, name: str, quote_aware: bool = True) -> DataFrame:
    """A campaign table from its CSV form, with the table's declared schema and required columns."""
    required = {
        "daily_summary": ("admin_date", "area_code", "total_doses", "male_doses", "female_doses",
                          "first_doses", "second_doses"),
        "site_doses": ("admin_date", "male_doses", "female_doses", "first_doses", "second_doses"),
        "population": ("area_name", "residents"),
    }.get(name, ())
    return read_csv(spark, path, schemas.TABLES[name], quote_aware, required)


def read_positional_csv(
    spark: SparkSession,
    path: str,
    positions: dict[str, tuple[int, T.DataType]],
    empty_is_null: bool = False,
) -> DataFrame:
    """Pick fields by zero-based position from a headed, comma-split text file or folder of files.

    Lines are split at every comma, ignoring quotes, as positional readers
    do; every line equal to the header line and every empty line drop. The
    header is the first line of the first file by name. A line without one of
    the positions fails the job, and so does an empty number or date unless
    ``empty_is_null``.
    """
    lines = spark.read.text(path)
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    header = lines.select("value", place.alias("_place")).agg(F.min_by("value", "_place").alias("_header"))
    # Plain conditions stay ahead of later ones, which may fail on the text of a header.
    data = lines.where((F.col("value") != "") & (F.col("value") != header.scalar()))
    pieces = F.split(F.col("value"), ",", -1)

    def field(name: str, position: int, dtype: T.DataType) -> Column:
        text = F.get(pieces, position)
        if not empty_is_null:
            return _checked_cast(text, name, dtype, True)
        value = _checked_cast(F.when(text != "", text), name, dtype, False)
        message = F.concat(F.lit(f"no column {name} in line: "), F.col("value"))
        return F.when(text.isNull(), F.raise_error(message)).otherwise(value).alias(name)

    return data.select(*[field(name, position, dtype) for name, (position, dtype) in positions.items()])
