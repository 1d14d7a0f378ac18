"""CSV sources: header copies, line endings, quoting modes, bad values and a report round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from dosewise.plans import reports
from dosewise.sources.csv_files import read_csv, read_positional_csv, read_published_table
from dosewise.sources.tables import read_table

SCHEMA = T.StructType([T.StructField("region", T.StringType()), T.StructField("population", T.LongType())])


def _file(text: str, newline: str = "\n") -> str:
    folder = tempfile.mkdtemp(prefix="dosewise-csv-")
    path = os.path.join(folder, "data.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(text.split("\n")))
    return path


def test_double_carriage_return_endings_add_no_rows(spark):
    path = _file("region,population\nLazio,5720796\nMolise,296547\n", newline="\r\r\n")
    assert sorted(tuple(r) for r in read_csv(spark, path, SCHEMA).collect()) == [("Lazio", 5720796), ("Molise", 296547)]


def test_repeated_header_is_dropped(spark):
    path = _file("region,population\nLazio,1\nregion,population\nMolise,2\n")
    assert read_csv(spark, path, SCHEMA).count() == 2


def test_repeated_header_is_dropped_whatever_its_names(spark):
    path = _file('Name,"Residents, all"\nLazio,1\nName,"Residents, all"\nMolise,2\n')
    assert sorted(tuple(r) for r in read_csv(spark, path, SCHEMA).collect()) == [("Lazio", 1), ("Molise", 2)]


def test_quoted_comma_is_one_field_unless_quotes_are_ignored(spark):
    # A made-up region name holding a comma.
    path = _file('region,population\n"Trento, city",7\n')
    assert read_csv(spark, path, SCHEMA).first()["region"] == "Trento, city"
    blind = T.StructType([T.StructField("region", T.StringType()), T.StructField("rest", T.StringType())])
    row = read_csv(spark, path, blind, quote_aware=False).first()
    assert (row["region"], row["rest"]) == ('"Trento', ' city"')


@pytest.mark.parametrize("body", ["Lazio,\n", "Lazio,many\n"])
def test_missing_or_non_numeric_count_fails(spark, body):
    path = _file("region,population\n" + body)
    with pytest.raises(Exception, match="bad value in column population"):
        read_csv(spark, path, SCHEMA, required=("population",)).collect()


def test_positional_reader_picks_fields_and_drops_headers(spark):
    path = _file("d,x,total,a,b,c\n2021-02-03T00:00:00.000Z,q,5,z,z,z\n\nd,x,total,a,b,c\n2021-02-04,q,6,z,z,z\n",
                 newline="\r\r\n")
    df = read_positional_csv(spark, path, {"admin_date": (0, T.StringType()), "total_doses": (2, T.LongType())})
    assert sorted(tuple(r) for r in df.collect()) == [("2021-02-03T00:00:00.000Z", 5), ("2021-02-04", 6)]


def test_report_from_csv_equals_report_from_parquet(spark, small_tables):
    folder = tempfile.mkdtemp(prefix="dosewise-csv-tables-")
    for name in ("daily_summary", "sites"):
        read_table(spark, small_tables, name).write.option("header", True).csv(os.path.join(folder, name))
    from_csv = reports.daily_rate_per_centre(
        read_published_table(spark, os.path.join(folder, "daily_summary"), "daily_summary"),
        read_published_table(spark, os.path.join(folder, "sites"), "sites"),
    )
    from_parquet = reports.daily_rate_per_centre(read_table(spark, small_tables, "daily_summary"),
                                                 read_table(spark, small_tables, "sites"))
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0
    assert from_csv.count() > 0


def test_jobs_run_on_csv_tables(spark, small_tables):
    from dosewise import jobs
    from dosewise.schemas import TABLES

    folder = tempfile.mkdtemp(prefix="dosewise-csv-folder-")
    for name in TABLES:
        writer = read_table(spark, small_tables, name).write.option("header", True)
        # Blanks are part of names here; the CSV writer trims them unless told not to.
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        # Published files double inner quotes; Spark's writer escapes with a backslash by default.
        writer.option("escape", '"').csv(os.path.join(folder, f"{name}.csv"))
    for job in (jobs.monthly_doses_by_area, jobs.coverage_by_area, jobs.site_register_gaps, jobs.drop_header_lines):
        a, b = job(spark, folder), job(spark, small_tables)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, job.__name__
