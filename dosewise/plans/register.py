"""The site register as published text: header removal, positional split and CSV parsing.

The positional reading is how the original report jobs counted centres:
split at every comma and take the seventh piece as the area name, so a
quoted comma in a site name shifts that line's pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.plans.reports import REPORT_END, REPORT_START, daily_rate_from_counts, monthly_totals
from dosewise.sources.register_text import drop_header_lines, parse_csv_lines, split_positional

AREA_NAME_POSITION = 6


def centres_from_register_text(register_lines: DataFrame) -> DataFrame:
    """Centre count per area name, reading the seventh comma-separated piece of each data line."""
    pieces = split_positional(drop_header_lines(register_lines))
    named = pieces.select(F.col(f"field_{AREA_NAME_POSITION}").alias("area_name")).where(
        F.col("area_name").isNotNull()
    )
    return named.groupBy("area_name").agg(F.count(F.lit(1)).alias("centres"))


def daily_rate_per_centre_from_register_text(
    daily_summary: DataFrame, register_lines: DataFrame, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """The coded daily-rate report with centres counted from the raw register text."""
    return daily_rate_from_counts(monthly_totals(daily_summary, start, end), centres_from_register_text(register_lines))


def parse_site_register(register_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(sites, rejected)`` from the register text, honouring CSV quoting."""
    return parse_csv_lines(drop_header_lines(register_lines))


DROP_HEADER_LINES_SQL = """
SELECT line_no, line FROM site_register_lines
WHERE line <> '' AND line <> (SELECT line FROM site_register_lines ORDER BY line_no LIMIT 1)
"""

SCAN_CSV_POSITIONAL_SQL = f"""
WITH d AS ({DROP_HEADER_LINES_SQL}), s AS (SELECT line_no, string_split(line, ',') AS p FROM d)
SELECT line_no, len(p)::INTEGER AS n_fields, p[1] AS field_0, p[2] AS field_1, p[3] AS field_2, p[4] AS field_3,
       p[5] AS field_4, p[6] AS field_5, p[7] AS field_6, p[8] AS field_7
FROM s
"""

DAILY_RATE_PER_CENTRE_FROM_REGISTER_TEXT_SQL = f"""
WITH d AS ({DROP_HEADER_LINES_SQL}),
c AS (SELECT string_split(line, ',')[7] AS area_name, count(*)::BIGINT AS centres FROM d GROUP BY 1),
t AS (
  SELECT date_trunc('month', strptime(substr(admin_date, 1, 10), '%Y-%m-%d'))::DATE AS month_start,
         area_name, sum(total_doses)::BIGINT AS total
  FROM daily_summary
  WHERE strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
  GROUP BY ALL
)
SELECT month_start, strftime(month_start, '%B') AS month_name, area_name,
       ((2 * (total // centres) + day(last_day(month_start))) // (2 * day(last_day(month_start))))::DOUBLE AS daily_rate
FROM t JOIN c USING (area_name)
"""
