"""The published reports as tuple-style text lines, e.g. ``('January', 'Valara', 16.0)``.

Each builder returns ``(line_no, line)`` in report order. Numbering is
distributed (see :func:`dosewise.operators.ranking.number_rows`); only the
final single-file write gathers the lines into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions import quote_text, whole_number_text
from dosewise.operators.ranking import number_rows

ZONE_ORDER = ("Nord", "Centro", "Sud")  # fixed zone order of the coverage report


def tuple_line(*items: Column) -> Column:
    return F.concat(F.lit("("), F.concat_ws(", ", *items), F.lit(")"))


def daily_rate_lines(report: DataFrame) -> DataFrame:
    """Lines of the daily-rate report, by area name then month."""
    lines = report.select(
        "area_name", "month_start",
        tuple_line(quote_text("month_name"), quote_text("area_name"), whole_number_text("daily_rate")).alias("line"),
    )
    return number_rows(lines, [F.col("area_name"), F.col("month_start")]).select("line_no", "line")


def demographic_lines(report: DataFrame) -> DataFrame:
    """Lines of the female-dose statistics report, by area, month, then age band."""
    lines = report.select(
        "area_name", "month_start", "age_band",
        tuple_line(
            quote_text("month_name"), quote_text("age_band"), quote_text("area_name"),
            F.col("min_doses").cast("string"), F.col("max_doses").cast("string"),
            whole_number_text("mean_doses"),
        ).alias("line"),
    )
    order = [F.col("area_name"), F.col("month_start"), F.col("age_band")]
    return number_rows(lines, order).select("line_no", "line")


def zone_rank(zone: Column) -> Column:
    """Sort position of a zone: the fixed zones first, other names next, null last."""
    expr = F.when(zone.isNull(), F.lit(len(ZONE_ORDER) + 1))
    for i, name in enumerate(ZONE_ORDER):
        expr = expr.when(zone == name, F.lit(i))
    return expr.otherwise(F.lit(len(ZONE_ORDER)))


def top_coverage_lines(report: DataFrame) -> DataFrame:
    """Lines of the top-coverage report: zones in fixed order, then rank."""
    lines = report.select(
        zone_rank(F.col("zone")).alias("_zone_rank"), "zone", "rank",
        tuple_line(quote_text("zone"), quote_text("area_name"), quote_text("coverage_label")).alias("line"),
    )
    order = [F.col("_zone_rank"), F.col("zone"), F.col("rank")]
    return number_rows(lines, order).select("line_no", "line")


def _quote_sql(col: str) -> str:
    """DuckDB expression quoting ``col`` like :func:`dosewise.functions.quote_text`."""
    q = f"(CASE WHEN contains({col}, '''') AND NOT contains({col}, '\"') THEN '\"' ELSE '''' END)"
    body = (
        f"coalesce(list_aggregate(list_transform(string_split({col}, ''), lambda c: "
        f"CASE WHEN c = '\\' THEN '\\\\' "
        f"WHEN c = '''' AND {q} = '''' THEN '\\''' "
        f"WHEN ord(c) BETWEEN 32 AND 126 THEN c "
        f"ELSE lower(encode(c)::VARCHAR) END), 'string_agg', ''), '')"
    )
    return f"(CASE WHEN {col} IS NULL THEN 'None' WHEN {col} = '' THEN {q} || {q} ELSE {q} || {body} || {q} END)"


def _whole_sql(col: str) -> str:
    return f"(CAST(CAST({col} AS BIGINT) AS VARCHAR) || '.0')"


def _daily_rate_lines_sql() -> str:
    from dosewise.plans.reports import DAILY_RATE_PER_CENTRE_SQL

    return f"""
WITH r AS ({DAILY_RATE_PER_CENTRE_SQL})
SELECT (row_number() OVER (ORDER BY area_name, month_start))::INTEGER AS line_no,
       '(' || {_quote_sql('month_name')} || ', ' || {_quote_sql('area_name')} || ', ' || {_whole_sql('daily_rate')} || ')'
       AS line
FROM r
"""


def _demographic_lines_sql() -> str:
    from dosewise.plans.reports import DEMOGRAPHIC_MONTHLY_STATS_SQL

    return f"""
WITH r AS ({DEMOGRAPHIC_MONTHLY_STATS_SQL})
SELECT (row_number() OVER (ORDER BY area_name, month_start, age_band))::INTEGER AS line_no,
       '(' || {_quote_sql('month_name')} || ', ' || {_quote_sql('age_band')} || ', ' || {_quote_sql('area_name')}
       || ', ' || CAST(min_doses AS VARCHAR) || ', ' || CAST(max_doses AS VARCHAR) || ', ' || {_whole_sql('mean_doses')}
       || ')' AS line
FROM r
"""


def _top_coverage_lines_sql() -> str:
    from dosewise.plans.reports import TOP_COVERAGE_BY_ZONE_SQL

    zone_rank = "CASE WHEN zone IS NULL THEN 4 WHEN zone = 'Nord' THEN 0 WHEN zone = 'Centro' THEN 1 " \
                "WHEN zone = 'Sud' THEN 2 ELSE 3 END"
    return f"""
WITH r AS ({TOP_COVERAGE_BY_ZONE_SQL})
SELECT (row_number() OVER (ORDER BY {zone_rank}, zone, rank))::INTEGER AS line_no,
       '(' || {_quote_sql('zone')} || ', ' || {_quote_sql('area_name')} || ', ' || {_quote_sql('coverage_label')} || ')'
       AS line
FROM r
"""


DAILY_RATE_REPORT_TEXT_SQL = _daily_rate_lines_sql()
DEMOGRAPHIC_REPORT_TEXT_SQL = _demographic_lines_sql()
TOP_COVERAGE_REPORT_TEXT_SQL = _top_coverage_lines_sql()

RUN_PUBLISHED_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*)::BIGINT AS lines, arg_min(line, line_no) AS first_line FROM ({sql})"
    for name, sql in (
        ("daily_rate", DAILY_RATE_REPORT_TEXT_SQL),
        ("demographic", DEMOGRAPHIC_REPORT_TEXT_SQL),
        ("top_coverage", TOP_COVERAGE_REPORT_TEXT_SQL),
    )
)
