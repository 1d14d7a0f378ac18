"""The three published campaign reports, each as coded and as documented.

* daily rate per centre: mean daily doses per vaccination centre, by area
  and month of a window;
* demographic monthly stats: smallest, largest and mean doses given to
  women, by month, age band and area;
* top coverage by zone: the areas of each zone with the highest first-dose
  coverage of residents.

The *coded* variants reproduce the published figures, including their
integer flooring; the *documented* variants compute what the reports'
descriptions ask for. Every aggregate runs before its join, so joins see
one row per area (and month) instead of raw dose rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions import (
    admin_day,
    days_in_month,
    decimal_label,
    floor_div,
    month_name,
    month_start,
    round_ratio_half_up,
)
from dosewise.operators.names import resolve_names, zone_by_name
from dosewise.operators.ranking import top_k_per_group

REPORT_START = dt.date(2021, 1, 1)
REPORT_END = dt.date(2021, 6, 30)
DOCUMENTED_COVERAGE_START = dt.date(2020, 12, 27)


def _in_window(day, start, end):
    return day.between(F.lit(start), F.lit(end))


def centres_by_name(sites: DataFrame) -> DataFrame:
    """Sites rows per area name; every listing counts, repeats included."""
    return sites.groupBy("area_name").agg(F.count(F.lit(1)).alias("centres"))


def monthly_totals(daily_summary: DataFrame, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Sum of ``total_doses`` per area name and month of the window, repeats counted."""
    day = admin_day("admin_date")
    rows = daily_summary.select(day.alias("day"), "area_name", "total_doses")
    rows = rows.where(_in_window(F.col("day"), start, end))
    return rows.groupBy(month_start("day").alias("month_start"), "area_name").agg(
        F.sum("total_doses").alias("total")
    )


def daily_rate_from_counts(totals: DataFrame, centres: DataFrame, documented: bool = False) -> DataFrame:
    """Daily rate per centre from monthly totals and centre counts per area name."""
    joined = totals.join(centres, "area_name", "inner")
    days = days_in_month("month_start")
    if documented:
        rate = round_ratio_half_up(F.col("total"), F.col("centres") * days)
    else:
        rate = round_ratio_half_up(floor_div("total", "centres"), days)
    return joined.select(
        "month_start",
        month_name("month_start").alias("month_name"),
        "area_name",
        rate.alias("daily_rate"),
    )


def daily_rate_per_centre(
    daily_summary: DataFrame, sites: DataFrame, start=REPORT_START, end=REPORT_END, documented: bool = False
) -> DataFrame:
    """Mean daily doses per centre per area and month.

    Coded: ``round(floor(T / C) / D)``; documented: ``round(T / (C * D))``,
    where T is the month's doses, C the area's centres and D the days of the
    calendar month. Rounding is half away from zero.
    """
    return daily_rate_from_counts(monthly_totals(daily_summary, start, end), centres_by_name(sites), documented)


def demographic_monthly_stats(
    site_doses: DataFrame, start=REPORT_START, end=REPORT_END, threshold: int = 1
) -> DataFrame:
    """Min, max and floored mean of ``female_doses`` per feed row above ``threshold``.

    The threshold applies inside the aggregates: as a filter it would reach the
    scan and skip rows whose malformed date has to fail the job.
    """
    day = admin_day("admin_date")
    rows = site_doses.select(day.alias("day"), "age_band", "area_name", "female_doses")
    rows = rows.where(_in_window(F.col("day"), start, end))
    counted = F.when(F.col("female_doses") > threshold, F.col("female_doses"))
    stats = rows.groupBy(month_start("day").alias("month_start"), "age_band", "area_name").agg(
        F.min(counted).alias("min_doses"),
        F.max(counted).alias("max_doses"),
        F.sum(counted).alias("_sum"),
        F.count(counted).alias("_n"),
    ).where(F.col("_n") > 0)
    return stats.select(
        "month_start", month_name("month_start").alias("month_name"), "age_band", "area_name",
        "min_doses", "max_doses", floor_div("_sum", "_n").cast("double").alias("mean_doses"),
    )


def demographic_monthly_stats_documented(
    site_doses: DataFrame, start=REPORT_START, end=REPORT_END, min_days: int = 2
) -> DataFrame:
    """Statistics over daily totals, for age bands with at least ``min_days`` campaign days.

    A daily total adds all feed rows of a day, age band and area; a campaign
    day has a total above 0. The mean is rounded half away from zero to one
    decimal.
    """
    day = admin_day("admin_date")
    rows = site_doses.select(day.alias("day"), "age_band", "area_name", "female_doses")
    rows = rows.where(_in_window(F.col("day"), start, end))
    daily = rows.groupBy("day", "age_band", "area_name").agg(F.sum("female_doses").alias("daily"))
    daily = daily.where(F.col("daily") > 0)
    stats = daily.groupBy(month_start("day").alias("month_start"), "age_band", "area_name").agg(
        F.min("daily").alias("min_doses"),
        F.max("daily").alias("max_doses"),
        F.sum("daily").alias("_sum"),
        F.count(F.lit(1)).alias("_days"),
    )
    stats = stats.where(F.col("_days") >= min_days)
    return stats.select(
        "month_start", month_name("month_start").alias("month_name"), "age_band", "area_name",
        "min_doses", "max_doses", round_ratio_half_up("_sum", "_days", 1).alias("mean_doses"),
    )


def coverage_candidates_top_k(candidates: DataFrame, areas: DataFrame, k: int) -> DataFrame:
    """Rank ``(area_name, first, residents)`` candidates per zone and keep ``k``."""
    with_zone = candidates.join(zone_by_name(areas), "area_name", "left")
    scored = with_zone.withColumn(
        "coverage_pct", round_ratio_half_up(F.col("first") * F.lit(100), F.col("residents"), 2)
    )
    ranked = top_k_per_group(scored, ["zone"], [F.desc("coverage_pct"), F.asc("area_name")], k)
    return ranked.select(
        "zone", "area_name", "coverage_pct",
        decimal_label("coverage_pct", "%").alias("coverage_label"), "rank",
    )


def top_coverage_by_zone(
    daily_summary: DataFrame, population: DataFrame, areas: DataFrame, k: int = 3, before_month: int = 7
) -> DataFrame:
    """Top ``k`` areas per zone by first-dose coverage, months 1 to ``before_month - 1`` of any year.

    Each population listing is one candidate, so a repeated listing gives
    repeated candidates; names match byte for byte.
    """
    day = admin_day("admin_date")
    rows = daily_summary.select(day.alias("day"), "area_name", "first_doses")
    rows = rows.where(F.month("day") < before_month)
    first = rows.groupBy("area_name").agg(F.sum("first_doses").alias("first"))
    candidates = population.select("area_name", "residents").join(first, "area_name", "inner")
    return coverage_candidates_top_k(candidates, areas, k)


def top_coverage_by_zone_documented(
    daily_summary: DataFrame,
    population: DataFrame,
    areas: DataFrame,
    aliases: DataFrame,
    k: int = 3,
    start=DOCUMENTED_COVERAGE_START,
    end=REPORT_END,
) -> DataFrame:
    """Top ``k`` per zone over a date window, legacy spellings resolved to one area."""
    day = admin_day("admin_date")
    rows = daily_summary.select(day.alias("day"), "area_name", "first_doses")
    rows = rows.where(_in_window(F.col("day"), start, end))
    # Sum per published name first, so the alias join sees one row per name, not dose rows.
    per_name = rows.groupBy("area_name").agg(F.sum("first_doses").alias("first"))
    first = resolve_names(per_name, aliases).groupBy("area_name").agg(F.sum("first").alias("first"))
    people = resolve_names(population.dropDuplicates(), aliases).groupBy("area_name").agg(
        F.sum("residents").alias("residents")
    )
    return coverage_candidates_top_k(people.join(first, "area_name", "inner"), areas, k)


DAILY_RATE_PER_CENTRE_SQL = """
WITH t AS (
  SELECT date_trunc('month', strptime(substr(admin_date, 1, 10), '%Y-%m-%d'))::DATE AS month_start,
         area_name, sum(total_doses)::BIGINT AS total
  FROM daily_summary
  WHERE strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
  GROUP BY ALL
), c AS (SELECT area_name, count(*)::BIGINT AS centres FROM sites GROUP BY area_name)
SELECT month_start, strftime(month_start, '%B') AS month_name, area_name,
       ((2 * (total // centres) + day(last_day(month_start))) // (2 * day(last_day(month_start))))::DOUBLE AS daily_rate
FROM t JOIN c USING (area_name)
"""

DAILY_RATE_PER_CENTRE_DOCUMENTED_SQL = """
WITH t AS (
  SELECT date_trunc('month', strptime(substr(admin_date, 1, 10), '%Y-%m-%d'))::DATE AS month_start,
         area_name, sum(total_doses)::BIGINT AS total
  FROM daily_summary
  WHERE strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
  GROUP BY ALL
), c AS (SELECT area_name, count(*)::BIGINT AS centres FROM sites GROUP BY area_name)
SELECT month_start, strftime(month_start, '%B') AS month_name, area_name,
       ((2 * total + centres * day(last_day(month_start))) // (2 * centres * day(last_day(month_start))))::DOUBLE AS daily_rate
FROM t JOIN c USING (area_name)
"""

DEMOGRAPHIC_MONTHLY_STATS_SQL = """
WITH r AS (
  SELECT strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE AS day, age_band, area_name, female_doses
  FROM site_doses
)
SELECT date_trunc('month', day)::DATE AS month_start, strftime(date_trunc('month', day), '%B') AS month_name,
       age_band, area_name, min(female_doses)::BIGINT AS min_doses, max(female_doses)::BIGINT AS max_doses,
       (sum(female_doses) // count(female_doses))::DOUBLE AS mean_doses
FROM r
WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-06-30' AND female_doses > 1
GROUP BY 1, 2, 3, 4
"""

DEMOGRAPHIC_MONTHLY_STATS_DOCUMENTED_SQL = """
WITH r AS (
  SELECT strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE AS day, age_band, area_name, female_doses
  FROM site_doses
), d AS (
  SELECT day, age_band, area_name, sum(female_doses) AS daily
  FROM r WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
  GROUP BY ALL HAVING sum(female_doses) > 0
)
SELECT date_trunc('month', day)::DATE AS month_start, strftime(date_trunc('month', day), '%B') AS month_name,
       age_band, area_name, min(daily)::BIGINT AS min_doses, max(daily)::BIGINT AS max_doses,
       ((20 * sum(daily) + count(*)) // (2 * count(*)))::DOUBLE / 10 AS mean_doses
FROM d GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

TOP_COVERAGE_BY_ZONE_SQL = """
WITH f AS (
  SELECT area_name, sum(first_doses) AS first FROM daily_summary
  WHERE month(strptime(substr(admin_date, 1, 10), '%Y-%m-%d')) < 7 GROUP BY area_name
), z AS (SELECT area_name, max(zone) AS zone FROM areas GROUP BY area_name),
c AS (
  SELECT z.zone, p.area_name,
         ((20000 * f.first + p.residents) // (2 * p.residents))::DOUBLE / 100 AS coverage_pct
  FROM population p JOIN f USING (area_name) LEFT JOIN z USING (area_name)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY coverage_pct DESC, area_name) AS rank FROM c
)
SELECT zone, area_name, coverage_pct,
       regexp_replace(printf('%.2f', coverage_pct), '(\\.\\d)0$', '\\1') || '%' AS coverage_label,
       rank::INTEGER AS rank
FROM r WHERE rank <= 3
"""

TOP_COVERAGE_BY_ZONE_DOCUMENTED_SQL = """
WITH d AS (
  SELECT coalesce(a.area_name, s.area_name) AS area_name, s.first_doses
  FROM daily_summary s LEFT JOIN area_aliases a ON s.area_name = a.alias
  WHERE strptime(substr(s.admin_date, 1, 10), '%Y-%m-%d')::DATE BETWEEN DATE '2020-12-27' AND DATE '2021-06-30'
), f AS (SELECT area_name, sum(first_doses) AS first FROM d GROUP BY area_name),
p AS (
  SELECT coalesce(a.area_name, p.area_name) AS area_name, sum(p.residents) AS residents
  FROM (SELECT DISTINCT * FROM population) p LEFT JOIN area_aliases a ON p.area_name = a.alias
  GROUP BY 1
), z AS (SELECT area_name, max(zone) AS zone FROM areas GROUP BY area_name),
c AS (
  SELECT z.zone, p.area_name,
         ((20000 * f.first + p.residents) // (2 * p.residents))::DOUBLE / 100 AS coverage_pct
  FROM p JOIN f USING (area_name) LEFT JOIN z USING (area_name)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY coverage_pct DESC, area_name) AS rank FROM c
)
SELECT zone, area_name, coverage_pct,
       regexp_replace(printf('%.2f', coverage_pct), '(\\.\\d)0$', '\\1') || '%' AS coverage_label,
       rank::INTEGER AS rank
FROM r WHERE rank <= 3
"""
