"""Coverage of residents by first, second and booster doses, per area, zone and month.

Residents come from the normalised population (aliases resolved, repeated
listings removed); doses from the daily summary with exact repeats counted
once. Percentages are rounded half away from zero in integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions import month_start, round_ratio_half_up
from dosewise.operators.names import normalize_population, zone_by_name
from dosewise.operators.ranking import number_rows
from dosewise.plans.summary_metrics import with_day


def _pct(doses: str, residents: str = "residents"):
    return round_ratio_half_up(F.col(doses) * F.lit(100), F.col(residents), 2)


def _area_coverage(daily_summary: DataFrame, population: DataFrame, aliases: DataFrame, areas: DataFrame) -> DataFrame:
    normalized, _ = normalize_population(population, aliases, areas)
    residents = normalized.where("resolved").select("area_name", "residents")
    doses = daily_summary.dropDuplicates().groupBy("area_name").agg(
        F.sum("first_doses").alias("first_doses"), F.sum("second_doses").alias("second_doses"),
        F.coalesce(F.sum("booster_doses"), F.lit(0)).alias("booster_doses"),
    )
    joined = residents.join(doses, "area_name", "inner").join(zone_by_name(areas), "area_name", "left")
    return joined.select(
        "area_name", "zone", "residents", "first_doses", "second_doses", "booster_doses",
        _pct("first_doses").alias("first_pct"), _pct("second_doses").alias("second_pct"),
        _pct("booster_doses").alias("booster_pct"),
    )


def coverage_by_area(daily_summary: DataFrame, population: DataFrame, aliases: DataFrame, areas: DataFrame) -> DataFrame:
    scored = _area_coverage(daily_summary, population, aliases, areas)
    ranked = number_rows(scored, [F.desc("first_pct"), F.asc("area_name")], name="position")
    return ranked.select(*scored.columns, "position")


def coverage_by_zone(daily_summary: DataFrame, population: DataFrame, aliases: DataFrame, areas: DataFrame) -> DataFrame:
    per_area = _area_coverage(daily_summary, population, aliases, areas)
    per_zone = per_area.groupBy("zone").agg(
        F.count(F.lit(1)).alias("areas"), F.sum("residents").alias("residents"),
        F.sum("first_doses").alias("first_doses"), F.sum("second_doses").alias("second_doses"),
    )
    return per_zone.select(
        "zone", "areas", "residents", "first_doses", "second_doses",
        _pct("first_doses").alias("first_pct"), _pct("second_doses").alias("second_pct"),
    )


def coverage_trend_by_area_month(daily_summary: DataFrame, population: DataFrame, aliases: DataFrame,
                                 areas: DataFrame) -> DataFrame:
    """Coverage reached by each month's end, months without doses included.

    Every area gets one row per month from its first month with rows to the
    table's last month. The last month is a one-row aggregate joined on a
    constant key; the month series is generated per area, so no task holds
    more than one area's months.
    """
    normalized, _ = normalize_population(population, aliases, areas)
    residents = normalized.select("area_name", "residents")
    rows = with_day(daily_summary, "area_name", "first_doses", "second_doses", distinct=True)
    monthly = rows.groupBy("area_name", month_start("day").alias("month_start")).agg(
        F.sum("first_doses").alias("_f"), F.sum("second_doses").alias("_s")
    )
    last = monthly.agg(F.max("month_start").alias("_last")).withColumn("_k", F.lit(1))
    spans = monthly.groupBy("area_name").agg(F.min("month_start").alias("_first")).withColumn("_k", F.lit(1))
    spans = spans.join(F.broadcast(last), "_k").select(
        "area_name", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = spans.join(monthly, ["area_name", "month_start"], "left")
    w = Window.partitionBy("area_name").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    running = filled.select(
        "area_name", "month_start",
        F.coalesce(F.sum("_f").over(w), F.lit(0)).alias("first_doses_to_date"),
        F.coalesce(F.sum("_s").over(w), F.lit(0)).alias("second_doses_to_date"),
    )
    joined = running.join(residents, "area_name", "inner")
    return joined.select(
        "area_name", "month_start", "first_doses_to_date", "second_doses_to_date",
        _pct("first_doses_to_date").alias("first_pct"), _pct("second_doses_to_date").alias("second_pct"),
    )


def days_to_half_coverage(daily_summary: DataFrame, population: DataFrame, aliases: DataFrame,
                          areas: DataFrame) -> DataFrame:
    normalized, _ = normalize_population(population, aliases, areas)
    residents = normalized.select("area_name", "residents")
    rows = with_day(daily_summary, "area_name", "first_doses", distinct=True)
    daily = rows.groupBy("area_name", "day").agg(F.sum("first_doses").alias("_f"))
    joined = daily.join(residents, "area_name", "inner")
    w = Window.partitionBy("area_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = joined.withColumn("_run", F.sum("_f").over(w))
    reached = F.col("_run") * F.lit(2) >= F.col("residents")
    per_area = running.groupBy("area_name", "residents").agg(
        F.min(F.when(reached, F.col("day"))).alias("half_day"), F.min("day").alias("_first_day")
    )
    return per_area.select(
        "area_name", "residents", "half_day", F.datediff("half_day", "_first_day").cast("int").alias("days_taken")
    )


_D = "strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE"
_POP = """
pop_distinct AS (SELECT DISTINCT * FROM population WHERE residents > 0),
pop_resolved AS (
  SELECT coalesce(a.area_name, p.area_name) AS area_name, p.residents
  FROM pop_distinct p LEFT JOIN area_aliases a ON p.area_name = a.alias
),
pop_norm AS (
  SELECT area_name, sum(residents)::BIGINT AS residents, area_name IN (SELECT area_name FROM areas) AS resolved
  FROM pop_resolved GROUP BY area_name
)"""

_PCT = "((20000 * {d} + residents) // (2 * residents))::DOUBLE / 100"

COVERAGE_BY_AREA_CTE = f"""{_POP},
cov_doses AS (
  SELECT area_name, sum(first_doses)::BIGINT AS first_doses, sum(second_doses)::BIGINT AS second_doses,
         coalesce(sum(booster_doses), 0)::BIGINT AS booster_doses
  FROM (SELECT DISTINCT * FROM daily_summary) GROUP BY area_name
),
cov_area AS (
  SELECT p.area_name, z.zone, p.residents, d.first_doses, d.second_doses, d.booster_doses,
         {_PCT.format(d='d.first_doses')} AS first_pct, {_PCT.format(d='d.second_doses')} AS second_pct,
         {_PCT.format(d='d.booster_doses')} AS booster_pct
  FROM pop_norm p JOIN cov_doses d USING (area_name)
  LEFT JOIN (SELECT area_name, max(zone) AS zone FROM areas GROUP BY 1) z USING (area_name)
  WHERE p.resolved
)"""

COVERAGE_BY_AREA_SQL = f"""
WITH {COVERAGE_BY_AREA_CTE}
SELECT *, (row_number() OVER (ORDER BY first_pct DESC, area_name))::INTEGER AS position FROM cov_area
"""

COVERAGE_BY_ZONE_SQL = f"""
WITH {COVERAGE_BY_AREA_CTE},
z AS (
  SELECT zone, count(*)::BIGINT AS areas, sum(residents)::BIGINT AS residents, sum(first_doses)::BIGINT AS first_doses,
         sum(second_doses)::BIGINT AS second_doses
  FROM cov_area GROUP BY zone
)
SELECT *, {_PCT.format(d='first_doses')} AS first_pct, {_PCT.format(d='second_doses')} AS second_pct FROM z
"""

COVERAGE_TREND_BY_AREA_MONTH_SQL = f"""
WITH {_POP},
m AS (
  SELECT area_name, date_trunc('month', {_D})::DATE AS month_start, sum(first_doses) AS f, sum(second_doses) AS s
  FROM (SELECT DISTINCT * FROM daily_summary) GROUP BY 1, 2
),
span AS (
  SELECT area_name, unnest(generate_series(min(month_start), (SELECT max(month_start) FROM m), INTERVAL 1 MONTH))::DATE
         AS month_start
  FROM m GROUP BY area_name
),
run AS (
  SELECT s.area_name, s.month_start,
         coalesce(sum(m.f) OVER w, 0)::BIGINT AS first_doses_to_date,
         coalesce(sum(m.s) OVER w, 0)::BIGINT AS second_doses_to_date
  FROM span s LEFT JOIN m USING (area_name, month_start)
  WINDOW w AS (PARTITION BY s.area_name ORDER BY s.month_start)
)
SELECT r.area_name, r.month_start, r.first_doses_to_date, r.second_doses_to_date,
       {_PCT.format(d='r.first_doses_to_date')} AS first_pct, {_PCT.format(d='r.second_doses_to_date')} AS second_pct
FROM run r JOIN pop_norm p USING (area_name)
"""

DAYS_TO_HALF_COVERAGE_SQL = f"""
WITH {_POP},
d AS (SELECT area_name, {_D} AS day, sum(first_doses) AS f FROM (SELECT DISTINCT * FROM daily_summary) GROUP BY 1, 2),
r AS (SELECT d.*, p.residents, sum(f) OVER (PARTITION BY d.area_name ORDER BY day) AS run
      FROM d JOIN pop_norm p USING (area_name))
SELECT area_name, residents, min(day) FILTER (WHERE 2 * run >= residents) AS half_day,
       (min(day) FILTER (WHERE 2 * run >= residents) - min(day))::INTEGER AS days_taken
FROM r GROUP BY area_name, residents
"""
