"""Metrics over the daily summary: monthly sums, national series, running totals,
moving averages, weekly change, peaks, dose mix, rollups and reporting gaps.

Each metric first aggregates to the area-day (or area-month) grain with
map-side partial aggregation, so a very busy area never lands whole in one
task; window functions then run per area over at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions import admin_day, month_name, month_start, ratio
from dosewise.plans.reports import (
    DAILY_RATE_PER_CENTRE_SQL,
    DOCUMENTED_COVERAGE_START,
    REPORT_END,
    daily_rate_per_centre,
)

def with_day(daily_summary: DataFrame, *cols: str, distinct: bool = False) -> DataFrame:
    """Selected columns with the parsed ``day``; ``distinct`` counts exact repeats once."""
    rows = daily_summary.dropDuplicates() if distinct else daily_summary
    return rows.select(admin_day("admin_date").alias("day"), *cols)


def monthly_doses_by_area(daily_summary: DataFrame) -> DataFrame:
    rows = with_day(daily_summary, "area_name", "total_doses", "first_doses")
    return rows.groupBy(month_start("day").alias("month_start"), "area_name").agg(
        F.sum("total_doses").alias("total_doses"),
        F.sum("first_doses").alias("first_doses"),
        F.count(F.lit(1)).alias("summary_rows"),
    )


def centres_per_area(sites: DataFrame) -> DataFrame:
    per_site = sites.groupBy("area_name", "site_code").agg(
        F.count(F.lit(1)).alias("_listings"),
        F.max(F.col("site_type").isNotNull().cast("int")).alias("_typed"),
    )
    return per_site.groupBy("area_name").agg(
        F.sum("_listings").alias("centres"),
        F.count("site_code").alias("distinct_sites"),
        F.coalesce(F.sum(F.when(F.col("site_code").isNotNull(), F.col("_typed"))), F.lit(0)).cast("long").alias("by_type"),
    )


def first_doses_by_area(daily_summary: DataFrame) -> DataFrame:
    rows = with_day(daily_summary, "area_name", "first_doses", "second_doses", "booster_doses")
    daily = rows.groupBy("area_name", "day").agg(
        F.sum("first_doses").alias("f"), F.sum("second_doses").alias("s"), F.sum("booster_doses").alias("b")
    )
    return daily.groupBy("area_name").agg(
        F.sum("f").alias("first_doses"), F.sum("s").alias("second_doses"),
        F.sum("b").alias("booster_doses"), F.count(F.lit(1)).alias("first_days"),
    )


def active_campaign_days(daily_summary: DataFrame) -> DataFrame:
    rows = with_day(daily_summary, "area_name", "total_doses")
    daily = rows.groupBy("area_name", "day").agg(F.sum("total_doses").alias("daily"))
    return daily.groupBy(month_start("day").alias("month_start"), "area_name").agg(
        F.count(F.when(F.col("daily") > 0, 1)).cast("int").alias("active_days"),
        F.count(F.lit(1)).cast("int").alias("reported_days"),
    )


def admin_date_parts(daily_summary: DataFrame, site_doses: DataFrame) -> DataFrame:
    texts = daily_summary.select("admin_date").distinct().union(site_doses.select("admin_date").distinct()).distinct()
    day = admin_day("admin_date", strict=False)
    parts = texts.select("admin_date", day.alias("admin_day"))
    valid = F.col("admin_day").isNotNull()
    return parts.select(
        "admin_date", "admin_day",
        F.year("admin_day").alias("year"), F.month("admin_day").alias("month"),
        month_name("admin_day").alias("month_name"),
        F.dayofmonth(F.last_day("admin_day")).alias("days_in_month"),
        F.when(valid, F.length("admin_date") > 10).alias("has_suffix"),
    )


def report_preview(daily_summary: DataFrame, sites: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the daily-rate report in report order (a top-n, not a full sort)."""
    report = daily_rate_per_centre(daily_summary, sites)
    top = report.orderBy("area_name", "month_start").limit(n)
    w = Window.orderBy("area_name", "month_start")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "month_start", "month_name", "area_name", "daily_rate"
    )


def doses_in_window_check(daily_summary: DataFrame) -> DataFrame:
    """Rows and doses kept per area by each of the reports' three date filters."""
    rows = with_day(daily_summary, "area_name", "total_doses")
    day = F.col("day")
    windows = {
        "year_month": (F.year(day) == 2021) & (F.month(day) < 7),
        "months_any_year": F.month(day) <= 6,
        "range": day.between(F.lit(DOCUMENTED_COVERAGE_START), F.lit(REPORT_END)),
    }
    aggs = []
    for name, cond in windows.items():
        aggs.append(F.count(F.when(cond, 1)).alias(f"{name}__rows"))
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("total_doses"))), F.lit(0)).alias(f"{name}__doses"))
    per_area = rows.groupBy("area_name").agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}__rows`, `{n}__doses`" for n in windows)
    return per_area.selectExpr(
        "area_name", f"stack({len(windows)}, {stacked}) AS (window_name, kept_rows, total_doses)"
    ).select("area_name", "window_name", F.col("kept_rows").cast("long"), F.col("total_doses").cast("long"))


def area_day_totals(daily_summary: DataFrame, *measures: str) -> DataFrame:
    """Sums of ``measures`` per area code and day, exact repeats counted once."""
    rows = with_day(daily_summary, "area_code", *measures, distinct=True)
    return rows.groupBy("area_code", "day").agg(*[F.sum(m).alias(m) for m in measures])


def peak_day_by_area(daily_summary: DataFrame) -> DataFrame:
    daily = area_day_totals(daily_summary, "total_doses")
    best = F.max(F.struct(F.col("total_doses"), (-F.unix_date("day")).alias("neg_day")))
    per_area = daily.groupBy("area_code").agg(best.alias("_best"), F.count(F.lit(1)).alias("days_reported"))
    return per_area.select(
        "area_code",
        F.date_from_unix_date(-F.col("_best.neg_day")).alias("peak_day"),
        F.col("_best.total_doses").alias("peak_doses"),
        "days_reported",
    )


def national_daily_doses(daily_summary: DataFrame) -> DataFrame:
    daily = area_day_totals(daily_summary, "total_doses", "first_doses", "second_doses", "booster_doses")
    return daily.groupBy("day").agg(
        F.sum("total_doses").alias("total_doses"), F.sum("first_doses").alias("first_doses"),
        F.sum("second_doses").alias("second_doses"), F.sum("booster_doses").alias("booster_doses"),
        F.count(F.lit(1)).alias("areas_reporting"),
    )


def cumulative_first_doses_by_area(daily_summary: DataFrame) -> DataFrame:
    daily = area_day_totals(daily_summary, "first_doses")
    w = Window.partitionBy("area_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("area_code", "day", "first_doses", F.sum("first_doses").over(w).alias("cumulative_first_doses"))


def rolling_7day_doses_by_area(daily_summary: DataFrame) -> DataFrame:
    daily = area_day_totals(daily_summary, "total_doses")
    w = Window.partitionBy("area_code").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "area_code", "day", F.col("total_doses").alias("doses"),
        (F.sum("total_doses").over(w) / F.lit(7.0)).alias("mean_7d"),
    )


def week_over_week_change_by_area(daily_summary: DataFrame) -> DataFrame:
    rows = with_day(daily_summary, "area_code", "total_doses", distinct=True)
    weekly = rows.groupBy("area_code", F.trunc("day", "week").alias("week_start")).agg(
        F.sum("total_doses").alias("week_doses")
    )
    w = Window.partitionBy("area_code").orderBy("week_start")
    prev_start, prev_doses = F.lag("week_start").over(w), F.lag("week_doses").over(w)
    staged = weekly.select(
        "area_code", "week_start", "week_doses",
        F.when(prev_start == F.date_sub("week_start", 7), prev_doses).otherwise(F.lit(0)).alias("prev_week_doses"),
    )
    change = F.when(
        F.col("prev_week_doses") != 0,
        F.lit(100.0) * (F.col("week_doses") - F.col("prev_week_doses")) / F.col("prev_week_doses"),
    )
    return staged.select("area_code", "week_start", "week_doses", F.col("prev_week_doses").cast("long"), change.alias("change_pct"))


def booster_uptake_by_area_month(daily_summary: DataFrame) -> DataFrame:
    rows = with_day(daily_summary, "area_code", "total_doses", "booster_doses", distinct=True)
    # Unpublished boosters are left out inside the sums, so that every row's date is parsed.
    published = F.when(F.col("booster_doses").isNotNull(), F.col("total_doses"))
    monthly = rows.groupBy("area_code", month_start("day").alias("month_start")).agg(
        F.sum("booster_doses").alias("booster_doses"), F.sum(published).alias("total_doses")
    ).where(F.col("booster_doses").isNotNull())
    w = Window.partitionBy("area_code").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "area_code", "month_start", "booster_doses", "total_doses",
        ratio("booster_doses", "total_doses").alias("booster_share"),
        F.sum("booster_doses").over(w).alias("cumulative_booster"),
    )


def dose_mix_by_month(daily_summary: DataFrame) -> DataFrame:
    rows = with_day(
        daily_summary, "total_doses", "first_doses", "second_doses", "prior_infection_doses", "booster_doses",
        distinct=True,
    )
    monthly = rows.groupBy(month_start("day").alias("month_start")).agg(
        F.sum("total_doses").alias("total_doses"),
        F.sum("first_doses").alias("_first"), F.sum("second_doses").alias("_second"),
        F.sum("prior_infection_doses").alias("_prior"),
        F.sum(F.when(F.col("prior_infection_doses").isNotNull(), F.col("total_doses"))).alias("_prior_total"),
        F.sum("booster_doses").alias("_booster"),
        F.sum(F.when(F.col("booster_doses").isNotNull(), F.col("total_doses"))).alias("_booster_total"),
    )
    return monthly.select(
        "month_start", "total_doses",
        ratio("_first", "total_doses").alias("first_share"), ratio("_second", "total_doses").alias("second_share"),
        ratio("_prior", "_prior_total").alias("prior_share"), ratio("_booster", "_booster_total").alias("booster_share"),
    )


def zone_area_month_rollup(daily_summary: DataFrame, areas: DataFrame) -> DataFrame:
    """Sums at four levels (area, zone, month, all) in one grouping-sets aggregate.

    The summary is first reduced to one row per area and month and only then
    joined to the zones and expanded into the grouping sets.
    """
    rows = with_day(daily_summary, "area_code", "total_doses", "first_doses", distinct=True)
    monthly = rows.groupBy("area_code", month_start("day").alias("month_start")).agg(
        F.sum("total_doses").alias("total_doses"), F.sum("first_doses").alias("first_doses")
    )
    zones = areas.groupBy("area_code").agg(F.max("zone").alias("zone"))
    zoned = monthly.join(zones, "area_code", "left")
    z, a, m = F.col("zone"), F.col("area_code"), F.col("month_start")
    grouped = zoned.groupingSets([[z, a, m], [z, m], [m], []], z, a, m).agg(
        F.sum("total_doses").alias("total_doses"), F.sum("first_doses").alias("first_doses"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "area").when(F.col("_gid") == 2, "zone").when(F.col("_gid") == 6, "month")
        .otherwise("all")
    )
    return grouped.select(level.alias("level"), "zone", "area_code", "month_start", "total_doses", "first_doses")


def missing_report_days(daily_summary: DataFrame) -> DataFrame:
    days = with_day(daily_summary, "area_code").distinct()
    w = Window.partitionBy("area_code").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(w)) - 1)
    per_area = gaps.groupBy("area_code").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("_reported"), F.max("_gap").alias("_longest"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return per_area.select(
        "area_code", "first_day", "last_day", span.cast("int").alias("span_days"),
        F.col("_reported").cast("int").alias("reported_days"),
        (span - F.col("_reported")).cast("int").alias("missing_days"),
        F.coalesce(F.col("_longest"), F.lit(0)).cast("int").alias("longest_gap"),
    )


def area_monthly_rank(daily_summary: DataFrame, sites: DataFrame) -> DataFrame:
    rows = with_day(daily_summary, "area_code", "total_doses", distinct=True)
    monthly = rows.groupBy(month_start("day").alias("month_start"), "area_code").agg(F.sum("total_doses").alias("_t"))
    centres = sites.where(F.col("site_code").isNotNull()).select("area_code", "site_code").distinct()
    centres = centres.groupBy("area_code").agg(F.count(F.lit(1)).alias("_c"))
    joined = monthly.join(centres, "area_code", "inner")
    dpc = (F.col("_t") / F.col("_c")).alias("doses_per_centre")
    scored = joined.select("month_start", "area_code", dpc)
    w = Window.partitionBy("month_start").orderBy(F.desc("doses_per_centre"))
    return scored.select("month_start", "area_code", "doses_per_centre", F.rank().over(w).cast("int").alias("rank"))


_D = "strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE"
_DS = f"(SELECT DISTINCT * FROM daily_summary)"

MONTHLY_DOSES_BY_AREA_SQL = f"""
SELECT date_trunc('month', {_D})::DATE AS month_start, area_name, sum(total_doses)::BIGINT AS total_doses,
       sum(first_doses)::BIGINT AS first_doses, count(*)::BIGINT AS summary_rows
FROM daily_summary GROUP BY 1, 2
"""

CENTRES_PER_AREA_SQL = """
SELECT area_name, count(*)::BIGINT AS centres, count(DISTINCT site_code)::BIGINT AS distinct_sites,
       count(DISTINCT CASE WHEN site_type IS NOT NULL THEN site_code END)::BIGINT AS by_type
FROM sites GROUP BY area_name
"""

FIRST_DOSES_BY_AREA_SQL = f"""
SELECT area_name, sum(first_doses)::BIGINT AS first_doses, sum(second_doses)::BIGINT AS second_doses,
       sum(booster_doses)::BIGINT AS booster_doses, count(DISTINCT {_D})::BIGINT AS first_days
FROM daily_summary GROUP BY area_name
"""

ACTIVE_CAMPAIGN_DAYS_SQL = f"""
WITH d AS (SELECT area_name, {_D} AS day, sum(total_doses) AS daily FROM daily_summary GROUP BY 1, 2)
SELECT date_trunc('month', day)::DATE AS month_start, area_name,
       count(*) FILTER (WHERE daily > 0)::INTEGER AS active_days, count(*)::INTEGER AS reported_days
FROM d GROUP BY 1, 2
"""

ADMIN_DATE_PARTS_SQL = """
WITH t AS (SELECT admin_date FROM daily_summary UNION SELECT admin_date FROM site_doses),
p AS (SELECT admin_date, try_strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE AS admin_day FROM t)
SELECT admin_date, admin_day, year(admin_day)::INTEGER AS year, month(admin_day)::INTEGER AS month,
       strftime(admin_day, '%B') AS month_name, day(last_day(admin_day))::INTEGER AS days_in_month,
       CASE WHEN admin_day IS NOT NULL THEN length(admin_date) > 10 END AS has_suffix
FROM p
"""

DOSES_IN_WINDOW_CHECK_SQL = f"""
WITH r AS (SELECT area_name, {_D} AS day, total_doses FROM daily_summary),
w(window_name) AS (VALUES ('year_month'), ('months_any_year'), ('range')),
a AS (SELECT DISTINCT area_name FROM r)
SELECT a.area_name, w.window_name,
  (SELECT count(*) FROM r WHERE r.area_name = a.area_name AND CASE w.window_name
     WHEN 'year_month' THEN year(day) = 2021 AND month(day) < 7
     WHEN 'months_any_year' THEN month(day) <= 6
     ELSE day BETWEEN DATE '2020-12-27' AND DATE '2021-06-30' END)::BIGINT AS kept_rows,
  (SELECT coalesce(sum(total_doses), 0) FROM r WHERE r.area_name = a.area_name AND CASE w.window_name
     WHEN 'year_month' THEN year(day) = 2021 AND month(day) < 7
     WHEN 'months_any_year' THEN month(day) <= 6
     ELSE day BETWEEN DATE '2020-12-27' AND DATE '2021-06-30' END)::BIGINT AS total_doses
FROM a, w
"""

_AREA_DAY = f"""area_day AS (
  SELECT area_code, {_D} AS day, sum(total_doses) AS total_doses, sum(first_doses) AS first_doses,
         sum(second_doses) AS second_doses, sum(booster_doses) AS booster_doses
  FROM {_DS} GROUP BY 1, 2)"""

PEAK_DAY_BY_AREA_SQL = f"""
WITH {_AREA_DAY}
SELECT area_code, arg_max(day, (total_doses, -epoch(day))) AS peak_day, max(total_doses)::BIGINT AS peak_doses,
       count(*)::BIGINT AS days_reported
FROM area_day GROUP BY area_code
"""

NATIONAL_DAILY_DOSES_SQL = f"""
SELECT {_D} AS day, sum(total_doses)::BIGINT AS total_doses, sum(first_doses)::BIGINT AS first_doses,
       sum(second_doses)::BIGINT AS second_doses, sum(booster_doses)::BIGINT AS booster_doses,
       count(DISTINCT area_code)::BIGINT AS areas_reporting
FROM {_DS} GROUP BY 1
"""

CUMULATIVE_FIRST_DOSES_BY_AREA_SQL = f"""
WITH {_AREA_DAY}
SELECT area_code, day, first_doses::BIGINT AS first_doses,
       (sum(first_doses) OVER (PARTITION BY area_code ORDER BY day))::BIGINT AS cumulative_first_doses
FROM area_day
"""

ROLLING_7DAY_DOSES_BY_AREA_SQL = f"""
WITH {_AREA_DAY}
SELECT a.area_code, a.day, a.total_doses::BIGINT AS doses,
       (SELECT sum(b.total_doses) FROM area_day b
        WHERE b.area_code = a.area_code AND b.day BETWEEN a.day - 6 AND a.day)::DOUBLE / 7 AS mean_7d
FROM area_day a
"""

WEEK_OVER_WEEK_CHANGE_BY_AREA_SQL = f"""
WITH w AS (
  SELECT area_code, date_trunc('week', {_D})::DATE AS week_start, sum(total_doses)::BIGINT AS week_doses
  FROM {_DS} GROUP BY 1, 2
)
SELECT a.area_code, a.week_start, a.week_doses, coalesce(b.week_doses, 0)::BIGINT AS prev_week_doses,
       CASE WHEN coalesce(b.week_doses, 0) <> 0
            THEN 100.0::DOUBLE * (a.week_doses - b.week_doses) / b.week_doses END AS change_pct
FROM w a LEFT JOIN w b ON a.area_code = b.area_code AND b.week_start = a.week_start - 7
"""

BOOSTER_UPTAKE_BY_AREA_MONTH_SQL = f"""
WITH m AS (
  SELECT area_code, date_trunc('month', {_D})::DATE AS month_start, sum(booster_doses)::BIGINT AS booster_doses,
         sum(total_doses)::BIGINT AS total_doses
  FROM {_DS} WHERE booster_doses IS NOT NULL GROUP BY 1, 2
)
SELECT area_code, month_start, booster_doses, total_doses,
       CASE WHEN total_doses <> 0 THEN booster_doses::DOUBLE / total_doses END AS booster_share,
       (sum(booster_doses) OVER (PARTITION BY area_code ORDER BY month_start))::BIGINT AS cumulative_booster
FROM m
"""

DOSE_MIX_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', {_D})::DATE AS month_start, sum(total_doses) AS t, sum(first_doses) AS f,
         sum(second_doses) AS s, sum(prior_infection_doses) AS p,
         sum(total_doses) FILTER (WHERE prior_infection_doses IS NOT NULL) AS pt,
         sum(booster_doses) AS b, sum(total_doses) FILTER (WHERE booster_doses IS NOT NULL) AS bt
  FROM {_DS} GROUP BY 1
)
SELECT month_start, t::BIGINT AS total_doses,
       CASE WHEN t <> 0 THEN f::DOUBLE / t END AS first_share, CASE WHEN t <> 0 THEN s::DOUBLE / t END AS second_share,
       CASE WHEN pt <> 0 THEN p::DOUBLE / pt END AS prior_share, CASE WHEN bt <> 0 THEN b::DOUBLE / bt END AS booster_share
FROM m
"""

ZONE_AREA_MONTH_ROLLUP_SQL = f"""
WITH r AS (
  SELECT z.zone, s.area_code, date_trunc('month', {_D})::DATE AS month_start, s.total_doses, s.first_doses
  FROM {_DS} s LEFT JOIN (SELECT area_code, max(zone) AS zone FROM areas GROUP BY 1) z USING (area_code)
)
SELECT CASE grouping(zone, area_code, month_start) WHEN 0 THEN 'area' WHEN 2 THEN 'zone' WHEN 6 THEN 'month'
            ELSE 'all' END AS level,
       zone, area_code, month_start, sum(total_doses)::BIGINT AS total_doses, sum(first_doses)::BIGINT AS first_doses
FROM r GROUP BY GROUPING SETS ((zone, area_code, month_start), (zone, month_start), (month_start), ())
"""

MISSING_REPORT_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT area_code, {_D} AS day FROM daily_summary),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY area_code ORDER BY day) - 1 AS gap FROM d)
SELECT area_code, min(day) AS first_day, max(day) AS last_day, (max(day) - min(day) + 1)::INTEGER AS span_days,
       count(*)::INTEGER AS reported_days, ((max(day) - min(day) + 1) - count(*))::INTEGER AS missing_days,
       coalesce(max(gap), 0)::INTEGER AS longest_gap
FROM g GROUP BY area_code
"""

AREA_MONTHLY_RANK_SQL = f"""
WITH t AS (
  SELECT date_trunc('month', {_D})::DATE AS month_start, area_code, sum(total_doses) AS t
  FROM {_DS} GROUP BY 1, 2
), c AS (SELECT area_code, count(DISTINCT site_code) AS c FROM sites GROUP BY 1 HAVING count(DISTINCT site_code) > 0)
SELECT month_start, area_code, t::DOUBLE / c AS doses_per_centre,
       (rank() OVER (PARTITION BY month_start ORDER BY t::DOUBLE / c DESC))::INTEGER AS rank
FROM t JOIN c USING (area_code)
"""

REPORT_PREVIEW_SQL = f"""
WITH r AS ({DAILY_RATE_PER_CENTRE_SQL})
SELECT (row_number() OVER (ORDER BY area_name, month_start))::INTEGER AS position, month_start, month_name, area_name,
       daily_rate
FROM r ORDER BY area_name, month_start LIMIT 10
"""


def doses_per_100k_by_area_month(daily_summary: DataFrame, population: DataFrame, aliases: DataFrame,
                                 areas: DataFrame) -> DataFrame:
    """Monthly doses per 100,000 residents, for areas whose population is known.

    Doses count exact repeats once; residents come from the normalised
    population (resolved names only). Rounded half away from zero to two
    decimals.
    """
    from dosewise.functions import round_ratio_half_up
    from dosewise.operators.names import normalize_population

    normalized, _ = normalize_population(population, aliases, areas)
    residents = normalized.where("resolved").select("area_name", "residents")
    rows = with_day(daily_summary, "area_name", "total_doses", distinct=True)
    monthly = rows.groupBy("area_name", month_start("day").alias("month_start")).agg(
        F.sum("total_doses").alias("total_doses")
    )
    joined = monthly.join(residents, "area_name", "inner")
    return joined.select(
        "area_name", "month_start", "total_doses", "residents",
        round_ratio_half_up(F.col("total_doses") * F.lit(100000), F.col("residents"), 2).alias("doses_per_100k"),
    )


def weekday_profile_by_area(daily_summary: DataFrame) -> DataFrame:
    """Doses per area and weekday (1 = Monday .. 7 = Sunday) and the weekday's share of the area's doses."""
    daily = area_day_totals(daily_summary, "total_doses")
    weekday = ((F.dayofweek("day") + 5) % 7 + 1).alias("weekday")
    per = daily.groupBy("area_code", weekday).agg(
        F.sum("total_doses").alias("doses"), F.count(F.lit(1)).alias("reported_days"),
        F.first(F.date_format("day", "EEEE")).alias("weekday_name"),
    )
    area_total = F.sum("doses").over(Window.partitionBy("area_code"))
    return per.select(
        "area_code", F.col("weekday").cast("int"), "weekday_name", "doses", "reported_days",
        ratio(F.col("doses"), area_total).alias("share"),
    )


DOSES_PER_100K_BY_AREA_MONTH_SQL = f"""
WITH pop_distinct AS (SELECT DISTINCT * FROM population WHERE residents > 0),
pop AS (
  SELECT coalesce(a.area_name, p.area_name) AS area_name, sum(p.residents)::BIGINT AS residents
  FROM pop_distinct p LEFT JOIN area_aliases a ON p.area_name = a.alias GROUP BY 1
),
m AS (
  SELECT area_name, date_trunc('month', {_D})::DATE AS month_start, sum(total_doses)::BIGINT AS total_doses
  FROM {_DS} GROUP BY 1, 2
)
SELECT m.area_name, m.month_start, m.total_doses, p.residents,
       ((200000 * 100 * m.total_doses + p.residents) // (2 * p.residents))::DOUBLE / 100 AS doses_per_100k
FROM m JOIN pop p USING (area_name)
WHERE p.area_name IN (SELECT area_name FROM areas)
"""

WEEKDAY_PROFILE_BY_AREA_SQL = f"""
WITH {_AREA_DAY},
w AS (
  SELECT area_code, isodow(day)::INTEGER AS weekday, strftime(day, '%A') AS weekday_name,
         sum(total_doses)::BIGINT AS doses, count(*)::BIGINT AS reported_days
  FROM area_day GROUP BY 1, 2, 3
)
SELECT area_code, weekday, weekday_name, doses, reported_days,
       CASE WHEN sum(doses) OVER (PARTITION BY area_code) <> 0
            THEN doses::DOUBLE / sum(doses) OVER (PARTITION BY area_code) END AS share
FROM w
"""
