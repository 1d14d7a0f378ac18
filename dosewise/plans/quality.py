"""Data-quality checks across the published tables.

Repeated rows, dose columns that do not add up, area codes with several
names, sites missing from the register, late and restated feed rows, and
area-days where the summary and the feed disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions import admin_day, utc_date
from dosewise.operators.current_state import FEED_KEY, reduce_by_key


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all values of a row, each with its length, so that only equal rows share it; nulls are equal."""
    def text(name: str, kind: str) -> Column:
        value = F.unix_micros(name) if kind == "timestamp" else F.col(name)
        return value.cast("string")

    values = [text(*column) for column in df.dtypes]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256))


def repeat_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Total, distinct and repeated rows of one table; nulls compare equal.

    Rows are counted by a digest, so that tasks hold 32 bytes for each and not the whole row.
    """
    groups = df.groupBy(row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_groups",
    )


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table; the register text is compared without its line numbers."""
    frames = []
    for name, df in tables.items():
        if name == "site_register_lines":
            df = df.select("line")
        frames.append(repeat_counts(df, name))
    return _union(frames)


def _balance(df: DataFrame, table_name: str, total, check_sexes: bool) -> DataFrame:
    parts_present = F.col("prior_infection_doses").isNotNull() & F.col("booster_doses").isNotNull()
    parts = F.col("first_doses") + F.col("second_doses") + F.col("prior_infection_doses") + F.col("booster_doses")
    sexes = F.col("male_doses") + F.col("female_doses")
    sex_break = (sexes != total) if check_sexes else F.lit(False)
    return df.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count(F.when(parts_present, 1)).alias("parts_checked"),
        F.count(F.when(sex_break, 1)).alias("sex_breaks"),
        F.count(F.when(parts_present & (parts != total), 1)).alias("parts_breaks"),
    ).select(F.lit(table_name).alias("table_name"), "checked_rows", "parts_checked", "sex_breaks", "parts_breaks")


def dose_balance_violations(daily_summary: DataFrame, site_doses: DataFrame) -> DataFrame:
    return _union([
        _balance(daily_summary, "daily_summary", F.col("total_doses"), True),
        _balance(site_doses, "site_doses", F.col("male_doses") + F.col("female_doses"), False),
    ])


def area_name_consistency(areas: DataFrame, sites: DataFrame, daily_summary: DataFrame, site_doses: DataFrame) -> DataFrame:
    tagged = {"areas": areas, "sites": sites, "daily_summary": daily_summary, "site_doses": site_doses}
    pairs = _union([
        df.select("area_code", "area_name").distinct().withColumn("table_name", F.lit(name))
        for name, df in tagged.items()
    ])
    names = pairs.select("area_code", "area_name").distinct().groupBy("area_code").agg(
        F.count("area_name").cast("int").alias("names")
    )
    # At most one row per table and code, so the per-code list is bounded by the table count.
    tables = pairs.select("area_code", "table_name").distinct().groupBy("area_code").agg(
        F.array_sort(F.collect_list("table_name")).alias("_tables")
    )
    joined = names.join(tables, "area_code")
    registered = F.array_contains("_tables", "areas")
    return joined.where((F.col("names") >= 2) | ~registered).select(
        "area_code", "names", F.array_join("_tables", ",").alias("in_tables"), registered.alias("registered")
    )


def site_register_gaps(site_doses: DataFrame, sites: DataFrame) -> DataFrame:
    feed = site_doses.groupBy("site_code").agg(F.count(F.lit(1)).alias("_rows"), F.min("area_code").alias("_feed_area"))
    reg = sites.groupBy("site_code").agg(F.min("area_code").alias("_reg_area")).withColumn("_in", F.lit(True))
    joined = feed.join(reg, "site_code", "full_outer")
    only_one = F.col("_rows").isNull() | F.col("_in").isNull()
    return joined.where(only_one).select(
        "site_code", F.coalesce("_in", F.lit(False)).alias("in_register"),
        F.coalesce("_rows", F.lit(0)).alias("feed_rows"),
        F.when(F.col("_in"), F.col("_reg_area")).otherwise(F.col("_feed_area")).alias("area_code"),
    )


def site_type_mix_by_area(sites: DataFrame) -> DataFrame:
    distinct_rows = sites.dropDuplicates()
    per_type = distinct_rows.where(F.col("site_code").isNotNull()).select("area_code", "site_type", "site_code").distinct()
    counts = per_type.groupBy("area_code", "site_type").agg(F.count(F.lit(1)).alias("sites"))
    area_sites = (
        distinct_rows.where(F.col("site_code").isNotNull()).select("area_code", "site_code").distinct()
        .groupBy("area_code").agg(F.count(F.lit(1)).alias("_area_sites"))
    )
    return counts.join(area_sites, "area_code").select(
        "area_code", "site_type", "sites", (F.col("sites") / F.col("_area_sites")).alias("share")
    )


def late_reports_by_area(site_doses: DataFrame) -> DataFrame:
    lag = F.datediff(utc_date("reported_at"), admin_day("admin_date"))
    rows = site_doses.select("area_code", lag.alias("lag_days"))
    per = rows.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.count(F.when(F.col("lag_days") > 1, 1)).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"), F.avg("lag_days").alias("mean_lag_days"),
    )
    return per.select("*", (F.col("late_rows") / F.col("feed_rows")).alias("late_share"))


def restated_keys(typed_feed: DataFrame) -> DataFrame:
    """Keys with two or more distinct versions, with first and last reports."""
    doses = F.col("male_doses") + F.col("female_doses")

    def reports(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates().groupBy(*FEED_KEY).agg(
            F.count(F.lit(1)).cast("int").alias("versions"),
            F.min("reported_at").alias("first_reported_at"), F.max("reported_at").alias("last_reported_at"),
            F.min(F.struct(F.col("reported_at"), (-doses).alias("d"))).alias("_first"),
            F.max(F.struct(F.col("reported_at"), doses.alias("d"))).alias("_last"),
        )

    per_key = reduce_by_key(typed_feed, reports)
    return per_key.where(F.col("versions") >= 2).select(
        *FEED_KEY, "versions", "first_reported_at", "last_reported_at",
        (-F.col("_first.d")).alias("first_doses_given"), F.col("_last.d").alias("last_doses_given"),
        (F.col("_last.d") + F.col("_first.d")).alias("change"),
    )


def reconcile_summary_with_site_feed(daily_summary: DataFrame, state: DataFrame) -> DataFrame:
    summary = (
        daily_summary.dropDuplicates().select("area_code", admin_day("admin_date").alias("day"), "total_doses")
        .groupBy("area_code", "day").agg(F.sum("total_doses").alias("summary_doses"))
    )
    feed = state.groupBy("area_code", F.col("admin_day").alias("day")).agg(
        F.sum(F.col("male_doses") + F.col("female_doses")).alias("feed_doses")
    )
    joined = summary.join(feed, ["area_code", "day"], "full_outer")
    return joined.where(~F.col("summary_doses").eqNullSafe(F.col("feed_doses"))).select(
        "area_code", "day", "summary_doses", "feed_doses",
        (F.col("feed_doses") - F.col("summary_doses")).alias("difference"),
    )


def _repeat_sql(name: str, source: str) -> str:
    return f"""SELECT '{name}' AS table_name, sum(n)::BIGINT AS total_rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups
FROM (SELECT *, count(*) AS n FROM {source} GROUP BY ALL)"""


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _repeat_sql("daily_summary", "(SELECT * FROM daily_summary) t"),
        _repeat_sql("site_doses", "(SELECT * FROM site_doses) t"),
        _repeat_sql("sites", "(SELECT * FROM sites) t"),
        _repeat_sql("population", "(SELECT * FROM population) t"),
        _repeat_sql("site_register_lines", "(SELECT line FROM site_register_lines) t"),
    ]
)

DOSE_BALANCE_VIOLATIONS_SQL = """
SELECT 'daily_summary' AS table_name, count(*)::BIGINT AS checked_rows,
       count(*) FILTER (WHERE prior_infection_doses IS NOT NULL AND booster_doses IS NOT NULL)::BIGINT AS parts_checked,
       count(*) FILTER (WHERE male_doses + female_doses <> total_doses)::BIGINT AS sex_breaks,
       count(*) FILTER (WHERE prior_infection_doses IS NOT NULL AND booster_doses IS NOT NULL
         AND first_doses + second_doses + prior_infection_doses + booster_doses <> total_doses)::BIGINT AS parts_breaks
FROM daily_summary
UNION ALL
SELECT 'site_doses', count(*), count(*) FILTER (WHERE prior_infection_doses IS NOT NULL AND booster_doses IS NOT NULL),
       0, count(*) FILTER (WHERE prior_infection_doses IS NOT NULL AND booster_doses IS NOT NULL
         AND first_doses + second_doses + prior_infection_doses + booster_doses <> male_doses + female_doses)
FROM site_doses
"""

AREA_NAME_CONSISTENCY_SQL = """
WITH p AS (
  SELECT DISTINCT area_code, area_name, 'areas' AS t FROM areas
  UNION SELECT DISTINCT area_code, area_name, 'sites' FROM sites
  UNION SELECT DISTINCT area_code, area_name, 'daily_summary' FROM daily_summary
  UNION SELECT DISTINCT area_code, area_name, 'site_doses' FROM site_doses
), g AS (
  SELECT area_code, count(DISTINCT area_name)::INTEGER AS names,
         array_to_string(list_sort(list(DISTINCT t)), ',') AS in_tables, bool_or(t = 'areas') AS registered
  FROM p GROUP BY area_code
)
SELECT * FROM g WHERE names >= 2 OR NOT registered
"""

SITE_REGISTER_GAPS_SQL = """
WITH f AS (SELECT site_code, count(*) AS n, min(area_code) AS a FROM site_doses GROUP BY 1),
r AS (SELECT site_code, min(area_code) AS a FROM sites GROUP BY 1)
SELECT coalesce(f.site_code, r.site_code) AS site_code, r.site_code IS NOT NULL AS in_register,
       coalesce(CASE WHEN r.site_code IS NULL THEN f.n END, 0)::BIGINT AS feed_rows,
       CASE WHEN r.site_code IS NOT NULL THEN r.a ELSE f.a END AS area_code
FROM f FULL OUTER JOIN r USING (site_code)
WHERE f.site_code IS NULL OR r.site_code IS NULL
"""

SITE_TYPE_MIX_BY_AREA_SQL = """
WITH d AS (SELECT DISTINCT * FROM sites),
t AS (SELECT area_code, site_type, count(DISTINCT site_code)::BIGINT AS sites FROM d GROUP BY 1, 2),
a AS (SELECT area_code, count(DISTINCT site_code) AS n FROM d GROUP BY 1)
SELECT t.area_code, t.site_type, t.sites, t.sites::DOUBLE / a.n AS share FROM t JOIN a USING (area_code)
"""

LATE_REPORTS_BY_AREA_SQL = """
WITH r AS (
  SELECT area_code, (CAST(reported_at AS DATE) - strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE) AS lag_days
  FROM site_doses
)
SELECT area_code, count(*)::BIGINT AS feed_rows, count(*) FILTER (WHERE lag_days > 1)::BIGINT AS late_rows,
       max(lag_days)::INTEGER AS max_lag_days, avg(lag_days)::DOUBLE AS mean_lag_days,
       (count(*) FILTER (WHERE lag_days > 1))::DOUBLE / count(*) AS late_share
FROM r GROUP BY area_code
"""


def _restated_sql() -> str:
    from dosewise.plans.ingest import FEED_CURRENT_STATE_CTE

    return f"""
WITH {FEED_CURRENT_STATE_CTE},
k AS (
  SELECT admin_day, site_code, supplier, age_band, count(*)::INTEGER AS versions,
         min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at,
         arg_min(male_doses + female_doses, (reported_at, -(male_doses + female_doses))) AS first_doses_given,
         arg_max(male_doses + female_doses, (reported_at, male_doses + female_doses)) AS last_doses_given
  FROM feed_distinct GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
)
SELECT *, (last_doses_given - first_doses_given)::BIGINT AS change FROM k
"""


def _reconcile_sql() -> str:
    from dosewise.plans.ingest import FEED_CURRENT_STATE_CTE

    return f"""
WITH {FEED_CURRENT_STATE_CTE},
s AS (SELECT area_code, strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE AS day, sum(total_doses)::BIGINT AS v
      FROM (SELECT DISTINCT * FROM daily_summary) GROUP BY 1, 2),
f AS (SELECT area_code, admin_day AS day, sum(male_doses + female_doses)::BIGINT AS v FROM feed_state GROUP BY 1, 2)
SELECT coalesce(s.area_code, f.area_code) AS area_code, coalesce(s.day, f.day) AS day, s.v AS summary_doses,
       f.v AS feed_doses, (f.v - s.v)::BIGINT AS difference
FROM s FULL OUTER JOIN f ON s.area_code = f.area_code AND s.day = f.day
WHERE s.v IS DISTINCT FROM f.v
"""


RESTATED_KEYS_SQL = _restated_sql()
RECONCILE_SUMMARY_WITH_SITE_FEED_SQL = _reconcile_sql()
