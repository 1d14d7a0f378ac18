"""Metrics over the current state of the per-site feed: sites, suppliers, age bands.

All of them start from :func:`dosewise.plans.ingest.site_doses_current_state`,
so a restated row counts once, in its latest version. A row's doses are
``male_doses + female_doses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions import admin_day, month_start, ratio
from dosewise.operators.ranking import top_k_per_group

# Age band labels of the feed, in order, with their output column names.
AGE_BANDS = (
    ("05-11", "age_05_11"), ("12-19", "age_12_19"), ("20-29", "age_20_29"), ("30-39", "age_30_39"),
    ("40-49", "age_40_49"), ("50-59", "age_50_59"), ("60-69", "age_60_69"), ("70-79", "age_70_79"),
    ("80-89", "age_80_89"), ("90+", "age_90_plus"),
)


def _doses():
    return F.col("male_doses") + F.col("female_doses")


def top_sites_per_area(state: DataFrame, k: int = 5) -> DataFrame:
    per_site = state.groupBy("area_code", "site_code").agg(F.sum(_doses()).alias("doses"))
    ranked = top_k_per_group(per_site, ["area_code"], [F.desc("doses"), F.asc("site_code")], k)
    return ranked.select("area_code", "rank", "site_code", "doses")


def site_mean_daily_doses(state: DataFrame) -> DataFrame:
    daily = state.groupBy("site_code", "admin_day").agg(
        F.sum(_doses()).alias("_d"), F.min("area_code").alias("_a")
    )
    per_site = daily.groupBy("site_code").agg(
        F.min("_a").alias("area_code"), F.sum("_d").alias("doses"), F.count(F.lit(1)).alias("active_days"),
        F.min("admin_day").alias("first_day"), F.max("admin_day").alias("last_day"),
    )
    return per_site.select(
        "site_code", "area_code", "doses", "active_days",
        (F.col("doses") / F.col("active_days")).alias("mean_daily_doses"), "first_day", "last_day",
    )


def age_band_month_pivot(state: DataFrame) -> DataFrame:
    """One column per age band, built as conditional sums in a single aggregate."""
    doses = _doses()
    labels = [label for label, _ in AGE_BANDS]
    sums = [F.coalesce(F.sum(F.when(F.col("age_band") == label, doses)), F.lit(0)).alias(name) for label, name in AGE_BANDS]
    other = F.coalesce(F.sum(F.when(~F.col("age_band").isin(labels) | F.col("age_band").isNull(), doses)), F.lit(0))
    return state.groupBy(month_start("admin_day").alias("month_start")).agg(
        *sums, other.alias("other_bands"), F.sum(doses).alias("total")
    )


def monthly_doses_by_supplier(state: DataFrame) -> DataFrame:
    return state.groupBy(month_start("admin_day").alias("month_start"), "supplier").agg(
        F.sum(_doses()).alias("doses"), F.sum("first_doses").alias("first_doses"),
        F.sum("second_doses").alias("second_doses"), F.sum("booster_doses").alias("booster_doses"),
        F.count(F.lit(1)).alias("feed_rows"),
    )


def supplier_share_by_area(state: DataFrame) -> DataFrame:
    per = state.groupBy("area_code", "supplier").agg(F.sum(_doses()).alias("doses"))
    area_total = F.sum("doses").over(Window.partitionBy("area_code"))
    return per.select("area_code", "supplier", "doses", ratio(F.col("doses"), area_total).alias("share"))


def doses_by_age_band_month(state: DataFrame) -> DataFrame:
    return state.groupBy(month_start("admin_day").alias("month_start"), "area_code", "age_band").agg(
        *[F.sum(c).alias(c) for c in ("male_doses", "female_doses", "first_doses", "second_doses", "booster_doses")]
    )


def female_share_by_age_band(state: DataFrame) -> DataFrame:
    per = state.groupBy("age_band").agg(F.sum("female_doses").alias("female_doses"), F.sum("male_doses").alias("male_doses"))
    return per.select(
        "age_band", "female_doses", "male_doses",
        ratio(F.col("female_doses"), F.col("female_doses") + F.col("male_doses")).alias("female_share"),
    )


def second_dose_completion_by_area(state: DataFrame) -> DataFrame:
    """Per area and age band, plus one all-bands row per area (age band null)."""
    a, b = F.col("area_code"), F.col("age_band")
    grouped = state.groupingSets([[a, b], [a]], a, b).agg(
        F.sum("first_doses").alias("first_doses"), F.sum("second_doses").alias("second_doses")
    )
    return grouped.select(
        "area_code", "age_band", "first_doses", "second_doses", ratio("second_doses", "first_doses").alias("completion")
    )


def active_sites_per_area_month(state: DataFrame, sites: DataFrame) -> DataFrame:
    per_site = state.groupBy("area_code", month_start("admin_day").alias("month_start"), "site_code").agg(
        F.max((_doses() > 0).cast("int")).alias("_active")
    )
    per_month = per_site.groupBy("area_code", "month_start").agg(
        F.sum("_active").cast("long").alias("active_sites"), F.count(F.lit(1)).alias("reporting_sites")
    )
    registered = (
        sites.where(F.col("site_code").isNotNull()).select("area_code", "site_code").distinct()
        .groupBy("area_code").agg(F.count(F.lit(1)).alias("registered_sites"))
    )
    joined = per_month.join(registered, "area_code", "left")
    return joined.select(
        "area_code", "month_start", "active_sites", "reporting_sites",
        F.coalesce("registered_sites", F.lit(0)).alias("registered_sites"),
    )


def approx_distinct_sites_per_area_month(site_doses: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct reporting sites per area and month from mergeable HLL sketches.

    The sketch is exact in its small-set modes (tens of sites) and within
    about 1% relative error beyond; sketches combine map-side, so each task
    ships one small sketch per group instead of its site codes.
    """
    day = admin_day("admin_date", strict=False)
    rows = site_doses.select("area_code", month_start(day).alias("month_start"), "site_code")
    rows = rows.where(F.col("month_start").isNotNull())
    return rows.groupBy("area_code", "month_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site_code", lg_config_k)).cast("double").alias("approx_sites"),
        F.count(F.lit(1)).alias("feed_rows"),
    )


def approx_median_doses_by_age_band(state: DataFrame, accuracy: int = 10000) -> DataFrame:
    return state.groupBy("age_band", month_start("admin_day").alias("month_start")).agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.percentile_approx(_doses(), 0.5, accuracy).cast("long").alias("median_doses"),
    )


def approx_daily_dose_percentiles_by_zone(daily_summary: DataFrame, areas: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = daily_summary.dropDuplicates().select("area_code", admin_day("admin_date").alias("day"), "total_doses")
    daily = rows.groupBy("area_code", "day").agg(F.sum("total_doses").alias("v"))
    zones = areas.groupBy("area_code").agg(F.max("zone").alias("zone"))
    zoned = daily.join(zones, "area_code", "left")
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    per_zone = zoned.groupBy("zone").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_zone.select(
        "zone", "n", *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def _with_state(select: str) -> str:
    from dosewise.plans.ingest import FEED_CURRENT_STATE_CTE

    return f"WITH {FEED_CURRENT_STATE_CTE} {select}"


TOP_SITES_PER_AREA_SQL = _with_state("""
, s AS (SELECT area_code, site_code, sum(male_doses + female_doses)::BIGINT AS doses FROM feed_state GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY doses DESC, site_code) AS rank FROM s)
SELECT area_code, rank::INTEGER AS rank, site_code, doses FROM r WHERE rank <= 5
""")

SITE_MEAN_DAILY_DOSES_SQL = _with_state("""
SELECT site_code, min(area_code) AS area_code, sum(male_doses + female_doses)::BIGINT AS doses,
       count(DISTINCT admin_day)::BIGINT AS active_days,
       sum(male_doses + female_doses)::DOUBLE / count(DISTINCT admin_day) AS mean_daily_doses,
       min(admin_day) AS first_day, max(admin_day) AS last_day
FROM feed_state GROUP BY site_code
""")

AGE_BAND_MONTH_PIVOT_SQL = _with_state(
    "SELECT date_trunc('month', admin_day)::DATE AS month_start, "
    + ", ".join(
        f"coalesce(sum(male_doses + female_doses) FILTER (WHERE age_band = '{label}'), 0)::BIGINT AS {name}"
        for label, name in AGE_BANDS
    )
    + ", coalesce(sum(male_doses + female_doses) FILTER (WHERE age_band NOT IN ("
    + ", ".join(f"'{label}'" for label, _ in AGE_BANDS)
    + ") OR age_band IS NULL), 0)::BIGINT AS other_bands, sum(male_doses + female_doses)::BIGINT AS total "
    "FROM feed_state GROUP BY 1"
)

MONTHLY_DOSES_BY_SUPPLIER_SQL = _with_state("""
SELECT date_trunc('month', admin_day)::DATE AS month_start, supplier, sum(male_doses + female_doses)::BIGINT AS doses,
       sum(first_doses)::BIGINT AS first_doses, sum(second_doses)::BIGINT AS second_doses,
       sum(booster_doses)::BIGINT AS booster_doses, count(*)::BIGINT AS feed_rows
FROM feed_state GROUP BY 1, 2
""")

SUPPLIER_SHARE_BY_AREA_SQL = _with_state("""
, s AS (SELECT area_code, supplier, sum(male_doses + female_doses)::BIGINT AS doses FROM feed_state GROUP BY 1, 2)
SELECT area_code, supplier, doses,
       CASE WHEN sum(doses) OVER (PARTITION BY area_code) <> 0
            THEN doses::DOUBLE / sum(doses) OVER (PARTITION BY area_code) END AS share
FROM s
""")

DOSES_BY_AGE_BAND_MONTH_SQL = _with_state("""
SELECT date_trunc('month', admin_day)::DATE AS month_start, area_code, age_band, sum(male_doses)::BIGINT AS male_doses,
       sum(female_doses)::BIGINT AS female_doses, sum(first_doses)::BIGINT AS first_doses,
       sum(second_doses)::BIGINT AS second_doses, sum(booster_doses)::BIGINT AS booster_doses
FROM feed_state GROUP BY 1, 2, 3
""")

FEMALE_SHARE_BY_AGE_BAND_SQL = _with_state("""
SELECT age_band, sum(female_doses)::BIGINT AS female_doses, sum(male_doses)::BIGINT AS male_doses,
       CASE WHEN sum(female_doses) + sum(male_doses) <> 0
            THEN sum(female_doses)::DOUBLE / (sum(female_doses) + sum(male_doses)) END AS female_share
FROM feed_state GROUP BY age_band
""")

SECOND_DOSE_COMPLETION_BY_AREA_SQL = _with_state("""
SELECT area_code, age_band, sum(first_doses)::BIGINT AS first_doses, sum(second_doses)::BIGINT AS second_doses,
       CASE WHEN sum(first_doses) <> 0 THEN sum(second_doses)::DOUBLE / sum(first_doses) END AS completion
FROM feed_state GROUP BY GROUPING SETS ((area_code, age_band), (area_code))
""")

ACTIVE_SITES_PER_AREA_MONTH_SQL = _with_state("""
, m AS (
  SELECT area_code, date_trunc('month', admin_day)::DATE AS month_start,
         count(DISTINCT site_code) FILTER (WHERE male_doses + female_doses > 0)::BIGINT AS active_sites,
         count(DISTINCT site_code)::BIGINT AS reporting_sites
  FROM feed_state GROUP BY 1, 2
), r AS (SELECT area_code, count(DISTINCT site_code)::BIGINT AS registered_sites FROM sites GROUP BY 1)
SELECT m.*, coalesce(r.registered_sites, 0)::BIGINT AS registered_sites FROM m LEFT JOIN r USING (area_code)
""")


def site_sketches_by_area_month(site_doses: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Mergeable HLL sketches of reporting site codes per area and month, with row counts.

    Stored once, the sketches answer distinct-site questions at any coarser
    grain (zone, quarter, country) by union, without reading the feed again.
    """
    day = admin_day("admin_date", strict=False)
    rows = site_doses.select("area_code", month_start(day).alias("month_start"), "site_code")
    rows = rows.where(F.col("month_start").isNotNull())
    return rows.groupBy("area_code", "month_start").agg(
        F.hll_sketch_agg("site_code", lg_config_k).alias("sites_sketch"), F.count(F.lit(1)).alias("feed_rows")
    )


def approx_distinct_sites_by_zone_month(sketches: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct reporting sites per zone and month, by union of the per-area sketches."""
    zones = areas.groupBy("area_code").agg(F.max("zone").alias("zone"))
    zoned = sketches.join(zones, "area_code", "left")
    return zoned.groupBy("zone", "month_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sites_sketch")).cast("double").alias("approx_sites"),
        F.count(F.lit(1)).alias("areas"),
        F.sum("feed_rows").alias("feed_rows"),
    )
