"""Typed, validated and de-duplicated forms of the two dose tables.

The per-site feed is versioned: a key (day, site, supplier, age band) may be
reported again later with corrected counts. Its *current state* keeps the
latest version of every key. The daily summary has one row per area and
day; rows that still disagree after collapsing exact repeats are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dosewise.operators.current_state import latest_columns, latest_versions, summary_current_state
from dosewise.operators.validation import validate_daily_summary, validate_site_doses


def site_doses_current_state(site_doses: DataFrame, with_month: bool = False) -> DataFrame:
    """Latest version per feed key over the rows that pass validation, on request with the month of its folder."""
    typed, _ = validate_site_doses(site_doses)
    return latest_versions(typed, with_month)


def latest_feed_columns(site_doses: DataFrame, *columns: str) -> DataFrame:
    """Key and ``columns`` of the current state, for metrics that need no more."""
    typed, _ = validate_site_doses(site_doses)
    return latest_columns(typed, *columns)


def daily_summary_current_state(daily_summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, conflicts)`` of the validated daily summary, keyed by day and area."""
    typed, _ = validate_daily_summary(daily_summary)
    return summary_current_state(typed)


_DAY = "strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE"
_TRY_DAY = "try_strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE"

INGEST_DAILY_SUMMARY_SQL = f"""
SELECT {_TRY_DAY} AS admin_day, area_code, total_doses, male_doses, female_doses, first_doses, second_doses,
       prior_infection_doses, booster_doses, nuts1_code, nuts2_code, istat_code, area_name
FROM daily_summary
WHERE {_TRY_DAY} IS NOT NULL
  AND total_doses IS NOT NULL AND male_doses IS NOT NULL AND female_doses IS NOT NULL
  AND first_doses IS NOT NULL AND second_doses IS NOT NULL
  AND total_doses >= 0 AND male_doses >= 0 AND female_doses >= 0 AND first_doses >= 0 AND second_doses >= 0
  AND coalesce(prior_infection_doses, 0) >= 0 AND coalesce(booster_doses, 0) >= 0
"""

INGEST_SITE_DOSES_SQL = f"""
SELECT {_TRY_DAY} AS admin_day, supplier, area_code, age_band, male_doses, female_doses, first_doses,
       second_doses, prior_infection_doses, booster_doses, nuts1_code, nuts2_code, istat_code, area_name,
       site_code, reported_at
FROM site_doses
WHERE {_TRY_DAY} IS NOT NULL
  AND supplier IS NOT NULL AND area_code IS NOT NULL AND age_band IS NOT NULL AND site_code IS NOT NULL
  AND reported_at IS NOT NULL
  AND male_doses IS NOT NULL AND female_doses IS NOT NULL AND first_doses IS NOT NULL AND second_doses IS NOT NULL
  AND male_doses >= 0 AND female_doses >= 0 AND first_doses >= 0 AND second_doses >= 0
  AND coalesce(prior_infection_doses, 0) >= 0 AND coalesce(booster_doses, 0) >= 0
"""

# Current state of the feed; ties at the latest reported_at go to the largest values.
FEED_CURRENT_STATE_CTE = f"""
feed_valid AS ({INGEST_SITE_DOSES_SQL}),
feed_distinct AS (
  SELECT DISTINCT admin_day, site_code, supplier, age_band, reported_at, area_code, area_name, nuts1_code,
         nuts2_code, istat_code, male_doses, female_doses, first_doses, second_doses, prior_infection_doses,
         booster_doses
  FROM feed_valid
),
feed_ranked AS (
  SELECT *, count(*) OVER k AS versions,
         row_number() OVER (k ORDER BY reported_at DESC, area_code DESC NULLS LAST, area_name DESC NULLS LAST,
           nuts1_code DESC NULLS LAST, nuts2_code DESC NULLS LAST, istat_code DESC NULLS LAST,
           male_doses DESC NULLS LAST, female_doses DESC NULLS LAST, first_doses DESC NULLS LAST,
           second_doses DESC NULLS LAST, prior_infection_doses DESC NULLS LAST, booster_doses DESC NULLS LAST) AS rn
  FROM feed_distinct
  WINDOW k AS (PARTITION BY admin_day, site_code, supplier, age_band)
),
feed_state AS (
  SELECT admin_day, site_code, supplier, age_band, area_code, area_name, nuts1_code, nuts2_code, istat_code,
         male_doses, female_doses, first_doses, second_doses, prior_infection_doses, booster_doses,
         reported_at, versions::INTEGER AS versions
  FROM feed_ranked WHERE rn = 1
)
"""

SITE_DOSES_CURRENT_STATE_SQL = f"WITH {FEED_CURRENT_STATE_CTE} SELECT * FROM feed_state"

DAILY_SUMMARY_CURRENT_STATE_SQL = f"""
WITH v AS ({INGEST_DAILY_SUMMARY_SQL}),
d AS (SELECT DISTINCT * FROM v),
k AS (SELECT admin_day, area_code FROM d GROUP BY ALL HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (admin_day, area_code)
"""
