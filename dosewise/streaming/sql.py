"""Reference SQL for the final results of the feed streams, over the static feed table."""

from dosewise.plans.ingest import FEED_CURRENT_STATE_CTE, INGEST_SITE_DOSES_SQL

STREAM_SITE_DOSES_CURRENT_STATE_SQL = f"WITH {FEED_CURRENT_STATE_CTE} SELECT * FROM feed_state"

STREAM_RUNNING_FIRST_DOSES_BY_AREA_SQL = f"""
WITH {FEED_CURRENT_STATE_CTE}
SELECT area_code, sum(first_doses)::BIGINT AS first_doses, count(*)::BIGINT AS feed_keys FROM feed_state GROUP BY 1
"""

# The current state over on-time rows only: reported before admin_day + 15 days at 00:00 UTC.
STREAM_DAILY_DOSES_BY_AREA_SQL = "WITH " + FEED_CURRENT_STATE_CTE.replace(
    f"feed_valid AS ({INGEST_SITE_DOSES_SQL})",
    f"feed_valid AS (SELECT * FROM ({INGEST_SITE_DOSES_SQL}) WHERE reported_at < (admin_day + 15)::TIMESTAMPTZ)",
) + """
SELECT area_code, admin_day, sum(male_doses + female_doses)::BIGINT AS doses, count(*)::BIGINT AS feed_keys
FROM feed_state GROUP BY 1, 2
"""

STREAM_DOSES_BY_REPORT_HOUR_SQL = """
SELECT date_trunc('hour', reported_at) AS hour_start, count(*)::BIGINT AS feed_rows,
       sum(male_doses + female_doses)::BIGINT AS doses_received,
       count(*) FILTER (WHERE CAST(reported_at AS DATE)
         - try_strptime(substr(admin_date, 1, 10), '%Y-%m-%d')::DATE > 1)::BIGINT AS late_rows
FROM site_doses GROUP BY 1
"""

STREAM_QUARANTINE_BAD_FEED_ROWS_SQL = """
SELECT admin_date, site_code, reported_at,
       CASE WHEN try_strptime(substr(admin_date, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_date'
            WHEN supplier IS NULL OR area_code IS NULL OR age_band IS NULL OR site_code IS NULL OR reported_at IS NULL
              OR male_doses IS NULL OR female_doses IS NULL OR first_doses IS NULL OR second_doses IS NULL
              THEN 'missing_value'
            ELSE 'negative_count' END AS reason
FROM site_doses
WHERE try_strptime(substr(admin_date, 1, 10), '%Y-%m-%d') IS NULL
   OR supplier IS NULL OR area_code IS NULL OR age_band IS NULL OR site_code IS NULL OR reported_at IS NULL
   OR male_doses IS NULL OR female_doses IS NULL OR first_doses IS NULL OR second_doses IS NULL
   OR male_doses < 0 OR female_doses < 0 OR first_doses < 0 OR second_doses < 0
   OR prior_infection_doses < 0 OR booster_doses < 0
"""
