"""Every job with reference SQL returns the same rows as DuckDB on the same tables.

Runs on the smallest tables and on the irregular copy (nulls, repeated rows,
repeated keys) when it is present.
"""

from __future__ import annotations

import os

import pytest

from dosewise import jobs
from dosewise.plans import coverage, feed_metrics, feed_table, ingest, planning, population, quality, register, report_text, reports
from dosewise.plans import summary_metrics as sm
from tests.oracle import assert_matches_sql

CASES = {
    "daily_rate_per_centre": (jobs.daily_rate_per_centre, reports.DAILY_RATE_PER_CENTRE_SQL),
    "daily_rate_per_centre_documented": (jobs.daily_rate_per_centre_documented, reports.DAILY_RATE_PER_CENTRE_DOCUMENTED_SQL),
    "demographic_monthly_stats": (jobs.demographic_monthly_stats, reports.DEMOGRAPHIC_MONTHLY_STATS_SQL),
    "demographic_monthly_stats_documented": (
        jobs.demographic_monthly_stats_documented, reports.DEMOGRAPHIC_MONTHLY_STATS_DOCUMENTED_SQL),
    "top_coverage_by_zone": (jobs.top_coverage_by_zone, reports.TOP_COVERAGE_BY_ZONE_SQL),
    "top_coverage_by_zone_documented": (jobs.top_coverage_by_zone_documented, reports.TOP_COVERAGE_BY_ZONE_DOCUMENTED_SQL),
    "daily_rate_report_text": (jobs.daily_rate_report_text, report_text.DAILY_RATE_REPORT_TEXT_SQL),
    "demographic_report_text": (jobs.demographic_report_text, report_text.DEMOGRAPHIC_REPORT_TEXT_SQL),
    "top_coverage_report_text": (jobs.top_coverage_report_text, report_text.TOP_COVERAGE_REPORT_TEXT_SQL),
    "run_published_reports": (jobs.run_published_reports, report_text.RUN_PUBLISHED_REPORTS_SQL),
    "ingest_daily_summary": (jobs.ingest_daily_summary, ingest.INGEST_DAILY_SUMMARY_SQL),
    "ingest_site_doses": (jobs.ingest_site_doses, ingest.INGEST_SITE_DOSES_SQL),
    "site_doses_current_state": (jobs.site_doses_current_state, ingest.SITE_DOSES_CURRENT_STATE_SQL),
    "daily_summary_current_state": (jobs.daily_summary_current_state, ingest.DAILY_SUMMARY_CURRENT_STATE_SQL),
    "drop_header_lines": (jobs.drop_header_lines, register.DROP_HEADER_LINES_SQL),
    "scan_csv_positional": (jobs.scan_csv_positional, register.SCAN_CSV_POSITIONAL_SQL),
    "daily_rate_per_centre_from_register_text": (
        jobs.daily_rate_per_centre_from_register_text, register.DAILY_RATE_PER_CENTRE_FROM_REGISTER_TEXT_SQL),
    "normalize_population": (jobs.normalize_population, population.NORMALIZE_POPULATION_SQL),
    "classify_zone": (jobs.classify_zone, population.CLASSIFY_ZONE_SQL),
    "unmatched_population_names": (jobs.unmatched_population_names, population.UNMATCHED_POPULATION_NAMES_SQL),
    "monthly_doses_by_area": (jobs.monthly_doses_by_area, sm.MONTHLY_DOSES_BY_AREA_SQL),
    "centres_per_area": (jobs.centres_per_area, sm.CENTRES_PER_AREA_SQL),
    "first_doses_by_area": (jobs.first_doses_by_area, sm.FIRST_DOSES_BY_AREA_SQL),
    "active_campaign_days": (jobs.active_campaign_days, sm.ACTIVE_CAMPAIGN_DAYS_SQL),
    "admin_date_parts": (jobs.admin_date_parts, sm.ADMIN_DATE_PARTS_SQL),
    "report_preview": (jobs.report_preview, sm.REPORT_PREVIEW_SQL),
    "doses_in_window_check": (jobs.doses_in_window_check, sm.DOSES_IN_WINDOW_CHECK_SQL),
    "peak_day_by_area": (jobs.peak_day_by_area, sm.PEAK_DAY_BY_AREA_SQL),
    "national_daily_doses": (jobs.national_daily_doses, sm.NATIONAL_DAILY_DOSES_SQL),
    "cumulative_first_doses_by_area": (jobs.cumulative_first_doses_by_area, sm.CUMULATIVE_FIRST_DOSES_BY_AREA_SQL),
    "rolling_7day_doses_by_area": (jobs.rolling_7day_doses_by_area, sm.ROLLING_7DAY_DOSES_BY_AREA_SQL),
    "week_over_week_change_by_area": (jobs.week_over_week_change_by_area, sm.WEEK_OVER_WEEK_CHANGE_BY_AREA_SQL),
    "booster_uptake_by_area_month": (jobs.booster_uptake_by_area_month, sm.BOOSTER_UPTAKE_BY_AREA_MONTH_SQL),
    "dose_mix_by_month": (jobs.dose_mix_by_month, sm.DOSE_MIX_BY_MONTH_SQL),
    "zone_area_month_rollup": (jobs.zone_area_month_rollup, sm.ZONE_AREA_MONTH_ROLLUP_SQL),
    "missing_report_days": (jobs.missing_report_days, sm.MISSING_REPORT_DAYS_SQL),
    "area_monthly_rank": (jobs.area_monthly_rank, sm.AREA_MONTHLY_RANK_SQL),
    "doses_per_100k_by_area_month": (jobs.doses_per_100k_by_area_month, sm.DOSES_PER_100K_BY_AREA_MONTH_SQL),
    "weekday_profile_by_area": (jobs.weekday_profile_by_area, sm.WEEKDAY_PROFILE_BY_AREA_SQL),
    "coverage_by_area": (jobs.coverage_by_area, coverage.COVERAGE_BY_AREA_SQL),
    "coverage_by_zone": (jobs.coverage_by_zone, coverage.COVERAGE_BY_ZONE_SQL),
    "coverage_trend_by_area_month": (jobs.coverage_trend_by_area_month, coverage.COVERAGE_TREND_BY_AREA_MONTH_SQL),
    "days_to_half_coverage": (jobs.days_to_half_coverage, coverage.DAYS_TO_HALF_COVERAGE_SQL),
    "top_sites_per_area": (jobs.top_sites_per_area, feed_metrics.TOP_SITES_PER_AREA_SQL),
    "site_mean_daily_doses": (jobs.site_mean_daily_doses, feed_metrics.SITE_MEAN_DAILY_DOSES_SQL),
    "age_band_month_pivot": (jobs.age_band_month_pivot, feed_metrics.AGE_BAND_MONTH_PIVOT_SQL),
    "monthly_doses_by_supplier": (jobs.monthly_doses_by_supplier, feed_metrics.MONTHLY_DOSES_BY_SUPPLIER_SQL),
    "supplier_share_by_area": (jobs.supplier_share_by_area, feed_metrics.SUPPLIER_SHARE_BY_AREA_SQL),
    "doses_by_age_band_month": (jobs.doses_by_age_band_month, feed_metrics.DOSES_BY_AGE_BAND_MONTH_SQL),
    "female_share_by_age_band": (jobs.female_share_by_age_band, feed_metrics.FEMALE_SHARE_BY_AGE_BAND_SQL),
    "second_dose_completion_by_area": (
        jobs.second_dose_completion_by_area, feed_metrics.SECOND_DOSE_COMPLETION_BY_AREA_SQL),
    "active_sites_per_area_month": (jobs.active_sites_per_area_month, feed_metrics.ACTIVE_SITES_PER_AREA_MONTH_SQL),
    "export_current_state_by_month": (jobs.export_current_state_by_month, feed_table.EXPORT_CURRENT_STATE_BY_MONTH_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    "dose_balance_violations": (jobs.dose_balance_violations, quality.DOSE_BALANCE_VIOLATIONS_SQL),
    "area_name_consistency": (jobs.area_name_consistency, quality.AREA_NAME_CONSISTENCY_SQL),
    "site_register_gaps": (jobs.site_register_gaps, quality.SITE_REGISTER_GAPS_SQL),
    "site_type_mix_by_area": (jobs.site_type_mix_by_area, quality.SITE_TYPE_MIX_BY_AREA_SQL),
    "late_reports_by_area": (jobs.late_reports_by_area, quality.LATE_REPORTS_BY_AREA_SQL),
    "restated_keys": (jobs.restated_keys, quality.RESTATED_KEYS_SQL),
    "reconcile_summary_with_site_feed": (
        jobs.reconcile_summary_with_site_feed, quality.RECONCILE_SUMMARY_WITH_SITE_FEED_SQL),
    "site_capacity_utilisation": (jobs.site_capacity_utilisation, planning.SITE_CAPACITY_UTILISATION_SQL),
    "supplier_stock_days": (jobs.supplier_stock_days, planning.SUPPLIER_STOCK_DAYS_SQL),
    "second_dose_lag_by_supplier": (jobs.second_dose_lag_by_supplier, planning.SECOND_DOSE_LAG_BY_SUPPLIER_SQL),
    "nowcast_recent_doses_by_area": (jobs.nowcast_recent_doses_by_area, planning.NOWCAST_RECENT_DOSES_BY_AREA_SQL),
}


def _folders(data_root: str) -> list[str]:
    found = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    for candidate in (os.path.join(data_root, "odd"), odd):
        if os.path.isdir(candidate):
            found.append(candidate)
            break
    return found


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, name):
    job, sql = CASES[name]
    for folder in _folders(data_root):
        assert_matches_sql(job(spark, folder), sql, folder)
