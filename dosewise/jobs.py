"""Runnable jobs: one function per query, reading the published tables from a folder.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
store a result also take an output location, defaulting to a folder named
after the job under the session's output root (see
:func:`dosewise.session.output_dir`). Stored results are returned as read
back from storage.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.operators.names import normalize_population as _normalize_population
from dosewise.operators.names import resolve_spellings
from dosewise.operators.validation import (
    ACCEPTED,
    FEED_COUNTS,
    FEED_REQUIRED,
    QUARANTINED,
    SUMMARY_COUNTS,
    SUMMARY_REQUIRED,
    validate_site_doses,
    with_outcome,
)
from dosewise.plans import (
    clustering,
    coverage,
    feed_metrics,
    feed_table,
    forecasting,
    ingest,
    planning,
    population,
    quality,
    register,
    report_text,
    reports,
    summary_metrics,
)
from dosewise.sources.csv_files import read_positional_csv
from dosewise.sources.register_text import drop_header_lines as _drop_header_lines
from dosewise.sources.register_text import split_positional
from dosewise.session import output_dir as _default_output
from dosewise.sinks.files import write_apart, write_single_text_file, write_table
from dosewise.sources.tables import read_table


def _out(spark: SparkSession, name: str, path: str | None) -> str:
    return path or _default_output(spark, name)


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --- published reports -----------------------------------------------------------------


def daily_rate_per_centre(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                          start=reports.REPORT_START, end=reports.REPORT_END) -> DataFrame:
    """Daily doses per centre by area and month, floored as in the published report."""
    summary, sites = _read(spark, tables_dir, "daily_summary", "sites")
    result = reports.daily_rate_per_centre(summary, sites, start, end)
    return write_table(result, _out(spark, "daily_rate_per_centre", output_path))


def daily_rate_per_centre_documented(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                                     start=reports.REPORT_START, end=reports.REPORT_END) -> DataFrame:
    """Daily doses per centre by area and month, rounded once."""
    summary, sites = _read(spark, tables_dir, "daily_summary", "sites")
    result = reports.daily_rate_per_centre(summary, sites, start, end, documented=True)
    return write_table(result, _out(spark, "daily_rate_per_centre_documented", output_path))


def demographic_monthly_stats(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                              start=reports.REPORT_START, end=reports.REPORT_END, threshold: int = 1) -> DataFrame:
    """Min, max and floored mean doses to women per feed row, by month, age band and area."""
    (feed,) = _read(spark, tables_dir, "site_doses")
    result = reports.demographic_monthly_stats(feed, start, end, threshold)
    return write_table(result, _out(spark, "demographic_monthly_stats", output_path))


def demographic_monthly_stats_documented(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                                         start=reports.REPORT_START, end=reports.REPORT_END,
                                         min_days: int = 2) -> DataFrame:
    """Min, max and mean daily doses to women, for age bands with enough campaign days."""
    (feed,) = _read(spark, tables_dir, "site_doses")
    result = reports.demographic_monthly_stats_documented(feed, start, end, min_days)
    return write_table(result, _out(spark, "demographic_monthly_stats_documented", output_path))


def top_coverage_by_zone(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                         k: int = 3) -> DataFrame:
    """Top areas per zone by first-dose coverage, months January to June of every year."""
    summary, population, areas = _read(spark, tables_dir, "daily_summary", "population", "areas")
    result = reports.top_coverage_by_zone(summary, population, areas, k)
    return write_table(result, _out(spark, "top_coverage_by_zone", output_path))


def top_coverage_by_zone_documented(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                                    k: int = 3) -> DataFrame:
    """Top areas per zone by first-dose coverage over the documented window, aliases resolved."""
    summary, population, areas, aliases = _read(
        spark, tables_dir, "daily_summary", "population", "areas", "area_aliases"
    )
    result = reports.top_coverage_by_zone_documented(summary, population, areas, aliases, k)
    return write_table(result, _out(spark, "top_coverage_by_zone_documented", output_path))


def _text_report(lines: DataFrame, path: str) -> DataFrame:
    write_single_text_file(lines, path)
    return lines


def daily_rate_report_text(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The daily-rate report as one text file of tuple lines."""
    summary, sites = _read(spark, tables_dir, "daily_summary", "sites")
    lines = report_text.daily_rate_lines(reports.daily_rate_per_centre(summary, sites))
    return _text_report(lines, _out(spark, "daily_rate_report_text", output_path))


def demographic_report_text(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The female-dose statistics report as one text file of tuple lines."""
    (feed,) = _read(spark, tables_dir, "site_doses")
    lines = report_text.demographic_lines(reports.demographic_monthly_stats(feed))
    return _text_report(lines, _out(spark, "demographic_report_text", output_path))


def top_coverage_report_text(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The top-coverage report as one text file of tuple lines, zones in fixed order."""
    summary, population, areas = _read(spark, tables_dir, "daily_summary", "population", "areas")
    lines = report_text.top_coverage_lines(reports.top_coverage_by_zone(summary, population, areas))
    return _text_report(lines, _out(spark, "top_coverage_report_text", output_path))


def run_published_reports(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the three published text reports, each to its own folder under ``output_root``.

    Reports run in order; a failing report stops the run and leaves the
    folders already written in place. Returns one row per report with its
    line count and first line.
    """
    root = _out(spark, "published_reports", output_root)
    runs = (
        ("daily_rate", daily_rate_report_text),
        ("demographic", demographic_report_text),
        ("top_coverage", top_coverage_report_text),
    )
    summaries = []
    for name, job in runs:
        lines = job(spark, tables_dir, posixpath.join(root, name))
        summaries.append(
            lines.agg(
                F.count(F.lit(1)).alias("lines"), F.min_by("line", "line_no").alias("first_line")
            ).select(F.lit(name).alias("report_name"), "lines", "first_line")
        )
    result = summaries[0]
    for more in summaries[1:]:
        result = result.unionByName(more)
    return result


#: Where the published files hold the columns that the reports read, counted from 0.
PUBLISHED_POSITIONS = {
    "daily_summary": {"admin_date": (0, T.StringType()), "total_doses": (2, T.LongType()),
                      "first_doses": (5, T.LongType()), "area_name": (11, T.StringType())},
    "sites": {"area_name": (6, T.StringType())},
    "site_doses": {"admin_date": (0, T.StringType()), "age_band": (3, T.StringType()),
                   "female_doses": (5, T.LongType()), "area_name": (12, T.StringType())},
    "population": {"area_name": (0, T.StringType()), "residents": (1, T.LongType())},
}


def reports_from_published_files(spark: SparkSession, files: dict[str, str], areas: DataFrame, output_root: str | None = None,
                                 positions: dict[str, dict] = PUBLISHED_POSITIONS) -> DataFrame:
    """The three text reports straight from the published text files, read by position.

    ``files`` maps daily_summary, sites, site_doses and population to their
    paths. Each report goes to its own folder under ``output_root``. Empty
    fields are missing values; other text that is no number or date fails the
    job.
    """
    root = _out(spark, "reports_from_published_files", output_root)
    summary, sites, feed, people = (
        read_positional_csv(spark, files[name], positions[name], empty_is_null=True)
        for name in ("daily_summary", "sites", "site_doses", "population")
    )
    written = {
        "daily_rate": report_text.daily_rate_lines(reports.daily_rate_per_centre(summary, sites)),
        "demographic": report_text.demographic_lines(reports.demographic_monthly_stats(feed)),
        "top_coverage": report_text.top_coverage_lines(reports.top_coverage_by_zone(summary, people, areas)),
    }
    result = None
    for name, lines in written.items():
        report = _text_report(lines, posixpath.join(root, name)).select(F.lit(name).alias("report_name"), "line_no", "line")
        result = report if result is None else result.unionByName(report)
    return result


# --- ingestion and current state -------------------------------------------------------


def _side_path(main_path: str, suffix: str) -> str:
    return main_path.rstrip("/") + suffix


def _ingested(table: DataFrame, required: tuple[str, ...], counts: tuple[str, ...], path: str) -> DataFrame:
    """Store all rows of ``table``, accepted and quarantined ones in folders of their own; return the accepted ones.

    Stored rows keep their original values beside the typed day and the reason.
    """
    stored = write_apart(with_outcome(table, required, counts), path, "outcome", ACCEPTED, QUARANTINED)
    typed = [F.col("admin_day") if c == "admin_date" else F.col(c) for c in table.columns]
    return stored.where(F.col("outcome") == ACCEPTED).select(*typed)


def ingest_daily_summary(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed daily summary with a real date; failing rows are stored under ``outcome=quarantined`` with a reason."""
    (summary,) = _read(spark, tables_dir, "daily_summary")
    return _ingested(summary, SUMMARY_REQUIRED, SUMMARY_COUNTS, _out(spark, "ingest_daily_summary", output_path))


def ingest_site_doses(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed per-site feed with a real date; failing rows are stored under ``outcome=quarantined`` with a reason."""
    (feed,) = _read(spark, tables_dir, "site_doses")
    return _ingested(feed, FEED_REQUIRED, FEED_COUNTS, _out(spark, "ingest_site_doses", output_path))


def site_doses_current_state(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Latest version of every feed key (day, site, supplier, age band), stored by month.

    The table has the layout that the merge, the streams and the feed metrics
    read, so it can serve directly as the stored current state. It replaces
    the whole table of an earlier run at ``output_path``; without a path each
    run gets a folder of its own.
    """
    (feed,) = _read(spark, tables_dir, "site_doses")
    path = _out(spark, f"site_doses_current_state/{uuid.uuid4().hex}", output_path)
    feed_table.export(ingest.site_doses_current_state(feed, with_month=True), path, whole=True)
    return feed_table.read_state(spark, path)


def daily_summary_current_state(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                                conflicts_path: str | None = None) -> DataFrame:
    """One clean row per area and day; keys whose rows disagree are set aside with all their rows."""
    (summary,) = _read(spark, tables_dir, "daily_summary")
    clean, conflicts = ingest.daily_summary_current_state(summary)
    target = _out(spark, "daily_summary_current_state", output_path)
    write_table(conflicts, conflicts_path or _side_path(target, "_conflicts"))
    return write_table(clean, target)


# --- site register text --------------------------------------------------------------


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register data lines: every header copy and every empty line removed."""
    (lines,) = _read(spark, tables_dir, "site_register_lines")
    return _drop_header_lines(lines)


def scan_csv_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register data lines split at every comma, quotes ignored, into pieces 0 to 7."""
    (lines,) = _read(spark, tables_dir, "site_register_lines")
    return split_positional(_drop_header_lines(lines))


def parse_site_register(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Typed register rows parsed from the text with CSV quoting; malformed lines quarantined."""
    (lines,) = _read(spark, tables_dir, "site_register_lines")
    parsed, rejected = register.parse_site_register(lines)
    target = _out(spark, "parse_site_register", output_path)
    write_table(rejected, quarantine_path or _side_path(target, "_quarantine"))
    return write_table(parsed, target)


def daily_rate_per_centre_from_register_text(spark: SparkSession, tables_dir: str,
                                             output_path: str | None = None) -> DataFrame:
    """The coded daily-rate report, centres counted by position in the raw register text."""
    summary, lines = _read(spark, tables_dir, "daily_summary", "site_register_lines")
    result = register.daily_rate_per_centre_from_register_text(summary, lines)
    return write_table(result, _out(spark, "daily_rate_per_centre_from_register_text", output_path))


# --- population ----------------------------------------------------------------------


def normalize_population(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Population per official name, aliases resolved and repeats removed; bad rows quarantined."""
    people, aliases, areas = _read(spark, tables_dir, "population", "area_aliases", "areas")
    normalized, bad = _normalize_population(people, aliases, areas)
    target = _out(spark, "normalize_population", output_path)
    write_table(bad, quarantine_path or _side_path(target, "_quarantine"))
    return write_table(normalized, target)


def classify_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone of each population name by exact match against the area register."""
    people, areas = _read(spark, tables_dir, "population", "areas")
    return population.classify_zone(people, areas)


def unmatched_population_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population names matching no official name, with the alias list's target."""
    people, aliases, areas = _read(spark, tables_dir, "population", "area_aliases", "areas")
    return population.unmatched_population_names(people, aliases, areas)


def resolve_area_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official area behind each legacy spelling, listed as an alias or not."""
    return resolve_spellings(*_read(spark, tables_dir, "population", "area_aliases", "areas"))


# --- daily summary metrics --------------------------------------------------------------


def monthly_doses_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and first doses per area name and month over the whole daily summary."""
    return summary_metrics.monthly_doses_by_area(*_read(spark, tables_dir, "daily_summary"))


def centres_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres per area name: listings, distinct site codes and typed sites."""
    return summary_metrics.centres_per_area(*_read(spark, tables_dir, "sites"))


def first_doses_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, second and booster doses per area name, with the days reported."""
    return summary_metrics.first_doses_by_area(*_read(spark, tables_dir, "daily_summary"))


def active_campaign_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign days (daily total above 0) and reported days per area and month."""
    return summary_metrics.active_campaign_days(*_read(spark, tables_dir, "daily_summary"))


def admin_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every distinct date text in the two dose tables."""
    return summary_metrics.admin_date_parts(*_read(spark, tables_dir, "daily_summary", "site_doses"))


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows of the daily-rate report in report order."""
    return summary_metrics.report_preview(*_read(spark, tables_dir, "daily_summary", "sites"))


def doses_in_window_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and doses each of the reports' date filters keeps, per area."""
    return summary_metrics.doses_in_window_check(*_read(spark, tables_dir, "daily_summary"))


def peak_day_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest day of each area over the whole campaign."""
    return summary_metrics.peak_day_by_area(*_read(spark, tables_dir, "daily_summary"))


def national_daily_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National daily doses by dose number, with the areas reporting."""
    return summary_metrics.national_daily_doses(*_read(spark, tables_dir, "daily_summary"))


def cumulative_first_doses_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of first doses per area, day by day."""
    return summary_metrics.cumulative_first_doses_by_area(*_read(spark, tables_dir, "daily_summary"))


def rolling_7day_doses_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of daily doses per area."""
    return summary_metrics.rolling_7day_doses_by_area(*_read(spark, tables_dir, "daily_summary"))


def week_over_week_change_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly doses per area against the week before."""
    return summary_metrics.week_over_week_change_by_area(*_read(spark, tables_dir, "daily_summary"))


def booster_uptake_by_area_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booster doses per area and month, their share and running total."""
    return summary_metrics.booster_uptake_by_area_month(*_read(spark, tables_dir, "daily_summary"))


def dose_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National share of each dose number in each month's doses."""
    return summary_metrics.dose_mix_by_month(*_read(spark, tables_dir, "daily_summary"))


def zone_area_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses by zone, area and month with zone, month and grand subtotals."""
    return summary_metrics.zone_area_month_rollup(*_read(spark, tables_dir, "daily_summary", "areas"))


def missing_report_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a summary row inside each area's reporting span."""
    return summary_metrics.missing_report_days(*_read(spark, tables_dir, "daily_summary"))


def area_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rank of each area by doses per registered centre."""
    return summary_metrics.area_monthly_rank(*_read(spark, tables_dir, "daily_summary", "sites"))


def weekday_profile_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per area and weekday, with the weekday's share of the area's doses."""
    return summary_metrics.weekday_profile_by_area(*_read(spark, tables_dir, "daily_summary"))


# --- coverage -------------------------------------------------------------------------

_COVERAGE_TABLES = ("daily_summary", "population", "area_aliases", "areas")


def coverage_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, second and booster coverage per area with a global position."""
    return coverage.coverage_by_area(*_read(spark, tables_dir, *_COVERAGE_TABLES))


def coverage_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and second coverage per zone from the areas with known residents."""
    return coverage.coverage_by_zone(*_read(spark, tables_dir, *_COVERAGE_TABLES))


def coverage_trend_by_area_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage reached by the end of each month, per area."""
    return coverage.coverage_trend_by_area_month(*_read(spark, tables_dir, *_COVERAGE_TABLES))


def doses_per_100k_by_area_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly doses per 100,000 residents for areas with known population."""
    return summary_metrics.doses_per_100k_by_area_month(*_read(spark, tables_dir, *_COVERAGE_TABLES))


def days_to_half_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day each area's first doses reached half its residents."""
    return coverage.days_to_half_coverage(*_read(spark, tables_dir, *_COVERAGE_TABLES))


# --- per-site feed metrics -------------------------------------------------------------


def _feed_state(spark: SparkSession, tables_dir: str, state_path: str | None, *columns: str) -> DataFrame:
    """``columns`` of the feed's current state: from the table at ``state_path`` (written by
    ``export_current_state_by_month``) if one is given, else from the raw feed."""
    if state_path:
        return feed_table.read_state(spark, state_path)
    (feed,) = _read(spark, tables_dir, "site_doses")
    return ingest.latest_feed_columns(feed, *columns)


def top_sites_per_area(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """The five sites with the most doses in each area."""
    state = _feed_state(spark, tables_dir, state_path, "area_code", "male_doses", "female_doses")
    return feed_metrics.top_sites_per_area(state)


def site_mean_daily_doses(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Mean doses per active day for every site, with its first and last active day."""
    state = _feed_state(spark, tables_dir, state_path, "area_code", "male_doses", "female_doses")
    return feed_metrics.site_mean_daily_doses(state)


def age_band_month_pivot(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """National monthly doses with one column per age band."""
    state = _feed_state(spark, tables_dir, state_path, "male_doses", "female_doses")
    return feed_metrics.age_band_month_pivot(state)


def monthly_doses_by_supplier(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Doses per supplier and month."""
    state = _feed_state(spark, tables_dir, state_path, "male_doses", "female_doses", "first_doses", "second_doses", "booster_doses")
    return feed_metrics.monthly_doses_by_supplier(state)


def supplier_share_by_area(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Share of each supplier in each area's doses."""
    state = _feed_state(spark, tables_dir, state_path, "area_code", "male_doses", "female_doses")
    return feed_metrics.supplier_share_by_area(state)


def doses_by_age_band_month(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Doses per area, age band and month by sex and dose number."""
    state = _feed_state(spark, tables_dir, state_path, "area_code", "male_doses", "female_doses", "first_doses", "second_doses", "booster_doses")
    return feed_metrics.doses_by_age_band_month(state)


def female_share_by_age_band(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Share of doses given to women in each age band."""
    state = _feed_state(spark, tables_dir, state_path, "male_doses", "female_doses")
    return feed_metrics.female_share_by_age_band(state)


def second_dose_completion_by_area(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Second doses against first doses per area, by age band and overall."""
    state = _feed_state(spark, tables_dir, state_path, "area_code", "first_doses", "second_doses")
    return feed_metrics.second_dose_completion_by_area(state)


def approx_median_doses_by_age_band(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Approximate median doses per feed row by age band and month."""
    state = _feed_state(spark, tables_dir, state_path, "male_doses", "female_doses")
    return feed_metrics.approx_median_doses_by_age_band(state)


def active_sites_per_area_month(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Sites reporting and active per area and month, against the sites registered."""
    (sites,) = _read(spark, tables_dir, "sites")
    state = _feed_state(spark, tables_dir, state_path, "area_code", "male_doses", "female_doses")
    return feed_metrics.active_sites_per_area_month(state, sites)


def approx_distinct_sites_per_area_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based count of distinct reporting sites per area and month."""
    return feed_metrics.approx_distinct_sites_per_area_month(*_read(spark, tables_dir, "site_doses"))


def approx_distinct_sites_by_zone_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting sites per zone and month, merged from per-area sketches."""
    feed, areas = _read(spark, tables_dir, "site_doses", "areas")
    return feed_metrics.approx_distinct_sites_by_zone_month(feed_metrics.site_sketches_by_area_month(feed), areas)


def approx_daily_dose_percentiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of area-day doses per zone."""
    return feed_metrics.approx_daily_dose_percentiles_by_zone(*_read(spark, tables_dir, "daily_summary", "areas"))


# --- data quality ----------------------------------------------------------------------


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in each published table."""
    names = ("daily_summary", "site_doses", "sites", "population", "site_register_lines")
    return quality.duplicate_rows_report(dict(zip(names, _read(spark, tables_dir, *names))))


def dose_balance_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose dose columns do not add up, in both dose tables."""
    return quality.dose_balance_violations(*_read(spark, tables_dir, "daily_summary", "site_doses"))


def area_name_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area codes with several names, or missing from the area register."""
    return quality.area_name_consistency(*_read(spark, tables_dir, "areas", "sites", "daily_summary", "site_doses"))


def site_register_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites reporting without registration, and registered sites that never report."""
    return quality.site_register_gaps(*_read(spark, tables_dir, "site_doses", "sites"))


def site_type_mix_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and share of registered sites of each type per area."""
    return quality.site_type_mix_by_area(*_read(spark, tables_dir, "sites"))


def late_reports_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from administration to report per area."""
    return quality.late_reports_by_area(*_read(spark, tables_dir, "site_doses"))


def restated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed keys reported in more than one version."""
    (feed,) = _read(spark, tables_dir, "site_doses")
    typed, _ = validate_site_doses(feed)
    return quality.restated_keys(typed)


def reconcile_summary_with_site_feed(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Area-days where the daily summary and the feed's current state disagree."""
    (summary,) = _read(spark, tables_dir, "daily_summary")
    state = _feed_state(spark, tables_dir, state_path, "area_code", "male_doses", "female_doses")
    return quality.reconcile_summary_with_site_feed(summary, state)


# --- planning --------------------------------------------------------------------------


def site_capacity_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per site and day against the site's declared capacity, to find overloaded and idle sites."""
    return planning.site_capacity_utilisation(*_read(spark, tables_dir, "site_doses", "site_capacity"))


def supplier_stock_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of supply left per area and supplier, to plan shipments."""
    return planning.supplier_stock_days(*_read(spark, tables_dir, "site_doses", "deliveries"))


def second_dose_lag_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical days between first and second doses per supplier and area."""
    return planning.second_dose_lag_by_supplier(*_read(spark, tables_dir, "dose_cohorts"))


def nowcast_recent_doses_by_area(spark: SparkSession, tables_dir: str, release=planning.DEFAULT_RELEASE) -> DataFrame:
    """What each area's latest daily doses will come to once late site reports are in."""
    return planning.nowcast_recent_doses_by_area(*_read(spark, tables_dir, "site_doses"), release)


# --- stored current-state table ----------------------------------------------------


def export_current_state_by_month(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the feed's current state with one folder per administration month."""
    (feed,) = _read(spark, tables_dir, "site_doses")
    state = ingest.site_doses_current_state(feed, with_month=True)
    return feed_table.export(state, _out(spark, "export_current_state_by_month", output_path))


def merge_site_doses_increment(spark: SparkSession, table_path: str, increment_feed: DataFrame) -> DataFrame:
    """Upsert raw feed rows of a later release into a stored current-state table."""
    return feed_table.merge_increment(spark, table_path, increment_feed)


# --- series models ---------------------------------------------------------------------


def dose_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-days far from what the area's previous four weeks predict."""
    return forecasting.dose_anomaly_days(*_read(spark, tables_dir, "daily_summary"))


def forecast_area_daily_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dose forecast per area for the four weeks after its last report."""
    return forecasting.forecast_area_daily_doses(*_read(spark, tables_dir, "daily_summary"))


def cluster_area_uptake_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of areas with alike cumulative first-dose coverage curves (k-means)."""
    return clustering.cluster_area_uptake_curves(*_read(spark, tables_dir, *_COVERAGE_TABLES))
