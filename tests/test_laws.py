"""Laws the queries promise, checked on the test tables: totals kept, bounds, order independence."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from dosewise import jobs
from dosewise.plans import coverage, feed_metrics, reports, summary_metrics
from dosewise.sources.tables import read_table
from tests import rows


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_monthly_sums_equal_table_sums(spark, tables):
    out = jobs.monthly_doses_by_area(spark, tables)
    summary = read_table(spark, tables, "daily_summary")
    assert _sum(out, "total_doses") == _sum(summary, "total_doses")
    assert _sum(out, "summary_rows") == summary.count()


def test_rollup_levels_each_sum_to_the_grand_total(spark, tables):
    out = jobs.zone_area_month_rollup(spark, tables)
    totals = {r["level"]: r["t"] for r in out.groupBy("level").agg(F.sum("total_doses").alias("t")).collect()}
    assert set(totals) == {"area", "zone", "month", "all"} and len(set(totals.values())) == 1


def test_demographic_bounds(spark, tables):
    for out in (jobs.demographic_monthly_stats(spark, tables), jobs.demographic_monthly_stats_documented(spark, tables)):
        assert out.where((F.col("min_doses") > F.col("mean_doses")) | (F.col("mean_doses") > F.col("max_doses"))).count() == 0


def test_top_coverage_keeps_at_most_three_per_zone(spark, tables):
    out = jobs.top_coverage_by_zone(spark, tables)
    assert out.groupBy("zone").count().where("count > 3").count() == 0
    assert out.groupBy("zone", "rank").count().where("count > 1").count() == 0


def test_campaign_day_bounds(spark, tables):
    out = jobs.active_campaign_days(spark, tables)
    bad = out.where((F.col("active_days") > F.col("reported_days"))
                    | (F.col("reported_days") > F.dayofmonth(F.last_day("month_start"))))
    assert bad.count() == 0


def test_cumulative_first_doses_never_decrease_and_end_at_total(spark, tables):
    out = jobs.cumulative_first_doses_by_area(spark, tables)
    w = Window.partitionBy("area_code").orderBy("day")
    steps = out.withColumn("_prev", F.lag("cumulative_first_doses").over(w))
    assert steps.where(F.col("cumulative_first_doses") < F.col("_prev")).count() == 0
    last = out.groupBy("area_code").agg(F.max("cumulative_first_doses").alias("c"), F.sum("first_doses").alias("s"))
    assert last.where("c != s").count() == 0


def test_zone_sums_equal_area_sums(spark, tables):
    names = ("daily_summary", "population", "area_aliases", "areas")
    frames = [read_table(spark, tables, n) for n in names]
    per_area, per_zone = coverage.coverage_by_area(*frames), coverage.coverage_by_zone(*frames)
    for col in ("residents", "first_doses", "second_doses"):
        assert _sum(per_area, col) == _sum(per_zone, col)
    positions = sorted(r["position"] for r in per_area.collect())
    assert positions == list(range(1, len(positions) + 1))


def test_shares_add_up_to_one(spark, tables):
    for out, group in ((jobs.supplier_share_by_area(spark, tables), "area_code"),
                       (jobs.site_type_mix_by_area(spark, tables), "area_code"),
                       (jobs.weekday_profile_by_area(spark, tables), "area_code")):
        sums = out.groupBy(group).agg(F.sum("share").alias("s")).where(F.col("s").isNotNull())
        assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_pivot_bands_add_up_to_total(spark, tables):
    out = jobs.age_band_month_pivot(spark, tables)
    bands = [c for c in out.columns if c.startswith("age_")] + ["other_bands"]
    total = sum((F.col(c) for c in bands), F.lit(0))
    assert out.where(total != F.col("total")).count() == 0


def test_reports_ignore_input_order_and_partitioning(spark, tables):
    summary, sites = read_table(spark, tables, "daily_summary"), read_table(spark, tables, "sites")
    shuffled = summary.repartition(5, F.rand(3)).orderBy(F.rand(4))
    a = reports.daily_rate_per_centre(summary, sites)
    b = reports.daily_rate_per_centre(shuffled, sites.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = summary_metrics.peak_day_by_area(shuffled)
    d = summary_metrics.peak_day_by_area(summary)
    assert c.exceptAll(d).count() == 0


def test_ingest_rows_plus_quarantine_equal_input(spark, tables, work_dir):
    import os

    for job, name in ((jobs.ingest_daily_summary, "daily_summary"), (jobs.ingest_site_doses, "site_doses")):
        target = os.path.join(work_dir, f"law_{name}")
        typed = job(spark, tables, target)
        quarantined = spark.read.parquet(target).where("outcome = 'quarantined'")
        assert typed.count() + quarantined.count() == read_table(spark, tables, name).count()


def test_ingest_keeps_original_values_of_failing_rows(spark):
    folder = tempfile.mkdtemp(prefix="dosewise-test-")
    # Made-up feed rows: a good one and two broken ones, then none at all.
    feed = rows.site_doses(spark, dict(admin_date="2021-01-05T00:00"), dict(admin_date="soon"), dict(admin_date="2021-01-06", male_doses=-4))
    for table, good, bad in ((feed, 1, [("soon", "bad_date"), ("2021-01-06", "negative_count")]), (feed.limit(0), 0, [])):
        table.write.mode("overwrite").parquet(f"{folder}/site_doses.parquet")
        typed = jobs.ingest_site_doses(spark, folder, f"{folder}/typed")
        assert typed.count() == good and typed.columns == ["admin_day" if c == "admin_date" else c for c in table.columns]
        stored = spark.read.schema("admin_date string, reason string, outcome string").parquet(f"{folder}/typed")
        assert sorted(tuple(r)[:2] for r in stored.where("outcome = 'quarantined'").collect()) == sorted(bad)


def test_dose_percentiles_of_known_days(spark):
    # Made-up days of one area with 1 to 100 doses.
    days = [dict(admin_date=f"2021-{1 + i // 28:02d}-{1 + i % 28:02d}", area_code="LOM", total_doses=i + 1) for i in range(100)]
    areas = spark.createDataFrame([("LOM", "Lombardia", "Nord")], "area_code string, area_name string, zone string")
    (found,) = feed_metrics.approx_daily_dose_percentiles_by_zone(rows.daily_summary(spark, *days), areas).collect()
    assert found["zone"] == "Nord" and [found.n, found.p50, found.p90, found.p99] == [100, 50, 90, 99]
