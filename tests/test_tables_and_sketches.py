"""Stored tables (month export, increment merge), report text files, sketches and plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from dosewise import jobs
from dosewise.plans import feed_metrics, feed_table, ingest
from dosewise.sinks.files import write_table
from dosewise.sinks.guard import claim
from dosewise.sources.tables import read_table

CUTOFF = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_reads_back_as_current_state(spark, small_tables):
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-export-"), "state")
    summary = jobs.export_current_state_by_month(spark, small_tables, path)
    state = ingest.site_doses_current_state(read_table(spark, small_tables, "site_doses"))
    _same(feed_table.read_state(spark, path), state)
    assert summary.agg(F.sum("feed_rows")).first()[0] == state.count()
    assert len(glob.glob(os.path.join(path, "month_start=*"))) == summary.count()


def test_merge_equals_full_state_and_repeat_is_a_no_op(spark, small_tables):
    feed = read_table(spark, small_tables, "site_doses")
    earlier, later = feed.where(F.col("reported_at") < F.lit(CUTOFF)), feed.where(F.col("reported_at") >= F.lit(CUTOFF))
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-merge-"), "state")
    feed_table.export(ingest.site_doses_current_state(earlier), path)
    untouched = sorted(p for p in glob.glob(os.path.join(path, "month_start=2021-0[1-3]*", "*.parquet")))
    merged = jobs.merge_site_doses_increment(spark, path, later)
    _same(merged, ingest.site_doses_current_state(feed))
    files_after_first = sorted(glob.glob(os.path.join(path, "*", "*.parquet")))
    again = jobs.merge_site_doses_increment(spark, path, later)
    _same(again, merged)
    assert sorted(glob.glob(os.path.join(path, "*", "*.parquet"))) == files_after_first
    assert untouched and all(os.path.exists(p) for p in untouched)


def test_text_report_is_one_file_in_order(spark, small_tables):
    out = os.path.join(tempfile.mkdtemp(prefix="dosewise-text-"), "daily")
    lines = jobs.daily_rate_report_text(spark, small_tables, out)
    files = [f for f in os.listdir(out) if not f.startswith(".")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="ascii") as fh:
        written = fh.read().splitlines()
    assert written == [r["line"] for r in lines.orderBy("line_no").collect()]
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == list(range(1, len(written) + 1))
    jobs.daily_rate_report_text(spark, small_tables, out)
    assert len([f for f in os.listdir(out) if not f.startswith(".")]) == 1


def test_run_published_reports_describes_written_files(spark, small_tables):
    root = tempfile.mkdtemp(prefix="dosewise-published-")
    got = {r["report_name"]: r for r in jobs.run_published_reports(spark, small_tables, root).collect()}
    assert set(got) == {"daily_rate", "demographic", "top_coverage"}
    for name, row in got.items():
        (part,) = [f for f in os.listdir(os.path.join(root, name)) if f.startswith("part-")]
        with open(os.path.join(root, name, part), encoding="ascii") as fh:
            text = fh.read().splitlines()
        assert row["lines"] == len(text) and row["first_line"] == (text[0] if text else None)


def test_approx_distinct_sites_within_error(spark, tables):
    feed = read_table(spark, tables, "site_doses")
    approx = feed_metrics.approx_distinct_sites_per_area_month(feed)
    exact = feed.groupBy("area_code", F.trunc(F.substring("admin_date", 1, 10).cast("date"), "month").alias("month_start")).agg(
        F.countDistinct("site_code").alias("exact"), F.count(F.lit(1)).alias("rows"))
    for r in approx.join(exact, ["area_code", "month_start"]).collect():
        assert r["feed_rows"] == r["rows"]
        if r["exact"] < 20:
            assert r["approx_sites"] == r["exact"]
        else:
            assert abs(r["approx_sites"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_median_rank_error(spark, tables):
    state = ingest.site_doses_current_state(read_table(spark, tables, "site_doses"))
    approx = {(r["age_band"], r["month_start"]): r for r in feed_metrics.approx_median_doses_by_age_band(state).collect()}
    values = state.select("age_band", F.trunc("admin_day", "month").alias("m"),
                          (F.col("male_doses") + F.col("female_doses")).alias("v"))
    groups = values.groupBy("age_band", "m").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect()
    for g in groups:
        r = approx[(g["age_band"], g["m"])]
        vs, n = g["vs"], len(g["vs"])
        assert r["feed_rows"] == n
        below = sum(1 for v in vs if v < r["median_doses"])
        at_most = sum(1 for v in vs if v <= r["median_doses"])
        assert below - 0.01 * n <= n / 2 <= at_most + 0.01 * n


def test_plans_stay_in_the_jvm_and_limit_groups_early(spark, tables):
    summary, population, areas = (read_table(spark, tables, n) for n in ("daily_summary", "population", "areas"))
    from dosewise.plans import reports

    plan = reports.top_coverage_by_zone(summary, population, areas)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    optimized = reports.top_coverage_by_zone(summary, population, areas)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_scans_read_only_the_needed_columns(spark, tables):
    from dosewise.plans import reports

    df = reports.daily_rate_per_centre(read_table(spark, tables, "daily_summary"), read_table(spark, tables, "sites"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<admin_date:string,total_doses:bigint,area_name:string>" in plan
    assert "ReadSchema: struct<area_name:string>" in plan


def test_text_lines_keep_file_order(spark):
    from dosewise.sources.register_text import drop_header_lines, read_text_lines

    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-lines-"), "register.txt")
    header = "area_code,site_name,site_type,nuts1_code,nuts2_code,istat_code,area_name,site_code"
    body = [header] + [f"A{i},s,T,N,N1,{i},Lazio,X{i}" for i in range(500)] + ["", header, "B,t,,N,N1,1,Molise,Y"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(body) + "\n")
    lines = read_text_lines(spark, path)
    kept = [r["line"] for r in drop_header_lines(lines).orderBy("line_no").collect()]
    assert kept == body[1:501] + ["B,t,,N,N1,1,Molise,Y"]


def test_command_line_lists_and_runs_jobs(spark, small_tables, capsys):
    from dosewise.__main__ import main

    assert main(["list"]) == 0
    assert "daily_rate_per_centre:" in capsys.readouterr().out
    assert main(["run", "peak_day_by_area", "--tables", small_tables]) == 0
    assert "peak_day_by_area:" in capsys.readouterr().out


def test_writers_refuse_to_replace_foreign_folders(spark, small_tables):
    import pytest

    foreign = tempfile.mkdtemp(prefix="dosewise-foreign-")
    with open(os.path.join(foreign, "keep.txt"), "w", encoding="ascii") as fh:
        fh.write("not ours")
    with pytest.raises(FileExistsError):
        jobs.daily_rate_per_centre(spark, small_tables, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    ours = os.path.join(tempfile.mkdtemp(prefix="dosewise-own-"), "report")
    first = jobs.daily_rate_per_centre(spark, small_tables, ours).count()
    assert jobs.daily_rate_per_centre(spark, small_tables, ours).count() == first


def test_sketch_union_by_zone_within_error(spark, tables):
    feed, areas = read_table(spark, tables, "site_doses"), read_table(spark, tables, "areas")
    approx = feed_metrics.approx_distinct_sites_by_zone_month(feed_metrics.site_sketches_by_area_month(feed), areas)
    zones = areas.groupBy("area_code").agg(F.max("zone").alias("zone"))
    month = F.trunc(F.substring("admin_date", 1, 10).cast("date"), "month").alias("month_start")
    exact = feed.join(zones, "area_code", "left").groupBy("zone", month).agg(F.countDistinct("site_code").alias("exact"))
    exact = exact.withColumnRenamed("zone", "z").withColumnRenamed("month_start", "m")
    cond = approx["zone"].eqNullSafe(exact["z"]) & (approx["month_start"] == exact["m"])
    joined = approx.join(exact, cond, "full_outer").collect()
    assert joined and all(r["approx_sites"] is not None and r["exact"] is not None for r in joined)
    for r in joined:
        tolerance = 0 if r["exact"] < 20 else 0.05 * r["exact"]
        assert abs(r["approx_sites"] - r["exact"]) <= tolerance


def test_feed_metrics_can_read_a_stored_state(spark, small_tables):
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-stored-state-"), "state")
    jobs.export_current_state_by_month(spark, small_tables, path)
    computed = jobs.monthly_doses_by_supplier(spark, small_tables)
    _same(computed, jobs.monthly_doses_by_supplier(spark, small_tables, path))


def test_a_killed_write_can_be_repeated(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-killed-"), "table")
    claim(spark, path)
    # What a run leaves that is killed while it writes.
    os.makedirs(os.path.join(path, "_temporary", "0"))
    assert write_table(spark.range(3), path).count() == 3
    assert write_table(spark.range(2), path).count() == 2
    assert not glob.glob(os.path.join(os.path.dirname(path), ".*"))


def test_whole_state_replaces_months_of_an_earlier_run(spark, small_tables):
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-whole-"), "state")
    state = ingest.site_doses_current_state(read_table(spark, small_tables, "site_doses")).checkpoint()
    feed_table.export(state, path)
    month = state.where("admin_day >= '2021-03-01' AND admin_day < '2021-04-01'")
    feed_table.export(month, path, whole=True)
    _same(feed_table.read_state(spark, path), month)


def test_repeated_stored_rows_do_not_count_as_versions(spark, small_tables):
    feed = read_table(spark, small_tables, "site_doses")
    path = os.path.join(tempfile.mkdtemp(prefix="dosewise-repeat-"), "state")
    feed_table.export(ingest.site_doses_current_state(feed.where(F.col("reported_at") < F.lit(CUTOFF))), path)
    # The later release holds all rows again, not only the new ones.
    merged = feed_table.merge_increment(spark, path, feed)
    _same(merged, ingest.site_doses_current_state(feed))
