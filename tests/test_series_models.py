"""Anomaly flags against a brute-force reckoning, forecast accuracy on held-out weeks,
and clustering against nearest-centre assignment and planted groups."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from dosewise.plans import forecasting, summary_metrics
from dosewise.sources.tables import read_table


def _reported(summary_pdf: pd.DataFrame) -> dict[str, pd.Series]:
    pdf = summary_pdf.drop_duplicates().copy()
    pdf["day"] = pd.to_datetime(pdf["admin_date"].str[:10])
    return {area: g.groupby("day")["total_doses"].sum().sort_index() for area, g in pdf.groupby("area_code")}


def test_anomaly_flags_match_brute_force(spark, small_tables):
    summary = read_table(spark, small_tables, "daily_summary")
    got = {(r["area_code"], r["day"]) for r in forecasting.dose_anomaly_days(summary).collect()}
    want = set()
    for area, s in _reported(summary.toPandas()).items():
        for day, value in s.items():
            past = s[(s.index >= day - pd.Timedelta(days=28)) & (s.index < day)].to_numpy()
            if len(past) < 7:
                continue
            mean = past.mean()
            std = math.sqrt(((past - mean) ** 2).mean())
            gap = value - mean
            if (std > 0 and abs(gap / std) > 4.0) or (std == 0 and gap != 0):
                want.add((area, day.date()))
    assert got == want


def test_forecast_beats_repeating_the_last_day_on_held_out_weeks(spark, tables):
    summary = read_table(spark, tables, "daily_summary")
    series = summary_metrics.area_day_totals(summary, "total_doses").withColumnRenamed("total_doses", "doses")
    end = series.agg(F.max("day")).first()[0]
    model_err, naive_err, n = 0.0, 0.0, 0
    for back in (28, 56, 84, 112, 140):
        cut = end - dt.timedelta(days=back)
        fc = forecasting.forecast_area_daily_doses(summary, horizon_days=28, history_end=cut)
        actual = series.where(F.col("day") > F.lit(cut)).select("area_code", F.col("day").alias("forecast_day"), "doses")
        last = series.where(F.col("day") <= F.lit(cut)).groupBy("area_code").agg(F.max_by("doses", "day").alias("naive"))
        scored = fc.join(actual, ["area_code", "forecast_day"]).join(last, "area_code")
        row = scored.agg(
            F.sum(F.abs(F.col("forecast_doses") - F.col("doses"))).alias("model"),
            F.sum(F.abs(F.col("naive") - F.col("doses"))).alias("naive"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        model_err, naive_err, n = model_err + (row["model"] or 0), naive_err + (row["naive"] or 0), n + row["n"]
        assert fc.where(F.col("forecast_doses") < 0).count() == 0
    assert n > 0
    assert model_err < naive_err, (model_err / n, naive_err / n)
