"""Area-day dose series: anomaly flags and short-term forecasts.

Both work on each area's reported days (a day without a summary row is
unknown, not zero). Windows and aggregates are partitioned by area and work
at the area-day grain, so every task holds at most one area's campaign days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.plans.summary_metrics import area_day_totals


def dose_anomaly_days(daily_summary: DataFrame, lookback_days: int = 28, min_history: int = 7,
                      threshold: float = 4.0) -> DataFrame:
    """Reported area-days more than ``threshold`` deviations away from the area's recent days.

    The baseline of a day is the mean and standard deviation of the area's
    reported days within the previous ``lookback_days`` calendar days; a day
    with fewer than ``min_history`` such days is not judged. Days without a
    summary row are unknown, not zero, and take no part. A flat baseline
    (deviation 0) flags any different value.
    """
    daily = area_day_totals(daily_summary, "total_doses").withColumnRenamed("total_doses", "doses")
    w = Window.partitionBy("area_code").orderBy(F.unix_date("day")).rangeBetween(-lookback_days, -1)
    stats = daily.select(
        "*",
        F.avg("doses").over(w).alias("expected_doses"),
        F.stddev_pop("doses").over(w).alias("stddev_doses"),
        F.count(F.lit(1)).over(w).alias("history_days"),
    )
    gap = F.col("doses") - F.col("expected_doses")
    z = F.when(F.col("stddev_doses") > 0, gap / F.col("stddev_doses"))
    flagged = stats.withColumn("z_score", z).where(
        (F.col("history_days") >= min_history)
        & F.coalesce(F.abs(F.col("z_score")) > threshold, gap != 0)
    )
    return flagged.select(
        "area_code", "day", "doses", "expected_doses", "stddev_doses", "z_score",
        F.when(gap > 0, "spike").otherwise("drop").alias("direction"), "history_days",
    )


def forecast_area_daily_doses(daily_summary: DataFrame, horizon_days: int = 28, level_weeks: int = 1,
                              season_weeks: int = 12, shrink_days: float = 3.0, history_end=None) -> DataFrame:
    """Forecast each area's doses per reported day for ``horizon_days`` after its last report.

    Level times weekday factor: the level is the mean doses of the area's
    reported days in the last ``level_weeks`` weeks; the factor of a weekday
    is its mean over the last ``season_weeks`` weeks relative to the overall
    mean of those weeks, shrunk toward 1 with ``shrink_days`` pseudo-days so
    a weekday seen once cannot swing the forecast. ``history_end`` cuts the
    history, for held-out checks.
    """
    daily = area_day_totals(daily_summary, "total_doses").withColumnRenamed("total_doses", "doses")
    if history_end is not None:
        daily = daily.where(F.col("day") <= F.lit(history_end))
    last = daily.groupBy("area_code").agg(F.max("day").alias("last_day"))
    aged = daily.join(last, "area_code").withColumn("_age", F.datediff("last_day", "day"))
    season = aged.where(F.col("_age") < season_weeks * 7)
    overall = season.groupBy("area_code").agg(
        F.avg("doses").alias("_season_mean"),
        F.avg(F.when(F.col("_age") < level_weeks * 7, F.col("doses"))).alias("_level"),
    )
    by_weekday = season.groupBy("area_code", F.dayofweek("day").alias("weekday")).agg(
        F.avg("doses").alias("_wd_mean"), F.count(F.lit(1)).alias("_wd_n")
    )
    raw = F.when(F.col("_season_mean") > 0, F.col("_wd_mean") / F.col("_season_mean")).otherwise(F.lit(1.0))
    factors = by_weekday.join(overall, "area_code").select(
        "area_code", "weekday",
        ((F.col("_wd_n") * raw + F.lit(shrink_days)) / (F.col("_wd_n") + F.lit(shrink_days))).alias("_factor"),
    )
    horizon = last.select("area_code", "last_day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon"))
    horizon = horizon.withColumn("forecast_day", F.date_add("last_day", F.col("horizon"))).withColumn(
        "weekday", F.dayofweek("forecast_day")
    )
    joined = horizon.join(overall, "area_code").join(factors, ["area_code", "weekday"], "left")
    level = F.coalesce(F.col("_level"), F.col("_season_mean"))
    return joined.select(
        "area_code", "forecast_day", F.col("horizon").cast("int").alias("horizon"),
        (level * F.coalesce(F.col("_factor"), F.lit(1.0))).alias("forecast_doses"), "last_day",
    )
