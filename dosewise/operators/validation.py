"""Row validation of the two dose tables, splitting passing rows from quarantined ones.

A row fails when its date text does not start with a valid ``yyyy-MM-dd``
day, when a required value is missing, or when any count is negative. The
first failed check names the reason: ``bad_date``, ``missing_value``,
``negative_count``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions.dates import admin_day

SUMMARY_REQUIRED = ("total_doses", "male_doses", "female_doses", "first_doses", "second_doses")
SUMMARY_COUNTS = SUMMARY_REQUIRED + ("prior_infection_doses", "booster_doses")
FEED_REQUIRED = (
    "supplier", "area_code", "age_band", "site_code", "reported_at",
    "male_doses", "female_doses", "first_doses", "second_doses",
)
FEED_COUNTS = (
    "male_doses", "female_doses", "first_doses", "second_doses",
    "prior_infection_doses", "booster_doses",
)

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def failure_reason(required: tuple[str, ...], counts: tuple[str, ...]) -> Column:
    """First failed check of a row as text, null when the row passes."""
    day = admin_day("admin_date", strict=False)
    missing = _any([F.col(c).isNull() for c in required])
    negative = _any([F.coalesce(F.col(c) < 0, F.lit(False)) for c in counts])
    return (
        F.when(day.isNull(), F.lit("bad_date"))
        .when(missing, F.lit("missing_value"))
        .when(negative, F.lit("negative_count"))
    )


def with_outcome(df: DataFrame, required: tuple[str, ...], counts: tuple[str, ...]) -> DataFrame:
    """``df`` with its typed ``admin_day``, the ``reason`` of a failing row, and ``outcome``: accepted or quarantined."""
    tagged = df.withColumns({"admin_day": admin_day("admin_date", strict=False), "reason": failure_reason(required, counts)})
    return tagged.withColumn("outcome", F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED))


def _split(df: DataFrame, required, counts) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", failure_reason(required, counts))
    typed_cols = [
        admin_day("admin_date", strict=False).alias("admin_day") if c == "admin_date" else F.col(c)
        for c in df.columns
    ]
    good = tagged.where(F.col("reason").isNull()).select(*typed_cols)
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def validate_daily_summary(daily_summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantined)``: passing rows with ``admin_day`` in place of the text."""
    return _split(daily_summary, SUMMARY_REQUIRED, SUMMARY_COUNTS)


def validate_site_doses(site_doses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantined)`` for the per-site feed, repeats and restatements kept."""
    return _split(site_doses, FEED_REQUIRED, FEED_COUNTS)
