"""Validation reasons, quarantine counts and the current-state laws of the feed."""

from __future__ import annotations

import datetime as dt

from dosewise.operators.current_state import summary_current_state
from dosewise.operators.validation import validate_daily_summary, validate_site_doses
from dosewise.plans.ingest import site_doses_current_state
from tests import rows

UTC = dt.timezone.utc


def test_feed_validation_reasons_and_counts(spark):
    # Made-up broken feed rows, one per failed check, plus one good row.
    feed = rows.site_doses(
        spark,
        dict(admin_date="2021-01-05", male_doses=1),
        dict(admin_date="2021-13-05"),
        dict(admin_date="bad"),
        dict(admin_date="2021-01-05", site_code=None),
        dict(admin_date="2021-01-05", female_doses=None),
        dict(admin_date="2021-01-05", booster_doses=-1),
        dict(admin_date="2021-01-05", male_doses=-2, supplier=None),
    )
    good, bad = validate_site_doses(feed)
    assert good.count() == 1 and good.count() + bad.count() == feed.count()
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["bad_date", "bad_date", "missing_value", "missing_value", "missing_value", "negative_count"]
    assert good.first()["admin_day"] == dt.date(2021, 1, 5)


def test_summary_validation_keeps_null_optional_parts(spark):
    summary = rows.daily_summary(spark, dict(admin_date="2021-01-05"), dict(admin_date="2021-01-06", total_doses=None))
    good, bad = validate_daily_summary(summary)
    assert good.count() == 1 and bad.first()["reason"] == "missing_value"
    assert good.first()["booster_doses"] is None


def _version(day, at, male, fmt="{}"):
    return dict(admin_date=fmt.format(day), reported_at=dt.datetime(2021, 7, at, tzinfo=UTC), male_doses=male)


def test_latest_version_wins_regardless_of_order(spark):
    recs = [_version("2021-06-01", 3, 5), _version("2021-06-01", 9, 7, "{}T00:00:00.000Z"),
            _version("2021-06-01", 9, 7), _version("2021-06-01", 5, 6)]
    forward = site_doses_current_state(rows.site_doses(spark, *recs)).collect()
    backward = site_doses_current_state(rows.site_doses(spark, *reversed(recs))).collect()
    assert forward == backward and len(forward) == 1
    assert forward[0]["male_doses"] == 7 and forward[0]["versions"] == 3


def test_adding_an_older_version_changes_only_the_count(spark):
    base = [_version("2021-06-01", 9, 7)]
    before = site_doses_current_state(rows.site_doses(spark, *base)).first()
    after = site_doses_current_state(rows.site_doses(spark, *base, _version("2021-06-01", 2, 1))).first()
    assert after["male_doses"] == before["male_doses"] == 7 and after["versions"] == 2


def test_tie_at_latest_instant_is_order_independent(spark):
    recs = [_version("2021-06-01", 9, 7), _version("2021-06-01", 9, 4)]
    a = site_doses_current_state(rows.site_doses(spark, *recs)).first()
    b = site_doses_current_state(rows.site_doses(spark, *reversed(recs))).first()
    assert a == b


def test_summary_conflicts_are_set_aside(spark):
    summary = rows.daily_summary(
        spark,
        dict(admin_date="2021-01-05", total_doses=3),
        dict(admin_date="2021-01-05T00:00:00.000Z", total_doses=3),
        dict(admin_date="2021-01-06", total_doses=3),
        dict(admin_date="2021-01-06", total_doses=4),
    )
    typed, _ = validate_daily_summary(summary)
    clean, conflicts = summary_current_state(typed)
    assert [r["admin_day"] for r in clean.collect()] == [dt.date(2021, 1, 5)]
    assert conflicts.count() == 2


def test_copies_of_one_row_reach_the_shuffle_once_per_task(spark):
    # Made-up feed: one row copied 3000 times across 6 partitions, plus a second version.
    at = dt.datetime(2021, 7, 2, tzinfo=UTC)
    copies = rows.site_doses(spark, *([dict(admin_date="2021-07-01", reported_at=at, male_doses=2)] * 3000))
    newer = rows.site_doses(spark, dict(admin_date="2021-07-01", reported_at=at.replace(day=3), male_doses=5))
    state = site_doses_current_state(copies.repartition(6).unionByName(newer)).collect()
    assert [(r["male_doses"], r["versions"]) for r in state] == [(5, 2)]
