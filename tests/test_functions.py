"""Column helpers: exact rounding, flooring, calendar parts and report text quoting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dosewise.functions import (
    admin_day,
    days_in_month,
    decimal_label,
    floor_div,
    month_name,
    quote_text,
    round_ratio_half_up,
    utc_date,
    utc_hour_start,
)


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("a,b,want", [(7, 2, 3), (-7, 2, -4), (6, 3, 2), (0, 5, 0), (31, 2, 15)])
def test_floor_div(spark, a, b, want):
    assert _one(spark, floor_div(F.lit(a), F.lit(b))) == want


@pytest.mark.parametrize(
    "num,den,dec,want",
    [(5, 2, 0, 3.0), (3, 2, 0, 2.0), (1, 2, 0, 1.0), (-5, 2, 0, -3.0), (1005, 1000, 2, 1.01),
     (6101793 * 100, 9966992, 2, 61.22), (174073 * 100, 296547, 2, 58.7), (198, 10, 1, 19.8), (1, 3, 1, 0.3)],
)
def test_round_half_away_from_zero(spark, num, den, dec, want):
    assert _one(spark, round_ratio_half_up(F.lit(num), F.lit(den), dec)) == want


def test_admin_day_reads_prefix_and_rejects_bad_text(spark):
    df = spark.createDataFrame([("2021-02-03T00:00:00.000Z",), ("2021-02-28",)], "admin_date string")
    assert [r[0] for r in df.select(admin_day("admin_date")).collect()] == [dt.date(2021, 2, 3), dt.date(2021, 2, 28)]
    bad = spark.createDataFrame([("2021-02-30",)], "admin_date string")
    assert bad.select(admin_day("admin_date", strict=False)).first()[0] is None
    with pytest.raises(Exception, match="invalid admin_date"):
        bad.select(admin_day("admin_date")).collect()


def test_calendar_parts(spark):
    d = F.lit(dt.date(2024, 2, 10))
    assert _one(spark, month_name(d)) == "February"
    assert _one(spark, days_in_month(d)) == 29
    assert _one(spark, days_in_month(F.lit(dt.date(2021, 2, 1)))) == 28


def test_utc_parts_ignore_session_time_zone(spark):
    ts = F.lit(dt.datetime(2021, 3, 1, 23, 30, tzinfo=dt.timezone.utc))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert _one(spark, utc_date(ts)) == dt.date(2021, 3, 1)
        hour = _one(spark, F.unix_micros(utc_hour_start(ts)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert hour == int(dt.datetime(2021, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


@pytest.mark.parametrize(
    "text,want",
    [
        ("Abruzzo", "'Abruzzo'"),
        ("Valle d'Aosta / Vallée d'Aoste", "\"Valle d'Aosta / Vall\\xc3\\xa9e d'Aoste\""),
        ('say "hi"', "'say \"hi\"'"),
        ("it's \"both\"", "'it\\'s \"both\"'"),
        ("back\\slash", "'back\\\\slash'"),
        ("tab\there", "'tab\\x09here'"),
        ("", "''"),
        (None, "None"),
    ],
)
def test_quote_text_like_the_published_reports(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(quote_text("s")).first()[0] == want


@pytest.mark.parametrize("value,want", [(58.7, "58.7%"), (61.22, "61.22%"), (100.0, "100.0%"), (0.05, "0.05%"),
                                        (12345678.9, "12345678.9%")])
def test_decimal_label(spark, value, want):
    assert _one(spark, decimal_label(F.lit(value), "%")) == want


def test_reference_sql_quotes_like_spark(spark):
    import duckdb

    from dosewise.plans.report_text import _quote_sql

    # Made-up names covering both quotes, backslashes, control and non-ASCII characters.
    texts = ["Abruzzo", "Valle d'Aosta / Vallée d'Aoste", 'say "hi"', "it's \"both\"", "back\\slash", "tab\there",
             "Lünàrà", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(quote_text("s")).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(texts)))
    want = [r[0] for r in con.execute(f"SELECT {_quote_sql('s')} FROM t ORDER BY i").fetchall()]
    assert got == want
