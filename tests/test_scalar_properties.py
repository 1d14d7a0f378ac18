"""Scalar helpers against plain-Python statements of their rules on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dosewise.functions import admin_day, decimal_label, utc_date, utc_hour_start

UTC = dt.timezone.utc


def _day(text: str):
    prefix = text[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", prefix):
        return None
    try:
        return dt.date(int(prefix[:4]), int(prefix[5:7]), int(prefix[8:10]))
    except ValueError:
        return None


DATE_TEXT = st.one_of(
    st.builds(lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}", st.integers(1000, 9999), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["", "T00:00:00.000Z", " ", "x"])),
    st.text(alphabet=st.sampled_from(list("0123456789-T: ")), max_size=14),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_date_prefix_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(admin_day("t", strict=False)).collect()]
    assert got == [_day(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=50))
def test_percent_label_is_shortest_form(spark, hundredths):
    df = spark.createDataFrame([(i, k / 100) for i, k in enumerate(hundredths)], "i int, v double")
    got = [r[0] for r in df.orderBy("i").select(decimal_label("v", "%")).collect()]
    want = []
    for k in hundredths:
        whole, frac = divmod(k, 100)
        text = f"{whole}.{frac:02d}"
        want.append((text[:-1] if text.endswith("0") else text) + "%")
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)), min_size=1,
                max_size=40))
def test_utc_day_and_hour(spark, stamps):
    aware = [s.replace(tzinfo=UTC) for s in stamps]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(aware)], "i int, ts timestamp")
    got = df.orderBy("i").select(utc_date("ts").alias("d"), F.unix_micros(utc_hour_start("ts")).alias("h")).collect()
    for row, s in zip(got, aware):
        assert row["d"] == s.date()
        hour = s.replace(minute=0, second=0, microsecond=0)
        assert row["h"] == int(hour.timestamp()) * 1_000_000
