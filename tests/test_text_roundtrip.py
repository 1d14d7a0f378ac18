"""Report text: quoting against the rule on generated strings, and written lines parsed back."""

from __future__ import annotations

import ast
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from dosewise import jobs
from dosewise.functions import quote_text


def _quote(text: str) -> str:
    use_double = "'" in text and '"' not in text
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'" and not use_double:
            out.append("\\'")
        elif 32 <= ord(ch) <= 126:
            out.append(ch)
        else:
            out.append("".join(f"\\x{b:02x}" for b in ch.encode("utf-8")))
    quote = '"' if use_double else "'"
    return quote + "".join(out) + quote


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_quoting_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(quote_text("s")).collect()]
    assert got == [_quote(t) for t in texts]


def _decode(value):
    # Escaped bytes read back as one character per byte; re-assemble them as UTF-8.
    return value.encode("latin-1").decode("utf-8") if isinstance(value, str) else value


def test_written_report_parses_back_to_the_report_rows(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="dosewise-roundtrip-"), "daily")
    jobs.daily_rate_report_text(spark, tables, out)
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, part), encoding="ascii") as fh:
        parsed = [tuple(_decode(v) for v in ast.literal_eval(line)) for line in fh.read().splitlines()]
    report = jobs.daily_rate_per_centre(spark, tables).orderBy("area_name", "month_start").collect()
    assert parsed == [(r["month_name"], r["area_name"], r["daily_rate"]) for r in report]
