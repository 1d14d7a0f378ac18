"""Register readers against Python's own splitting and CSV writing on generated lines."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from dosewise.sources.register_text import parse_csv_lines, split_positional
from tests import rows

# Printable text with the characters that matter to CSV: commas, quotes, blanks.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\'é-')), max_size=12)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list('ab ,"é')), max_size=25), min_size=1, max_size=15))
def test_positional_split_equals_python_split(spark, lines):
    got = {r["line_no"]: r for r in split_positional(rows.lines(spark, *lines)).collect()}
    for i, line in enumerate(lines, start=1):
        pieces = line.split(",")
        r = got[i]
        assert r["n_fields"] == len(pieces)
        assert [r[f"field_{k}"] for k in range(8)] == (pieces + [None] * 8)[:8]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(*([FIELD] * 5), st.integers(-(2**63), 2**63 - 1), FIELD, FIELD), min_size=1, max_size=10))
def test_csv_parse_recovers_fields_written_by_python(spark, records):
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow([*rec[:5], str(rec[5]), *rec[6:]])
        lines.append(buf.getvalue())
    parsed, rejected = parse_csv_lines(rows.lines(spark, *lines))
    assert rejected.count() == 0
    got = {r["line_no"]: r for r in parsed.collect()}
    for i, rec in enumerate(records, start=1):
        r = got[i]
        want = list(rec)
        if want[2] == "":
            want[2] = None
        assert [r[c] for c in ("area_code", "site_name", "site_type", "nuts1_code", "nuts2_code", "istat_code",
                               "area_name", "site_code")] == want
