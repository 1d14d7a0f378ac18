"""Register text: header copies, blank lines, positional splitting and quoted CSV parsing."""

from __future__ import annotations

from dosewise.sources.register_text import drop_header_lines, parse_csv_lines, split_positional
from tests import rows

HEADER = "area_code,site_name,site_type,nuts1_code,nuts2_code,istat_code,area_name,site_code"


def test_every_header_copy_and_empty_line_drops(spark):
    lines = rows.lines(spark, HEADER, "A,s,T,N,N1,1,Lazio,X1", "", HEADER, "   ", "B,t,,N,N1,2,Molise,X2")
    kept = drop_header_lines(lines).orderBy("line_no").collect()
    assert [r["line_no"] for r in kept] == [2, 5, 6]


def test_positional_split_ignores_quotes(spark):
    # A made-up site name holding a quoted comma, as some registers publish.
    lines = rows.lines(spark, HEADER, 'A,"Hall 5, east",T,N,N1,1,Lazio,X1', "a,,b")
    got = {r["line_no"]: r for r in split_positional(drop_header_lines(lines)).collect()}
    assert got[2]["n_fields"] == 9 and got[2]["field_1"] == '"Hall 5' and got[2]["field_6"] == "1"
    assert got[3]["n_fields"] == 3 and got[3]["field_1"] == "" and got[3]["field_3"] is None


def test_csv_parse_honours_quotes_and_sets_bad_lines_aside(spark):
    lines = rows.lines(
        spark, HEADER,
        'A,"Hall 5, ""north"" wing",Hospital,N,N1,7,Lazio,X1',
        "B,plain,,N,N1,8,Molise,X2",
        "C,too,few,fields",
        "D,bad,T,N,N1,notanumber,Lazio,X3",
        'E,"open quote,T,N,N1,9,Lazio,X4',
        "F,big,T,N,N1,99999999999999999999,Lazio,X5",
    )
    parsed, rejected = parse_csv_lines(drop_header_lines(lines))
    good = {r["line_no"]: r for r in parsed.collect()}
    assert set(good) == {2, 3}
    assert good[2]["site_name"] == 'Hall 5, "north" wing' and good[2]["istat_code"] == 7
    assert good[3]["site_type"] is None and good[3]["site_code"] == "X2"
    reasons = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert reasons == {4: "wrong_field_count", 5: "bad_istat_code", 6: "bad_quoting", 7: "bad_istat_code"}


def test_parsed_register_equals_sites_table(spark, tables):
    from dosewise.sources.tables import read_table

    parsed, rejected = parse_csv_lines(drop_header_lines(read_table(spark, tables, "site_register_lines")))
    sites = read_table(spark, tables, "sites")
    cols = sites.columns
    assert rejected.count() == 0
    assert parsed.select(*cols).exceptAll(sites).count() == 0
    assert sites.exceptAll(parsed.select(*cols)).count() == 0


def test_empty_first_field_keeps_the_following_fields(spark):
    parsed, rejected = parse_csv_lines(rows.lines(spark, ",plain,,N,N1,8,Molise,X2", ',"a,b",,N,N1,9,Lazio,X3'))
    got = {r["line_no"]: r for r in parsed.collect()}
    assert rejected.count() == 0
    assert (got[1]["area_code"], got[1]["site_name"], got[1]["site_code"]) == ("", "plain", "X2")
    assert (got[2]["area_code"], got[2]["site_name"], got[2]["istat_code"]) == ("", "a,b", 9)


def test_long_fields_and_quotes_inside_plain_text(spark):
    # Made-up site names: quotes in plain text, an unclosed quote at the end, and very long quoted ones.
    long, doubled = "y," * 60_000, 'a"' * 50_000
    parsed, rejected = parse_csv_lines(rows.lines(
        spark, 'A,Hub "Nord" x,T,N,N1,1,Lazio,X1', 'A,12" pipe,,N,N1,2,Lazio,', f'A,"{long}",T,N,N1,3,Lazio,X3',
        f"""A,"{doubled.replace('"', '""')}",T,N,N1,4,Lazio,X4""", 'A,b,T,N,N1,5,Lazio,"X', "A" + "," * 30_000, "A,b,T,N,N1,6,Lazio,X,"))
    got = {r["line_no"]: (r["site_name"], r["site_code"]) for r in parsed.collect()}
    assert got == {1: ('Hub "Nord" x', "X1"), 2: ('12" pipe', ""), 3: (long, "X3"), 4: (doubled, "X4")}
    assert {r["line_no"]: r["reason"] for r in rejected.collect()} == {5: "bad_quoting", 6: "wrong_field_count", 7: "wrong_field_count"}
