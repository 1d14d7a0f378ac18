"""The published reports on hand-made rows that tell the coded and documented variants apart."""

from __future__ import annotations

import datetime as dt

import pytest

from dosewise.plans import reports
from tests import rows


def _by(df, *cols):
    return {tuple(r[c] for c in cols): r for r in df.collect()}


def _summary(spark):
    recs = [
        ("2020-12-27", 1000, "Abruzzo"), ("2021-01-01T00:00:00.000Z", 600, "Abruzzo"), ("2021-01-31", 393, "Abruzzo"),
        ("2021-03-15", 31, "Abruzzo"), ("2021-04-10", 150, "Abruzzo"), ("2021-02-28", 252, "Molise"),
        ("2021-06-30", 900, "Molise"), ("2021-07-01", 999, "Molise"), ("2022-01-05", 500, "Molise"),
        ("2021-01-10", 100, "Lazio"),
    ]
    return rows.daily_summary(spark, *[dict(admin_date=d, total_doses=t, area_name=a) for d, t, a in recs])


def _sites(spark):
    names = ["Abruzzo", "Abruzzo", "Molise", "Molise", "Molise", "Umbria"]
    return rows.sites(spark, *[dict(site_code=f"S{i}", area_name=n) for i, n in enumerate(names)])


def test_daily_rate_floors_before_dividing(spark):
    coded = _by(reports.daily_rate_per_centre(_summary(spark), _sites(spark)), "month_name", "area_name")
    documented = _by(reports.daily_rate_per_centre(_summary(spark), _sites(spark), documented=True),
                     "month_name", "area_name")
    want = {("January", "Abruzzo"): (16.0, 16.0), ("March", "Abruzzo"): (0.0, 1.0), ("April", "Abruzzo"): (3.0, 3.0),
            ("February", "Molise"): (3.0, 3.0), ("June", "Molise"): (10.0, 10.0)}
    assert set(coded) == set(want) == set(documented)
    for key, (c, d) in want.items():
        assert coded[key]["daily_rate"] == c
        assert documented[key]["daily_rate"] == d
    assert coded[("January", "Abruzzo")]["month_start"] == dt.date(2021, 1, 1)


def _feed(spark):
    recs = [
        ("2021-01-02", "20-29", 20), ("2021-01-03", "20-29", 50), ("2021-01-03", "20-29", 7), ("2021-01-04", "20-29", 1),
        ("2021-01-05", "20-29", 0), ("2021-01-06", "20-29", 1), ("2021-01-02", "30-39", 9), ("2021-02-01", "90+", 1),
        ("2021-02-02", "90+", 1), ("2021-07-01", "20-29", 99),
    ]
    return rows.site_doses(spark, *[
        dict(admin_date=d, age_band=b, female_doses=f, site_code=f"X{i}") for i, (d, b, f) in enumerate(recs)
    ])


def test_demographic_stats_rows_against_campaign_days(spark):
    coded = _by(reports.demographic_monthly_stats(_feed(spark)), "month_name", "age_band")
    assert set(coded) == {("January", "20-29"), ("January", "30-39")}
    r = coded[("January", "20-29")]
    assert (r["min_doses"], r["max_doses"], r["mean_doses"]) == (7, 50, 25.0)
    assert coded[("January", "30-39")]["mean_doses"] == 9.0

    documented = _by(reports.demographic_monthly_stats_documented(_feed(spark)), "month_name", "age_band")
    assert set(documented) == {("January", "20-29"), ("February", "90+")}
    r = documented[("January", "20-29")]
    assert (r["min_doses"], r["max_doses"], r["mean_doses"]) == (1, 57, 19.8)
    assert documented[("February", "90+")]["mean_doses"] == 1.0


# Coverage figures solved backwards from the published sample; the names are real regions,
# the dose counts are made up for the test.
COVERAGE = [
    ("Lombardia", 9966992, 6101793, "Nord"), ("Liguria", 1509805, 857116, "Nord"), ("Piemonte", 4273210, 2374623, "Nord"),
    ("Umbria", 865013, 509752, "Centro"), ("Lazio", 5720796, 3346094, "Centro"), ("Marche", 1501406, 854150, "Centro"),
    ("Puglia", 3926931, 2326314, "Sud"), ("Molise", 296547, 174073, "Sud"), ("Abruzzo", 1285256, 740050, "Sud"),
    ("Veneto", 4852453, 2000000, "Nord"),
]
VALLE_DOSES = "Valle d'Aosta / Vallée d'Aoste"
VALLE_POPULATION = "Valle d'Aosta / Vallee d'Aoste"


def _coverage_inputs(spark):
    doses = [dict(admin_date="2021-03-01", area_name=n, first_doses=f) for n, _, f, _ in COVERAGE]
    doses.append(dict(admin_date="2021-03-01", area_name=VALLE_DOSES, first_doses=86726))
    doses.append(dict(admin_date="2020-12-28", area_name="Toscana", first_doses=3000000))
    summary = rows.daily_summary(spark, *doses)
    people = rows.population(spark, *[(n, p) for n, p, _, _ in COVERAGE], (VALLE_POPULATION, 123895),
                             ("Toscana", 3668333))
    zone_rows = [dict(area_code=f"C{i}", area_name=n, zone=z) for i, (n, _, _, z) in enumerate(COVERAGE)]
    zone_rows += [dict(area_code="CV", area_name=VALLE_DOSES, zone="Nord"),
                  dict(area_code="CT", area_name="Toscana", zone="Centro")]
    alias = rows.aliases(spark, (VALLE_POPULATION, VALLE_DOSES))
    return summary, people, rows.areas(spark, *zone_rows), alias


def test_top_coverage_matches_published_sample(spark):
    summary, people, zones, _ = _coverage_inputs(spark)
    got = reports.top_coverage_by_zone(summary, people, zones).collect()
    table = {(r["zone"], r["rank"]): (r["area_name"], r["coverage_label"]) for r in got}
    assert table == {
        ("Nord", 1): ("Lombardia", "61.22%"), ("Nord", 2): ("Liguria", "56.77%"), ("Nord", 3): ("Piemonte", "55.57%"),
        ("Centro", 1): ("Umbria", "58.93%"), ("Centro", 2): ("Lazio", "58.49%"), ("Centro", 3): ("Marche", "56.89%"),
        ("Sud", 1): ("Puglia", "59.24%"), ("Sud", 2): ("Molise", "58.7%"), ("Sud", 3): ("Abruzzo", "57.58%"),
    }


def test_documented_coverage_resolves_spellings_and_window(spark):
    summary, people, zones, alias = _coverage_inputs(spark)
    got = reports.top_coverage_by_zone_documented(summary, people, zones, alias).collect()
    table = {(r["zone"], r["rank"]): r["area_name"] for r in got}
    assert table[("Nord", 1)] == VALLE_DOSES
    assert table[("Centro", 1)] == "Toscana"
    assert "Piemonte" not in table.values() and "Marche" not in table.values()


def test_repeated_population_listing_gives_repeated_candidates(spark):
    summary = rows.daily_summary(spark, dict(admin_date="2021-02-01", area_name="Lazio", first_doses=10))
    people = rows.population(spark, ("Lazio", 100), ("Lazio", 100))
    zones = rows.areas(spark, dict(area_code="L", area_name="Lazio", zone="Centro"))
    got = reports.top_coverage_by_zone(summary, people, zones).collect()
    assert sorted(r["rank"] for r in got) == [1, 2]
    assert {r["coverage_label"] for r in got} == {"10.0%"}


def test_coverage_text_renders_the_published_lines(spark):
    from dosewise.plans import report_text

    summary, people, zones, _ = _coverage_inputs(spark)
    lines = report_text.top_coverage_lines(reports.top_coverage_by_zone(summary, people, zones))
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == [
        "('Nord', 'Lombardia', '61.22%')", "('Nord', 'Liguria', '56.77%')", "('Nord', 'Piemonte', '55.57%')",
        "('Centro', 'Umbria', '58.93%')", "('Centro', 'Lazio', '58.49%')", "('Centro', 'Marche', '56.89%')",
        "('Sud', 'Puglia', '59.24%')", "('Sud', 'Molise', '58.7%')", "('Sud', 'Abruzzo', '57.58%')",
    ]


def test_daily_rate_text_renders_the_published_lines(spark):
    from dosewise.plans import report_text

    # Rows solved backwards from published rates: one centre each, one row per month of rate x days.
    wanted = {("Abruzzo", "2021-01-01", 31): 16, ("Abruzzo", "2021-02-01", 28): 33,
              (VALLE_DOSES, "2021-01-01", 31): 12, (VALLE_DOSES, "2021-02-01", 28): 20}
    summary = rows.daily_summary(spark, *[
        dict(admin_date=f"{day}T00:00:00.000Z", area_name=name, total_doses=rate * days)
        for (name, day, days), rate in wanted.items()
    ])
    centres = rows.sites(spark, dict(site_code="S1", area_name="Abruzzo"), dict(site_code="S2", area_name=VALLE_DOSES))
    lines = report_text.daily_rate_lines(reports.daily_rate_per_centre(summary, centres))
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == [
        "('January', 'Abruzzo', 16.0)", "('February', 'Abruzzo', 33.0)",
        "('January', \"Valle d'Aosta / Vall\\xc3\\xa9e d'Aoste\", 12.0)",
        "('February', \"Valle d'Aosta / Vall\\xc3\\xa9e d'Aoste\", 20.0)",
    ]


def test_demographic_text_line_format(spark):
    from dosewise.plans import report_text

    lines = report_text.demographic_lines(reports.demographic_monthly_stats(_feed(spark)))
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == [
        "('January', '20-29', 'Lazio', 7, 50, 25.0)", "('January', '30-39', 'Lazio', 9, 9, 9.0)",
    ]


def test_a_malformed_date_fails_even_where_no_dose_counts(spark, tmp_path):
    # Each row has a file of its own, so a filter pushed into the scan would skip the bad one.
    for n, (date, doses) in enumerate([("2021-03-01", 5), ("2021-13-01", 0)]):
        row = spark.createDataFrame([(date, "20-29", "Nova", doses)], "admin_date string, age_band string, area_name string, female_doses long")
        row.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    with pytest.raises(Exception, match="(?i)date"):
        reports.demographic_monthly_stats(spark.read.parquet(str(tmp_path / "feed"))).collect()
