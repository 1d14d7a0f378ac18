"""Builders of small hand-made tables with the published schemas; unset columns take defaults."""

from __future__ import annotations

import datetime as dt

from dosewise import schemas

UTC = dt.timezone.utc


def _rows(spark, schema, defaults, records):
    full = []
    for rec in records:
        row = dict(defaults)
        row.update(rec)
        full.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def daily_summary(spark, *records):
    defaults = dict(area_code="A1", total_doses=0, male_doses=0, female_doses=0, first_doses=0, second_doses=0,
                    nuts1_code="N", nuts2_code="N1", istat_code=1, area_name="Abruzzo")
    return _rows(spark, schemas.DAILY_SUMMARY, defaults, records)


def site_doses(spark, *records):
    defaults = dict(supplier="S", area_code="A1", age_band="20-29", male_doses=0, female_doses=0, first_doses=0,
                    second_doses=0, nuts1_code="N", nuts2_code="N1", istat_code=1, area_name="Lazio",
                    site_code="X1", reported_at=dt.datetime(2021, 7, 1, tzinfo=UTC))
    return _rows(spark, schemas.SITE_DOSES, defaults, records)


def sites(spark, *records):
    defaults = dict(area_code="A1", site_name="site", site_type="Hospital", nuts1_code="N", nuts2_code="N1",
                    istat_code=1)
    return _rows(spark, schemas.SITES, defaults, records)


def population(spark, *pairs):
    return spark.createDataFrame(list(pairs), schemas.POPULATION)


def areas(spark, *records):
    defaults = dict(nuts1_code="N", nuts2_code="N1", istat_code=1)
    return _rows(spark, schemas.AREAS, defaults, records)


def aliases(spark, *pairs):
    return spark.createDataFrame(list(pairs), schemas.AREA_ALIASES)


def lines(spark, *texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], schemas.SITE_REGISTER_LINES)
