"""Declared schemas of the published campaign tables.

Jobs never infer a schema: every source is read with one of these, so a
changed upstream file fails loudly instead of shifting columns.
"""

from pyspark.sql import types as T

_S, _L, _TS, _D = T.StringType(), T.LongType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AREAS = _struct(
    ("area_code", _S), ("area_name", _S), ("zone", _S),
    ("nuts1_code", _S), ("nuts2_code", _S), ("istat_code", _L),
)

POPULATION = _struct(("area_name", _S), ("residents", _L))

AREA_ALIASES = _struct(("alias", _S), ("area_name", _S))

SITES = _struct(
    ("area_code", _S), ("site_code", _S), ("site_name", _S), ("site_type", _S),
    ("nuts1_code", _S), ("nuts2_code", _S), ("istat_code", _L), ("area_name", _S),
)

SITE_REGISTER_LINES = _struct(("line_no", _L), ("line", _S))

DAILY_SUMMARY = _struct(
    ("admin_date", _S), ("area_code", _S), ("total_doses", _L),
    ("male_doses", _L), ("female_doses", _L), ("first_doses", _L), ("second_doses", _L),
    ("prior_infection_doses", _L), ("booster_doses", _L),
    ("nuts1_code", _S), ("nuts2_code", _S), ("istat_code", _L), ("area_name", _S),
)

SITE_DOSES = _struct(
    ("admin_date", _S), ("supplier", _S), ("area_code", _S), ("age_band", _S),
    ("male_doses", _L), ("female_doses", _L), ("first_doses", _L), ("second_doses", _L),
    ("prior_infection_doses", _L), ("booster_doses", _L),
    ("nuts1_code", _S), ("nuts2_code", _S), ("istat_code", _L), ("area_name", _S),
    ("site_code", _S), ("reported_at", _TS),
)

SITE_CAPACITY = _struct(("site_code", _S), ("daily_capacity", _L), ("valid_from", _D), ("valid_to", _D))

DELIVERIES = _struct(
    ("area_code", _S), ("supplier", _S), ("delivery_day", _D), ("doses_delivered", _L), ("delivery_id", _L),
)

DOSE_COHORTS = _struct(
    ("area_code", _S), ("supplier", _S), ("first_dose_week", _D), ("second_dose_week", _D), ("persons", _L),
)

TABLES: dict[str, T.StructType] = {
    "areas": AREAS,
    "population": POPULATION,
    "area_aliases": AREA_ALIASES,
    "sites": SITES,
    "site_register_lines": SITE_REGISTER_LINES,
    "daily_summary": DAILY_SUMMARY,
    "site_doses": SITE_DOSES,
    "site_capacity": SITE_CAPACITY,
    "deliveries": DELIVERIES,
    "dose_cohorts": DOSE_COHORTS,
}

# Column order of the published site register text (one header per chunk).
REGISTER_TEXT_COLUMNS = (
    "area_code", "site_name", "site_type", "nuts1_code",
    "nuts2_code", "istat_code", "area_name", "site_code",
)
