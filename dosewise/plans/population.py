"""Population per area name: zones, unmatched spellings and the normalised table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.operators.names import official_names, zone_by_name


def classify_zone(population: DataFrame, areas: DataFrame) -> DataFrame:
    """Zone of each distinct population name by exact match; legacy spellings get null."""
    names = population.select("area_name").distinct()
    return names.join(zone_by_name(areas), "area_name", "left").select("area_name", "zone")


def unmatched_population_names(population: DataFrame, aliases: DataFrame, areas: DataFrame) -> DataFrame:
    """Population names that are not official, with their alias target if any."""
    known = official_names(areas)
    distinct_rows = population.dropDuplicates()
    unmatched = distinct_rows.join(known, "area_name", "left_anti")
    per_name = unmatched.groupBy("area_name").agg(F.sum("residents").alias("residents"))
    lookup = aliases.select(F.col("alias").alias("area_name"), F.col("area_name").alias("alias_target"))
    targets = per_name.join(lookup, "area_name", "left")
    flags = known.select(F.col("area_name").alias("alias_target"), F.lit(True).alias("_known"))
    return targets.join(flags, "alias_target", "left").select(
        "area_name", "alias_target", F.coalesce("_known", F.lit(False)).alias("target_known"), "residents"
    )


NORMALIZE_POPULATION_CTE = """
pop_distinct AS (SELECT DISTINCT * FROM population WHERE residents > 0),
pop_resolved AS (
  SELECT coalesce(a.area_name, p.area_name) AS area_name, p.residents
  FROM pop_distinct p LEFT JOIN area_aliases a ON p.area_name = a.alias
),
pop_norm AS (
  SELECT r.area_name, sum(r.residents)::BIGINT AS residents, count(*)::INTEGER AS listings,
         r.area_name IN (SELECT area_name FROM areas) AS resolved
  FROM pop_resolved r GROUP BY r.area_name
)
"""

NORMALIZE_POPULATION_SQL = f"WITH {NORMALIZE_POPULATION_CTE} SELECT * FROM pop_norm"

CLASSIFY_ZONE_SQL = """
SELECT p.area_name, z.zone
FROM (SELECT DISTINCT area_name FROM population) p
LEFT JOIN (SELECT area_name, max(zone) AS zone FROM areas GROUP BY area_name) z USING (area_name)
"""

UNMATCHED_POPULATION_NAMES_SQL = """
WITH u AS (
  SELECT area_name, sum(residents)::BIGINT AS residents FROM (SELECT DISTINCT * FROM population)
  WHERE area_name NOT IN (SELECT area_name FROM areas) GROUP BY area_name
)
SELECT u.area_name, a.area_name AS alias_target,
       coalesce(a.area_name IN (SELECT area_name FROM areas), false) AS target_known, u.residents
FROM u LEFT JOIN area_aliases a ON u.area_name = a.alias
"""
