"""Where patients can go instead: the nearest other provider of a specialty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import compact_array, decimal_number
from ratelens.operators.nearest import nearest_other_owner
from ratelens.sources.tables import read_table


def provider_points_df(directory: DataFrame) -> DataFrame:
    """``npi``, ``taxonomy_code``, ``lat`` and ``lon`` for every specialty of
    directory rows with a readable location on the globe."""
    located = directory.where(F.col("npi").isNotNull()).select(
        "npi", decimal_number(F.col("loc.lat")).alias("lat"),
        decimal_number(F.col("loc.lon")).alias("lon"),
        F.explode(compact_array(*[f"prv_taxonomy_{slot}_code" for slot in (1, 2, 3)])).alias("taxonomy_code"))
    return located.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & (F.col("taxonomy_code") != ""))


def nearest_alternative_provider_df(directory: DataFrame) -> DataFrame:
    """For each provider and specialty, the nearest other provider holding it
    and the distance; null where there is none."""
    return nearest_other_owner(provider_points_df(directory), "taxonomy_code", "npi").select(
        "npi", "taxonomy_code", F.col("nearest").alias("nearest_npi"), "distance_km")


def nearest_alternative_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest alternatives for all providers of the directory."""
    return nearest_alternative_provider_df(read_table(spark, data_dir, "provider_directory"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

NEAREST_ALTERNATIVE_PROVIDER_SQL = """
WITH located AS (
  SELECT npi, try_cast(trim(loc.lat) AS DOUBLE) AS lat, try_cast(trim(loc.lon) AS DOUBLE) AS lon,
         unnest([prv_taxonomy_1_code, prv_taxonomy_2_code, prv_taxonomy_3_code]) AS code FROM provider_directory),
p AS (SELECT DISTINCT * FROM located WHERE code <> '' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (SELECT a.npi, a.code, b.npi AS other,
                 round(min(2 * 6371.0088 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
                       + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))), 9) AS km
          FROM p a JOIN p b ON a.code = b.code AND a.npi <> b.npi GROUP BY ALL),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY npi, code ORDER BY km, other) = 1)
SELECT npi, code AS taxonomy_code, other AS nearest_npi, km AS distance_km
FROM (SELECT DISTINCT npi, code FROM p) LEFT JOIN best USING (npi, code)
"""
