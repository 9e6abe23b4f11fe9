"""Place jobs: city and state from metro boxes, hourly weather, the known places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomwise.functions.columns import is_unknown_place
from roomwise.operators.places import (add_latest_weather, add_weather, energy_against_place, fill_city_state,
                                       known_places)
from roomwise.plans.sql_fragments import CITY_ENRICHED_CTE, unknown_city_sql
from roomwise.session import ensure_utc
from roomwise.sources.tables import read_table

CITY_ENRICHMENT_SQL = f"WITH {CITY_ENRICHED_CTE} SELECT * FROM city_enriched"

WEATHER_ENRICHMENT_SQL = f"""WITH {CITY_ENRICHED_CTE},
w AS (SELECT DISTINCT city, state, hour_start, conditions FROM weather_hourly)
SELECT e.sensor_id, e.sensor_type, e.value, e."timestamp", e.latitude, e.longitude, e.city, e.state,
       e.device_model, e.manufacturer, e.firmware_version, e.energy_usage, w.conditions AS weather_conditions,
       e.duration, e.severity, e.postal_code, e.loaded_at
FROM city_enriched e LEFT JOIN w
  ON w.city = e.city AND w.state = e.state AND w.hour_start = date_trunc('hour', e."timestamp")"""

WEATHER_AS_OF_SQL = f"""WITH {CITY_ENRICHED_CTE},
w AS (SELECT DISTINCT city, state, hour_start, conditions FROM weather_hourly)
SELECT e.sensor_id, e.sensor_type, e.value, e."timestamp", e.latitude, e.longitude, e.city, e.state,
       e.device_model, e.manufacturer, e.firmware_version, e.energy_usage, w.conditions AS weather_conditions,
       e.duration, e.severity, e.postal_code, e.loaded_at, w.hour_start AS weather_hour
FROM city_enriched e ASOF LEFT JOIN w
  ON w.city = e.city AND w.state = e.state AND w.hour_start <= e."timestamp\""""

DISTINCT_CITIES_SQL = f"""WITH {CITY_ENRICHED_CTE}
SELECT DISTINCT city, state FROM city_enriched WHERE NOT {unknown_city_sql('city')}"""

ENERGY_EXCESS_SQL = f"""WITH sensor_readings AS (SELECT DISTINCT * FROM main.sensor_readings),
enriched AS ({WEATHER_AS_OF_SQL}),
used AS (
  SELECT * FROM enriched
  WHERE sensor_type = 'excessive_airconditioning' AND sensor_id IS NOT NULL AND energy_usage IS NOT NULL
    AND NOT {unknown_city_sql('city')}),
expected AS (
  SELECT *, avg(energy_usage) OVER (PARTITION BY city, state, weather_conditions, hour("timestamp")) AS mean FROM used)
SELECT sensor_id, city, state, count(*) AS readings, sum(energy_usage) AS energy, sum(mean) AS expected_energy,
       CASE WHEN sum(mean) <> 0 THEN sum(energy_usage) / sum(mean) END AS ratio
FROM expected GROUP BY sensor_id, city, state"""


def city_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings with unknown city and state filled from the containing metro box."""
    ensure_utc(spark)
    return fill_city_state(read_table(spark, tables_dir, "sensor_readings"),
                           read_table(spark, tables_dir, "metro_areas"))


def weather_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings, places filled, with the hourly weather of their place."""
    return add_weather(city_enriched(spark, tables_dir), read_table(spark, tables_dir, "weather_hourly"))


def weather_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings, places filled, with the latest weather known for their place at that moment."""
    return add_latest_weather(city_enriched(spark, tables_dir), read_table(spark, tables_dir, "weather_hourly"))


def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known (city, state) pairs after filling unknown cities from coordinates."""
    return known_places(city_enriched(spark, tables_dir))


def energy_excess_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air conditioning that uses more than its city does at the same hour in the same weather; retried inserts count once."""
    ensure_utc(spark)
    readings = read_table(spark, tables_dir, "sensor_readings").where(
        "sensor_type = 'excessive_airconditioning' and sensor_id is not null and energy_usage is not null").distinct()
    placed = fill_city_state(readings, read_table(spark, tables_dir, "metro_areas")).where(~is_unknown_place("city"))
    return energy_against_place(add_latest_weather(placed, read_table(spark, tables_dir, "weather_hourly")))
