"""Mart jobs over staging: statistics, anomaly labels and view, summary, dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.operators.anomalies import (anomaly_view_sql, classify, drilldown, last_reported,
                                          type_stats)
from roomwise.operators.geo import backfill_postal_codes
from roomwise.operators.places import add_weather, fill_city_state
from roomwise.operators.quality import CANONICAL_SENSOR_TYPES, unified_type
from roomwise.operators.staging import stage_readings
from roomwise.plans.sql_fragments import STAGING_CTE, cell_sql, city_enriched_cte
from roomwise.plans.staging import staged
from roomwise.functions.columns import utc_day
from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.tables import read_table
from roomwise.sources.warehouse import Warehouse

TYPE_STATS_SQL = f"""WITH {STAGING_CTE}
SELECT sensor_type, avg(value) AS avg_value, stddev_samp(value) AS stddev_value, count(value) AS n_values
FROM staging GROUP BY sensor_type"""

ANOMALY_CLASSIFY_SQL = f"""WITH {STAGING_CTE},
stats AS (SELECT sensor_type, avg(value) AS mu, stddev_samp(value) AS sigma FROM staging GROUP BY sensor_type)
SELECT s.*,
       CASE WHEN s.value > t.mu + 2 * t.sigma THEN 'High'
            WHEN s.value <= t.mu - 2 * t.sigma THEN 'Low'
            ELSE 'Normal' END AS value_anomaly,
       t.mu + 3 * t.sigma AS val
FROM staging s JOIN stats t ON s.sensor_type = t.sensor_type"""

ANOMALY_MART_SQL = f"SELECT * FROM ({ANOMALY_CLASSIFY_SQL}) WHERE value_anomaly <> 'Normal'"

LAST_REPORTED_SUMMARY_SQL = f"""WITH {STAGING_CTE}
SELECT sensor_type, count(*) AS total_sensors, avg(value) AS avg_value, max("timestamp") AS last_reported
FROM staging GROUP BY sensor_type ORDER BY total_sensors DESC, sensor_type ASC NULLS LAST"""

ANOMALY_DRILLDOWN_START = "2026-03-08 00:00:00"
ANOMALY_DRILLDOWN_END = "2026-03-22 00:00:00"

ANOMALY_DRILLDOWN_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day, postal_code, sensor_type, value_anomaly, count(*) AS anomalies
FROM ({ANOMALY_MART_SQL})
WHERE "timestamp" >= TIMESTAMP '{ANOMALY_DRILLDOWN_START}' AND "timestamp" < TIMESTAMP '{ANOMALY_DRILLDOWN_END}'
GROUP BY 1, 2, 3, 4"""

ENERGY_BY_DAY_POSTAL_SQL = f"""WITH {STAGING_CTE}
SELECT CAST("timestamp" AS DATE) AS day, postal_code, count(*) AS readings,
       count(*) FILTER (WHERE energy_usage > 0) AS active_readings,
       CAST(coalesce(sum(CAST(energy_usage AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_energy
FROM staging WHERE sensor_type = 'excessive_airconditioning' GROUP BY 1, 2"""


def staged_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of staged values per sensor type."""
    return type_stats(staged(spark, tables_dir))


def anomaly_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged reading labelled High, Low or Normal against its type's two-sigma band."""
    return classify(staged(spark, tables_dir))


def publish_anomaly_view(warehouse: Warehouse, staging_layer: str = "staging",
                         staging_name: str = "stg_sensor_readings", layer: str = "marts",
                         name: str = "anomaly_detection") -> DataFrame:
    """Create the anomaly view over the stored staging table.

    A view, not a table: each new staged row moves the per-type mean and
    deviation and may relabel old rows, so the labels are recomputed on read.
    """
    return warehouse.view(layer, name, anomaly_view_sql(warehouse.qualified(staging_layer, staging_name)))


def anomaly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store staging, publish the anomaly view over it and return the view's rows."""
    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"))
    warehouse.replace("staging", "stg_sensor_readings", staged(spark, tables_dir))
    # With the number of types on record, the view's statistics are small enough to broadcast.
    warehouse.analyze("staging", "stg_sensor_readings", ["sensor_type"])
    return publish_anomaly_view(warehouse)


def refresh_summary(warehouse: Warehouse, staged_rows: DataFrame, layer: str = "marts",
                    name: str = "last_reported") -> DataFrame:
    """Overwrite the per-type summary table; returned in its defined order."""
    table = warehouse.replace(layer, name, last_reported(staged_rows))
    return table.orderBy(F.desc("total_sensors"), F.asc_nulls_last("sensor_type"))


def last_reported_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: staged rows, mean value and newest timestamp, largest count first."""
    return refresh_summary(Warehouse(spark, fresh_folder(spark, "warehouse")), staged(spark, tables_dir))


def anomaly_drilldown(spark: SparkSession, tables_dir: str, start: str = ANOMALY_DRILLDOWN_START,
                      end: str = ANOMALY_DRILLDOWN_END) -> DataFrame:
    """Anomalies by day, postal code, type and label within ``[start, end)``."""
    anomalies = classify(staged(spark, tables_dir)).filter(F.col("value_anomaly") != F.lit("Normal"))
    return drilldown(anomalies, start, end)


def energy_use(staged_rows: DataFrame) -> DataFrame:
    """Air-conditioning readings, active readings and total energy per UTC day and postal code.

    The total is summed as a decimal, so it does not depend on summation order.
    """
    energy = F.col("energy_usage")
    return (staged_rows.filter(F.col("sensor_type") == F.lit("excessive_airconditioning"))
            .groupBy(utc_day("timestamp").alias("day"), "postal_code")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(energy > F.lit(0)).alias("active_readings"),
                 F.coalesce(F.sum(energy.cast("decimal(38,6)")), F.lit(0)).cast("double").alias("total_energy")))


def energy_by_day_postal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-conditioning energy use per day and postal code, for the energy dashboard."""
    return energy_use(staged(spark, tables_dir))


FANOUT_BIAS_BY_TYPE_SQL = f"""WITH {STAGING_CTE},
once AS (
  SELECT r.sensor_type, r.value
  FROM (SELECT *, {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon FROM sensor_readings
        WHERE postal_code IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) r
  WHERE EXISTS (SELECT 1 FROM postal_points m WHERE m.postal_code IS NOT NULL
                  AND {cell_sql('m.latitude')} = r.cell_lat AND {cell_sql('m.longitude')} = r.cell_lon)),
w AS (SELECT sensor_type, count(*) AS staged_rows, avg(value) AS avg_weighted,
             stddev_samp(value) AS stddev_weighted FROM staging GROUP BY sensor_type),
o AS (SELECT sensor_type, count(*) AS readings, avg(value) AS avg_once, stddev_samp(value) AS stddev_once
      FROM once GROUP BY sensor_type)
SELECT w.sensor_type, w.staged_rows, o.readings, w.avg_weighted, o.avg_once, w.stddev_weighted, o.stddev_once
FROM w JOIN o ON w.sensor_type IS NOT DISTINCT FROM o.sensor_type"""


def fanout_bias(readings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per type: statistics of the staged rows (fan-out weighted) beside those of each reading counted once."""
    weighted = stage_readings(readings, mapping).groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.avg("value").alias("avg_weighted"),
        F.stddev_samp("value").alias("stddev_weighted"))
    once = stage_readings(readings, mapping, one_per_cell=True).groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_once"),
        F.stddev_samp("value").alias("stddev_once"))
    joined = weighted.join(once, weighted["sensor_type"].eqNullSafe(once["sensor_type"]), "inner")
    return joined.select(weighted["sensor_type"], "staged_rows", "readings", "avg_weighted", "avg_once",
                         "stddev_weighted", "stddev_once")


def fanout_bias_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How repeated mapping points shift each type's mean and deviation, and so its anomaly bands."""
    ensure_utc(spark)
    return fanout_bias(read_table(spark, tables_dir, "sensor_readings"), read_table(spark, tables_dir, "postal_points"))


_UNIFIED_TYPE = "replace(replace(lower(regexp_replace(e.sensor_type, '^\\s+|\\s+$', '', 'g')), ' ', '_'), '-', '_')"

ENRICHED_READINGS_MART_SQL = f"""
WITH different AS (SELECT DISTINCT * FROM sensor_readings), {city_enriched_cte("different")},
w AS (SELECT DISTINCT city, state, hour_start, conditions FROM weather_hourly),
codes AS (SELECT {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon, min(postal_code) AS code
          FROM postal_points WHERE postal_code IS NOT NULL GROUP BY 1, 2)
SELECT e.sensor_id,
       CASE WHEN {_UNIFIED_TYPE} IN ({", ".join(f"'{t}'" for t in CANONICAL_SENSOR_TYPES)})
            THEN {_UNIFIED_TYPE} ELSE e.sensor_type END AS sensor_type,
       e.value, e."timestamp", e.latitude, e.longitude, e.city, e.state, e.device_model, e.manufacturer,
       e.firmware_version, e.energy_usage, w.conditions AS weather_conditions, e.duration, e.severity,
       coalesce(e.postal_code, codes.code) AS postal_code, e.loaded_at
FROM city_enriched e
LEFT JOIN w ON w.city = e.city AND w.state = e.state AND w.hour_start = date_trunc('hour', e."timestamp")
LEFT JOIN codes ON codes.cell_lat = {cell_sql('e.latitude')} AND codes.cell_lon = {cell_sql('e.longitude')}"""


def enriched_readings(readings: DataFrame, boxes: DataFrame, weather: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each different reading once, with its type unified and place, weather and postal code filled.

    Retried inserts, which are equal in every column, collapse before anything is
    filled.  Lookups have one row per key, so they neither lose nor repeat readings.
    """
    filled = add_weather(fill_city_state(readings.distinct(), boxes), weather)
    return backfill_postal_codes(filled, mapping).withColumn("sensor_type", unified_type())


def enriched_readings_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean, enriched readings as a mart table for analysts."""
    ensure_utc(spark)
    tables = (read_table(spark, tables_dir, t) for t in ("sensor_readings", "metro_areas", "weather_hourly",
                                                         "postal_points"))
    return Warehouse(spark, fresh_folder(spark, "warehouse")).replace("marts", "enriched_readings",
                                                                      enriched_readings(*tables))
