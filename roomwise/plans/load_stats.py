"""Per-type statistics kept current by daily loads, without reading history again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwise.functions.columns import utc_day
from roomwise.operators.load_stats import LOAD_STATS_SCHEMA, load_stats, stats_so_far
from roomwise.operators.staging import stage_readings
from roomwise.plans.sql_fragments import cell_sql
from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.logged import LoggedTable
from roomwise.sources.tables import read_table

ANOMALY_STATS_INCREMENTAL_SQL = f"""
WITH staged AS (
  SELECT CAST(r.loaded_at AS DATE) AS load_day, r.sensor_type, r.value
  FROM sensor_readings r JOIN postal_points m
    ON {cell_sql('r.latitude')} = {cell_sql('m.latitude')} AND {cell_sql('r.longitude')} = {cell_sql('m.longitude')}
  WHERE r.postal_code IS NULL AND m.postal_code IS NOT NULL),
days AS (SELECT DISTINCT load_day FROM staged)
SELECT d.load_day, s.sensor_type, count(s.value) AS n_values,
       CASE WHEN min(s.value) = max(s.value) THEN min(s.value) ELSE avg(s.value) END AS avg_value,
       CASE WHEN count(s.value) > 1 AND min(s.value) = max(s.value) THEN 0 ELSE stddev_samp(s.value) END AS stddev_value
FROM days d JOIN staged s ON s.load_day <= d.load_day GROUP BY 1, 2"""


def statistics_table(spark: SparkSession, path: str) -> LoggedTable:
    return LoggedTable(spark, path, LOAD_STATS_SCHEMA)


def take_in_loads(table: LoggedTable, readings: DataFrame, mapping: DataFrame) -> None:
    """Add the statistics of whole load days; a day that is taken in again replaces its earlier statistics."""
    staged = stage_readings(readings.withColumn("load_day", utc_day("loaded_at")), mapping, extra=("load_day",))
    table.log(load_stats(staged), table.next_batch())


def _newest_loads(rows: DataFrame) -> DataFrame:
    batch = F.coalesce("batch_id", F.lit(-1))
    newest = F.max(batch).over(Window.partitionBy("load_day"))
    return rows.withColumn("_newest", newest).where(batch == F.col("_newest")).select(LOAD_STATS_SCHEMA.names)


def read_statistics(table: LoggedTable) -> DataFrame:
    """For every load day the statistics of each type over all loads up to it."""
    return stats_so_far(_newest_loads(table.read()))


def anomaly_stats_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the history once, then the newest day as the daily job does, and show how the statistics moved."""
    ensure_utc(spark)
    readings, mapping = (read_table(spark, tables_dir, t) for t in ("sensor_readings", "postal_points"))
    table = statistics_table(spark, fresh_folder(spark, "load-statistics"))
    today = F.date_trunc("day", F.lit(readings.agg(F.max("loaded_at")).first()[0])).cast("timestamp_ntz")
    for part in (F.col("loaded_at") < today, F.col("loaded_at") >= today):
        take_in_loads(table, readings.where(part), mapping)
    return read_statistics(table)
