"""Staging jobs: the grid join, its incremental load and the grid diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.operators.staging import (CELL_KEYS, high_water_mark, newer_than_target,
                                        stage_readings, uncoded, with_cell)
from roomwise.plans.sql_fragments import STAGING_CTE, cell_sql, staging_cte
from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.tables import read_table
from roomwise.sources.warehouse import Warehouse

STAGING_SQL = f"WITH {STAGING_CTE} SELECT * FROM staging"

STAGING_INCREMENTAL_CUTOFF = dt.datetime(2026, 3, 15)

STAGING_INCREMENTAL_SQL = f"""
WITH {STAGING_CTE},
{staging_cte("first_load", "loaded_at <= TIMESTAMP '2026-03-15 00:00:00'")}
SELECT * FROM staging
WHERE (SELECT max("timestamp") FROM first_load) IS NULL
   OR "timestamp" > (SELECT max("timestamp") FROM first_load)
"""

HIGH_WATER_MARK_SQL = 'SELECT max("timestamp") AS high_water_mark FROM sensor_readings'

GRID_CELL_FANOUT_SQL = f"""
WITH r AS (
  SELECT {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon, count(*) AS readings
  FROM sensor_readings
  WHERE postal_code IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1, 2),
p AS (
  SELECT {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon, count(*) AS points
  FROM postal_points GROUP BY 1, 2)
SELECT r.cell_lat, r.cell_lon, r.readings, p.points, r.readings * p.points AS staged_rows
FROM r JOIN p USING (cell_lat, cell_lon)
"""

MAPPING_CONFLICT_CELLS_SQL = f"""
SELECT {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon,
       count(*) AS points, count(DISTINCT postal_code) AS n_codes,
       list_sort(list(DISTINCT postal_code)) AS codes
FROM postal_points GROUP BY 1, 2 HAVING count(DISTINCT postal_code) > 1
"""


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return (read_table(spark, tables_dir, "sensor_readings"),
            read_table(spark, tables_dir, "postal_points"))


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of a table folder, not stored."""
    readings, mapping = _inputs(spark, tables_dir)
    return stage_readings(readings, mapping)


def load_staging(warehouse: Warehouse, readings: DataFrame, mapping: DataFrame,
                 layer: str = "staging", name: str = "stg_sensor_readings") -> DataFrame:
    """Incremental staging model: the first load stages everything, later loads only newer rows.

    An existing but empty target counts as a first run.  Returns the rows of
    this load.
    """
    rows = stage_readings(readings, mapping)
    if warehouse.exists(layer, name):
        rows = newer_than_target(rows, warehouse.table(layer, name))
    loaded = warehouse.append(layer, name, rows)
    # The anomaly view joins staging to its per-type statistics; their size
    # follows the number of distinct types, which these statistics record.
    warehouse.analyze(layer, name, ["sensor_type"])
    return loaded


def repair_staging(warehouse: Warehouse, readings: DataFrame, mapping: DataFrame,
                   layer: str = "staging", name: str = "stg_sensor_readings") -> DataFrame:
    """Append the staging rows that incremental loads skipped because their readings came late.

    A row that a full refresh holds k times and staging j times is appended
    k - j times; stored rows stay as they are.  Returns the appended rows, none
    when staging is complete.
    """
    rows = stage_readings(readings, mapping)
    if warehouse.exists(layer, name):
        rows = rows.exceptAll(warehouse.table(layer, name).select(rows.columns))
    appended = warehouse.append(layer, name, rows)
    warehouse.analyze(layer, name, ["sensor_type"])
    return appended


def staging_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the staging table from scratch and return its rows."""
    readings, mapping = _inputs(spark, tables_dir)
    return Warehouse(spark, fresh_folder(spark, "warehouse")).replace(
        "staging", "stg_sensor_readings", stage_readings(readings, mapping))


def staging_incremental(spark: SparkSession, tables_dir: str,
                        cutoff: dt.datetime = STAGING_INCREMENTAL_CUTOFF) -> DataFrame:
    """Load staging from readings loaded up to ``cutoff``, then append what a full run adds.

    Returns the rows of the second, incremental load: staged rows strictly
    newer than the first load's newest timestamp.
    """
    readings, mapping = _inputs(spark, tables_dir)
    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"))
    load_staging(warehouse, readings.filter(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz")), mapping)
    return load_staging(warehouse, readings, mapping)


def raw_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest event timestamp of the raw readings (NULL when empty)."""
    ensure_utc(spark)
    return high_water_mark(read_table(spark, tables_dir, "sensor_readings"))


def cell_fanout(readings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per cell: uncoded readings, mapping rows, and the staged rows they multiply into."""
    r = with_cell(readings.filter(uncoded(readings))).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("readings"))
    p = with_cell(mapping).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("points"))
    return (r.join(p, CELL_KEYS, "inner")
            .withColumn("staged_rows", F.col("readings") * F.col("points")))


def grid_cell_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How repeated mapping points multiply staged readings in each grid cell."""
    readings, mapping = _inputs(spark, tables_dir)
    return cell_fanout(readings, mapping)


def conflict_cells(mapping: DataFrame) -> DataFrame:
    """Cells whose mapping points disagree on the postal code."""
    return (with_cell(mapping).groupBy(*CELL_KEYS)
            .agg(F.count(F.lit(1)).alias("points"),
                 F.count_distinct("postal_code").alias("n_codes"),
                 F.array_sort(F.collect_set("postal_code")).alias("codes"))
            .filter(F.col("n_codes") > 1))


def mapping_conflict_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells whose postal mapping points disagree on the postal code."""
    return conflict_cells(read_table(spark, tables_dir, "postal_points"))

