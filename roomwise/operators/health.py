"""Sensor activity and data-health reports over raw readings.

All of them are grouped aggregates with map-side partial aggregation, so a
chattering sensor that sends a large share of all readings is reduced inside
each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.functions.columns import hour_start, hours_between, utc_day
from roomwise.operators.joins import MAX_BROADCAST_HASHES, bounded_broadcast, repeated_hashes
from roomwise.schemas import RAW_COLUMNS

LATE_AFTER_HOURS = 1.0


def sensors_per_type(readings: DataFrame) -> DataFrame:
    """Distinct non-null sensors and rows per exact, non-null type."""
    return (readings.filter(F.col("sensor_type").isNotNull())
            .groupBy("sensor_type")
            .agg(F.count_distinct("sensor_id").alias("n_sensors"), F.count(F.lit(1)).alias("readings")))


def range_by_manufacturer(readings: DataFrame, sensor_type: str = "temperature") -> DataFrame:
    """Lowest and highest non-null value of one type per manufacturer (NULL is its own group)."""
    return (readings.filter((F.col("sensor_type") == F.lit(sensor_type)) & F.col("value").isNotNull())
            .groupBy("manufacturer")
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.count(F.lit(1)).alias("readings")))


def metric_trends(readings: DataFrame, types: tuple[str, ...] = ("temperature", "air_quality"),
                  grain: str = "hour") -> DataFrame:
    """Count, mean, minimum and maximum of non-null values per type and time bucket."""
    bucket = hour_start("timestamp") if grain == "hour" else F.date_trunc(grain, "timestamp").cast("timestamp_ntz")
    return (readings.filter(F.col("sensor_type").isin(*types))
            .groupBy("sensor_type", bucket.alias("bucket_start"))
            .agg(F.count("value").alias("readings"), F.avg("value").alias("avg_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def last_reported_per_sensor(readings: DataFrame) -> DataFrame:
    """Rows, first and last report time and distinct types per non-null sensor."""
    return (readings.filter(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_reported"),
                 F.max("timestamp").alias("last_reported"),
                 F.count_distinct("sensor_type").alias("types")))


def silent_sensors(readings: DataFrame, quiet_hours: float = 24.0) -> DataFrame:
    """Sensors whose newest reading is more than ``quiet_hours`` before the newest of all.

    The data's newest time is a scalar subquery, computed once and compared
    inside the per-sensor aggregate's output.
    """
    data_now = readings.agg(F.max("timestamp")).scalar()
    per_sensor = (readings.filter(F.col("sensor_id").isNotNull())
                  .groupBy("sensor_id").agg(F.max("timestamp").alias("last_reported")))
    gap = hours_between(F.col("last_reported"), data_now)
    return (per_sensor.select("sensor_id", "last_reported", gap.alias("silent_hours"))
            .filter(F.col("silent_hours") > F.lit(quiet_hours)))


def repeated_rows(readings: DataFrame) -> DataFrame:
    """Every reading that occurs more than once (all columns equal, NULL matching NULL) with its number of ``copies``.

    Most readings occur once.  Their hash tells that, so only the few others are grouped by all columns.
    """
    repeated = bounded_broadcast(repeated_hashes(readings, *RAW_COLUMNS), MAX_BROADCAST_HASHES)
    return (readings.withColumn("_hash", F.xxhash64(*RAW_COLUMNS)).join(repeated, "_hash", "left_semi")
            .groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Sets of identical rows (all columns equal, NULL matching NULL) with more than one member."""
    return repeated_rows(readings).select("sensor_id", "sensor_type", "timestamp", "value", "loaded_at", "copies")


def late_arrivals(readings: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per UTC load day: rows, rows loaded more than an hour after their event, and the worst lag."""
    lateness = hours_between("timestamp", "loaded_at")
    return (readings.groupBy(utc_day("loaded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lateness > F.lit(late_after_hours)).alias("late_rows"),
                 F.max(lateness).alias("max_lateness_hours")))


def daily_health(readings: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per sensor and UTC day: rows, NULL values, late rows and duplicate inserts.

    Each reading counts once; duplicate inserts come from the few readings that are repeated.
    """
    known = readings.filter(F.col("sensor_id").isNotNull())
    late = hours_between("timestamp", "loaded_at") > F.lit(late_after_hours)
    count = lambda condition: F.when(condition, 1).otherwise(0).cast("long")
    day, none = utc_day("timestamp").alias("day"), F.lit(0).cast("long")
    each = known.select("sensor_id", day, F.lit(1).cast("long").alias("readings"), count(F.col("value").isNull()).alias("null_values"),
                        count(late).alias("late_rows"), none.alias("duplicate_rows"))
    again = repeated_rows(known).select("sensor_id", day, none, none, none, F.col("copies") - 1)
    return each.union(again).groupBy("sensor_id", "day").agg(
        *(F.sum(c).alias(c) for c in ("readings", "null_values", "late_rows", "duplicate_rows")))
