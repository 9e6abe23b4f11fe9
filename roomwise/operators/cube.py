"""Sensor activity by any choice of day, place and type, from stored sketches instead of raw readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.functions.columns import utc_day

# Sketches of 2**14 registers: a standard error of 0.8%, so 5% is beyond six of them.
PRECISION = 14
LEVELS = {"day": ["day"], "place": ["city", "state"], "type": ["sensor_type"]}
COLUMNS = [c for columns in LEVELS.values() for c in columns]


def activity_cube(readings: DataFrame) -> DataFrame:
    """Readings and a sketch of their sensors for all eight groupings by day, place and type.

    ``by_day``, ``by_place`` and ``by_type`` tell a grouping; columns it doesn't use are NULL.
    The readings are summed up once, per day, place and type; the other groupings merge
    those sums.
    """
    cells = (readings.select(utc_day("timestamp").alias("day"), "city", "state", "sensor_type", "sensor_id")
             .groupBy(*COLUMNS).agg(F.count("*").alias("readings"),
                                    F.hll_sketch_agg("sensor_id", PRECISION).alias("sketch")))
    levels = list(LEVELS.values())
    sets = [[F.col(c) for i, level in enumerate(levels) if chosen >> i & 1 for c in level] for chosen in range(8)]
    used = {name: (F.grouping(columns[0]) == 0).alias(f"by_{name}") for name, columns in LEVELS.items()}
    return cells.groupingSets(sets, *COLUMNS).agg(
        *used.values(), F.sum("readings").alias("readings"), F.hll_union_agg("sketch").alias("sketch")).select(
        *(f"by_{name}" for name in LEVELS), *COLUMNS, "readings", "sketch")


def sensor_estimates(cube: DataFrame) -> DataFrame:
    """The cube with the estimated number of different sensors in place of the sketches."""
    return cube.withColumn("sensors", F.hll_sketch_estimate("sketch")).drop("sketch")


def drill_down(cube: DataFrame, by: list[str], where: Column | None = None) -> DataFrame:
    """Readings and different sensors by some of ``LEVELS``, from a stored cube alone.

    ``where`` may use the columns of any level, such as a range of days; sensors seen
    on several of those days count once.
    """
    cells = cube.where("by_day AND by_place AND by_type")
    columns = [c for name in by for c in LEVELS[name]]
    return (cells.where(where) if where is not None else cells).groupBy(*columns).agg(
        F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensors"))
