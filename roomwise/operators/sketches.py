"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Each is a built-in sketch aggregate (HyperLogLog++, Greenwald-Khanna style
percentile digests, frequent-items), merged partially per task, so memory
per group stays fixed however many rows or keys arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_sensors_per_type(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null sensors per exact, non-null type."""
    return (readings.filter(F.col("sensor_type").isNotNull())
            .groupBy("sensor_type")
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("n_sensors_approx")))


def approx_value_quantiles(readings: DataFrame, percentages: tuple[float, ...] = (0.5, 0.95, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate percentiles of non-null values per type.

    ``accuracy`` bounds the rank error by ``n / accuracy``.
    """
    q = F.percentile_approx("value", list(percentages), accuracy)
    names = [f"p{int(round(p * 100))}" for p in percentages]
    return (readings.filter(F.col("sensor_type").isNotNull() & F.col("value").isNotNull())
            .groupBy("sensor_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("sensor_type", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def approx_top_talkers(readings: DataFrame, k: int = 10, max_items_tracked: int = 10_000) -> DataFrame:
    """The ``k`` sensors with the most rows, from a frequent-items sketch.

    The sketch tracks at most ``max_items_tracked`` keys per task and merges
    partial sketches, so memory does not grow with the number of sensors.
    """
    top = readings.filter(F.col("sensor_id").isNotNull()).agg(
        F.call_function("approx_top_k", F.col("sensor_id"), F.lit(k), F.lit(max_items_tracked)).alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("sensor_id"), F.col("t.count").cast("long").alias("approx_readings")))
