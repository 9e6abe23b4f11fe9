"""Per-type statistics, two-sigma anomaly labels and the per-type summary.

Statistics are one aggregate per sensor type joined back to the staged rows:
an equi-join against a handful of rows, which the planner broadcasts.  A
window partitioned by type would push each type through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.operators.joins import bounded_broadcast
from roomwise.schemas import STAGING_COLUMNS

# Bound on distinct sensor types for broadcasting the per-type statistics.
MAX_BROADCAST_TYPES = 100_000


def type_stats(staged: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and count of non-null values per exact type.

    Where all values are equal, that value is the mean and the deviation is 0; summing
    them would leave a rounding error that makes every row an anomaly.
    """
    equal = F.min("value") == F.max("value")
    return staged.groupBy("sensor_type").agg(
        F.when(equal, F.min("value")).otherwise(F.avg("value")).alias("avg_value"),
        F.when(equal & (F.count("value") > 1), 0.0).otherwise(F.stddev_samp("value")).alias("stddev_value"),
        F.count("value").alias("n_values"))


def label_column(mu, sigma, sigmas: float = 2.0):
    """'High' above mu + k*sigma, else 'Low' at or below mu - k*sigma, else 'Normal'."""
    value = F.col("value")
    return (F.when(value > mu + F.lit(sigmas) * sigma, F.lit("High"))
            .when(value <= mu - F.lit(sigmas) * sigma, F.lit("Low"))
            .otherwise(F.lit("Normal")))


def classify(staged: DataFrame, stats: DataFrame | None = None, sigmas: float = 2.0,
             val_sigmas: float = 3.0) -> DataFrame:
    """Every staged row of a non-null type with ``value_anomaly`` and ``val`` = mu + 3 sigma.

    The statistics are materialised once (a checkpoint in the shared folder)
    and broadcast after a size check, so the staged rows are never shuffled by
    type, which would put each type into a single task.
    """
    if stats is None:
        stats = type_stats(staged).checkpoint()
    s = stats.select("sensor_type", F.col("avg_value").alias("_mu"), F.col("stddev_value").alias("_sigma"))
    joined = staged.join(bounded_broadcast(s, MAX_BROADCAST_TYPES), "sensor_type", "inner")
    return joined.select(
        *STAGING_COLUMNS,
        label_column(F.col("_mu"), F.col("_sigma"), sigmas).alias("value_anomaly"),
        (F.col("_mu") + F.lit(val_sigmas) * F.col("_sigma")).alias("val"))


def anomalies(staged: DataFrame, sigmas: float = 2.0, val_sigmas: float = 3.0) -> DataFrame:
    """Staged rows labelled 'High' or 'Low'."""
    return classify(staged, None, sigmas, val_sigmas).filter(F.col("value_anomaly") != F.lit("Normal"))


def anomaly_view_sql(staging_table: str, sigmas: float = 2.0, val_sigmas: float = 3.0) -> str:
    """Spark SQL of the anomaly view over a staging table; same labels as :func:`anomalies`."""
    cols = ", ".join(f"s.`{c}`" for c in STAGING_COLUMNS)
    return f"""
SELECT {cols},
       CASE WHEN s.value > t.mu + {sigmas} * t.sigma THEN 'High'
            WHEN s.value <= t.mu - {sigmas} * t.sigma THEN 'Low'
            ELSE 'Normal' END AS value_anomaly,
       t.mu + {val_sigmas} * t.sigma AS val
FROM {staging_table} s
JOIN (SELECT sensor_type,
             CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS mu,
             CASE WHEN min(value) = max(value) AND count(value) > 1 THEN 0D ELSE stddev_samp(value) END AS sigma
      FROM {staging_table} GROUP BY sensor_type) t
  ON s.sensor_type = t.sensor_type
WHERE CASE WHEN s.value > t.mu + {sigmas} * t.sigma THEN 'High'
           WHEN s.value <= t.mu - {sigmas} * t.sigma THEN 'Low'
           ELSE 'Normal' END <> 'Normal'
"""


def last_reported(staged: DataFrame) -> DataFrame:
    """Staged rows, mean value and newest timestamp per type, largest count first."""
    return (staged.groupBy("sensor_type")
            .agg(F.count(F.lit(1)).alias("total_sensors"), F.avg("value").alias("avg_value"),
                 F.max("timestamp").alias("last_reported"))
            .orderBy(F.desc("total_sensors"), F.asc_nulls_last("sensor_type")))


def drilldown(anomaly_rows: DataFrame, start: str, end: str) -> DataFrame:
    """Anomalies per UTC day, postal code, type and label with ``start <= timestamp < end``."""
    ts = F.col("timestamp")
    return (anomaly_rows
            .filter((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
            .groupBy(F.to_date(ts).alias("day"), "postal_code", "sensor_type", "value_anomaly")
            .agg(F.count(F.lit(1)).alias("anomalies")))
