"""Jobs over the rows of landed wide batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomwise.operators.wide import bad_row_rate, wide_to_long
from roomwise.session import ensure_utc
from roomwise.sources.tables import read_table

_DISTINCT_WIDE = "(SELECT DISTINCT ON (source_file, file_row) * FROM wide_readings)"

WIDE_TO_LONG_READINGS_SQL = " UNION ALL ".join(
    f"SELECT source_file, file_row, sensor_id, '{t}' AS sensor_type, CAST({c} AS DOUBLE) AS value, \"timestamp\" "
    f"FROM {_DISTINCT_WIDE} WHERE anomaly_status <> 'BAD' AND {c} IS NOT NULL"
    for c, t in [("motion_detected", "motion"), ("temperature", "temperature"), ("humidity", "humidity"),
                 ("water_leak_detected", "water_leak"), ("doorbell_rings", "doorbell"),
                 ("air_quality_index", "air_quality")])

WIDE_BAD_ROW_RATE_SQL = f"""
SELECT sensor_type, CAST("timestamp" AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE anomaly_status = 'BAD') AS bad_rows,
       count(*) FILTER (WHERE anomaly_status = 'BAD') / count(*) AS bad_share
FROM {_DISTINCT_WIDE} GROUP BY 1, 2"""


def wide_to_long_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide batch rows reshaped into one long reading per measure."""
    ensure_utc(spark)
    return wide_to_long(read_table(spark, tables_dir, "wide_readings"))


def wide_bad_row_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of BAD rows per sensor type and day in the landed wide files."""
    ensure_utc(spark)
    return bad_row_rate(read_table(spark, tables_dir, "wide_readings"))
