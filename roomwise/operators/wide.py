"""Wide batch files: one row per sensor and time with one column per measure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.functions.columns import utc_day

FILE_ROW_KEY = ["source_file", "file_row"]

# Measure column of the wide layout and the sensor type it becomes in the long layout.
MEASURE_TYPES = [
    ("motion_detected", "motion"),
    ("temperature", "temperature"),
    ("humidity", "humidity"),
    ("water_leak_detected", "water_leak"),
    ("doorbell_rings", "doorbell"),
    ("air_quality_index", "air_quality"),
]


def distinct_file_rows(wide: DataFrame) -> DataFrame:
    """One copy of each file row; a file landed twice repeats all its rows."""
    return wide.dropDuplicates(FILE_ROW_KEY)


def wide_to_long(wide: DataFrame) -> DataFrame:
    """One long row per non-null measure of each non-BAD file row.

    The row's own ``sensor_type`` is not used: each measure column names its
    type, so a temperature row that also carries humidity gives two rows.
    """
    measures = F.array(*[F.struct(F.lit(t).alias("sensor_type"), F.col(c).cast("double").alias("value"))
                         for c, t in MEASURE_TYPES])
    rows = (distinct_file_rows(wide).filter(F.col("anomaly_status") != F.lit("BAD"))
            .select(*FILE_ROW_KEY, "sensor_id", "timestamp", F.explode(measures).alias("m")))
    return (rows.filter(F.col("m.value").isNotNull())
            .select(*FILE_ROW_KEY, "sensor_id", F.col("m.sensor_type").alias("sensor_type"),
                    F.col("m.value").alias("value"), "timestamp"))


def bad_row_rate(wide: DataFrame) -> DataFrame:
    """Rows, BAD rows and their share per sensor type and UTC day."""
    return (distinct_file_rows(wide)
            .groupBy("sensor_type", utc_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("anomaly_status") == F.lit("BAD")).alias("bad_rows"))
            .withColumn("bad_share", F.col("bad_rows") / F.col("rows")))
