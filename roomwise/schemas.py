"""Declared schemas of the tables and files the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw readings table: one row per inserted reading.
RAW_COLUMNS = [
    "sensor_id", "sensor_type", "value", "timestamp", "latitude", "longitude",
    "city", "state", "device_model", "manufacturer", "firmware_version",
    "energy_usage", "weather_conditions", "duration", "severity", "postal_code",
    "loaded_at",
]

# Staging keeps every raw column except the load time.
STAGING_COLUMNS = RAW_COLUMNS[:-1]

# The fifteen fields a reading message carries, in table order.
MESSAGE_FIELDS = RAW_COLUMNS[:15]

RAW_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("device_model", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("firmware_version", T.StringType()),
    T.StructField("energy_usage", T.DoubleType()),
    T.StructField("weather_conditions", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("severity", T.DoubleType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

STAGING_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "loaded_at"])

# The sensor topic as stored: one row per delivered record.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

# Rows of landed wide batch files, with the file they came from.
WIDE_FILE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("motion_detected", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("water_leak_detected", T.LongType()),
    T.StructField("doorbell_rings", T.LongType()),
    T.StructField("air_quality_index", T.LongType()),
    T.StructField("anomaly_status", T.StringType()),
])

WIDE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("file_row", T.LongType())]
    + WIDE_FILE_SCHEMA.fields)

MAPPING_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("postal_code", T.StringType()),
])

VECTOR_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])
