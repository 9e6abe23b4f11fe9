"""Streaming sources of sensor messages, with the stored-topic column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.schemas import MESSAGE_SCHEMA


def message_stream(spark: SparkSession, path: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored as Parquet files (the topic's columns), read as a stream with a declared schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Messages read from a Kafka topic, renamed to the stored-topic columns.

    Needs the Spark Kafka connector on the classpath.  A new consumer starts
    at the latest offset; a restarted query resumes from its checkpoint.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
           .option("startingOffsets", starting_offsets).options(**(options or {})).load())
    return raw.select(F.col("partition").cast("int").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").cast("timestamp_ntz").alias("published_at"))
