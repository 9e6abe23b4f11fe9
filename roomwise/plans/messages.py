"""Message jobs: decode, quarantine, land by event date, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwise.functions.columns import batch_stamp, hour_start
from roomwise.operators.messages import decode_messages as decode
from roomwise.operators.messages import labelled_messages, reject_messages, to_messages, with_event_date
from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.tables import read_table


def land_batch(decoded: DataFrame, landing_path: str, batch_id: int) -> None:
    """Write one batch of decoded records as Parquet under ``event_date=.../batch_id=...``.

    Only the partitions of this batch are overwritten (dynamic partition
    overwrite), so writing the same batch again replaces its own files and
    leaves every other batch alone.  Rows are gathered by date first, so a date
    gets few files; a date with very many rows is split again.
    """
    (with_event_date(decoded).withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "batch_id").parquet(landing_path))


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    return spark.read.parquet(landing_path).drop("batch_id")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sensor messages decoded into typed reading fields."""
    ensure_utc(spark)
    return decode(read_table(spark, tables_dir, "reading_messages"))


def reject_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused messages with one reason each, written to a quarantine table and read back."""
    ensure_utc(spark)
    out = fresh_folder(spark, "quarantine")
    reject_messages(read_table(spark, tables_dir, "reading_messages")).write.parquet(out)
    return spark.read.parquet(out)


def parquet_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all accepted messages as one batch partitioned by event date; the landed rows."""
    ensure_utc(spark)
    landing = fresh_folder(spark, "landing")
    land_batch(decode(read_table(spark, tables_dir, "reading_messages")), landing, 0)
    return read_landing(spark, landing)


def stream_publish(spark: SparkSession, tables_dir: str, sink_format: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Publish every raw reading as a JSON message keyed by sensor id.

    With ``sink_format="kafka"`` and a ``topic`` option the messages go to a
    topic; otherwise to a folder, which is read back as the result.
    """
    ensure_utc(spark)
    messages = to_messages(read_table(spark, tables_dir, "sensor_readings"))
    if sink_format == "kafka":
        messages.selectExpr("msg_key AS key", "msg_value AS value").write.format("kafka") \
            .options(**(options or {})).save()
        return messages
    out = fresh_folder(spark, "published")
    messages.write.format(sink_format).options(**(options or {})).save(out)
    return spark.read.format(sink_format).load(out)


def land_hourly_batches(messages: DataFrame, landing_path: str) -> None:
    """Land accepted messages in batches labelled with the end of their publishing hour.

    A batch is one partition, and only the batches among ``messages`` are
    replaced, each as a whole.  So give all messages of an hour, and land any hour
    again in any order.  An hour without accepted messages replaces nothing.
    """
    label = batch_stamp(hour_start("published_at") + F.expr("INTERVAL 1 HOUR"))
    (with_event_date(labelled_messages(messages, label.alias("batch_label"))).hint("rebalance", "batch_label")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_label").parquet(landing_path))


def hourly_batch_landing(spark: SparkSession, tables_dir: str, again: str = "2026-03-08") -> DataFrame:
    """Land the topic in labelled hourly batches, then land those published on the day ``again`` anew."""
    ensure_utc(spark)
    messages = read_table(spark, tables_dir, "reading_messages")
    landing = fresh_folder(spark, "hourly-landing")
    land_hourly_batches(messages, landing)
    land_hourly_batches(messages.filter(F.to_date("published_at") == F.lit(again).cast("date")), landing)
    schema = with_event_date(decode(messages)).schema.add("batch_label", T.StringType())
    return spark.read.schema(schema).parquet(landing)
