"""Sensor messages: decode, quarantine, publish and land.

A record is identified by ``(kafka_partition, kafka_offset)``; a record
delivered twice is one record.  Decoding is a single projection of native
expressions over each message, so it streams through whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.functions.columns import epoch_micros, utc_day
from roomwise.functions.messages import decoded_fields, parsed, reject_reason
from roomwise.schemas import MESSAGE_FIELDS

RECORD_KEY = ["kafka_partition", "kafka_offset"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record key; redelivered copies collapse."""
    return messages.dropDuplicates(RECORD_KEY)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded fields and ``reason`` (NULL when accepted)."""
    # Through explode each message is parsed once; a plain column would be parsed again for every use.
    v = F.explode(F.array(parsed(F.col("msg_value"))))
    return (messages.select(*RECORD_KEY, "msg_value", "published_at", v.alias("_v"))
            .select(*RECORD_KEY, "msg_value", "published_at",
                    reject_reason(F.col("msg_value"), F.col("_v")).alias("reason"),
                    *decoded_fields(F.col("_v"))))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*RECORD_KEY, *MESSAGE_FIELDS)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "msg_value", "reason")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Accepted records as typed reading fields, one row per record."""
    return accepted(classify_messages(distinct_records(messages)))


def labelled_messages(messages: DataFrame, label: Column) -> DataFrame:
    """Accepted records with a label made from their delivery (``published_at``)."""
    return (classify_messages(distinct_records(messages)).filter(F.col("reason").isNull())
            .select(*RECORD_KEY, *MESSAGE_FIELDS, label))


def reject_messages(messages: DataFrame) -> DataFrame:
    """Refused records with their message and the first reason that applies."""
    return rejected(classify_messages(distinct_records(messages)))


def with_event_date(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("event_date", utc_day("timestamp"))


def to_messages(readings: DataFrame) -> DataFrame:
    """Readings as keyed JSON messages: every field present (NULL as null), time in epoch seconds.

    The time is printed as an exact six-decimal number, so decoding the
    message gives back the same microsecond.
    """
    seconds = (epoch_micros("timestamp").cast("decimal(20,0)") / F.lit(1000000).cast("decimal(7,0)")) \
        .cast("decimal(20,6)")
    fields = [seconds.alias("timestamp") if c == "timestamp" else F.col(c) for c in MESSAGE_FIELDS]
    return readings.select(
        F.col("sensor_id").alias("msg_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("msg_value"))
