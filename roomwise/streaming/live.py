"""Tables kept current by streaming aggregation: security incidents and hourly trends.

Spark's state store holds the record keys seen so far and one aggregate per key.
After each micro-batch the aggregates that it changed are logged, and the newest
row of a key counts.  There is no watermark, so late records always correct what
was published; a restart resumes from the checkpoint, and a replayed batch
replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomwise.functions.columns import epoch_micros, hour_start
from roomwise.operators.messages import RECORD_KEY, accepted, classify_messages
from roomwise.operators.staging import CELL_KEYS, with_cell
from roomwise.sources.logged import COMPACT_EVERY, LoggedTable, latest_rows

SECURITY_TYPES = ["motion", "door_movement", "lock_status", "doorbell"]
TREND_TYPES = ["temperature", "air_quality"]
# Events of a place at most this far apart belong to one incident.
GAP_SECONDS = 30 * 60

SLOT_KEYS = [*CELL_KEYS, "slot"]
SLOT_SCHEMA = T.StructType([
    *(T.StructField(c, T.LongType()) for c in SLOT_KEYS), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()), T.StructField("events", T.LongType()),
    T.StructField("sensor_ids", T.ArrayType(T.StringType()))])

TREND_KEYS = ["sensor_type", "bucket_start"]
TREND_SCHEMA = T.StructType([
    T.StructField("sensor_type", T.StringType()), T.StructField("bucket_start", T.TimestampNTZType()),
    T.StructField("readings", T.LongType()), *(T.StructField(c, T.DoubleType())
                                               for c in ("avg_value", "min_value", "max_value"))])


def _publish(changes: DataFrame, table: LoggedTable, keys: list[str], checkpoint: str, available_now: bool,
             compact_every: int) -> StreamingQuery:
    """Log the aggregates that each micro-batch changed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.log(batch, batch_id)
        if batch_id % compact_every == compact_every - 1:
            table.compact(lambda rows: latest_rows(rows, keys))

    writer = changes.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _records(messages: DataFrame) -> DataFrame:
    return accepted(classify_messages(messages.dropDuplicates(RECORD_KEY)))


def activity_slots(messages: DataFrame) -> DataFrame:
    """Security events summed up per place and slot of ``GAP_SECONDS``.

    Two events of one slot are never further apart than the gap, so a slot is always
    part of a single incident.  A busy place is thus spread over many small keys.
    """
    events = with_cell(_records(messages).filter(
        F.col("sensor_type").isin(SECURITY_TYPES) & (F.col("value") > 0)
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("timestamp").isNotNull()))
    micros = epoch_micros("timestamp")
    slot = (micros - F.pmod(micros, F.lit(GAP_SECONDS * 1_000_000))).alias("slot")
    return events.groupBy(*CELL_KEYS, slot).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("events"),
        F.collect_set("sensor_id").alias("sensor_ids"))


def incidents(slots: DataFrame) -> DataFrame:
    """Slots of a place joined to incidents wherever no more than the gap lies between them."""
    order = Window.partitionBy(*CELL_KEYS).orderBy("slot")
    silence = epoch_micros("started_at") - epoch_micros(F.lag("ended_at").over(order))
    first = F.when(silence <= GAP_SECONDS * 1_000_000, 0).otherwise(1)
    numbered = slots.withColumn("_first", first).withColumn("_incident", F.sum("_first").over(order))
    # A slot stands once for each of its sensors; only the first of these rows carries its events.
    by_sensor = numbered.select(*CELL_KEYS, "_incident", "started_at", "ended_at", "events",
                                F.posexplode_outer("sensor_ids").alias("_place", "_sensor"))
    return (by_sensor.groupBy(*CELL_KEYS, "_incident")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum(F.when(F.coalesce("_place", F.lit(0)) == 0, F.col("events"))).alias("events"),
                 F.count_distinct("_sensor").alias("sensors"))
            .drop("_incident"))


def start_incident_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep security incidents current from the message stream; read them with :func:`read_incidents`."""
    table = LoggedTable(stream.sparkSession, table_path, SLOT_SCHEMA)
    return _publish(activity_slots(stream), table, SLOT_KEYS, checkpoint, available_now, compact_every)


def read_incidents(spark: SparkSession, table_path: str) -> DataFrame:
    """The incidents so far: place, first and last event, events and different sensors."""
    return incidents(latest_rows(LoggedTable(spark, table_path, SLOT_SCHEMA).read(), SLOT_KEYS))


def hourly_trends(messages: DataFrame) -> DataFrame:
    """Count, mean and range of temperature and air-quality values per type and hour."""
    records = _records(messages).filter(F.col("sensor_type").isin(TREND_TYPES) & F.col("timestamp").isNotNull())
    return records.groupBy("sensor_type", hour_start("timestamp").alias("bucket_start")).agg(
        F.count("value").alias("readings"), F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def start_trend_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the hourly trends current from the message stream; read them with :func:`read_trends`."""
    table = LoggedTable(stream.sparkSession, table_path, TREND_SCHEMA)
    return _publish(hourly_trends(stream), table, TREND_KEYS, checkpoint, available_now, compact_every)


def read_trends(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per type and hour, as corrected by the latest records."""
    return latest_rows(LoggedTable(spark, table_path, TREND_SCHEMA).read(), TREND_KEYS)
