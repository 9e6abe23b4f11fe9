"""Streaming ingest of sensor messages: quarantine, landing, raw table, alerts, vectors.

Exactly-once results come from three pieces:

- the checkpoint fixes each micro-batch's input, so a restarted query
  replays an unfinished batch with the same id and the same rows;
- every sink writes a batch into its own ``batch_id`` partition with
  dynamic partition overwrite, so a replayed batch replaces its own files;
- a ledger of record keys (partition, offset) written by earlier batches
  removes redelivered copies.  The ledger is partitioned by Kafka partition
  and offset bucket, and a batch lists and reads only the buckets its own
  keys fall in, so the check costs the same however long the stream has run.  No
  watermark is involved, so no record is ever dropped for arriving late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomwise.operators.alerts import raise_alerts
from roomwise.operators.messages import RECORD_KEY, accepted, classify_messages, rejected
from roomwise.plans.messages import land_batch
from roomwise.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA, RAW_SCHEMA, VECTOR_SCHEMA
from roomwise.sources.files import exists
from roomwise.sources.logged import COMPACT_EVERY, LoggedTable

OFFSET_BUCKET = 1_000_000

_FIELDS = {f.name: f for f in [*MESSAGE_SCHEMA.fields, *RAW_SCHEMA.fields]}
BATCH_ID = T.StructField("batch_id", T.LongType())
ALERT_SINK_SCHEMA = T.StructType([_FIELDS[c] for c in RECORD_KEY + MESSAGE_FIELDS] + [BATCH_ID])
RAW_TABLE_SCHEMA = T.StructType([_FIELDS[c] for c in [*RECORD_KEY, *MESSAGE_FIELDS, "postal_code"]] + [BATCH_ID])
QUARANTINE_SCHEMA = T.StructType([_FIELDS[c] for c in [*RECORD_KEY, "msg_value"]]
                                 + [T.StructField("reason", T.StringType()), BATCH_ID])
LANDING_SCHEMA = T.StructType(ALERT_SINK_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
LEDGER_SCHEMA = T.StructType([_FIELDS[c] for c in RECORD_KEY] + [T.StructField("offset_bucket", T.LongType()), BATCH_ID])


def read_sink(spark: SparkSession, path: str, schema: T.StructType, base: str | None = None) -> DataFrame:
    """A sink's rows; none when no batch has written a row yet.  Any other failure to read is raised."""
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _with_bucket(df: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    return df.withColumn("offset_bucket", F.floor(F.col("kafka_offset") / F.lit(bucket)).cast("long"))


def unseen_records(batch: DataFrame, batch_id: int, ledger_path: str) -> DataFrame:
    """The batch's distinct records that no earlier batch has recorded in the ledger.

    Only the ledger folders of the Kafka partitions and offset buckets the
    batch touches are listed and read: a brace glob names them.  A bucket holds
    ``OFFSET_BUCKET`` records, so their names stay few.  Keys recorded by an earlier attempt of this
    same batch do not count, so a replayed batch reproduces its output exactly.

    Finding these folders takes a pass over the batch, which is read again later.  As long as
    there is no ledger, nothing has to be found.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(RECORD_KEY)
    if not exists(spark, ledger_path):
        return fresh
    touched = _with_bucket(batch.select(*RECORD_KEY)).select("kafka_partition", "offset_bucket").distinct().collect()
    if not touched:
        return fresh
    partitions = ",".join(sorted({str(p) for p, _ in touched}))
    buckets = ",".join(sorted({str(b) for _, b in touched}))
    seen = read_sink(spark, f"{ledger_path}/kafka_partition={{{partitions}}}/offset_bucket={{{buckets}}}",
                     LEDGER_SCHEMA, ledger_path)
    seen = seen.filter(F.col("batch_id") != F.lit(batch_id)).select(*RECORD_KEY)
    return fresh.join(seen, RECORD_KEY, "left_anti")


def record_keys(records: DataFrame, batch_id: int, ledger_path: str) -> None:
    """Add the batch's record keys to the ledger (replacing an earlier attempt of the batch)."""
    (_with_bucket(records.select(*RECORD_KEY)).withColumn("batch_id", F.lit(batch_id).cast("long"))
     .hint("rebalance", "kafka_partition", "offset_bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kafka_partition", "offset_bucket", "batch_id").parquet(ledger_path))


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def raw_rows(decoded: DataFrame) -> DataFrame:
    """Decoded records as raw-table rows: the table never receives weather or postal codes."""
    return decoded.select(*[F.lit(None).cast("string").alias(c) if c == "weather_conditions" else F.col(c)
                            for c in RECORD_KEY + MESSAGE_FIELDS],
                          F.lit(None).cast("string").alias("postal_code"))


@dataclass(frozen=True)
class IngestSinks:
    landing: str
    raw_table: str
    quarantine: str
    checkpoint: str

    @property
    def ledger(self) -> str:
        return f"{self.checkpoint}/record_ledger"


def ingest_batch(batch: DataFrame, batch_id: int, sinks: IngestSinks) -> None:
    """Write one micro-batch to the quarantine, the landing zone and the raw table."""
    classified = classify_messages(unseen_records(batch, batch_id, sinks.ledger)).persist()
    try:
        _write_batch_partition(rejected(classified), sinks.quarantine, batch_id)
        good = accepted(classified)
        land_batch(good, sinks.landing, batch_id)
        _write_batch_partition(raw_rows(good), sinks.raw_table, batch_id)
        record_keys(classified, batch_id, sinks.ledger)
    finally:
        classified.unpersist()


def _writer(stream: DataFrame, handler, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_ingest(stream: DataFrame, sinks: IngestSinks, available_now: bool = True) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` it drains the backlog and stops."""
    return _writer(stream, lambda df, batch_id: ingest_batch(df, batch_id, sinks), sinks.checkpoint,
                   available_now).start()


def read_raw_table(spark, path: str) -> DataFrame:
    return read_sink(spark, path, RAW_TABLE_SCHEMA).drop("batch_id")


def alert_batch(batch: DataFrame, batch_id: int, sink_path: str, ledger_path: str) -> None:
    """Raise the alerts of one micro-batch into its own partition of the alert sink."""
    fresh = unseen_records(batch, batch_id, ledger_path).persist()
    try:
        _write_batch_partition(raise_alerts(accepted(classify_messages(fresh))), sink_path, batch_id)
        record_keys(fresh, batch_id, ledger_path)
    finally:
        fresh.unpersist()


def start_alert_stream(stream: DataFrame, sink_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Raise threshold alerts from the message stream into a Parquet sink as batches arrive.

    A restart resumes from the checkpoint; replayed batches replace their own
    output and redelivered records are recognised by the key ledger, so no
    alert is lost or repeated.
    """
    ledger = f"{checkpoint}/record_ledger"
    return _writer(stream, lambda df, batch_id: alert_batch(df, batch_id, sink_path, ledger), checkpoint,
                   available_now).start()


def read_alert_sink(spark, sink_path: str) -> DataFrame:
    return read_sink(spark, sink_path, ALERT_SINK_SCHEMA).drop("batch_id")


VECTOR_METADATA_KEYS = {
    "SENSOR_TYPE": "sensor_type", "CITY": "city", "STATE": "state",
    "DEVICE_MODEL": "device_model", "MANUFACTURER": "manufacturer", "FIRMWARE_VERSION": "firmware_version",
}


def vector_candidates(classified: DataFrame) -> DataFrame:
    """Accepted records with sensor, coordinates and value as 3-dimensional vectors with their version."""
    ok = classified.filter(F.col("reason").isNull() & F.col("sensor_id").isNotNull()
                           & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           & F.col("value").isNotNull())
    seconds = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                       F.col("timestamp"))).cast("long")
    meta = F.create_map(*[x for k, c in VECTOR_METADATA_KEYS.items() for x in (F.lit(k), F.col(c))])
    return ok.select(
        F.concat_ws("-", F.col("sensor_id"), seconds.cast("string")).alias("id"),
        F.array("latitude", "longitude", "value").alias("values"),
        F.map_filter(meta, lambda k, v: v.isNotNull()).alias("metadata"),
        F.struct("published_at", F.col("kafka_partition").cast("long").alias("kafka_partition"), "kafka_offset")
        .alias("version"))


VECTOR_LOG_SCHEMA = T.StructType([*VECTOR_SCHEMA.fields, T.StructField("version", T.StructType([
    T.StructField("published_at", T.TimestampNTZType()), T.StructField("kafka_partition", T.LongType()),
    T.StructField("kafka_offset", T.LongType())]))])


def latest_per_id(versions: DataFrame) -> DataFrame:
    """The newest version of each id (publish time, then partition, then offset)."""
    rest = [c for c in versions.columns if c not in ("id", "version")]
    return (versions.groupBy("id").agg(F.max_by(F.struct(*rest), "version").alias("v"), F.max("version").alias("version"))
            .select("id", *(f"v.{c}" for c in rest), "version"))


def vector_table(spark: SparkSession, table_path: str) -> LoggedTable:
    """The streamed vector table: every batch's newest versions, compacted now and then."""
    return LoggedTable(spark, table_path, VECTOR_LOG_SCHEMA)


def upsert_vectors_batch(batch: DataFrame, batch_id: int, table: LoggedTable) -> None:
    """Upsert one micro-batch: its newest version per id goes into the table's log."""
    table.log(latest_per_id(vector_candidates(classify_messages(batch))), batch_id)
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact_vector_table(table)


def compact_vector_table(table: LoggedTable) -> None:
    """Put the newest version of every id into a snapshot.  It keeps the versions, so that older rows which are
    logged later lose against it as they would have against the log."""
    table.compact(latest_per_id)


def read_vector_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The vector table as it stands, from the last snapshot and what was logged since.

    One row per id with the newest ``values`` and ``metadata``, their ``published_at`` and
    their ``source``, 'snapshot' or 'log'.
    """
    source = F.when(F.col("batch_id").isNull(), "snapshot").otherwise("log").alias("source")
    return latest_per_id(vector_table(spark, table_path).read().select(*VECTOR_LOG_SCHEMA.names, source)).select(
        "id", "values", "metadata", "version.published_at", "source")


def start_vector_stream(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream readings into the vector table keyed by sensor and second.

    A redelivered record carries the same version as its first delivery, so
    the newest-version rule makes repeats and replays harmless.
    """
    table = vector_table(stream.sparkSession, table_path)
    return _writer(stream, lambda df, batch_id: upsert_vectors_batch(df, batch_id, table), checkpoint,
                   available_now).start()


def batch_report(spark, sinks: IngestSinks) -> DataFrame:
    """Per micro-batch of an ingest: accepted, rejected and landed records, and the event-time span.

    Read from the sinks, which are partitioned by batch, so the report costs
    one aggregate per sink and follows replays (a replayed batch replaced its
    own partitions).
    """
    raw = (read_sink(spark, sinks.raw_table, RAW_TABLE_SCHEMA).groupBy("batch_id")
           .agg(F.count(F.lit(1)).alias("accepted"), F.min("timestamp").alias("first_event"),
                F.max("timestamp").alias("last_event")))
    landed = read_sink(spark, sinks.landing, LANDING_SCHEMA).groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed"))
    quarantined = read_sink(spark, sinks.quarantine, QUARANTINE_SCHEMA).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rejected"))
    report = raw.join(landed, "batch_id", "full").join(quarantined, "batch_id", "full")
    return report.select("batch_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                       for c in ("accepted", "rejected", "landed")), "first_event", "last_event")
