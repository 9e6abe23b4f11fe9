"""Streaming jobs over the stored topic, each run as a bounded drain of the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.files import is_file
from roomwise.sources.tables import table_path
from roomwise.streaming.ingest import (IngestSinks, batch_report, read_alert_sink, read_raw_table,
                                       read_vector_table, start_alert_stream, start_ingest, start_vector_stream)
from roomwise.streaming.live import read_incidents, read_trends, start_incident_stream, start_trend_stream
from roomwise.streaming.sources import message_stream

TOPIC_TABLE = "reading_messages"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic as a stream: its directory of part files, or a single file's folder filtered to it."""
    ensure_utc(spark)
    path = table_path(tables_dir, TOPIC_TABLE)
    if is_file(spark, path):
        return message_stream(spark, tables_dir, glob=path.rsplit("/", 1)[1])
    return message_stream(spark, path)


def ingest_reading_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into quarantine, landing zone and raw table; the raw table's rows."""
    run = fresh_folder(spark, "ingest")
    sinks = IngestSinks(f"{run}/landing", f"{run}/raw", f"{run}/quarantine", f"{run}/checkpoint")
    start_ingest(_topic(spark, tables_dir), sinks).awaitTermination()
    return read_raw_table(spark, sinks.raw_table)


def ingest_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the sinks and report each micro-batch's accepted, rejected and landed records."""
    run = fresh_folder(spark, "ingest")
    sinks = IngestSinks(f"{run}/landing", f"{run}/raw", f"{run}/quarantine", f"{run}/checkpoint")
    start_ingest(_topic(spark, tables_dir), sinks).awaitTermination()
    return batch_report(spark, sinks)


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold alerts raised continuously from the topic; the alert sink's rows."""
    run = fresh_folder(spark, "stream-alerts")
    start_alert_stream(_topic(spark, tables_dir), f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    return read_alert_sink(spark, f"{run}/alerts")


def stream_to_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings streamed into the 3-dimensional vector table; its rows after the drain."""
    run = fresh_folder(spark, "stream-vectors")
    start_vector_stream(_topic(spark, tables_dir), f"{run}/vectors", f"{run}/checkpoint").awaitTermination()
    return read_vector_table(spark, f"{run}/vectors").select("id", "values", "metadata")


def security_event_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security incidents per place, kept current from the topic: who moved, opened, unlocked or rang, from when to when."""
    run = fresh_folder(spark, "incidents")
    start_incident_stream(_topic(spark, tables_dir), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_incidents(spark, f"{run}/table")


def live_metric_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperature and air-quality trends, kept current from the topic."""
    run = fresh_folder(spark, "live-trends")
    start_trend_stream(_topic(spark, tables_dir), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_trends(spark, f"{run}/table")
