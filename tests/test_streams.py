"""Streaming jobs: results equal the batch computation for any batch size and across restarts."""

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roomwise.operators.alerts import raise_alerts
from roomwise.operators.messages import classify_messages, decode_messages
from roomwise.streaming.ingest import (IngestSinks, compact_vector_table, latest_per_id, raw_rows, read_raw_table,
                                       read_vector_table, start_alert_stream, start_ingest, start_vector_stream,
                                       vector_candidates, vector_table)
from roomwise.streaming.sources import message_stream
from support import assert_same_rows, norm_row, tables_dir


def rows(df):
    return [norm_row(r) for r in df.collect()]


@pytest.fixture(scope="module")
def topic_files(spark):
    """The odd messages split into six files by record key (copies stay together)."""
    msgs = spark.read.parquet(f"{tables_dir('odd')}/reading_messages.parquet")
    out = tempfile.mkdtemp(prefix="topic-")
    msgs.repartitionByRange(6, "kafka_partition", "kafka_offset").write.parquet(f"{out}/all")
    files = sorted(Path(f"{out}/all").glob("part-*.parquet"))
    assert len(files) == 6
    return msgs, files


def _source(spark, files, upto=None):
    src = tempfile.mkdtemp(prefix="source-")
    for f in files[:upto]:
        shutil.copy(f, src)
    return src


def _add(files, src, start):
    for f in files[start:]:
        shutil.copy(f, src)


def test_ingest_equals_batch_and_survives_restart(spark, topic_files):
    msgs, files = topic_files
    expected = rows(raw_rows(decode_messages(msgs)))
    run = tempfile.mkdtemp(prefix="ingest-")
    # One uninterrupted run, two files per micro-batch.
    one = IngestSinks(f"{run}/a/landing", f"{run}/a/raw", f"{run}/a/quarantine", f"{run}/a/cp")
    start_ingest(message_stream(spark, _source(spark, files), max_files_per_trigger=2), one).awaitTermination()
    assert_same_rows(rows(read_raw_table(spark, one.raw_table)), expected)
    # Stop after half the files, restart on the same checkpoint once the rest arrive.
    two = IngestSinks(f"{run}/b/landing", f"{run}/b/raw", f"{run}/b/quarantine", f"{run}/b/cp")
    src = _source(spark, files, 3)
    start_ingest(message_stream(spark, src, max_files_per_trigger=1), two).awaitTermination()
    _add(files, src, 3)
    start_ingest(message_stream(spark, src, max_files_per_trigger=1), two).awaitTermination()
    # A rerun with nothing new adds nothing.
    start_ingest(message_stream(spark, src, max_files_per_trigger=1), two).awaitTermination()
    assert_same_rows(rows(read_raw_table(spark, two.raw_table)), expected)
    landed = spark.read.parquet(two.landing)
    assert landed.count() == len(expected)
    quarantined = spark.read.parquet(two.quarantine)
    assert quarantined.count() + len(expected) == msgs.select("kafka_partition", "kafka_offset").distinct().count()


def test_alert_stream_survives_restart(spark, topic_files):
    msgs, files = topic_files
    expected = rows(raw_alerts := raise_alerts(decode_messages(msgs)))
    assert raw_alerts is not None
    run = tempfile.mkdtemp(prefix="alerts-")
    src = _source(spark, files, 2)
    start_alert_stream(message_stream(spark, src, max_files_per_trigger=1), f"{run}/out", f"{run}/cp") \
        .awaitTermination()
    _add(files, src, 2)
    start_alert_stream(message_stream(spark, src, max_files_per_trigger=1), f"{run}/out", f"{run}/cp") \
        .awaitTermination()
    got = spark.read.parquet(f"{run}/out")
    assert_same_rows(rows(got.select(*decode_messages(msgs).columns)), expected)


def test_vector_stream_upserts_latest_version(spark, topic_files):
    msgs, files = topic_files
    expected = rows(latest_per_id(vector_candidates(classify_messages(msgs.dropDuplicates(
        ["kafka_partition", "kafka_offset"])))).drop("version"))
    run = tempfile.mkdtemp(prefix="vectors-")
    src = _source(spark, files, 4)
    start_vector_stream(message_stream(spark, src, max_files_per_trigger=1), f"{run}/t", f"{run}/cp") \
        .awaitTermination()
    _add(files, src, 4)
    start_vector_stream(message_stream(spark, src, max_files_per_trigger=2), f"{run}/t", f"{run}/cp") \
        .awaitTermination()
    table = read_vector_table(spark, f"{run}/t").select("id", "values", "metadata")
    assert table.select("id").distinct().count() == table.count()
    assert_same_rows(rows(table), expected)
    assert table.filter(F.size("values") != 3).count() == 0
    compact_vector_table(vector_table(spark, f"{run}/t"))
    compacted = read_vector_table(spark, f"{run}/t")
    assert {r.source for r in compacted.collect()} == {"snapshot"}
    assert_same_rows(rows(compacted.select("id", "values", "metadata")), expected)


def test_redelivered_records_in_a_later_batch_add_nothing(spark):
    from roomwise.streaming.ingest import ingest_batch
    msgs = spark.read.parquet(f"{tables_dir('sf0.001')}/reading_messages.parquet")
    first = msgs.filter(F.col("kafka_offset") < 100)
    second = msgs.filter((F.col("kafka_offset") >= 50) & (F.col("kafka_offset") < 150))
    run = tempfile.mkdtemp(prefix="ledger-")
    sinks = IngestSinks(f"{run}/landing", f"{run}/raw", f"{run}/quarantine", f"{run}/cp")
    ingest_batch(first, 0, sinks)
    ingest_batch(second, 1, sinks)
    ingest_batch(second, 1, sinks)  # a replay of the same batch replaces its own output
    raw = read_raw_table(spark, sinks.raw_table)
    quarantined = spark.read.parquet(sinks.quarantine)
    distinct = msgs.filter(F.col("kafka_offset") < 150).select("kafka_partition", "kafka_offset").distinct().count()
    assert raw.count() + quarantined.count() == distinct
    assert raw.select("kafka_partition", "kafka_offset").distinct().count() == raw.count()


def test_the_first_batch_is_read_once(spark):
    from roomwise.streaming.ingest import ingest_batch
    msgs = spark.read.parquet(f"{tables_dir('sf0.001')}/reading_messages.parquet")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    run = tempfile.mkdtemp(prefix="ledger-")
    sinks = IngestSinks(f"{run}/landing", f"{run}/raw", f"{run}/quarantine", f"{run}/cp")
    ingest_batch(msgs.mapInArrow(count, msgs.schema), 0, sinks)
    assert read.value == msgs.count()
    assert_same_rows(rows(read_raw_table(spark, sinks.raw_table)), rows(raw_rows(decode_messages(msgs))))



def test_batch_report_accounts_for_every_record(spark, topic_files):
    from roomwise.streaming.ingest import batch_report
    from roomwise.operators.messages import reject_messages
    msgs, files = topic_files
    run = tempfile.mkdtemp(prefix="report-")
    sinks = IngestSinks(f"{run}/landing", f"{run}/raw", f"{run}/quarantine", f"{run}/cp")
    start_ingest(message_stream(spark, _source(spark, files), max_files_per_trigger=2), sinks).awaitTermination()
    report = batch_report(spark, sinks).collect()
    assert len(report) == 3
    assert sum(r.accepted for r in report) == decode_messages(msgs).count()
    assert sum(r.rejected for r in report) == reject_messages(msgs).count()
    assert all(r.accepted == r.landed for r in report)
