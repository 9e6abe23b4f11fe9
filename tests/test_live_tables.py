"""Tables kept current by streams and loads: right for any batch size, after restarts, replays and compactions."""

import datetime as dt
import json
import shutil
import tempfile
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roomwise.operators.messages import decode_messages
from roomwise.plans import vectors as vector_jobs
from roomwise.plans.vector_files import load_vector_folder, read_loaded_vectors, read_rejected_lines
from roomwise.schemas import MESSAGE_SCHEMA
from roomwise.sources.files import read_lines
from roomwise.streaming.ingest import compact_vector_table, read_vector_table, vector_table
from roomwise.streaming.live import read_incidents, read_trends, start_incident_stream, start_trend_stream
from roomwise.streaming.sources import message_stream
from support import assert_same_rows, norm_row, spark_rows, tables_dir

SECURITY = {"motion", "door_movement", "lock_status", "doorbell"}


@pytest.fixture(scope="module")
def topic(spark):
    """The odd messages in five files; copies of a record end up in different ones."""
    messages = spark.read.parquet(f"{tables_dir('odd')}/reading_messages.parquet")
    out = tempfile.mkdtemp(prefix="topic-")
    messages.repartition(5).write.parquet(f"{out}/all")
    return messages, sorted(Path(f"{out}/all").glob("part-*.parquet"))


def in_two_runs(spark, files, start, read, first=3):
    """Stream some files, stop, add the rest and go on; both runs compact after every second batch."""
    run = tempfile.mkdtemp(prefix="live-")
    Path(f"{run}/source").mkdir()
    for part, size in ((files[:first], 1), (files[first:], 2), ([], 1)):
        for f in part:
            shutil.copy(f, f"{run}/source")
        start(message_stream(spark, f"{run}/source", max_files_per_trigger=size), f"{run}/table", f"{run}/checkpoint",
              compact_every=2).awaitTermination()
    return read(spark, f"{run}/table")


def cell(x):
    m = round(x * 1e6)
    return (1 if m >= 0 else -1) * ((abs(m) + 5000) // 10000)


def brute_incidents(records):
    places = defaultdict(list)
    for r in records:
        if r.sensor_type in SECURITY and (r.value or 0) > 0 and r.latitude is not None and r.longitude is not None:
            places[cell(r.latitude), cell(r.longitude)].append((r.timestamp, r.sensor_id))
    found = []
    for place, events in places.items():
        events.sort(key=lambda e: e[0])
        groups = [[events[0]]]
        for before, event in zip(events, events[1:]):
            if event[0] - before[0] > dt.timedelta(minutes=30):
                groups.append([])
            groups[-1].append(event)
        found += [(*place, g[0][0], g[-1][0], len(g), len({s for _, s in g} - {None})) for g in groups]
    return found


def test_incidents_match_brute_force_in_any_batches(spark, topic):
    messages, files = topic
    got = in_two_runs(spark, files, start_incident_stream, read_incidents)
    assert got.columns == ["cell_lat", "cell_lon", "started_at", "ended_at", "events", "sensors"]
    assert_same_rows(spark_rows(got), brute_incidents(decode_messages(messages).collect()))


def event(offset, minute, sensor="a", kind="motion", value=1):
    """A message made up for the test, ``minute`` minutes into a day."""
    body = {"sensor_id": sensor, "sensor_type": kind, "timestamp": 1772323200 + 60 * minute, "value": value,
            "latitude": 33.5, "longitude": -118.5}
    return 0, offset, sensor, json.dumps(body), dt.datetime(2026, 3, 2)


def test_a_late_event_joins_two_incidents(spark, tmp_path):
    early = [event(0, 10), event(1, 40, "b"), event(2, 100), event(3, 100.5, "c", "doorbell"), event(4, 75, value=0)]
    for i, rows in enumerate((early, [event(5, 70, "d", "lock_status"), event(0, 10)])):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"in{i}"))
        (tmp_path / "source").mkdir(exist_ok=True)
        shutil.copy(next((tmp_path / f"in{i}").glob("part-*")), tmp_path / "source" / f"{i}.parquet")
        start_incident_stream(message_stream(spark, str(tmp_path / "source")), str(tmp_path / "table"),
                              str(tmp_path / "checkpoint")).awaitTermination()
        got = sorted((r.started_at.hour * 60 + r.started_at.minute, r.ended_at.hour * 60 + r.ended_at.minute, r.events,
                      r.sensors) for r in read_incidents(spark, str(tmp_path / "table")).collect())
        assert got == ([(10, 40, 2, 2), (100, 100, 2, 2)] if i == 0 else [(10, 100, 5, 4)])


def test_live_trends_equal_the_hours_of_all_records(spark, topic):
    messages, files = topic
    hours = defaultdict(list)
    for r in decode_messages(messages).collect():
        if r.sensor_type in ("temperature", "air_quality"):
            hours[r.sensor_type, r.timestamp.replace(minute=0, second=0, microsecond=0)].append(r.value)
    want = []
    for key, values in hours.items():
        v = [x for x in values if x is not None]
        want.append((*key, len(v), *((sum(v) / len(v), min(v), max(v)) if v else (None,) * 3)))
    assert_same_rows(spark_rows(in_two_runs(spark, files, start_trend_stream, read_trends)), want)


def test_older_vectors_logged_after_a_compaction_lose(spark, tmp_path):
    table = vector_table(spark, str(tmp_path / "t"))
    log = lambda batch, *rows: table.log(spark.createDataFrame(
        [(i, [v], {}, (dt.datetime(2026, 3, 1, hour), 0, 1)) for i, v, hour in rows], table.schema), batch)
    read = lambda: {r.id: (r["values"][0], r.source) for r in read_vector_table(spark, str(tmp_path / "t")).collect()}
    log(0, ("a", 1.0, 9), ("b", 1.0, 9))
    compact_vector_table(table)
    log(1, ("a", 2.0, 8), ("b", 2.0, 10), ("c", 2.0, 1))
    want = {"a": (1.0, "snapshot"), "b": (2.0, "log"), "c": (2.0, "log")}
    assert read() == want
    compact_vector_table(table)
    assert {k: v for k, (v, _) in read().items()} == {k: v for k, (v, _) in want.items()}


def test_lines_of_a_split_file_keep_their_numbers(spark, tmp_path):
    lines = [f"line {i} {'é' * (i % 90)}" if i % 7 else "" for i in range(4000)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b+c%.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "in" / "c.jsonl").write_text("x\ry\n\nlast", encoding="utf-8", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_lines(spark, [str(tmp_path / "in" / n) for n in ("a b+c%.jsonl", "c.jsonl")], str(tmp_path / "out"))
        rows = sorted(map(tuple, got.collect()))
        assert spark.read.parquet(str(tmp_path / "out")).select("block").distinct().count() > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [("a b+c%.jsonl", i, line) for i, line in enumerate(lines, 1)] + [
        ("c.jsonl", 1, "x\ry"), ("c.jsonl", 2, ""), ("c.jsonl", 3, "last")]


def test_vector_folder_is_loaded_once_and_equals_a_load_of_all_lines(spark, tmp_path):
    d = tables_dir("odd")
    files = defaultdict(dict)
    for r in spark.read.parquet(f"{d}/vector_lines.parquet").collect():
        files[r.source_file][r.line_no] = r.line
    landing, root = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    for name, lines in files.items():
        (landing / name).write_text("".join(lines[n] + "\n" for n in sorted(lines)), encoding="utf-8", newline="")
    report = load_vector_folder(spark, str(landing), root).collect()
    assert {r.source_file: r.lines for r in report} == {name: len(lines) for name, lines in files.items()}
    want = spark_rows(vector_jobs.vector_jsonl_load(spark, d))
    assert_same_rows(spark_rows(read_loaded_vectors(spark, root)), want)
    assert sum(r.new_ids for r in report) == len(want)
    rejects = vector_jobs.vector_line_rejects(spark, d)
    assert sum(r.rejected for r in report) == rejects.count()
    assert sorted((r.source_file, r.reason) for r in read_rejected_lines(spark, root).collect()) == sorted(
        (r.source_file, r.reason) for r in rejects.collect())
    # Nothing new, then one new file whose name comes first; its ids are replaced all the same.
    assert load_vector_folder(spark, str(landing), root).collect() == []
    known = want[0][0]
    (landing / "0.jsonl").write_text(json.dumps({"ID": known, "STREAM_VALUES": [7, 8, 9]}) + "\n\n"
                                     + json.dumps({"ID": "made up", "STREAM_VALUES": [1, 2, 3]}))
    assert [tuple(r) for r in load_vector_folder(spark, str(landing), root).collect()] == [("0.jsonl", 3, 1, 1, 1)]
    assert read_loaded_vectors(spark, root).where(F.col("id") == known).first()["values"] == [7.0, 8.0, 9.0]
    # Files without a valid line fail and leave everything as it was.
    (landing / "1.jsonl").write_text("{broken\n")
    with pytest.raises(ValueError):
        load_vector_folder(spark, str(landing), root)
    assert read_loaded_vectors(spark, root).count() == len(want) + 1
    assert norm_row(want[0])
