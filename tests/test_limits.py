"""Clean or empty input, equal values, the 180th meridian, and inputs past one slice; all rows are made up."""

import datetime as dt
import math

from pyspark.sql import functions as F

from roomwise.operators.anomalies import anomaly_view_sql, classify
from roomwise.operators.geo import nearest_centroid
from roomwise.operators.vectors import cosine_top_k
from roomwise.plans.quality import run_quality_checks
from roomwise.schemas import MESSAGE_SCHEMA, RAW_SCHEMA, STAGING_SCHEMA, WIDE_FILE_SCHEMA
from roomwise.streaming.files import archive_ingested, read_raw_zone, start_wide_ingest, wide_file_stream
from roomwise.streaming.ingest import (IngestSinks, batch_report, read_alert_sink, read_raw_table, start_alert_stream,
                                       start_ingest)
from roomwise.streaming.sources import message_stream


def staged_rows(spark, kind, values):
    row = {f.name: None for f in STAGING_SCHEMA}
    day = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([tuple({**row, "sensor_id": "s", "sensor_type": kind, "value": v, "timestamp": day}
                                        .values()) for v in values], STAGING_SCHEMA)


def test_clean_tables_pass_all_quality_checks(spark, tmp_path):
    alerts = spark.createDataFrame([], RAW_SCHEMA)
    report = run_quality_checks(spark, staged_rows(spark, "temperature", [21.0, 22.0]), alerts, str(tmp_path))
    assert [(r[2], r[3]) for r in report.collect()] == [(0, True)] * 6


def test_equal_values_are_all_low(spark):
    rows = staged_rows(spark, "humidity", [0.1] * 10)
    assert {r["value_anomaly"] for r in classify(rows).collect()} == {"Low"}
    rows.createOrReplaceTempView("equal_values")
    assert [r["value_anomaly"] for r in spark.sql(anomaly_view_sql("equal_values")).collect()] == ["Low"] * 10


def test_centroid_across_the_meridian(spark):
    points = spark.createDataFrame([(0.0, 179.999), (10.0, -179.9995), (10.0, 100.0)], "latitude double, longitude double")
    centroids = spark.createDataFrame([("A", 0.0, -179.999), ("B", 10.0, 179.9995)],
                                      "postal_code string, latitude double, longitude double")
    got = {r["latitude"]: (r["postal_code"], r["distance_km"]) for r in nearest_centroid(points, centroids).collect()}
    assert {k: v[0] for k, v in got.items()} == {0.0: "A", 10.0: "B"}
    assert math.isclose(got[0.0][1], 0.2224, abs_tol=0.001)


def test_search_slices_answer_every_search(spark):
    table = spark.createDataFrame([(str(i), [math.cos(i), math.sin(i), 0.5], {"k": "v"}) for i in range(60)],
                                  "id string, values array<double>, metadata map<string,string>")
    searches = table.select(F.col("id").cast("long").alias("request_id"), F.col("values").alias("vector"))
    got = cosine_top_k(table, searches, k=1, slice_searches=7).collect()
    assert sorted((r["request_id"], int(r["id"])) for r in got) == [(i, i) for i in range(60)]


def test_streams_without_a_result_return_no_rows(spark, tmp_path):
    topic = str(tmp_path / "topic")
    spark.createDataFrame([(0, 1, "k", "{bad", dt.datetime(2026, 3, 1))], MESSAGE_SCHEMA).write.parquet(topic)
    start_alert_stream(message_stream(spark, topic), f"{tmp_path}/alerts", f"{tmp_path}/c1").awaitTermination()
    assert read_alert_sink(spark, f"{tmp_path}/alerts").count() == 0
    sinks = IngestSinks(*(f"{tmp_path}/{n}" for n in ("landing", "raw", "quarantine", "c2")))
    start_ingest(message_stream(spark, topic), sinks).awaitTermination()
    assert read_raw_table(spark, sinks.raw_table).count() == 0
    assert [(r["accepted"], r["rejected"], r["landed"]) for r in batch_report(spark, sinks).collect()] == [(0, 1, 0)]


def test_every_ingested_file_is_archived(spark, tmp_path):
    landing, processed = tmp_path / "landing", tmp_path / "processed"
    landing.mkdir()
    row = tuple({f.name: None for f in WIDE_FILE_SCHEMA}.values())
    for name in ("a.parquet", "b.parquet", "c.parquet"):
        spark.createDataFrame([row], WIDE_FILE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name[0]))
        (part,) = (tmp_path / name[0]).glob("part-*.parquet")
        (landing / name).write_bytes(part.read_bytes())
    stream = wide_file_stream(spark, str(landing), str(processed), max_files_per_trigger=1)
    start_wide_ingest(stream, f"{tmp_path}/raw", f"{tmp_path}/checkpoint").awaitTermination()
    archive_ingested(spark, str(landing), str(processed), f"{tmp_path}/checkpoint")
    assert list(landing.glob("*.parquet")) == []
    assert sorted(p.name for p in processed.rglob("*.parquet")) == ["a.parquet", "b.parquet", "c.parquet"]
    assert read_raw_zone(spark, f"{tmp_path}/raw").count() == 3


def test_small_landed_files_share_a_micro_batch(spark, tmp_path):
    landing, raw, checkpoint = (str(tmp_path / name) for name in ("landing", "raw", "checkpoint"))
    rows = spark.range(12).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in WIDE_FILE_SCHEMA.fields))
    rows.repartition(12).write.parquet(landing)
    files = len(list((tmp_path / "landing").glob("part-*")))
    start_wide_ingest(wide_file_stream(spark, landing, max_bytes_per_trigger=2**20), raw, checkpoint).awaitTermination()
    assert files > 1 and read_raw_zone(spark, raw).count() == 12
    assert len(list((tmp_path / "raw").glob("batch_id=*"))) == 1
