"""Model runs: reruns change nothing, views follow staging, empty targets count as first runs."""

import datetime as dt

from pyspark.sql import functions as F

from roomwise.operators.anomalies import classify, label_column
from roomwise.plans.model_run import refresh_models
from roomwise.plans.staging import load_staging
from roomwise.schemas import RAW_SCHEMA
from roomwise.session import fresh_folder
from roomwise.sources.warehouse import Warehouse
from support import tables_dir


def _inputs(spark, folder="sf0.001"):
    d = tables_dir(folder)
    return spark.read.parquet(f"{d}/sensor_readings.parquet"), spark.read.parquet(f"{d}/postal_points.parquet")


def test_second_model_run_changes_no_count(spark):
    readings, mapping = _inputs(spark)
    warehouse = Warehouse(spark, fresh_folder(spark, "models-test"))
    first = {(r.layer, r.name): (r.kind, r.rows) for r in refresh_models(spark, warehouse, readings, mapping).collect()}
    second = {(r.layer, r.name): (r.kind, r.rows) for r in refresh_models(spark, warehouse, readings, mapping).collect()}
    assert first == second
    assert first[("marts", "anomaly_detection")][0] == "view"
    assert first[("staging", "stg_sensor_readings")][1] > 0


def test_incremental_rerun_appends_nothing(spark):
    readings, mapping = _inputs(spark)
    warehouse = Warehouse(spark, fresh_folder(spark, "incremental-test"))
    assert load_staging(warehouse, readings, mapping).count() > 0
    assert load_staging(warehouse, readings, mapping).count() == 0


def test_empty_target_counts_as_first_run(spark):
    readings, mapping = _inputs(spark)
    warehouse = Warehouse(spark, fresh_folder(spark, "empty-target-test"))
    warehouse.append("staging", "stg_sensor_readings", readings.limit(0).drop("loaded_at"))
    assert load_staging(warehouse, readings, mapping).count() > 0


def _reading(sensor_type, value, ts):
    row = {c: None for c in RAW_SCHEMA.fieldNames()}
    row.update(sensor_id="s1", sensor_type=sensor_type, value=value, timestamp=ts, latitude=40.0,
               longitude=-73.0, loaded_at=ts)
    return tuple(row[c] for c in RAW_SCHEMA.fieldNames())


def test_incremental_load_is_strictly_newer(spark):
    t = dt.datetime(2026, 3, 10)
    mapping = spark.createDataFrame([(40.0, -73.0, "00001")], "latitude double, longitude double, postal_code string")
    warehouse = Warehouse(spark, fresh_folder(spark, "mark-test"))
    load_staging(warehouse, spark.createDataFrame([_reading("light", 1.0, t)], RAW_SCHEMA), mapping)
    later = spark.createDataFrame([_reading("light", 2.0, t - dt.timedelta(hours=1)), _reading("light", 3.0, t),
                                   _reading("light", 4.0, t + dt.timedelta(seconds=1))], RAW_SCHEMA)
    assert [r.value for r in load_staging(warehouse, later, mapping).collect()] == [4.0]


def test_constant_group_is_all_low_and_single_value_is_normal(spark):
    rows = [_reading("a", 5.0, dt.datetime(2026, 3, 1)) for _ in range(3)] + [_reading("b", 7.0, dt.datetime(2026, 3, 1))]
    staged = spark.createDataFrame(rows, RAW_SCHEMA).drop("loaded_at")
    got = {(r.sensor_type, r.value_anomaly, r.val) for r in classify(staged).collect()}
    assert got == {("a", "Low", 5.0), ("b", "Normal", None)}


def test_two_sigma_band_edges(spark):
    df = spark.createDataFrame([(-2.0,), (2.0,), (None,)], "value double")
    labels = [r[0] for r in df.select(label_column(F.lit(0.0), F.lit(1.0))).collect()]
    assert labels == ["Low", "Normal", "Normal"]


def test_anomaly_view_follows_new_staging_rows(spark):
    readings, mapping = _inputs(spark)
    warehouse = Warehouse(spark, fresh_folder(spark, "view-test"))
    refresh_models(spark, warehouse, readings, mapping)
    before = warehouse.table("marts", "anomaly_detection").count()
    extra = warehouse.table("staging", "stg_sensor_readings").limit(1).withColumn("value", F.lit(1e9)) \
        .withColumn("timestamp", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    warehouse.append("staging", "stg_sensor_readings", extra)
    after = warehouse.table("marts", "anomaly_detection")
    assert after.filter(F.col("value") == 1e9).count() == 1
    assert after.count() != before or after.filter(F.col("value") == 1e9).first().value_anomaly == "High"


def test_model_run_counts_equal_the_expected_results(spark):
    from roomwise.plans import alerts, marts, model_run, staging
    from support import duckdb_rows
    d = tables_dir("odd")
    report = {r.name: r.rows for r in model_run.daily_model_refresh(spark, d).collect()}

    def count(sql):
        return duckdb_rows(d, f"SELECT count(*) FROM ({sql})")[0][0]

    assert report == {"stg_sensor_readings": count(staging.STAGING_SQL), "alerts": count(alerts.ALERTS_SQL),
                      "anomaly_detection": count(marts.ANOMALY_MART_SQL),
                      "last_reported": count(marts.LAST_REPORTED_SUMMARY_SQL)}


def test_quality_checks_keep_each_tests_violations(spark):
    from roomwise.plans.quality import run_quality_checks
    from roomwise.operators.alerts import raise_alerts
    from roomwise.plans.staging import staged
    d = tables_dir("odd")
    out = fresh_folder(spark, "quality-test")
    readings = spark.read.parquet(f"{d}/sensor_readings.parquet")
    report = {r.test_name: r.failures for r in run_quality_checks(spark, staged(spark, d), raise_alerts(readings),
                                                                   out).collect()}
    kept = spark.read.parquet(f"{out}/staging").filter(F.col("test_name") == "temperature_range")
    assert kept.count() == report["temperature_range"] > 0
    assert kept.filter((F.col("value") >= 20) & (F.col("value") <= 100)).count() == 0
    assert len(report) == 6
