"""Physical plans: pushed filters, one scan for alerts, equi-joins, no Python on the default batch paths."""

import contextlib
import io

import pytest

from roomwise.operators.joins import bounded_broadcast
from roomwise.plans import alerts, marts, places, staging
from support import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_alerts_scan_once_with_pushed_type_filter(spark):
    from roomwise.operators.alerts import raise_alerts
    text = plan(raise_alerts(spark.read.parquet(f"{tables_dir('sf0.001')}/sensor_readings.parquet")))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1
    assert "PushedFilters: [In(sensor_type" in text or "EqualTo(sensor_type" in text


def test_staging_is_an_equi_join_on_the_grid_cell(spark):
    text = plan(staging.staged(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    assert "cell_lat" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PushedFilters: [IsNull(postal_code)" in text


def test_staged_rows_are_not_shuffled_by_type(spark):
    text = plan(marts.anomaly_classify(spark, tables_dir("sf0.001")))
    assert "hashpartitioning(sensor_type" not in text


@pytest.mark.parametrize("job", [alerts.alert_rule_daily_counts, staging.staged, marts.anomaly_classify,
                                  places.weather_enrichment,
                                 ])
def test_default_batch_paths_have_no_python(spark, job):
    text = plan(job(spark, tables_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_only_repeated_readings_are_grouped_by_all_columns(spark):
    from roomwise.operators.health import daily_health, duplicate_readings
    from roomwise.schemas import RAW_SCHEMA

    # Made-up readings: 0.0 equals -0.0, and NULL equals NULL.
    row = {f.name: None for f in RAW_SCHEMA}
    made = [("a", 0.0), ("a", -0.0), ("a", None), ("b", None), ("b", None), ("b", None), (None, 1.0), (None, 1.0), ("c", 1.0)]
    readings = spark.createDataFrame([tuple({**row, "sensor_id": s, "value": v}.values()) for s, v in made], RAW_SCHEMA)
    found = duplicate_readings(readings)
    assert sorted((str(r.sensor_id), r.value, r.copies) for r in found.collect()) == [("None", 1.0, 2), ("a", 0.0, 2), ("b", None, 3)]
    assert {(r.sensor_id, r.day, r.readings, r.null_values, r.late_rows, r.duplicate_rows) for r in daily_health(readings).collect()} == {
        ("a", None, 3, 1, 0, 1), ("b", None, 3, 3, 0, 2), ("c", None, 1, 0, 0, 0)}
    assert "LeftSemi" in plan(found)


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    small = spark.range(10)
    assert "broadcast" in plan(spark.range(100).join(bounded_broadcast(small, 10), "id")).lower()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(spark.range(100).join(bounded_broadcast(small, 9), "id"))
        assert "BroadcastHashJoin" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
