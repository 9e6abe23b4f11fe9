"""Boundary cases of the alert rules, grid cells, staging, backfill, summary and data tests.

The rows are built here, one odd case each.
"""

import datetime as dt


from roomwise.functions.columns import grid_index
from roomwise.operators.alerts import raise_alerts, rules_named
from roomwise.operators.anomalies import last_reported
from roomwise.operators.geo import backfill_postal_codes
from roomwise.operators.quality import temperature_out_of_range
from roomwise.operators.staging import stage_readings
from roomwise.schemas import MAPPING_SCHEMA, RAW_SCHEMA

T0 = dt.datetime(2026, 3, 1)


def reading(sensor_type="light", value=None, severity=None, lat=40.0, lon=-73.0, code=None, sensor_id="s1"):
    row = {c: None for c in RAW_SCHEMA.fieldNames()}
    row.update(sensor_id=sensor_id, sensor_type=sensor_type, value=value, severity=severity, timestamp=T0,
               latitude=lat, longitude=lon, postal_code=code, loaded_at=T0)
    return tuple(row[c] for c in RAW_SCHEMA.fieldNames())


def alerting(spark, rows, *rules):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    return [(r.value, r.severity) for r in raise_alerts(df, rules_named(*rules) if rules else None).collect()]


def test_leak_severity_edges(spark):
    rows = [reading("water_leak", 1.0, s) for s in (0.0, 0.1, 0.2, 0.21, None)]
    assert sorted(s for _, s in alerting(spark, rows, "leak_zero", "leak_severe")) == [0.0, 0.21]


def test_temperature_rounds_before_comparing(spark):
    rows = [reading("temperature", v) for v in (26.67, 26.94, 26.95, None)]
    assert [v for v, _ in alerting(spark, rows, "temperature")] == [26.95]


def test_thresholds_are_strict(spark):
    cases = {"light": 500.0, "air_quality": 100.0, "co2_sensor": 850.0, "humidity": 50.0}
    rows = [reading(t, v) for t, at in cases.items() for v in (at, at + 0.01)]
    assert sorted(v for v, _ in alerting(spark, rows)) == sorted(at + 0.01 for at in cases.values())


def test_type_must_match_exactly(spark):
    rows = [reading(t, 900.0) for t in ("light", "Light", "light ", None)]
    assert len(alerting(spark, rows)) == 1


def test_repeated_rows_give_repeated_alerts(spark):
    assert len(alerting(spark, [reading("light", 900.0)] * 3)) == 3


def test_grid_cell_ties_go_away_from_zero(spark):
    df = spark.createDataFrame([(37.354999,), (37.355,), (-122.445,), (None,)], "x double")
    assert [r.c for r in df.select(grid_index("x").alias("c")).collect()] == [3735, 3736, -12245, None]


def test_staging_drops_coded_unmapped_and_unplaced_readings(spark):
    readings = spark.createDataFrame([
        reading(value=1.0, code="12345"), reading(value=2.0, lat=10.0, lon=10.0), reading(value=3.0, lat=None),
        reading(value=4.0)], RAW_SCHEMA)
    mapping = spark.createDataFrame([(40.001, -73.001, "00001"), (40.002, -72.998, "00002")], MAPPING_SCHEMA)
    staged = stage_readings(readings, mapping).collect()
    assert sorted((r.value, r.postal_code) for r in staged) == [(4.0, "00001"), (4.0, "00002")]


def test_backfill_takes_smallest_code_of_cell_and_keeps_own_codes(spark):
    readings = spark.createDataFrame([reading(value=1.0), reading(value=2.0, code="99999"),
                                      reading(value=3.0, lat=None)], RAW_SCHEMA)
    mapping = spark.createDataFrame([(40.001, -73.001, "00102"), (40.002, -73.002, "00101")], MAPPING_SCHEMA)
    got = sorted((r.value, r.postal_code) for r in backfill_postal_codes(readings, mapping).collect())
    assert got == [(1.0, "00101"), (2.0, "99999"), (3.0, None)]


def test_summary_counts_rows_and_averages_values(spark):
    staged = spark.createDataFrame([reading("light", v) for v in (1.0, 3.0, None)], RAW_SCHEMA).drop("loaded_at")
    row = last_reported(staged).first()
    assert (row.total_sensors, row.avg_value) == (3, 2.0)


def test_temperature_range_check_edges(spark):
    staged = spark.createDataFrame([reading("temperature", v) for v in (19.99, 20.0, 100.0, 100.01, None)],
                                   RAW_SCHEMA).drop("loaded_at")
    assert sorted(r.value for r in temperature_out_of_range(staged).collect()) == [19.99, 100.01]


def test_summary_orders_by_count_then_type_with_null_last(spark):
    rows = [reading(t, 1.0) for t in ("b", "a", None, "c", "c")]
    staged = spark.createDataFrame(rows, RAW_SCHEMA).drop("loaded_at")
    assert [r.sensor_type for r in last_reported(staged).collect()] == ["c", "a", "b", None]


def test_batch_stamp_labels(spark):
    from roomwise.functions.columns import batch_stamp
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 7, 5, 9, 250000),)], "t timestamp_ntz")
    row = df.select(batch_stamp("t").alias("a"), batch_stamp("t", by_epoch_second=True).alias("b")).first()
    assert (row.a, row.b) == ("20260301_070509", "1772348709")


def test_wide_files_read_back_with_name_and_position(spark, tmp_path):
    from roomwise.schemas import WIDE_FILE_SCHEMA
    from roomwise.sources.files import read_wide_files
    rows = [(T0, "s1", "temperature", None, 21.5, 40.0, None, None, None, "OK"),
            (T0, "s2", "motion", None, None, None, None, None, None, "BAD")]
    spark.createDataFrame(rows, WIDE_FILE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landed"))
    got = read_wide_files(spark, str(tmp_path / "landed")).orderBy("file_row").collect()
    assert [r.file_row for r in got] == [0, 1] and got[0].source_file.endswith(".parquet")
    assert got[1].anomaly_status == "BAD" and got[0].temperature == 21.5
