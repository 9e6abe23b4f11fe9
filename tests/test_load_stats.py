"""Statistics merged from loads equal those of all readings, whatever the order of the loads."""

import pytest
from pyspark.sql import functions as F

from roomwise.plans.load_stats import (ANOMALY_STATS_INCREMENTAL_SQL, anomaly_stats_incremental, read_statistics,
                                       statistics_table, take_in_loads)
from roomwise.plans.marts import staged_type_stats
from support import assert_same_rows, duckdb_rows, spark_rows, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statistics_match_a_scan_of_all_loads(spark, folder):
    d = tables_dir(folder)
    got = anomaly_stats_incremental(spark, d)
    assert_same_rows(spark_rows(got), duckdb_rows(d, ANOMALY_STATS_INCREMENTAL_SQL))
    last = got.agg(F.max("load_day")).first()[0]
    assert_same_rows(spark_rows(got.where(F.col("load_day") == F.lit(last)).select(
        "sensor_type", "avg_value", "stddev_value", "n_values")), spark_rows(staged_type_stats(spark, d)))


def test_order_and_repeats_of_loads_do_not_matter(spark, tmp_path):
    d = tables_dir("odd")
    readings, mapping = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("sensor_readings", "postal_points"))
    cuts = ["2026-03-09", "2026-03-17"]
    day = F.to_date("loaded_at")
    parts = [day < cuts[0], (day >= cuts[0]) & (day < cuts[1]), day >= cuts[1]]
    table = statistics_table(spark, str(tmp_path / "t"))
    for part in (2, 0, 1, 0):
        take_in_loads(table, readings.where(parts[part]), mapping)
    assert_same_rows(spark_rows(read_statistics(table)), spark_rows(anomaly_stats_incremental(spark, d)))


def test_large_equal_and_missing_values(spark):
    import datetime as dt

    from roomwise.operators.load_stats import load_stats, stats_so_far

    days = [dt.date(2026, 3, i) for i in (1, 2, 3)]
    rows = [(days[0], "big", 1e9 + 1), (days[1], "big", 1e9 + 2), (days[1], "same", 0.1), (days[2], "same", 0.1),
            (days[2], "same", 0.1), (days[0], None, None), (days[2], None, 4.0)]
    got = stats_so_far(load_stats(spark.createDataFrame(rows, "load_day date, sensor_type string, value double")))
    found = {(r.load_day.day, r.sensor_type): (r.n_values, r.avg_value, r.stddev_value) for r in got.collect()}
    assert found == {(1, "big"): (1, 1e9 + 1, None), (2, "big"): (2, 1e9 + 1.5, pytest.approx(0.5 ** 0.5)),
                     (3, "big"): (2, 1e9 + 1.5, pytest.approx(0.5 ** 0.5)), (2, "same"): (1, 0.1, None),
                     (3, "same"): (3, 0.1, 0.0), (1, None): (0, None, None), (2, None): (0, None, None),
                     (3, None): (1, 4.0, None)}
