"""The stored cube, the isolation forest and the silence forecast."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from roomwise.operators.cube import activity_cube, drill_down
from roomwise.operators.silence import fit_hazard, sensor_days, with_hazard
from roomwise.plans import places
from roomwise.schemas import RAW_SCHEMA
from support import tables_dir


def test_any_range_of_days_comes_from_the_stored_cube(spark, tmp_path):
    raw = spark.read.parquet(f"{tables_dir('sf0.01')}/sensor_readings.parquet")
    activity_cube(raw).write.parquet(str(tmp_path / "cube"))
    week = lambda c: (c >= dt.date(2026, 3, 5)) & (c < dt.date(2026, 3, 12))
    got = drill_down(spark.read.parquet(str(tmp_path / "cube")), ["type"], week(F.col("day"))).collect()
    want = {r.sensor_type: (r.n, r.s) for r in raw.where(week(F.to_date("timestamp"))).groupBy("sensor_type").agg(
        F.count("*").alias("n"), F.count_distinct("sensor_id").alias("s")).collect()}
    assert {r.sensor_type: r.readings for r in got} == {k: n for k, (n, _) in want.items()}
    assert all(abs(r.sensors - want[r.sensor_type][1]) <= max(1, 0.05 * want[r.sensor_type][1]) for r in got)


def test_silence_forecast_beats_the_average_rate_on_later_days(spark):
    days = sensor_days(spark.read.parquet(f"{tables_dir('sf0.1')}/sensor_readings.parquet")).cache()
    earlier, later = (days.where(F.col("went_silent").isNotNull() & part)
                      for part in (F.col("day") < "2026-03-18", F.col("day") >= "2026-03-18"))
    rate = earlier.agg(F.avg("went_silent")).first()[0]
    rows = with_hazard(later, fit_hazard(earlier)).select("went_silent", "hazard").collect()
    loss = lambda p, y: -math.log(p if y else 1 - p)
    assert sum(loss(p, y) for y, p in rows) < 0.95 * sum(loss(rate, y) for y, _ in rows)


def test_silence_is_censored_on_the_last_day(spark):
    at = lambda sensor, day: (sensor, "motion", 1.0, dt.datetime(2026, 3, day, 12), *[None] * 12, dt.datetime(2026, 3, day, 12))
    rows = [at("a", 1), at("a", 2), at("a", 5), at("b", 1), at("b", 5), at("c", 3)]
    got = {(r.sensor_id, r.day.day): r.went_silent for r in sensor_days(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert got == {("a", 1): 0, ("a", 2): 1, ("a", 5): None, ("b", 1): 1, ("b", 5): None, ("c", 3): 1}
