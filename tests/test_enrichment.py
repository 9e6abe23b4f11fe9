"""Enrichment rounds: termination, a fixed point, and agreement with the single-round job."""

import pytest
from pyspark.sql import functions as F

from roomwise.operators.geo import backfill_postal_codes, nearest_centroid, uncoded_points
from roomwise.operators.staging import with_cell
from roomwise.plans.geo import enrich_until_done
from roomwise.session import fresh_folder
from support import tables_dir


def _setup(spark, folder):
    d = tables_dir(folder)
    readings = spark.read.parquet(f"{d}/sensor_readings.parquet")
    centroids = spark.read.parquet(f"{d}/postal_centroids.parquet")
    run = fresh_folder(spark, "until-done-test")
    spark.read.parquet(f"{d}/postal_points.parquet").write.parquet(f"{run}/mapping")
    return readings, centroids, run


@pytest.mark.parametrize("batch_size", [None, 400])
def test_rounds_reach_a_fixed_point(spark, batch_size):
    readings, centroids, run = _setup(spark, "sf0.001")
    added = enrich_until_done(spark, readings, f"{run}/mapping", centroids, run, batch_size=batch_size)
    final = spark.read.parquet(f"{run}/readings_backfilled")
    assert final.count() == readings.count()
    # Nothing left to resolve: no uncoded point has a centroid within reach.
    left = nearest_centroid(uncoded_points(final), centroids, 1.5)
    assert left.count() == 0
    # Every appended point was uncoded and is the nearest centroid within reach.
    expect = {(r.latitude, r.longitude): r.postal_code
              for r in nearest_centroid(uncoded_points(readings), centroids, 1.5).collect()}
    for r in added.collect():
        assert expect[(r.latitude, r.longitude)] == r.postal_code


def test_all_at_once_adds_every_resolvable_point_of_an_unmapped_cell(spark):
    readings, centroids, run = _setup(spark, "sf0.001")
    mapping = spark.read.parquet(f"{run}/mapping")
    added = enrich_until_done(spark, readings, f"{run}/mapping", centroids, run)
    mapped = with_cell(mapping).select("cell_lat", "cell_lon").distinct()
    candidates = with_cell(uncoded_points(backfill_postal_codes(readings, mapping))) \
        .join(mapped, ["cell_lat", "cell_lon"], "left_anti")
    expected = nearest_centroid(candidates.select("latitude", "longitude"), centroids, 1.5)
    assert added.select("latitude", "longitude").distinct().count() == expected.count()
    assert set(added.select("round").distinct().toPandas()["round"]) == {1} or added.count() == 0
    assert added.filter(F.col("postal_code").isNull()).count() == 0


def test_latest_weather_bridges_gaps_and_never_looks_ahead(spark):
    import datetime as dt

    from roomwise.operators.places import add_latest_weather

    at = lambda day, hour, minute=0: dt.datetime(2026, 3, day, hour, minute)
    weather = [("A", "X", at(1, 3), "rain"), ("A", "X", at(1, 3), "rain"), ("A", "X", at(1, 5, 20), "sun"),
               ("A", "X", at(1, 5, 40), "fog"), ("A", "X", at(3, 0), "hail"), ("B", "X", at(4, 0), "snow"),
               ("C", None, at(1, 0), "never")]
    readings = [(i, city, state, at(*t), "old") for i, (city, state, t) in enumerate(
        (city, state, (day, hour, minute)) for city, state in (("A", "X"), ("B", "X"), ("A", "Y"), ("C", None), (None, "X"))
        for day in (1, 2, 3, 9) for hour in (0, 2, 3, 4, 5, 23) for minute in (0, 20, 30, 59))]
    got = add_latest_weather(
        spark.createDataFrame(readings, "id int, city string, state string, timestamp timestamp_ntz, weather_conditions string"),
        spark.createDataFrame(weather, "city string, state string, hour_start timestamp_ntz, conditions string")).collect()
    assert len(got) == len(readings)
    for r in got:
        past = [w for w in weather if w[0] == r.city and w[1] == r.state and r.state and w[2] <= r.timestamp]
        want = max(past, key=lambda w: w[2]) if past else (None,) * 4
        assert (r.weather_hour, r.weather_conditions) == want[2:]
