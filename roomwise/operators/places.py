"""Place enrichment: city and state from metro boxes, weather by place and hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwise.functions.columns import hour_start, is_unknown_place
from roomwise.operators.joins import bounded_broadcast

MAX_BROADCAST_BOXES = 100_000
MAX_BROADCAST_WEATHER_ROWS = 1_000_000


def _inside(lat: Column, lon: Column, box) -> Column:
    """Point inside a box whose bounds (inclusive) are ``box["lat_min"]`` and so on."""
    return ((box["lat_min"] <= lat) & (lat <= box["lat_max"])
            & (box["lon_min"] <= lon) & (lon <= box["lon_max"]))


def _in_cells(boxes: DataFrame) -> DataFrame:
    """Each box once for every whole-degree cell it touches."""
    span = lambda low, high: F.explode(F.sequence(F.floor(low).cast("long"), F.floor(high).cast("long")))
    return boxes.withColumn("cell_lat", span("lat_min", "lat_max")).withColumn("cell_lon", span("lon_min", "lon_max"))


def boxes_with_precedence(boxes: DataFrame) -> DataFrame:
    """Each box with the bounds of the overlapping boxes that win over it (smaller area_id).

    A point takes the first box containing it in area_id order; carrying the
    overlapping winners with each box lets one join decide that without
    grouping the readings afterwards.  Boxes that overlap share a cell, so they
    meet in an equi-join.
    """
    b = boxes.select("area_id", "city", "state", "lat_min", "lat_max", "lon_min", "lon_max")
    w = _in_cells(b).select("cell_lat", "cell_lon", F.col("area_id").alias("w_area_id"),
                            F.struct("lat_min", "lat_max", "lon_min", "lon_max").alias("w"))
    overlaps = ((F.col("w_area_id") < F.col("area_id"))
                & (F.col("w.lat_min") <= F.col("lat_max")) & (F.col("w.lat_max") >= F.col("lat_min"))
                & (F.col("w.lon_min") <= F.col("lon_max")) & (F.col("w.lon_max") >= F.col("lon_min")))
    winners = (_in_cells(b).join(w, ["cell_lat", "cell_lon"]).filter(overlaps)
               .groupBy("area_id").agg(F.collect_set("w").alias("winners")))
    return b.join(winners, "area_id", "left").withColumn("winners", F.coalesce("winners", F.array()))


def fill_city_state(readings: DataFrame, boxes: DataFrame) -> DataFrame:
    """Fill unknown city and state from the metro box containing each reading's point.

    A city is unknown when NULL or 'unknown' after trimming, ignoring case.
    Rows that name a city, lie in no box or lack coordinates are unchanged.
    Readings and boxes meet in an equi-join on whole-degree cells.  A small,
    size-checked set of boxes is broadcast, so that the readings are not shuffled.
    """
    b = _in_cells(boxes_with_precedence(boxes)).select(
        F.col("city").alias("_box_city"), F.col("state").alias("_box_state"),
        "lat_min", "lat_max", "lon_min", "lon_max", "winners",
        F.col("cell_lat").alias("_cell_lat"), F.col("cell_lon").alias("_cell_lon"))
    b = bounded_broadcast(b, MAX_BROADCAST_BOXES)
    lat, lon = F.col("latitude"), F.col("longitude")
    fill = is_unknown_place("city") & lat.isNotNull() & lon.isNotNull()
    # Readings that need no box get keys of their own beyond all cells, which spreads them in a shuffle.
    marked = (readings.withColumn("_lat", F.when(fill, F.floor(lat)).otherwise(
        1000 + F.pmod(F.xxhash64("sensor_id", "timestamp"), F.lit(1_000_000))).cast("long"))
        .withColumn("_lon", F.when(fill, F.floor(lon)).cast("long")))
    marked = marked.withColumn("_lon", F.coalesce("_lon", F.lit(0)))
    bounds = {c: F.col(f"_b.{c}") for c in ("lat_min", "lat_max", "lon_min", "lon_max")}
    cond = ((F.col("_lat") == F.col("_b._cell_lat")) & (F.col("_lon") == F.col("_b._cell_lon"))
            & _inside(lat, lon, bounds) & ~F.exists(F.col("_b.winners"), lambda w: _inside(lat, lon, w)))
    joined = marked.join(b.alias("_b"), cond, "left")
    filled = F.col("_box_city").isNotNull()
    return joined.select(*[
        F.when(filled, F.col("_box_city")).otherwise(F.col("city")).alias("city") if c == "city"
        else F.when(filled, F.col("_box_state")).otherwise(F.col("state")).alias("state") if c == "state"
        else F.col(c) for c in readings.columns])


def add_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Set ``weather_conditions`` from the weather row of the same city, state and hour.

    Repeated weather rows are identical and collapse to one, so the row count
    is unchanged; readings without a match get NULL.
    """
    w = (weather.select("city", "state", "hour_start", "conditions").dropDuplicates(["city", "state", "hour_start"])
         .select(F.col("city").alias("_w_city"), F.col("state").alias("_w_state"),
                 F.col("hour_start").alias("_w_hour"), F.col("conditions").alias("_w_conditions")))
    w = bounded_broadcast(w, MAX_BROADCAST_WEATHER_ROWS)
    r = readings.withColumn("_hour", hour_start("timestamp"))
    cond = ((r["city"] == w["_w_city"]) & (r["state"] == w["_w_state"]) & (r["_hour"] == w["_w_hour"]))
    joined = r.join(w, cond, "left")
    return joined.select(*[F.col("_w_conditions").alias(c) if c == "weather_conditions" else F.col(c)
                           for c in readings.columns])


def add_latest_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Set ``weather_conditions`` and ``weather_hour`` from the latest weather row of the reading's place.

    Later weather is never used; a place without any so far gives NULL.  Weather rows
    fill the hours until the next one, so that readings find theirs in an equi-join on
    place and hour.  Each hour carries its own rows and the last one before it.  Readings
    after the last hour look there.
    """
    row = F.struct(F.col("hour_start").alias("since"), "conditions")
    hours = (weather.where(F.col("city").isNotNull() & F.col("state").isNotNull())
             .groupBy("city", "state", hour_start("hour_start").alias("hour"))
             .agg(F.array_sort(F.collect_set(row)).alias("rows")))
    end = hours.agg(F.max("hour")).first()[0]
    order = Window.partitionBy("city", "state").orderBy("hour")
    step = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(F.lead("hour").over(order) - step, F.lit(end).cast("timestamp_ntz"))
    known = (hours.withColumn("before", F.lag("rows").over(order)).withColumn("until", until)
             .select("city", "state", F.col("hour").alias("first"), "rows",
                     F.slice(F.coalesce("before", F.array().cast(hours.schema["rows"].dataType)), -1, 1).alias("before"),
                     F.explode(F.sequence("hour", "until", step)).alias("hour"))
             .select(F.col("city").alias("_city"), F.col("state").alias("_state"), F.col("hour").alias("_hour"),
                     F.when(F.col("hour") == F.col("first"), F.concat("before", "rows")).otherwise(F.slice("rows", -1, 1))
                     .alias("_weather")))
    known = bounded_broadcast(known, MAX_BROADCAST_WEATHER_ROWS)
    at = F.least(hour_start("timestamp"), F.lit(end).cast("timestamp_ntz")).alias("_at")
    joined = readings.select("*", at).join(known, (F.col("city") == F.col("_city")) & (F.col("state") == F.col("_state"))
                                           & (F.col("_at") == F.col("_hour")), "left")
    latest = F.try_element_at(F.filter("_weather", lambda w: w["since"] <= F.col("timestamp")), F.lit(-1))
    return (joined.withColumn("_latest", latest)
            .select(*[F.col("_latest.conditions").alias(c) if c == "weather_conditions" else F.col(c)
                      for c in readings.columns], F.col("_latest.since").alias("weather_hour")))


def known_places(readings: DataFrame) -> DataFrame:
    """Distinct (city, state) pairs whose city is known, exactly as stored."""
    return (readings.filter(~is_unknown_place("city")).select("city", "state").distinct())


def energy_against_place(readings: DataFrame) -> DataFrame:
    """Each sensor's energy use against what its city uses at the same hour of day in the same weather.

    Takes air-conditioning readings with their place and weather filled.  A reading's
    expected use is the mean of its city, state, weather and hour.  Uses are added up per
    sensor and circumstances first, so the shuffles carry sums, however many readings a
    sensor has.  ``ratio`` is null where nothing was expected.
    """
    place = ["city", "state", "weather_conditions", "hour"]
    sums = (readings.withColumn("hour", F.hour("timestamp")).groupBy("sensor_id", *place)
            .agg(F.count("*").alias("n"), F.sum("energy_usage").alias("used")))
    means = sums.groupBy(*place).agg((F.sum("used") / F.sum("n")).alias("mean"))
    means = means.select("mean", *(F.col(c).alias(f"_{c}") for c in place))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place))
    expected = F.sum(F.col("n") * F.col("mean"))
    return sums.join(means, same).groupBy("sensor_id", "city", "state").agg(
        F.sum("n").alias("readings"), F.sum("used").alias("energy"), expected.alias("expected_energy")).withColumn(
        "ratio", F.try_divide("energy", "expected_energy"))
