"""Postal-code enrichment: candidates, nearest-centroid lookup, geocoder answers, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.functions.columns import EARTH_RADIUS_KM, haversine_km, km_to_lat_degrees
from roomwise.functions.messages import parsed
from roomwise.operators.joins import bounded_broadcast
from roomwise.operators.staging import CELL_KEYS, with_cell

MAX_BROADCAST_CENTROIDS = 1_000_000
MAX_BROADCAST_CELLS = 2_000_000


def geocode_candidates(readings: DataFrame, mapping: DataFrame, n: int = 30) -> DataFrame:
    """The next ``n`` reading coordinates to geocode, as the hourly enrichment picks them.

    Every uncoded reading is left-joined to all mapping rows of its cell
    (mapped cells are not excluded), so a reading yields one row per mapping
    row in its cell, or one row when there is none.  Rows are ordered by
    latitude then longitude, NULLs last.  Because every joined row of a
    reading carries that reading's coordinates, the first ``n`` joined rows
    come from the first ``n`` readings: the limit is applied before the join,
    and only those readings meet the mapping.
    """
    order = [F.asc_nulls_last("latitude"), F.asc_nulls_last("longitude")]
    first = (readings.filter(F.col("postal_code").isNull()).select("latitude", "longitude")
             .orderBy(*order).limit(n))
    per_cell = with_cell(mapping).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("_points"))
    joined = with_cell(first).join(per_cell, CELL_KEYS, "left")
    repeats = F.least(F.coalesce(F.col("_points"), F.lit(1)), F.lit(n)).cast("int")
    return (joined.select("latitude", "longitude", F.explode(F.array_repeat(F.lit(1), repeats)).alias("_k"))
            .select("latitude", "longitude").orderBy(*order).limit(n))


def _bucket(x, size_deg: float):
    return F.floor(x / F.lit(size_deg)).cast("long")


def nearest_centroid(points: DataFrame, centroids: DataFrame, max_km: float = 1.5,
                     radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Nearest centroid within ``max_km`` of each distinct point, ties to the smaller code.

    Exact bucketed search: points fall in one square bucket of ``max_km``
    worth of latitude; each centroid is copied into every bucket its
    ``max_km`` circle touches (wider in longitude away from the equator).
    Any centroid within reach therefore shares the point's bucket, and the
    join is an equi-join on the bucket, followed by the exact haversine test.
    Points are expected to be distinct non-null ``latitude, longitude`` pairs.
    """
    size = km_to_lat_degrees(max_km, radius_km)
    c = centroids.select(F.col("postal_code").alias("_code"), F.col("latitude").alias("_clat"),
                         F.col("longitude").alias("_clon"))
    reach_lat = F.lit(size)
    cos_edge = F.cos(F.radians(F.least(F.abs(F.col("_clat")) + reach_lat, F.lit(89.999))))
    reach_lon = F.least(reach_lat / cos_edge, F.lit(180.0))
    # A circle that crosses the 180th meridian also counts from the other side.
    turns = F.filter(F.array(F.lit(0.0), F.lit(-360.0), F.lit(360.0)),
                     lambda t: (t == 0) | (F.abs(F.col("_clon") + t) <= F.lit(180.0) + reach_lon))
    c = c.withColumn("_turn", F.explode(turns)).withColumn("_clon", F.col("_clon") + F.col("_turn")).drop("_turn")
    c = (c.withColumn("_blat", F.explode(F.sequence(_bucket(F.col("_clat") - reach_lat, size),
                                                    _bucket(F.col("_clat") + reach_lat, size))))
          .withColumn("_blon", F.explode(F.sequence(_bucket(F.col("_clon") - reach_lon, size),
                                                    _bucket(F.col("_clon") + reach_lon, size)))))
    c = bounded_broadcast(c, MAX_BROADCAST_CENTROIDS)
    p = points.select("latitude", "longitude",
                      _bucket(F.col("latitude"), size).alias("_blat"),
                      _bucket(F.col("longitude"), size).alias("_blon"))
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_clat"), F.col("_clon"), radius_km)
    near = (p.join(c, ["_blat", "_blon"], "inner")
            .select("latitude", "longitude", d.alias("distance_km"), "_code")
            .filter(F.col("distance_km") <= F.lit(max_km)))
    best = near.groupBy("latitude", "longitude").agg(
        F.min(F.struct("distance_km", "_code")).alias("_best"))
    return best.select("latitude", "longitude", F.col("_best._code").alias("postal_code"),
                       F.col("_best.distance_km").alias("distance_km"))


def uncoded_points(readings: DataFrame) -> DataFrame:
    """Distinct non-null coordinates of readings without a postal code."""
    return (readings.filter(F.col("postal_code").isNull() & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull())
            .select("latitude", "longitude").distinct())


def resolve_candidates(candidates: DataFrame, centroids: DataFrame, max_km: float = 1.5) -> DataFrame:
    """Resolve each candidate row (repeats kept) to its nearest centroid's code; unresolved rows drop."""
    points = candidates.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("latitude", "longitude").distinct()
    codes = nearest_centroid(points, centroids, max_km).select("latitude", "longitude", "postal_code")
    return candidates.join(codes, ["latitude", "longitude"], "inner").select("latitude", "longitude", "postal_code")


def extract_postal_codes(responses: DataFrame) -> DataFrame:
    """Postal code of the first address of each successful geocoder answer.

    Keeps status 200 whose body parses as a JSON object (strictly: duplicate
    keys or NaN fail) and whose first address has a non-empty string
    ``postalCode``, taken exactly as given.
    """
    body = parsed(F.col("body"))
    code = F.try_variant_get(body, "$.addresses[0].postalCode", "variant")
    answers = responses.filter(F.col("status") == F.lit(200)).select(
        "request_id", "latitude", "longitude", "fetched_at", code.alias("_code"),
        F.schema_of_variant(body).alias("_body_type"))
    text = F.variant_get(F.col("_code"), "$", "string")
    return (answers.filter(F.col("_body_type").startswith("OBJECT")
                          & (F.schema_of_variant("_code") == F.lit("STRING")) & (text != F.lit("")))
            .select("request_id", "latitude", "longitude", text.alias("postal_code"), "fetched_at"))


def mapping_from_answers(answers: DataFrame) -> DataFrame:
    """One mapping row per point: the code of its latest usable answer, ties to the larger request id."""
    return (answers.groupBy("latitude", "longitude")
            .agg(F.max_by("postal_code", F.struct("fetched_at", "request_id")).alias("postal_code")))


def backfill_postal_codes(readings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Fill NULL postal codes from the smallest mapped code of the reading's cell.

    Non-null codes are kept (even placeholders such as '99999'); every row,
    repeats included, comes out once.  The mapping is first reduced to one
    code per cell, so the join cannot multiply rows.
    """
    per_cell = (with_cell(mapping.filter(F.col("postal_code").isNotNull()))
                .groupBy(*CELL_KEYS).agg(F.min("postal_code").alias("_cell_code")))
    per_cell = bounded_broadcast(per_cell, MAX_BROADCAST_CELLS)
    joined = with_cell(readings).join(per_cell, CELL_KEYS, "left")
    return joined.select(*[F.coalesce(F.col("postal_code"), F.col("_cell_code")).alias("postal_code")
                           if c == "postal_code" else F.col(c) for c in readings.columns])

