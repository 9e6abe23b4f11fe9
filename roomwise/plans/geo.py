"""Postal-code enrichment jobs: candidates, nearest centroids, geocoder answers, backfill, rounds."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwise.operators.geo import (backfill_postal_codes, extract_postal_codes, geocode_candidates,
                                    mapping_from_answers, nearest_centroid, resolve_candidates,
                                    uncoded_points)
from roomwise.operators.staging import CELL_KEYS, with_cell
from roomwise.plans.sql_fragments import cell_sql, haversine_sql
from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.tables import read_table

CANDIDATE_LIMIT = 30
MAX_KM = 1.5

GEOCODE_CANDIDATES_SQL = f"""
SELECT r.latitude, r.longitude
FROM (SELECT latitude, longitude, {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon
      FROM sensor_readings WHERE postal_code IS NULL) r
LEFT JOIN (SELECT {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon FROM postal_points) p
  ON r.cell_lat = p.cell_lat AND r.cell_lon = p.cell_lon
ORDER BY r.latitude ASC NULLS LAST, r.longitude ASC NULLS LAST
LIMIT {CANDIDATE_LIMIT}"""


def _nearest_sql(points: str) -> str:
    return f"""(SELECT latitude, longitude, postal_code, distance_km FROM (
  SELECT p.latitude, p.longitude, c.postal_code,
         {haversine_sql('p.latitude', 'p.longitude', 'c.latitude', 'c.longitude')} AS distance_km,
         row_number() OVER (PARTITION BY p.latitude, p.longitude
                            ORDER BY {haversine_sql('p.latitude', 'p.longitude', 'c.latitude', 'c.longitude')},
                                     c.postal_code) AS rn
  FROM ({points}) p, postal_centroids c) WHERE rn = 1 AND distance_km <= {MAX_KM})"""


REVERSE_GEOCODE_NEAREST_SQL = "SELECT * FROM " + _nearest_sql(
    "SELECT DISTINCT latitude, longitude FROM sensor_readings "
    "WHERE postal_code IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")

POSTAL_ENRICHMENT_RUN_SQL = f"""
WITH cand AS ({GEOCODE_CANDIDATES_SQL})
SELECT cand.latitude, cand.longitude, n.postal_code FROM cand JOIN {_nearest_sql(
    "SELECT DISTINCT latitude, longitude FROM cand WHERE latitude IS NOT NULL AND longitude IS NOT NULL")} n
  ON cand.latitude = n.latitude AND cand.longitude = n.longitude"""

EXTRACT_POSTAL_CODE_SQL = """
SELECT request_id, latitude, longitude, json_extract_string(body, '$.addresses[0].postalCode') AS postal_code
FROM geocode_responses
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.addresses[0].postalCode') = 'VARCHAR'
  AND json_extract_string(body, '$.addresses[0].postalCode') <> ''"""

POSTAL_MAPPING_FROM_RESPONSES_SQL = f"""
SELECT latitude, longitude, postal_code FROM (
  SELECT latitude, longitude, postal_code,
         row_number() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM geocode_responses g JOIN ({EXTRACT_POSTAL_CODE_SQL}) e USING (request_id, latitude, longitude)
) WHERE rn = 1"""

POSTAL_BACKFILL_SQL = f"""
SELECT r.sensor_id, r.sensor_type, r.value, r."timestamp", r.latitude, r.longitude, r.city, r.state,
       r.device_model, r.manufacturer, r.firmware_version, r.energy_usage, r.weather_conditions, r.duration,
       r.severity, coalesce(r.postal_code, m.code) AS postal_code, r.loaded_at
FROM (SELECT *, {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon FROM sensor_readings) r
LEFT JOIN (SELECT {cell_sql('latitude')} AS cell_lat, {cell_sql('longitude')} AS cell_lon, min(postal_code) AS code
           FROM postal_points GROUP BY 1, 2) m
  ON r.cell_lat = m.cell_lat AND r.cell_lon = m.cell_lon"""

ROUND_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("postal_code", T.StringType()),
])


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "sensor_readings")


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next 30 reading coordinates to send to the geocoder."""
    return geocode_candidates(_readings(spark, tables_dir), read_table(spark, tables_dir, "postal_points"),
                              CANDIDATE_LIMIT)


def reverse_geocode_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uncoded reading location resolved to the nearest centroid within 1.5 km."""
    return nearest_centroid(uncoded_points(_readings(spark, tables_dir)),
                            read_table(spark, tables_dir, "postal_centroids"), MAX_KM)


def extract_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal codes read from stored geocoder answers; failed or empty answers dropped."""
    return extract_postal_codes(read_table(spark, tables_dir, "geocode_responses")).drop("fetched_at")


def postal_mapping_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping rows from geocoder answers, the latest usable answer per point."""
    return mapping_from_answers(extract_postal_codes(read_table(spark, tables_dir, "geocode_responses")))


def postal_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with NULL postal codes filled per cell, written to a new table and read back."""
    out = fresh_folder(spark, "readings_backfilled")
    backfill_postal_codes(_readings(spark, tables_dir), read_table(spark, tables_dir, "postal_points")) \
        .write.parquet(out)
    return spark.read.parquet(out)


def enrichment_round(spark: SparkSession, readings: DataFrame, mapping_path: str, centroids: DataFrame,
                     out_dir: str, n: int = CANDIDATE_LIMIT, max_km: float = MAX_KM) -> DataFrame:
    """One hourly round: pick candidates, resolve them, grow the mapping, backfill the readings.

    Resolved rows (repeats kept) are appended to the mapping at
    ``mapping_path`` without de-duplication, and the readings are backfilled
    from the grown mapping into ``out_dir/readings_backfilled``.  When no
    candidate resolves, nothing is written.
    """
    mapping = spark.read.parquet(mapping_path)
    resolved = resolve_candidates(geocode_candidates(readings, mapping, n), centroids, max_km).checkpoint()
    if resolved.isEmpty():
        return resolved
    resolved.write.mode("append").parquet(mapping_path)
    backfill_postal_codes(readings, spark.read.parquet(mapping_path)).write.parquet(
        f"{out_dir}/readings_backfilled")
    return resolved


def _working_mapping(spark: SparkSession, tables_dir: str, run: str) -> str:
    path = f"{run}/postal_mapping"
    read_table(spark, tables_dir, "postal_points").write.parquet(path)
    return path


def postal_enrichment_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enrichment round over a working copy of the mapping; returns the appended rows."""
    readings = _readings(spark, tables_dir)
    run = fresh_folder(spark, "enrichment")
    return enrichment_round(spark, readings, _working_mapping(spark, tables_dir, run),
                            read_table(spark, tables_dir, "postal_centroids"), run)


def enrich_until_done(spark: SparkSession, readings: DataFrame, mapping_path: str, centroids: DataFrame,
                      out_dir: str, batch_size: int | None = None, max_km: float = MAX_KM) -> DataFrame:
    """Repeat rounds until no untried uncoded location is left, then backfill the readings once.

    A reading stays uncoded exactly while its grid cell has no mapping row,
    so the rounds work on the distinct uncoded points only, never on the
    readings: each round takes the points whose cell is still unmapped and
    that were not tried before (all of them, or the first ``batch_size`` by
    latitude and longitude), resolves them to the nearest centroid within
    ``max_km`` and appends the resolved points to the mapping.  Points,
    tried points and resolved rows are stored every round, which cuts the
    lineage.  Finally the readings are backfilled from the grown mapping into
    ``out_dir/readings_backfilled``.  Returns every appended row with its
    round number.
    """
    points_path, tried_path = f"{out_dir}/uncoded_points", f"{out_dir}/tried_points"
    with_cell(uncoded_points(readings)).write.parquet(points_path)
    resolved_path = f"{out_dir}/resolved_points"
    for k in count(1):
        mapped = with_cell(spark.read.parquet(mapping_path)).select(*CELL_KEYS).distinct()
        pending = spark.read.parquet(points_path).join(mapped, CELL_KEYS, "left_anti")
        if k > 1:
            pending = pending.join(spark.read.parquet(tried_path), ["latitude", "longitude"], "left_anti")
        pending = pending.select("latitude", "longitude")
        if batch_size:
            pending = pending.orderBy("latitude", "longitude").limit(batch_size)
        round_dir = f"{out_dir}/round-{k:04d}"
        pending.write.parquet(f"{round_dir}/points")
        pending = spark.read.parquet(f"{round_dir}/points")
        if pending.isEmpty():
            break
        pending.write.mode("append").parquet(tried_path)
        (nearest_centroid(pending, centroids, max_km)
         .select(F.lit(k).alias("round"), "latitude", "longitude", "postal_code")
         .write.mode("append").parquet(resolved_path))
        resolved = spark.read.schema(ROUND_SCHEMA).parquet(resolved_path).filter(F.col("round") == F.lit(k))
        if not resolved.isEmpty():
            resolved.drop("round").write.mode("append").parquet(mapping_path)
    backfill_postal_codes(readings, spark.read.parquet(mapping_path)).write.parquet(
        f"{out_dir}/readings_backfilled")
    if k == 1:
        return spark.createDataFrame([], ROUND_SCHEMA)
    return spark.read.schema(ROUND_SCHEMA).parquet(resolved_path)


def postal_enrichment_until_done(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment rounds until every resolvable uncoded location is mapped; rows added per round."""
    readings = _readings(spark, tables_dir)
    run = fresh_folder(spark, "enrichment")
    return enrich_until_done(spark, readings, _working_mapping(spark, tables_dir, run),
                             read_table(spark, tables_dir, "postal_centroids"), run)

