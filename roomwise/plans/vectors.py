"""Vector jobs: JSONL loads, line reports, similarity search and sentence embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.operators.embedding import embed
from roomwise.operators.neighbours import neighbour_distances
from roomwise.operators.sentences import reading_sentences as sentences
from roomwise.operators.vectors import (VECTOR_DIMENSION, approx_cosine_top_k as approx_top_k, compact_log,
                                        cosine_top_k as exact_top_k, dimension_report, last_per_id,
                                        line_rejects, parse_vector_lines, upsert, valid_records)
from roomwise.session import ensure_utc, fresh_folder
from roomwise.sources.tables import read_table

_LINE = "regexp_replace(line, '^\\s+|\\s+$', '', 'g')"
_PARSED_LINES = f"""
parsed AS (
  SELECT source_file, line_no, line,
         CASE WHEN NOT json_valid({_LINE}) OR json_type({_LINE}) <> 'OBJECT' THEN 'invalid_json'
              WHEN coalesce(json_type({_LINE}, '$.ID'), '') <> 'VARCHAR' THEN 'missing_id'
              WHEN coalesce(json_type({_LINE}, '$.STREAM_VALUES'), '') <> 'ARRAY'
                   OR NOT coalesce(list_bool_and(list_transform(json_extract({_LINE}, '$.STREAM_VALUES[*]'),
                          lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))), true) THEN 'bad_values'
              WHEN json_type({_LINE}, '$.METADATA') IS NOT NULL
                   AND json_type({_LINE}, '$.METADATA') <> 'OBJECT' THEN 'bad_metadata'
              WHEN json_array_length({_LINE}, '$.STREAM_VALUES') <> 3 THEN 'wrong_dimension'
         END AS reason,
         json_array_length({_LINE}, '$.STREAM_VALUES') AS dimension
  FROM vector_lines)"""

VECTOR_LINE_REJECTS_SQL = f"WITH {_PARSED_LINES} SELECT source_file, line_no, reason FROM parsed WHERE reason IS NOT NULL"

VECTOR_DIMENSION_CHECK_SQL = f"""WITH {_PARSED_LINES}
SELECT CAST(dimension AS INTEGER) AS dimension, count(*) AS records, dimension = 3 AS matches
FROM parsed WHERE reason IS NULL OR reason = 'wrong_dimension' GROUP BY dimension"""

_VECTOR_TABLE = f"""
vector_table AS (
  SELECT id, values, metadata FROM (
    SELECT json_extract_string({_LINE}, '$.ID') AS id,
           CAST(json_extract({_LINE}, '$.STREAM_VALUES') AS DOUBLE[]) AS values,
           coalesce(CAST(json_extract({_LINE}, '$.METADATA') AS MAP(VARCHAR, VARCHAR)), MAP {{}}) AS metadata,
           row_number() OVER (PARTITION BY json_extract_string({_LINE}, '$.ID')
                              ORDER BY source_file DESC, line_no DESC) AS rn
    FROM parsed WHERE reason IS NULL) WHERE rn = 1)"""

VECTOR_JSONL_LOAD_SQL = f"WITH {_PARSED_LINES}, {_VECTOR_TABLE} SELECT * FROM vector_table"

COSINE_TOP_K_SQL = f"""WITH {_PARSED_LINES}, {_VECTOR_TABLE},
q AS (SELECT request_id, CAST(query_vector AS DOUBLE[]) AS v FROM search_requests
      WHERE query_vector IS NOT NULL AND len(query_vector) = 3
        AND sqrt(query_vector[1] * query_vector[1] + query_vector[2] * query_vector[2]
                 + query_vector[3] * query_vector[3]) > 0),
t AS (SELECT id, values AS v, metadata,
             sqrt(values[1] * values[1] + values[2] * values[2] + values[3] * values[3]) AS n
      FROM vector_table WHERE len(values) = 3),
scored AS (
  SELECT q.request_id, t.id, t.metadata,
         (t.v[1] * q.v[1] + t.v[2] * q.v[2] + t.v[3] * q.v[3])
         / (sqrt(q.v[1] * q.v[1] + q.v[2] * q.v[2] + q.v[3] * q.v[3]) * t.n) AS score
  FROM q, t WHERE t.n > 0)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, score, metadata FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id ASC) AS rank FROM scored)
WHERE rank <= 5"""

READING_SENTENCES_SQL = """
WITH e AS (
  SELECT *, CASE WHEN "timestamp" IS NULL THEN 'unknown'
                 ELSE CAST(epoch_us("timestamp") // 1000000 AS VARCHAR) || '.'
                      || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END AS epoch
  FROM sensor_readings)
SELECT coalesce(sensor_id, 'unknown') || '-' || epoch AS id,
       'Sensor ' || coalesce(sensor_id, 'unknown') || ' of type ' || coalesce(sensor_type, 'unknown')
       || ' located at latitude ' || coalesce(printf('%.6f', latitude), 'unknown')
       || ' and longitude ' || coalesce(printf('%.6f', longitude), 'unknown')
       || ' reported a value of ' || coalesce(printf('%.6f', value), 'unknown')
       || ' on timestamp ' || epoch || '.' AS text,
       map_from_entries(list_filter([
         {'k': 'sensor_id', 'v': sensor_id}, {'k': 'sensor_type', 'v': sensor_type}, {'k': 'city', 'v': city},
         {'k': 'state', 'v': state}, {'k': 'device_model', 'v': device_model},
         {'k': 'manufacturer', 'v': manufacturer}, {'k': 'firmware_version', 'v': firmware_version}],
         lambda x: x.v IS NOT NULL)) AS metadata
FROM e"""


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_vector_lines(read_table(spark, tables_dir, "vector_lines"))


def vector_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of vector files that cannot be loaded, with the first reason."""
    return line_rejects(_parsed(spark, tables_dir))


def vector_dimension_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per vector length, and whether each length matches the table's dimension of 3."""
    return dimension_report(_parsed(spark, tables_dir))


def jsonl_vector_table(parsed: DataFrame) -> DataFrame:
    """The vector table a load of these lines produces: the last valid line of each id."""
    return last_per_id(valid_records(parsed), ["source_file", "line_no"])


def load_vector_lines(spark: SparkSession, parsed: DataFrame, table_path: str, existing: str | None = None,
                      dimension: int = VECTOR_DIMENSION, rejects_path: str | None = None) -> DataFrame:
    """Upsert the valid lines into a vector table; report bad lines; refuse a load with no valid line.

    ``existing`` is the current version of the table, if any; a table of
    another dimension is refused rather than recreated.  The new version is
    written to ``table_path``.
    """
    parsed = parsed.persist()
    try:
        if valid_records(parsed).isEmpty():
            raise ValueError("no valid vector record in the input; nothing was written")
        current = None
        if existing:
            current = spark.read.parquet(existing)
            wrong = current.filter(F.size("values") != F.lit(dimension)).limit(1).count()
            if wrong:
                raise ValueError(f"the vector table holds vectors of another dimension than {dimension}")
        if rejects_path:
            line_rejects(parsed).write.parquet(rejects_path)
        upsert(current, jsonl_vector_table(parsed)).write.parquet(table_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(table_path)


def vector_jsonl_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the JSONL vector lines into a new vector table, reporting bad lines."""
    run = fresh_folder(spark, "vectors")
    return load_vector_lines(spark, _parsed(spark, tables_dir), f"{run}/table", rejects_path=f"{run}/rejects")


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests").select(
        "request_id", F.col("query_vector").alias("vector"))


def cosine_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored search vector, the five most cosine-similar vectors of the JSONL vector table."""
    return exact_top_k(jsonl_vector_table(_parsed(spark, tables_dir)), _searches(spark, tables_dir), k=5)


def approx_cosine_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate five nearest vectors by cosine per search vector, from an inverted-file index."""
    return approx_top_k(jsonl_vector_table(_parsed(spark, tables_dir)), _searches(spark, tables_dir), k=5)


def reading_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw reading as a sentence with its vector id and metadata."""
    ensure_utc(spark)
    return sentences(read_table(spark, tables_dir, "sensor_readings"))


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed the reading sentences (passages) in one batch job: id, text, metadata and embedding."""
    ensure_utc(spark)
    return embed(sentences(read_table(spark, tables_dir, "sensor_readings")))


def vector_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the streamed vector log into a stored snapshot with one row per id.

    The snapshot goes to a folder of its own, so readers of the log or of an earlier
    snapshot are never disturbed.  It keeps each row's version: rows logged later are
    resolved against it by the same rule.  ``log_rows`` adds up to the rows before.
    """
    ensure_utc(spark)
    path = f"{fresh_folder(spark, 'vector-snapshot')}/table"
    compact_log(read_table(spark, tables_dir, "vector_log")).write.parquet(path)
    return spark.read.parquet(path).select("id", "values", "metadata", "version.published_at", "log_rows")


def vector_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each vector of the JSONL vector table lies from its five nearest neighbours of the same sensor type."""
    table = jsonl_vector_table(_parsed(spark, tables_dir)).withColumn("sensor_type", F.col("metadata")["SENSOR_TYPE"])
    return neighbour_distances(table, "sensor_type")
