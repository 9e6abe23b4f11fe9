"""Vector records: JSONL loading, validation, upserts and cosine similarity search.

A vector table has ``id STRING, values ARRAY<DOUBLE>, metadata MAP<STRING,STRING>``
with one row per id.  Search is an exact distributed scan: the search
vectors (in slices of bounded size) travel to every task, each task keeps
only its ``k`` best matches per search, and a final ranking over those few
candidates picks the answer.  No query x vector cross join is materialised.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwise.functions.messages import is_number, is_object, kind, parsed

VECTOR_DIMENSION = 3
# Searches scored together in a task; more of them are answered slice by slice.
SLICE_SEARCHES = 1_000

LINE_KEY = ["source_file", "line_no"]


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Each JSONL line with its reason for rejection (NULL when valid) and its parsed record.

    Reasons, first that applies: ``invalid_json`` (blank, truncated or not an
    object after trimming), ``missing_id`` (ID absent or not a string),
    ``bad_values`` (STREAM_VALUES absent, null, not an array, or holding a
    null or non-number), ``bad_metadata`` (METADATA present but not an
    object), ``wrong_dimension`` (not exactly three values).
    """
    v = F.explode(F.array(parsed(F.regexp_replace("line", r"^\s+|\s+$", ""))))
    records = lines.select(*LINE_KEY, v.alias("_v"))
    vid = F.try_variant_get("_v", "$.ID", "variant")
    vals = F.try_variant_get("_v", "$.STREAM_VALUES", "variant")
    items = F.try_variant_get("_v", "$.STREAM_VALUES", "array<variant>")
    meta = F.try_variant_get("_v", "$.METADATA", "variant")
    values_ok = (F.coalesce(kind(vals).startswith("ARRAY"), F.lit(False))
                 & F.coalesce(F.forall(items, lambda x: is_number(x)), F.lit(False)))
    reason = (F.when(F.col("_v").isNull() | ~is_object(F.col("_v")), F.lit("invalid_json"))
              .when(F.coalesce(kind(vid) != F.lit("STRING"), F.lit(True)), F.lit("missing_id"))
              .when(~values_ok, F.lit("bad_values"))
              .when(meta.isNotNull() & ~is_object(meta), F.lit("bad_metadata"))
              .when(F.size(items) != F.lit(VECTOR_DIMENSION), F.lit("wrong_dimension")))
    empty = F.create_map().cast("map<string,string>")
    return records.select(
        *LINE_KEY, reason.alias("reason"),
        F.try_variant_get("_v", "$.ID", "string").alias("id"),
        F.try_variant_get("_v", "$.STREAM_VALUES", "array<double>").alias("values"),
        F.coalesce(F.try_variant_get("_v", "$.METADATA", "map<string,string>"), empty).alias("metadata"),
        F.size(items).alias("dimension"))


def line_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*LINE_KEY, "id", "values", "metadata")


def dimension_report(parsed: DataFrame, dimension: int = VECTOR_DIMENSION) -> DataFrame:
    """Lines valid in every respect but length, counted per length, and whether it matches the table."""
    return (parsed.filter(F.col("reason").isNull() | (F.col("reason") == F.lit("wrong_dimension")))
            .groupBy(F.col("dimension").cast("int").alias("dimension"))
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("matches", F.col("dimension") == F.lit(dimension)))


def last_per_id(records: DataFrame, order: list[str]) -> DataFrame:
    """One row per id: the record that comes last in ``order``."""
    return (records.groupBy("id")
            .agg(F.max_by(F.struct("values", "metadata"), F.struct(*order)).alias("r"))
            .select("id", "r.values", "r.metadata"))


def logged_versions(log: DataFrame) -> DataFrame:
    """Rows of a streamed vector log with the version that decides which row of an id is the newest.

    The newest row has the latest publish time, then the larger Kafka partition, then
    the larger offset.  Null metadata fields are left out.
    """
    fields = log.schema["metadata"].dataType.names
    metadata = F.map_filter(F.create_map(*(x for f in fields for x in (F.lit(f), F.col(f"metadata.{f}")))),
                            lambda k, v: v.isNotNull())
    return log.select("id", "values", F.when(F.col("metadata").isNull(), F.create_map().cast("map<string,string>"))
                      .otherwise(metadata).alias("metadata"),
                      F.struct("published_at", "kafka_partition", "kafka_offset").alias("version"))


def compact_log(log: DataFrame) -> DataFrame:
    """A streamed vector log as one row per id, with the version that later log rows are compared with.

    ``log_rows`` counts the id's log rows, repeats included.  Rows are reduced before
    the shuffle, so an id with very many versions is no hot spot.
    """
    return (logged_versions(log).groupBy("id")
            .agg(F.max_by(F.struct("values", "metadata"), "version").alias("v"),
                 F.max("version").alias("version"), F.count(F.lit(1)).alias("log_rows"))
            .select("id", "v.values", "v.metadata", "version", "log_rows"))


def upsert(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Insert or replace ``batch`` rows by id (the batch holds one row per id)."""
    if table is None:
        return batch
    return table.join(batch.select("id"), "id", "left_anti").unionByName(batch)


def with_norm(vectors: DataFrame, column: str = "values") -> DataFrame:
    return vectors.withColumn("_norm", F.sqrt(F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x * x)))


def _search_slices(searches: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All search vectors as (ids, matrix) slices of about ``size`` rows, so that a score matrix fits in a task."""
    slices = max(1, -(-searches.count() // size))
    for i in range(slices):
        rows = (searches.filter(F.pmod(F.xxhash64("request_id"), F.lit(slices)) == F.lit(i))
                .select("request_id", "vector").collect())
        if rows:
            yield (np.array([r.request_id for r in rows], dtype=np.int64),
                   np.array([list(r.vector) for r in rows], dtype=np.float64).reshape(len(rows), -1))


CANDIDATE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("meta_json", T.StringType()),
])


def _partition_top_k(request_ids: np.ndarray, queries: np.ndarray, k: int, lists: list[set] | None):
    """A mapInPandas function keeping, per search, the k best vectors of one partition.

    Vectors of zero norm are skipped; norms and scores are computed with numpy
    over whole Arrow batches.  Everything the executors run is defined inside
    this function, so it ships by value and needs no import of this package.
    """
    qnorm = np.sqrt((queries * queries).sum(axis=1))

    def scores_of(vals: np.ndarray) -> np.ndarray:
        """Dot products with every query, shape (rows, queries), summed left to right as SQL engines do."""
        dots = np.zeros((vals.shape[0], queries.shape[0]))
        for c in range(vals.shape[1]):
            dots += vals[:, c:c + 1] * queries[None, :, c]
        return dots

    def run(batches):
        best = [pd.DataFrame(columns=["id", "score", "meta_json"]) for _ in range(len(request_ids))]
        for pdf in batches:
            if pdf.empty:
                continue
            vals = np.vstack(pdf["values"].to_numpy()).astype(np.float64)
            vnorm = np.sqrt((vals * vals).sum(axis=1))
            nonzero = vnorm > 0
            with np.errstate(divide="ignore", invalid="ignore"):
                scores = scores_of(vals) / (vnorm[:, None] * qnorm[None, :])
            ids, metas = pdf["id"].to_numpy(), pdf["meta_json"].to_numpy()
            for j in range(len(request_ids)):
                keep = nonzero
                if lists is not None:
                    keep = keep & pdf["_list"].isin(lists[j]).to_numpy()
                if not keep.any():
                    continue
                cand = pd.DataFrame({"id": ids[keep], "score": scores[keep, j], "meta_json": metas[keep]})
                merged = pd.concat([best[j], cand], ignore_index=True) if len(best[j]) else cand
                best[j] = merged.sort_values(["score", "id"], ascending=[False, True], kind="mergesort").head(k)
        out = [b.assign(request_id=int(rid)) for rid, b in zip(request_ids, best) if len(b)]
        if out:
            yield pd.concat(out, ignore_index=True)[["request_id", "id", "score", "meta_json"]]
    return run


def _rank(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy(F.desc("score"), F.asc("id"))
    return (candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(k))
            .select("request_id", F.col("rank").cast("int").alias("rank"), "id", "score",
                    F.from_json("meta_json", "map<string,string>").alias("metadata")))


def usable_searches(searches: DataFrame, dimension: int) -> DataFrame:
    """Search vectors of the right length and non-zero norm."""
    s = with_norm(searches.filter(F.col("vector").isNotNull() & (F.size("vector") == F.lit(dimension))), "vector")
    return s.filter(F.col("_norm") > 0).select("request_id", F.col("vector").cast("array<double>").alias("vector"))


def cosine_top_k(vectors: DataFrame, searches: DataFrame, k: int = 5, dimension: int = VECTOR_DIMENSION,
                 slice_searches: int = SLICE_SEARCHES) -> DataFrame:
    """For each search (``request_id``, ``vector``), the ``k`` most cosine-similar table vectors.

    Ties go to the smaller id; table vectors of zero norm are left out.
    """
    table = (vectors.filter(F.size("values") == F.lit(dimension))
             .select("id", "values", F.to_json("metadata").alias("meta_json")))
    found = [table.mapInPandas(_partition_top_k(ids, queries, k, None), CANDIDATE_SCHEMA)
             for ids, queries in _search_slices(usable_searches(searches, dimension), slice_searches)]
    return _rank(_union(table, found), k)


def _union(table: DataFrame, found: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, found, table.sparkSession.createDataFrame([], CANDIDATE_SCHEMA))


def approx_cosine_top_k(vectors: DataFrame, searches: DataFrame, k: int = 5, n_lists: int = 32,
                        n_probe: int = 6, dimension: int = VECTOR_DIMENSION, seed: int = 7,
                        slice_searches: int = SLICE_SEARCHES, max_iter: int = 8) -> DataFrame:
    """Approximate top ``k`` by cosine with an inverted-file index over unit vectors.

    K-means splits the unit vectors into ``n_lists`` lists; each search
    scores only the vectors of its ``n_probe`` nearest lists, exactly.  More
    probes raise recall and cost.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    table = (with_norm(vectors).filter((F.size("values") == F.lit(dimension)) & (F.col("_norm") > 0))
             .select("id", "values", "_norm", F.to_json("metadata").alias("meta_json")))
    unit = table.withColumn("features", array_to_vector(F.transform("values", lambda x: x / F.col("_norm"))))
    model = KMeans(k=n_lists, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="_list").fit(unit)
    centers = np.array([c for c in model.clusterCenters()])
    indexed = model.transform(unit).drop("features")
    found = []
    for ids, queries in _search_slices(usable_searches(searches, dimension), slice_searches):
        unit_q = queries / np.sqrt((queries * queries).sum(axis=1))[:, None]
        nearest = np.argsort(-(unit_q @ centers.T), axis=1)[:, :n_probe]
        lists = [set(int(c) for c in row) for row in nearest]
        found.append(indexed.mapInPandas(_partition_top_k(ids, queries, k, lists), CANDIDATE_SCHEMA))
    return _rank(_union(table, found), k).drop("metadata")
