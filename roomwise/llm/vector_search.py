"""Exact top-k search by integer inner product with MaxScore pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwise.llm.common import saved
from roomwise.session import fresh_folder

SCALE = 256
# Vectors of one shard, queries that are multiplied with a shard together, and queries of one pass over the shards.
SHARD = 4096
QUERIES = 512
PASS = 16_384
# Vectors that give a first threshold, and the share of all bounds that terms may have to be optional.
SEEDS = 512
OPTIONAL = 0.04
PACK = "ids binary, weights binary, width int"


def quantised(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can take part, and their ``floor(256 * x)`` as rows; shorter vectors end in zeros."""
    lists = column.to_pylist() if column.null_count or column.flatten().null_count else None
    if lists is None:
        lengths = np.diff(column.offsets.to_numpy())
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        good = np.ones(len(column), bool)
    else:
        good = np.array([x is not None and None not in x for x in lists], bool)
        lists = [x if ok else [] for x, ok in zip(lists, good)]
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        values = np.fromiter((v for x in lists for v in x), np.float64, int(lengths.sum()))
    row = np.repeat(np.arange(len(lengths)), lengths)
    good[row[~np.isfinite(values)]] = False
    rows = np.zeros((len(lengths), int(lengths.max(initial=0))))
    rows[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(SCALE * values)
    return good, rows[good]


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors each: their ids, and their weights as a matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                good, rows = quantised(part.column(1))
                if good.any():
                    ids = part.column(0).to_numpy(zero_copy_only=False)[good].astype(np.int64)
                    yield pa.record_batch([pa.array([ids.tobytes()]), pa.array([rows.tobytes()]),
                                           pa.array([rows.shape[1]], pa.int32())], ["ids", "weights", "width"])

    return vectors.mapInArrow(pack, PACK)


def shard_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, weights: np.ndarray, k: int,
                known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of one shard for each query, as (query's place, vector id, score).

    ``known`` is a score per query that k vectors of other shards reach; worse vectors may be left out.

    A query's terms are its components.  A term's contribution lies between bounds
    given by the shard's smallest and largest weight.  The terms with the widest
    bounds are essential: without a gain from them no vector can reach the k-th
    best score known so far.  So are terms whose bounds would leave nearly every
    vector competitive.  The postings of essential terms are traversed for all
    vectors; the others are probed only where a vector is still competitive.
    """
    width = max(queries.shape[1], weights.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    weights = np.pad(weights, ((0, 0), (0, width - weights.shape[1])))
    low, high = queries * weights.min(axis=0), queries * weights.max(axis=0)
    floor, spread = np.minimum(low, high), np.abs(high - low)

    # A first threshold: the k-th best among a few vectors of the shard.
    first = queries @ weights[:SEEDS].T
    first[query_ids[:, None] == ids[None, :SEEDS]] = -np.inf
    if first.shape[1] >= k:
        known = np.maximum(known, np.partition(first, -k, axis=1)[:, -k])

    order = np.argsort(spread, axis=1)
    gain = np.cumsum(np.take_along_axis(spread, order, 1), axis=1)
    optional = np.zeros(queries.shape, bool)
    np.put_along_axis(optional, order, (floor.sum(axis=1, keepdims=True) + gain < known[:, None])
                      & (gain <= OPTIONAL * gain[:, -1:]), 1)

    partial = np.where(optional, 0, queries) @ weights.T
    most = np.where(optional, np.maximum(low, high), 0).sum(axis=1)
    competitive = partial + most[:, None] >= known[:, None]
    competitive &= query_ids[:, None] != ids[None, :]
    q, v = np.nonzero(competitive)
    score = partial[q, v]
    rest = np.where(optional, queries, 0)
    for at in range(0, len(q), 65_536):
        part = slice(at, at + 65_536)
        score[part] += np.einsum("ij,ij->i", rest[q[part]], weights[v[part]])

    return k_best(q, ids[v], score, k)


def k_best(q: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each query's vectors, sorted by query and rank; ties go to the smaller id."""
    order = np.lexsort((ids, -score, q))
    order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
    return q[order], ids[order], score[order]


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query vector the ``k`` other vectors with the highest integer inner product.

    Takes ``vec_id`` and ``embedding``; ``is_query`` picks the rows that are queries.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query with fewer candidates gets them all.

    Components become ``floor(256 * x)``; scores are exact below 2**53.  Vectors that
    are null or hold a null, NaN or infinity take no part.  A shorter vector counts
    as if zeros followed; an empty one scores 0.  A repeated row is a candidate once
    per row, but no candidate of its own id, and one query (the smallest of its rows).

    The table is packed into shards once.  ``PASS`` queries at a time visit all shards
    where they lie, and a task keeps only the k best of each query, so neither the
    memory of a task nor what is broadcast grows with the table.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    shards = saved(packed(vectors, SHARD), "vector-shards")
    finite = F.forall("embedding", lambda x: (x > float("-inf")) & (x < float("inf")))
    queries = saved(vectors.where(is_query).where(finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    parts = -(-queries.count() // PASS) or 1
    folder = fresh_folder(spark, "top-k")
    for part in range(parts):
        own = packed(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part), PASS).collect()
        _visited(shards, own, k).write.parquet(f"{folder}/part={part}")
    return spark.read.parquet(folder).drop("part")


def _visited(shards: DataFrame, packs: list, k: int) -> DataFrame:
    """The k best vectors of all shards for the queries of some packs."""
    width = max((p["width"] for p in packs), default=0)
    query_ids = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(p["ids"], np.int64) for p in packs)])
    queries = np.zeros((len(query_ids), width))
    at = 0
    for p in packs:
        rows = np.frombuffer(p["weights"]).reshape(-1, p["width"]) if p["width"] else np.zeros((len(p["ids"]) // 8, 0))
        queries[at:at + len(rows), :p["width"]] = rows
        at += len(rows)
    shared = shards.sparkSession.sparkContext.broadcast((query_ids, queries))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        known = np.full(len(query_ids), -np.inf)
        for batch in batches:
            for ids, weights, width in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(ids, np.int64)
                weights = np.frombuffer(weights).reshape(len(ids), width)
                for at in range(0, len(query_ids), QUERIES):
                    part = slice(at, at + QUERIES)
                    q, v, score = shard_top_k(query_ids[part], queries[part], ids, weights, k, known[part])
                    found = tuple(map(np.append, found, (q + at, v, score)))
                found = k_best(*found, k)
                full = np.flatnonzero(found[0][k - 1:] == found[0][:len(found[0]) - k + 1]) + k - 1
                known[found[0][full]] = found[2][full]
        yield pa.record_batch([pa.array(query_ids[found[0]]), pa.array(found[1]), pa.array(found[2].astype(np.int64))],
                              ["query_id", "vec_id", "score"])

    found = shards.mapInArrow(visit, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
