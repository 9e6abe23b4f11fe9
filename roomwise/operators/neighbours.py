"""Exact nearest neighbours by direction: how far each vector lies from those of its own kind.

Vectors are grouped around sampled pivots, and each first looks for neighbours in its
own group.  A triangle inequality then tells which other groups can hold a nearer one.
Only vectors close to a border have such groups, however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.session import fresh_folder

# Different vectors of a group on average, and pivots at most; beyond that groups grow.
GROUP = 500
PIVOTS = 8_192
CHUNK = 512
# Above the rounding error of distances between unit vectors.
SLACK = 1e-14
NEAR = pa.list_(pa.struct([("distance", pa.float64()), ("copies", pa.int64())]))
NEAR_COLUMN = "near array<struct<distance: double, copies: long>>"


def _product(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """a * b and what rounding took from it (Dekker's exact product)."""
    def halves(x):
        high = x * 134217729.0
        high = high - (high - x)
        return high, x - high
    p, (ah, al), (bh, bl) = a * b, halves(a), halves(b)
    return p, ((ah * bh - p) + ah * bl + al * bh) + al * bl


def chord(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of ``a`` and ``b`` scaled to length 1, exact to a few units in the last place.

    Subtracting unit vectors would lose small distances.  The angle's sine comes from the
    2 x 2 minors of both rows instead, each computed without cancellation error.
    """
    # Scaling by a power of two is exact and keeps the products in range.
    a, b = (x * np.exp2(-np.frexp(np.abs(x).max(axis=1, keepdims=True))[1].astype(float)) for x in (a, b))
    square = np.zeros(len(a))
    for i in range(a.shape[1]):
        for j in range(i + 1, a.shape[1]):
            (p, pe), (q, qe) = _product(a[:, i], b[:, j]), _product(a[:, j], b[:, i])
            square += ((p - q) + (pe - qe)) ** 2
    return 2 * np.sin(np.arctan2(np.sqrt(square), (a * b).sum(axis=1)) / 2)


def _rows(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All distances between two sets of unit vectors, up to ``SLACK``."""
    return np.sqrt(sum((a[:, i, None] - b[None, :, i]) ** 2 for i in range(a.shape[1])))


def _by_kind(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    kinds = np.array(batch.column("kind").to_pylist(), object)
    for kind in set(kinds):
        own = np.flatnonzero(kinds == kind)
        for at in range(0, len(own), CHUNK):
            yield kind, own[at:at + CHUNK]


def _grouped(points: DataFrame, pivots: dict[str, np.ndarray]) -> DataFrame:
    """Every point with the number of its nearest pivot; 0 for kinds without pivots."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.zeros(batch.num_rows, np.int32)
            units = _units(_rows(batch.column("values"))) if batch.num_rows else None
            for kind, own in _by_kind(batch):
                if kind in pivots:
                    group[own] = _apart(units[own], pivots[kind]).argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(group)], [*batch.schema.names, "group"])

    return points.mapInArrow(assign, "kind string, values array<double>, copies long, group int")


def _nearest(a: np.ndarray, b: np.ndarray, copies: np.ndarray, k: int) -> tuple[pa.Array, np.ndarray]:
    """The ``k`` + 1 rows of ``b`` nearest to each row of ``a``, with distances and copies, and how far the last one is.

    That is infinitely far where ``b`` has fewer rows.
    """
    ua, ub = _units(a), _units(b)
    counts, reach, found = np.zeros(len(a), np.int64), np.full(len(a), np.inf), []
    for at in range(0, len(a), CHUNK):
        apart = _apart(ua[at:at + CHUNK], ub)
        near = np.partition(apart, min(k, len(b) - 1), axis=1)[:, min(k, len(b) - 1), None]
        q, m = np.nonzero(apart <= near + SLACK)
        exact = chord(a[at + q], b[m])
        order = np.lexsort((exact, q))
        q, m, exact = q[order], m[order], exact[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        reach[at + q[place == k]] = exact[place == k]
        first = place <= k
        counts[at:at + CHUNK] = np.bincount(q[first], minlength=len(apart))
        found.append((exact[first], copies[m[first]]))
    rows = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["distance", "copies"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), rows), reach


def _others(values: np.ndarray, reach: np.ndarray, group: int, pivots: np.ndarray, k: int) -> pa.Array:
    """The other groups that may hold a vector within ``reach`` of each vector of a group."""
    counts, found, units = [], [np.zeros(0, int)], _units(values)
    for at in range(0, len(values), CHUNK):
        apart, within = _apart(units[at:at + CHUNK], pivots), reach[at:at + CHUNK, None]
        if len(pivots) > k and np.isinf(within).any():
            # Pivots are vectors of the table too.
            within = np.minimum(within, np.partition(apart, k, axis=1)[:, k, None])
        # What lies within reach and belongs to another pivot is no farther from that one than from this.
        may = apart <= apart[:, group, None] + 2 * within + 4 * SLACK
        may[:, group] = False
        counts.append(may.sum(axis=1))
        found.append(np.nonzero(may)[1])
    ends = np.append(0, np.cumsum(np.concatenate(counts)))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(found).astype(np.int32)))


def _searched(grouped: DataFrame, pivots: dict[str, np.ndarray], k: int) -> DataFrame:
    """Every point with the nearest of its own group, ``near``, and the groups that may hold nearer ones, ``others``."""

    def search(group: pa.Table) -> pa.Table:
        values, kind, number = _rows(group["values"]), group["kind"][0].as_py(), group["group"][0].as_py()
        near, reach = _nearest(values, values, group["copies"].to_numpy(), k)
        others = _others(values, reach, number, pivots.get(kind, _units(values[:1])), k)
        return group.append_column("near", near).append_column("others", others)

    return grouped.groupBy("kind", "group").applyInArrow(
        search, f"kind string, values array<double>, copies long, group int, {NEAR_COLUMN}, others array<int>")


def _visited(searched: DataFrame, k: int) -> DataFrame:
    """The nearest in each other group that may hold nearer ones, for the points that have such groups."""

    def visit(visitors: pa.Table, members: pa.Table) -> pa.Table:
        near = pa.array([[]] * len(visitors), NEAR)
        if len(visitors) and len(members):
            near, _ = _nearest(_rows(visitors["values"]), _rows(members["values"]), members["copies"].to_numpy(), k)
        return visitors.select(["kind", "values"]).append_column("near", near)

    visitors = searched.select("kind", F.explode("others").alias("group"), "values")
    return (visitors.groupBy("kind", "group")
            .cogroup(searched.select("kind", "group", "values", "copies").groupBy("kind", "group"))
            .applyInArrow(visit, f"kind string, values array<double>, {NEAR_COLUMN}"))


def _kept(frame: DataFrame, path: str) -> DataFrame:
    """The frame written to a file once, so that later steps don't repeat the work behind it."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def neighbour_distances(vectors: DataFrame, kind: str, k: int = 5) -> DataFrame:
    """Mean distance of every vector to its ``k`` nearest other vectors of the same kind.

    Takes ``id``, ``values`` (all of one length) and the column ``kind``, whose NULLs form a
    kind of their own.  Distances are Euclidean between vectors scaled to length 1.
    Returns ``id``, ``kind``, ``neighbours`` (fewer than ``k`` in a small kind) and ``distance``,
    NULL without neighbours.  Vectors of zero length are left out.

    Equal vectors are searched once, however many ids share them.
    """
    folder = fresh_folder(vectors.sparkSession, "neighbours")
    key = F.coalesce(F.concat(F.lit("="), F.col(kind)), F.lit("")).alias("kind")
    # Zeros lose their sign, so that equal vectors are equal bit by bit.
    plain = F.transform("values", lambda x: x + F.lit(0.0)).alias("values")
    rows = _kept(vectors.where(F.exists("values", lambda x: x != 0))
                 .select("id", F.col(kind).alias("_kind"), key, plain), f"{folder}/rows")
    points = _kept(rows.groupBy("kind", "values").agg(F.count("*").alias("copies")), f"{folder}/points")
    one_in = max(GROUP, -(-points.count() // PIVOTS))
    pivots: dict[str, list] = {}
    for r in points.where(F.pmod(F.xxhash64("values", "kind"), F.lit(one_in)) == 0).select("kind", "values").collect():
        pivots.setdefault(r.kind, []).append(r["values"])
    pivots = {name: _units(np.array(sorted(v))) for name, v in pivots.items()}
    searched = _kept(_searched(_grouped(points, pivots), pivots, k), f"{folder}/searched")
    alone = F.size("others") == 0
    merged = (searched.where(~alone).select("kind", "values", "near").unionByName(_visited(searched, k))
              .groupBy("kind", "values").agg(F.flatten(F.collect_list("near")).alias("near")))
    # The nearest is the vector itself or a copy; one of its copies is not a neighbour.
    start = F.struct(F.lit(-1).cast("long").alias("n"), F.lit(0.0).alias("total"))
    taken = lambda s, x: F.least(F.lit(k) - s["n"], x["copies"])
    summed = F.aggregate(F.array_sort("near"), start, lambda s, x: F.struct(
        (s["n"] + taken(s, x)).alias("n"), (s["total"] + taken(s, x) * x["distance"]).alias("total")))
    means = searched.where(alone).select("kind", "values", "near").unionByName(merged).select(
        "kind", "values", summed.alias("s"))
    return rows.join(means, ["kind", "values"]).select(
        "id", F.col("_kind").alias(kind), F.col("s.n").cast("int").alias("neighbours"),
        F.when(F.col("s.n") > 0, F.col("s.total") / F.col("s.n")).alias("distance"))
