"""Hard negatives for contrastive training, by threshold joins over norm-pruned vector indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwise.llm.common import saved
from roomwise.llm.vector_search import quantised
from roomwise.session import fresh_folder

# Vectors of one shard; anchors that are searched in one pass over the table, and those joined at once.
SHARD = 4096
ANCHORS = 16_384
BLOCK = 256
# Dimensions left out of an index come in steps of this many.
STEP = 8
# One in so many shards gives first thresholds.
SAMPLE = 16
# Where between a window's ends its limit starts, and where it goes until the window is full.
LADDER = (0.5, 0.25, 0.0)
SLACK = 1 + 1e-9


def packed(vectors: DataFrame) -> DataFrame:
    """Shards of up to ``SHARD`` usable vectors: ids, labels and whole-number weights as bytes, and the width."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                part = batch.slice(at, SHARD)
                good, rows = quantised(part.column(2))
                if good.any():
                    numbers = [part.column(i).to_numpy(zero_copy_only=False)[good].astype(np.int64).tobytes()
                               for i in (0, 1)]
                    yield pa.record_batch([*([x] for x in (*numbers, rows.tobytes())),
                                           pa.array([rows.shape[1]], pa.int32())], ["ids", "labels", "weights", "width"])

    return vectors.mapInArrow(pack, "ids binary, labels binary, weights binary, width int")


def unpacked(ids: bytes, labels: bytes, weights: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(labels, np.int64), np.frombuffer(weights).reshape(len(ids), width)


def threshold_join(queries: np.ndarray, limits: np.ndarray,
                   rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every pair of a query and a row whose inner product reaches the query's limit: (query, row, product).

    The index of a row omits its first dimensions as long as their norm alone can't
    bring any query to its limit.  The indexed dimensions give partial products; only
    pairs that the norms of the omitted part could still lift to the limit are
    completed.  Weak dimensions come first, so that many are omitted.
    """
    order = np.argsort((rows * rows).sum(axis=0), kind="stable")
    queries, rows = queries[:, order], rows[:, order]
    norms, lengths = (np.sqrt(np.cumsum(x * x, axis=1)) for x in (rows, queries))
    need = np.where(limits > 0, limits / np.maximum(lengths[:, -1], 1e-9), 0)
    by_need = np.argsort(-need, kind="stable")
    for at in range(0, len(queries), BLOCK):
        block = by_need[at:at + BLOCK]
        cuts = (norms * SLACK < need[block[-1]]).sum(axis=1) // STEP * STEP
        for cut in np.unique(cuts):
            group = np.flatnonzero(cuts == cut)
            product = queries[block, cut:] @ rows[group, cut:].T
            most = product + SLACK * np.outer(lengths[block, cut - 1], norms[group, cut - 1]) if cut else product
            # Places in the flat matrix are found several times faster than pairs of indexes.
            reached = np.flatnonzero(most >= limits[block, None])
            q, v = np.divmod(reached, len(group))
            score = product.ravel()[reached]
            q, v = block[q], group[v]
            if cut:
                for part in np.array_split(np.arange(len(q)), len(q) // 65_536 + 1):
                    score[part] += np.einsum("ij,ij->i", queries[q[part], :cut], rows[v[part], :cut])
            reached = score >= limits[q]
            yield q[reached], v[reached], score[reached]


class Windows:
    """The best ``k`` vectors whose product with a query lies in a window, for many windows.

    ``query`` gives each window's query and must rise.  ``same`` says whether vectors
    must have the label of the query or another one.  ``known`` is a score per window that
    ``k`` of its vectors are known to reach; worse ones may be left out.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, query: np.ndarray, low: np.ndarray,
                 high: np.ndarray, same: bool, k: int, known: np.ndarray | None = None):
        self.ids, self.labels, self.queries, self.query = ids, labels, queries, query
        self.low, self.high, self.same, self.k = low, high, same, k
        self.known = np.full(len(query), -np.inf) if known is None else known
        self.found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def thresholds(self) -> np.ndarray:
        """The k-th best product of full windows, and what is known of others."""
        window, _, score = self.found
        last = self.known.copy()
        full = np.flatnonzero(np.bincount(window, minlength=len(last)) == self.k)
        last[full] = score[np.searchsorted(window, full, side="right") - 1]
        return last

    def visit(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Take what a shard has.

        Windows with a threshold are searched once, down to it.  For others the limit
        falls until the window is full or the limit is at its low end.
        """
        width = max(rows.shape[1], self.queries.shape[1])
        rows, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, self.queries))
        reach = np.linalg.norm(queries, axis=1)[self.query] * np.linalg.norm(rows, axis=1).max(initial=0) * SLACK
        top, bottom = np.minimum(self.high, reach), np.maximum(self.low, -reach - 1)
        searched = np.full(len(self.query), np.inf)
        for step in LADDER if width else ():
            last = self.thresholds()
            limit = np.where(last > -np.inf, last, bottom + step * np.maximum(top - bottom, 0))
            open_windows = np.flatnonzero((limit < searched) & (top >= np.maximum(limit, bottom)))
            if not len(open_windows):
                break
            searched[open_windows] = limit[open_windows]
            of_query = np.full(len(queries), np.inf)
            np.minimum.at(of_query, self.query[open_windows], limit[open_windows])
            asked = np.flatnonzero(of_query < np.inf)
            new = []
            for own, those in self._groups(asked, labels):
                for q, v, score in threshold_join(queries[own], of_query[own], rows[those]):
                    new.append(self._best_of(own[q], ids[those[v]], labels[those[v]], score, last))
                    if sum(len(x[0]) for x in new) > self.k * len(self.query):
                        new = self._add(new)
            self._add(new)

    def _groups(self, asked: np.ndarray, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Queries and the rows they have to meet."""
        if not self.same:
            yield asked, np.arange(len(labels))
            return
        for label in np.intersect1d(self.labels[asked], labels):
            yield asked[self.labels[asked] == label], np.flatnonzero(labels == label)

    def _best_of(self, q: np.ndarray, ids: np.ndarray, labels: np.ndarray, score: np.ndarray,
                 last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best of some pairs for each window, without those below ``last``, the windows' thresholds."""
        fits = (ids != self.ids[q]) & ((labels == self.labels[q]) == self.same)
        q, ids, score = q[fits], ids[fits], score[fits]
        first = np.searchsorted(self.query, q)
        many = np.searchsorted(self.query, q, side="right") - first
        pair = np.repeat(np.arange(len(q)), many)
        window = first[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
        inside = (score[pair] >= np.maximum(self.low, last)[window]) & (score[pair] <= self.high[window])
        pair, window = pair[inside], window[inside]
        return best(window, ids[pair], score[pair], self.k)

    def _add(self, new: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list:
        """Merge new pairs into what was found; none are left."""
        if new:
            self.found = best(*(np.concatenate(x) for x in zip(self.found, *new)), self.k)
        return []


def best(window: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each window, ties to the smaller id; an id counts once, with its best score."""
    order = np.lexsort((-score, ids, window))
    window, ids, score = window[order], ids[order], score[order]
    new = np.ones(len(ids), bool)
    new[1:] = (window[1:] != window[:-1]) | (ids[1:] != ids[:-1])
    window, ids, score = window[new], ids[new], score[new]
    order = np.lexsort((ids, -score, window))
    window, ids, score = window[order], ids[order], score[order]
    kept = np.arange(len(window)) - np.searchsorted(window, window) < k
    return window[kept], ids[kept], score[kept]


def _search(spark: SparkSession, shards: DataFrame, windows: Windows) -> DataFrame:
    """``window``, ``rank``, ``id`` and ``score`` of the best vectors of all shards for each window."""
    shared = spark.sparkContext.broadcast(windows)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        own = Windows(own.ids, own.labels, own.queries, own.query, own.low, own.high, own.same, own.k, own.known)
        for batch in batches:
            for row in range(batch.num_rows):
                own.visit(*unpacked(*(column[row].as_py() for column in batch.columns)))
        yield pa.record_batch([pa.array(x.astype(np.int64)) for x in own.found], ["window", "id", "score"])

    found = shards.mapInArrow(visit, "window long, id long, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return (found.groupBy("window", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= windows.k))


def _columns(found: DataFrame, *names: str) -> list[np.ndarray]:
    """Columns of a frame that is known to be small, in the order of the windows."""
    table = found.select(*names).toArrow().sort_by([(name, "ascending") for name in names[:2]])
    return [table.column(name).to_numpy().astype(np.int64) for name in names]


def _filled(spark: SparkSession, shards: DataFrame, windows: Windows) -> DataFrame:
    """Search a sample of the shards first; what it finds raises the thresholds for all shards."""
    sample = shards.where(F.pmod(F.xxhash64("ids"), F.lit(SAMPLE)) == 0)
    window, score = _columns(_search(spark, sample, windows).where(F.col("rank") == windows.k), "window", "score")
    windows.known[window] = score
    return _search(spark, shards, windows)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as those of its own label.

    Takes ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors.  An
    anchor's positives are the vectors of its label with the highest inner products.
    For each, the negatives are the ``negatives`` best vectors of other labels whose
    product is between the two ``percent`` of the positive's, both ends included.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Components become ``floor(256 * x)``; products are exact below 2**53, and ties go to
    the smaller id.  Rows without a label take no part, nor do vectors that are null or
    hold a null, NaN or infinity.  A shorter vector counts as if zeros followed.  Of
    repeated ids each counts once: a partner with its best product, an anchor with the
    smallest of its rows.

    The table is packed into shards once.  Anchors are searched ``ANCHORS`` at a time, and
    every task keeps its shards' best for each window, so neither the memory of a task
    nor what is broadcast grows with the table.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    shards = saved(packed(usable), "labelled-shards")
    anchors = saved(usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                    .select("vec_id", "row.*"), "anchors")
    parts = -(-anchors.count() // ANCHORS) or 1
    folder = fresh_folder(spark, "hard-negatives")
    for part in range(parts):
        own = packed(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)).collect()
        _mined(spark, shards, [unpacked(*row) for row in own], positives, negatives, percent).write.parquet(
            f"{folder}/part={part}")
    return spark.read.parquet(folder).drop("part")


def _mined(spark: SparkSession, shards: DataFrame, anchors: list, positives: int, negatives: int,
           percent: tuple[int, int]) -> DataFrame:
    """The negatives of one set of anchors."""
    width = max((rows.shape[1] for *_, rows in anchors), default=0)
    ids, labels = (np.concatenate([np.zeros(0, np.int64), *(a[i] for a in anchors)]) for i in (0, 1))
    queries = np.vstack([np.zeros((0, width)),
                         *(np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) for *_, rows in anchors)])
    every = np.arange(len(ids))
    own = Windows(ids, labels, queries, every, np.full(len(ids), -np.inf), np.full(len(ids), np.inf), True, positives)
    query, _, positive, score = _columns(_filled(spark, shards, own), "window", "rank", "id", "score")
    low, high = -(-score * percent[0] // 100), score * percent[1] // 100
    found = _filled(spark, shards, Windows(ids, labels, queries, query, low.astype(float), high.astype(float), False,
                                           negatives))
    pairs = spark.createDataFrame(pa.table({"window": np.arange(len(query)), "anchor_id": ids[query],
                                            "positive_id": positive, "positive_score": score}))
    return found.join(F.broadcast(pairs), "window").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
