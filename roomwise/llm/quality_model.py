"""Document quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import labelled_texts, text_slices, utf8_texts

FEATURES = ("words", "word_length", "different_words", "repeats", "capitals", "digits", "symbols", "exclamations",
            "bars", "different_lines")
# Training rows per label at most; a row is ten numbers.
SAMPLE = 20_000
BINS = 32
ROUNDS = 80
PAIRS = 5
RATE = 0.3

_CAPITALS, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"!?|-()")


def features(text: bytes) -> tuple[float, ...]:
    """The numbers of ``FEATURES`` for one UTF-8 text; all are finite for an empty one."""
    words, lines = text.split(), text.split(b"\n")
    n, size = max(1, len(words)), max(1, len(text))
    share = lambda drop: (len(text) - len(text.translate(None, drop))) / size
    return (len(words), len(text) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, share(_CAPITALS),
            share(_DIGITS), share(_SYMBOLS), text.count(b"!") / n, text.count(b"|") / n, len(set(lines)) / len(lines))


class AdditiveModel:
    """One lookup table per feature and per chosen pair of features; a score adds their entries."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS):
        # Equal values share a bin, and every bin has about as many rows.
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0)
                      for c in x.T]
        bins = self._bins(x)
        rate = (y.sum() + 0.5) / (len(y) + 1)
        self.base = float(np.log(rate / (1 - rate)))
        self.tables = np.zeros((x.shape[1], BINS))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, BINS, BINS))
        if not 0 < y.sum() < len(y):
            return
        score = np.full(len(y), self.base)
        for _ in range(rounds):
            for f in range(x.shape[1]):
                step = _shallow_tree(bins[:, f], score, y)
                self.tables[f] += step
                score += step[bins[:, f]]
        # The pairs whose joint bins explain most of what single features leave over.
        gains = {p: _corner_tree(bins[:, p[0]], bins[:, p[1]], score, y)[1] for p in combinations(range(x.shape[1]), 2)}
        self.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
        self.pair_tables = np.zeros((len(self.pairs), BINS, BINS))
        for _ in range(rounds // 4):
            for i, (f, g) in enumerate(self.pairs):
                step, _ = _corner_tree(bins[:, f], bins[:, g], score, y)
                self.pair_tables[i] += step
                score += step[bins[:, f], bins[:, g]]

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)], axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        bins = self._bins(x)
        score = self.base + self.tables[np.arange(x.shape[1]), bins].sum(axis=1)
        for (f, g), table in zip(self.pairs, self.pair_tables):
            score += table[bins[:, f], bins[:, g]]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _sums(cells: np.ndarray, n: int, score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Residuals and their weights per cell."""
    p = 1 / (1 + np.exp(-score))
    return np.bincount(cells, y - p, n), np.bincount(cells, p * (1 - p), n)


def _gain(r: np.ndarray, w: np.ndarray) -> np.ndarray:
    return r * r / (w + 1)


def _shallow_tree(bins: np.ndarray, score: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A tree of three leaves over one feature, as a step to its lookup table."""
    r, w = _sums(bins, BINS, score, y)
    cuts = [0, BINS]
    for _ in range(2):
        best = (0.0, None)
        for a, b in zip(cuts, cuts[1:]):
            left_r, left_w = np.cumsum(r[a:b])[:-1], np.cumsum(w[a:b])[:-1]
            if len(left_r):
                gain = _gain(left_r, left_w) + _gain(r[a:b].sum() - left_r, w[a:b].sum() - left_w)
                gain -= _gain(r[a:b].sum(), w[a:b].sum())
                best = max(best, (float(gain.max()), a + 1 + int(gain.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(BINS)
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = RATE * r[a:b].sum() / (w[a:b].sum() + 1)
    return step


def _corner_tree(f: np.ndarray, g: np.ndarray, score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """The best pair of cuts through two features, as a step to their table of four corners, and its gain."""
    r, w = (s.reshape(BINS, BINS) for s in _sums(f * BINS + g, BINS * BINS, score, y))

    def corners(s: np.ndarray) -> np.ndarray:
        low = s.cumsum(0).cumsum(1)
        a, b, c = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1]
        return np.stack([a, b - a, c - a, low[-1, -1] - b - c + a])

    cr, cw = corners(r), corners(w)
    gain = _gain(cr, cw).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaf = RATE * cr[:, i, j] / (cw[:, i, j] + 1)
    step = np.empty((BINS, BINS))
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = leaf
    return step, float(gain[i, j])


def _with_features(rows: DataFrame, key: str, score=None) -> DataFrame:
    """``key`` with the features of ``text``, or with what ``score`` makes of them."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            x = np.array([features(t) for t in utf8_texts(part.column(1))], np.float64)
            value = pa.array(list(x), pa.list_(pa.float64())) if score is None else pa.array(score(x))
            yield pa.record_batch([part.column(0), value], [key, "value"])

    kind = "array<double>" if score is None else "double"
    return rows.select(F.col(key).cast("long"), "text").mapInArrow(measured, f"{key} long, value {kind}")


def fit_quality(documents: DataFrame, labels: DataFrame, learnable: Column, sample: int = SAMPLE) -> AdditiveModel:
    """Fit on up to ``sample`` labelled documents per label; only their features reach the driver."""
    rows = labelled_texts(documents, labels, "quality", {0: sample, 1: sample}, learnable)
    found = sorted((r["mark"], *r["value"]) for r in _with_features(rows, "mark").collect())
    table = np.array(found, np.float64).reshape(-1, len(FEATURES) + 1)
    return AdditiveModel(table[:, 1:], table[:, 0])


def quality_scores(documents: DataFrame, labels: DataFrame, learnable: Column, sample: int = SAMPLE) -> DataFrame:
    """Score every document's quality from 0 to 1; higher means that label 1 is likelier.

    Takes documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``);
    returns ``doc_id`` and ``score``.  Only labels of rows that meet ``learnable`` are
    used, and only to fit the model; a score depends on the text alone.

    A null text counts as empty, and an empty one is scored like any other.
    Without labels of both kinds all scores are equal.  Repeated rows stay
    repeated; an empty table gives no rows.
    """
    model = fit_quality(documents, labels, learnable, sample)
    return _with_features(documents, "doc_id", model.probability).withColumnRenamed("value", "score")
