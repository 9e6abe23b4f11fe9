"""Quality rules: document statistics, two fixed rules and gradient-boosted trees over the statistics."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import labelled_texts, text_slices, utf8_texts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE = ("n_different_words", "n_capitals", "n_digits", "n_marks", "n_lines")
# What the trees see, and whether more of it may only raise (1) or only lower (-1) the score.
FEATURES = {"words": 0, "word length": 0, "symbols a word": -1, "repeated lines": -1, "repeated words": -1,
            "different words": 0, "capitals": 0, "digits": 0, "marks a word": 0, "words a line": 0}
# Words of a window that counts as repeated.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
# Training rows per label at most; a row is ten numbers.
SAMPLE = 20_000
GOOD = 0.3

PIECE = 1_000_000
_SPACE = re.compile(rb"\s")
_NOT_COUNTED = bytes([*range(9, 14), 32, *range(0x80, 0xC0)])
_SYMBOLS, _CAPITALS, _DIGITS, _MARKS = b"#*$%&|<>", bytes(range(65, 91)), bytes(range(48, 58)), b"!?"


def word_numbers(text: bytes) -> np.ndarray:
    """The words of a text as numbers, equal for equal words; only different words are held at once."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    parts, start = [np.zeros(0, np.int64)], 0
    while start < len(text):
        space = _SPACE.search(text, start + PIECE)
        stop = space.start() if space else len(text)
        words = text[start:stop].split()
        parts.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        start = stop
    return np.concatenate(parts)


def repeated_words(numbers: np.ndarray) -> np.ndarray:
    """Which words stand in a window of ``WINDOW`` words that occurs twice or more.

    Windows are numbered by doubling: two equal halves make equal windows.
    """
    covered = np.zeros(len(numbers) + 1, np.int64)
    if len(numbers) <= WINDOW:
        return covered[:-1] > 0
    window, size = numbers, 1
    while size < WINDOW:
        pairs = window[:-size] * (int(window.max()) + 1) + window[size:]
        _, window, times = np.unique(pairs, return_inverse=True, return_counts=True)
        size *= 2
    starts = np.flatnonzero(times[window] > 1)
    covered[starts] += 1
    covered[starts + WINDOW] -= 1
    return np.cumsum(covered[:-1]) > 0


def statistics(texts: list[bytes]) -> np.ndarray:
    """``COUNTS`` and ``MORE`` of UTF-8 texts, a row for each."""
    rows = np.zeros((len(texts), len(COUNTS) + len(MORE)), np.int64)
    numbers, before = [np.zeros(0, np.int64)], 0
    for row, text in zip(rows, texts):
        numbers.append(own := word_numbers(text))
        own += before
        different = int(own.max(initial=before - 1)) + 1 - before
        # No window counts across texts, since every text has word numbers of its own.
        before += different
        lines = [line for line in text.split(b"\n") if line.strip()]
        share = lambda some: len(text) - len(text.translate(None, some))
        row[:] = (len(own), len(text.translate(None, _NOT_COUNTED)), share(_SYMBOLS), len(lines) - len(set(lines)), 0,
                  different, share(_CAPITALS), share(_DIGITS), share(_MARKS), len(lines))
    ends = np.cumsum(rows[:, 0])
    repeated = np.concatenate([[0], np.cumsum(repeated_words(np.concatenate(numbers)))])
    rows[:, 4] = repeated[ends] - repeated[ends - rows[:, 0]]
    return rows


def features(rows: np.ndarray) -> np.ndarray:
    """``FEATURES`` from statistics; all are finite for an empty text."""
    words, chars, symbols, dup_lines, repeats, different, capitals, digits, marks, lines = rows.T.astype(float)
    n, size, lined = (np.maximum(1, x) for x in (words, chars, lines))
    return np.stack([words, chars / n, symbols / n, dup_lines / lined, repeats / n, different / n, capitals / size,
                     digits / size, marks / n, words / lined], axis=1)


class BoostedTrees:
    """Binary trees of one depth, boosted for log loss and stored as flat arrays.

    ``feature`` and ``cut`` hold the inner nodes of each tree in level order, ``leaf`` its
    values; a row goes right where its feature exceeds the cut.  ``direction`` gives each
    feature's constraint: a split may not make the score move against it, and its middle
    bounds everything below, so the whole model is monotone in that feature.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3,
                 bins: int = 64, rate: float = 0.2):
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.base, self.depth = float(np.log(share / (1 - share))), depth
        trees = trees if 0 < y.sum() < len(y) else 0
        self.feature = np.zeros((trees, 2 ** depth - 1), np.int64)
        self.cut = np.full((trees, 2 ** depth - 1), np.inf)
        self.leaf = np.zeros((trees, 2 ** depth))
        if not trees:
            return
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1])) for c in x.T]
        cells = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
        score = np.full(len(y), self.base)
        for tree in range(trees):
            p = 1 / (1 + np.exp(-score))
            node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
            for at in range(2 ** depth - 1):
                rows, (low, high) = np.flatnonzero(node == at), bounds[at]
                split = _best_split(cells[rows], y[rows] - p[rows], (p * (1 - p))[rows], edges, direction, low, high)
                middle = None
                if split:
                    f, cell, middle = split
                    self.feature[tree, at], self.cut[tree, at] = f, edges[f][cell]
                node[rows] = 2 * at + 1 + (x[rows, self.feature[tree, at]] > self.cut[tree, at])
                up = direction[self.feature[tree, at]] if split else 0
                bounds[2 * at + 1] = (middle if up < 0 else low, middle if up > 0 else high)
                bounds[2 * at + 2] = (middle if up > 0 else low, middle if up < 0 else high)
            end = node - (2 ** depth - 1)
            g, h = np.bincount(end, y - p, 2 ** depth), np.bincount(end, p * (1 - p), 2 ** depth)
            value = [np.clip(v, *bounds[2 ** depth - 1 + i]) for i, v in enumerate(g / (h + 1))]
            self.leaf[tree] = rate * np.array(value)
            score += self.leaf[tree, end]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Scores of all rows; every step takes all rows one level down in all trees."""
        trees = np.arange(len(self.leaf))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(self.depth):
            value = np.take_along_axis(x, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.cut[trees, node])
        score = self.base + self.leaf[trees, node - (2 ** self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _best_split(cells: np.ndarray, g: np.ndarray, h: np.ndarray, edges: list[np.ndarray], direction: np.ndarray,
                low: float, high: float) -> tuple[int, int, float] | None:
    """The feature, cell and middle value of the split that gains most within the constraints."""
    best, found = 1e-6, None
    for f, edge in enumerate(edges):
        left_g, left_h = (np.cumsum(np.bincount(cells[:, f], s, len(edge) + 1))[:-1] for s in (g, h))
        right_g, right_h = g.sum() - left_g, h.sum() - left_h
        left, right = np.clip(left_g / (left_h + 1), low, high), np.clip(right_g / (right_h + 1), low, high)
        worth = lambda value, g, h: g * value - (h + 1) * value ** 2 / 2
        whole = np.clip(g.sum() / (h.sum() + 1), low, high)
        gain = worth(left, left_g, left_h) + worth(right, right_g, right_h) - worth(whole, g.sum(), h.sum())
        gain[(right - left) * direction[f] < 0] = 0
        if gain.max(initial=0) > best:
            cell = int(gain.argmax())
            best, found = float(gain[cell]), (f, cell, (left[cell] + right[cell]) / 2)
    return found


def fit_rules(documents: DataFrame, labels: DataFrame, learnable: Column, sample: int = SAMPLE) -> BoostedTrees:
    """Fit on up to ``sample`` labelled documents per label; only their features reach the driver."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            x = features(statistics(utf8_texts(part.column(1))))
            yield pa.record_batch([part.column(0), pa.array(list(x), pa.list_(pa.float64()))], ["mark", "x"])

    rows = labelled_texts(documents, labels, "quality", {0: sample, 1: sample}, learnable).select("mark", "text")
    found = sorted((r["mark"], *r["x"]) for r in rows.mapInArrow(measured, "mark int, x array<double>").collect())
    table = np.array(found, np.float64).reshape(-1, len(FEATURES) + 1)
    return BoostedTrees(table[:, 1:], table[:, 0], np.array(list(FEATURES.values())))


def apply_quality_rules(documents: DataFrame, labels: DataFrame, learnable: Column, sample: int = SAMPLE) -> DataFrame:
    """Measure every document and say whether its statistics allow to keep it.

    Takes documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).
    Returns ``doc_id``, ``COUNTS``, ``base_failed``, ``score`` and ``kept``.  Words are what
    stands between ASCII white space.  ``word_chars`` counts their code points;
    ``n_dup_lines`` the lines with a word that equal an earlier one; ``n_repeat_words`` the
    words in eight-word windows that the text holds twice or more.

    ``base_failed`` marks texts of fewer than 20 words and those with over 30% repeated
    words.  Others are kept if the trees' ``score`` (0 to 1) reaches ``GOOD``.  The trees learn
    from labels that meet ``learnable``; more symbols, repeated lines or repeated words
    never raise a score.

    A null text counts as empty and fails.  Without labels of both kinds the trees are
    neutral, and only the fixed rules reject.  Repeated rows stay repeated; an empty
    table gives no rows.
    """
    model = fit_rules(documents, labels, learnable, sample)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = statistics(utf8_texts(part.column(1)))
            failed = (rows[:, 0] < LEAST_WORDS) | (100 * rows[:, 4] > MOST_REPEATED * rows[:, 0])
            score = model.probability(features(rows))
            kept = ~failed & ((score >= GOOD) | (len(model.leaf) == 0))
            yield pa.record_batch([part.column(0), *map(pa.array, (*rows.T[:len(COUNTS)], failed, score, kept))],
                                  ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    schema = f"doc_id long, {' long, '.join(COUNTS)} long, base_failed boolean, score double, kept boolean"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judged, schema)
