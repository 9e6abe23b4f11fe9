"""Benchmark passages in training documents, found by latent semantic retrieval."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import saved, text_slices, utf8_texts

# Dimensions of the latent space, and extra random directions that steady it.
RANK = 64
OVERSAMPLE = 16
# Passages are windows of this many words, each starting a quarter later.
PASSAGE = 32
HOP = 8
# An item is told by this share of its words, the rarest ones.
TELLING = 0.35
# A passage is compared word by word with an item if their cosine in the latent
# space and the part of the item's length that the passage holds there reach one of
# these pairs.  The first finds parts of items, the second short items whole.  Items
# of more than two passages are also looked for passage by passage, because one
# passage holds too little of them.
CANDIDATES = ((0.45, 0.25), (0.3, 0.7))
# Share of an item's words in order that is a leak by itself, and the share that is
# one if the item's answer is there too.
COPIED = 0.8
PARAPHRASED = 0.55
ANSWER = 0.8
# Items of fewer words are common phrases as often as leaks: they count only word for word, and single words never.
PHRASE = 8
# Items looked for in one pass; more items take more passes.
SLICE_ITEMS = 5_000
# Cosines held at once inside a task.
CELLS = 1024 * SLICE_ITEMS

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


def common_subsequence(places: dict[int, int], length: int, window: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of the item.

    ``places`` maps a word to the bits of its positions in the item.
    """
    full = (1 << length) - 1
    row = full
    for word in window:
        at = places.get(word)
        if at:
            met = row & at
            row = (row + met | row - met) & full
    return length - row.bit_count()


class Item:
    """One benchmark item as word numbers.  Its answer is its last sentence, or all of it."""

    def __init__(self, item_id: int, text: bytes, number: dict[bytes, int]):
        self.item_id = item_id
        self.words = [number[w] for w in words_of(text)]
        sentences = [s for s in (words_of(x) for x in re.split(rb"[.!?\n]+", text)) if len(s) > 2]
        self.answer = [number[w] for w in sentences[-1]] if sentences else self.words
        self.places, self.answer_places = self._places(self.words), self._places(self.answer)

    def passages(self) -> list[list[int]]:
        """The whole of a short item; a longer one in passages, of which the last two may overlap."""
        if len(self.words) <= 2 * PASSAGE:
            return [self.words]
        last = len(self.words) - PASSAGE
        return [self.words[min(i, last):][:PASSAGE] for i in range(0, len(self.words), PASSAGE)]

    @staticmethod
    def _places(words: list[int]) -> dict[int, int]:
        places: dict[int, int] = {}
        for i, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << i
        return places

    def telling_words(self, frequency: np.ndarray) -> np.ndarray:
        """The item's rarest words, four at least."""
        words = np.unique(self.words)
        return words[np.argsort(frequency[words], kind="stable")][:max(4, int(TELLING * len(words)))]

    def share(self, window: list[int]) -> tuple[float, bool]:
        """Share of the item that the window holds in order, and whether that makes it a leak."""
        n = len(self.words)
        if n < PHRASE:
            whole = n > 1 and any(window[i:i + n] == self.words for i in range(len(window) - n + 1))
            return float(whole), whole
        share = common_subsequence(self.places, len(self.words), window) / len(self.words)
        if share >= COPIED:
            return share, True
        return share, share >= PARAPHRASED and common_subsequence(
            self.answer_places, len(self.answer), window) >= ANSWER * len(self.answer)


def _sums(cells: np.ndarray) -> np.ndarray:
    """Sums over passages of rows that stand for words: hops first, then the hops of each passage."""
    hops = np.add.reduceat(cells, np.arange(0, len(cells), HOP), axis=0)
    n = max(1, len(hops) - PASSAGE // HOP + 1)
    return reduce(np.add, (hops[i:i + n] for i in range(min(len(hops), PASSAGE // HOP))))


def _numbered_words(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Each document as the numbers of its words; 0 is a word that no item has."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = number.get
        for part in text_slices(batches):
            rows = [np.array([get(w, 0) for w in words_of(t)], "<i4").tobytes() for t in utf8_texts(part.column(1))]
            yield pa.record_batch([part.column(0), pa.array(rows, pa.binary())], ["doc_id", "words"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, words binary")


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in text_slices(batches):
        yield part, [np.frombuffer(x, "<i4") for x in part.column(1).to_pylist()]


def passage_frequencies(words: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many passages of all documents each word number occurs, and the number of passages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for _, documents in _arrays(batches):
            for row in documents:
                # Passages side by side: each word counts once in one.
                keys = np.unique(row.astype(np.int64) + size * (np.arange(len(row)) // PASSAGE))
                total[:size] += np.bincount(keys % size, minlength=size)
                total[size] += -(-len(row) // PASSAGE)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["word", "n"])

    rows = words.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(size + 1, np.int64)
    for word, n in rows:
        total[word] = n
    return total[:size], int(total[size])


def latent_basis(words: DataFrame, weight: np.ndarray, items: list[Item], passages: int,
                 rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, by a randomised SVD.

    The items' passages count too.  All of them together weigh as much as those of the
    documents, so that an item of words that documents hardly use keeps its place.

    With A the matrix of all passages and G random, every task adds up its part of
    A'(A G).  That product, a few columns per word, is summed by word across tasks.
    The singular vectors follow from it on the driver.
    """
    size = len(weight)
    start = np.random.default_rng(7).standard_normal((size, min(size, rank + OVERSAMPLE)))
    start = np.linalg.qr(start)[0].astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = start * weight[:, None].astype(np.float32)
        total = np.zeros(start.shape)
        for _, documents in _arrays(batches):
            for row in documents:
                at = np.flatnonzero(weight[row])
                if len(at):
                    passage = at // PASSAGE
                    first = np.flatnonzero(np.diff(passage, prepend=-1))
                    projected = np.add.reduceat(rows[row[at]], first, axis=0)
                    each = projected[np.cumsum(np.diff(passage, prepend=-1) > 0) - 1]
                    np.add.at(total, row[at], each * weight[row[at], None])
        at = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(at), pa.array(list(total[at]), pa.list_(pa.float64()))], ["word", "sums"])

    columns = [F.sum(F.col("sums")[i]) for i in range(start.shape[1])]
    summed = np.zeros(start.shape)
    for word, *sums in words.mapInArrow(multiply, "word long, sums array<double>").groupBy("word").agg(*columns).collect():
        summed[word] = sums
    of_items = [x for item in items for x in item.passages()]
    for part in of_items:
        each = weight[part] * np.sqrt(passages / len(of_items))
        np.add.at(summed, part, each[:, None] * (each @ start[part]))
    # A'A is approximated from its product with the start vectors.
    core = start.T @ summed
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-9 * max(values.max(initial=0), 1e-300)
    root = summed @ (vectors[:, good] / np.sqrt(values[good]))
    return np.linalg.svd(root, full_matrices=False)[0][:, :rank]


def find_leaks(documents: DataFrame, benchmark: DataFrame, slice_items: int = SLICE_ITEMS) -> DataFrame:
    """Find benchmark items that documents repeat or paraphrase.

    Takes documents (``doc_id``, ``text``) and ``benchmark`` (``item_id``, ``text``).
    Returns one row per document and item found in it: ``doc_id``, ``item_id``,
    ``similarity`` (cosine in the latent space, with the item or the nearest passage of
    a long one) and ``share`` (of the item's words,
    in the item's order).  A document with most of an item's words in order leaks
    it; with fewer, only if the item's answer, its last sentence, is there too.  An item of
    fewer than ``PHRASE`` words must stand there word for word, and one word is never a leak.

    Items without words are left out, and null or empty documents leak nothing.
    Equal items are found each; a repeated document row gives one result.  Without
    documents or items there are no rows.  The benchmark must fit the driver's memory.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct().collect()
    texts = [(k, t) for k, t in sorted((r["item_id"], r["text"].encode()) for r in rows) if words_of(t)]
    if not texts:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, share double")
    number = {w: i + 1 for i, w in enumerate(sorted({w for _, t in texts for w in words_of(t)}))}
    items = [Item(k, t, number) for k, t in texts]
    words = saved(_numbered_words(documents, number), "numbered-words")
    frequency, passages = passage_frequencies(words, len(number) + 1)
    weight = np.log((1 + passages) / (1 + frequency))
    telling = np.unique(np.concatenate([x.telling_words(frequency) for x in items]))
    weight = np.where(np.isin(np.arange(len(weight)), telling), weight, 0)
    table = (latent_basis(words, weight, items, passages) * weight[:, None]).astype(np.float32)
    # All items share one latent space; only the search goes through them in slices.
    found = [_leaks_of(words, items[i:i + slice_items], table) for i in range(0, len(items), slice_items)]
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max("share").alias("share"))


def _leaks_of(words: DataFrame, items: list[Item], table: np.ndarray) -> DataFrame:
    """Leaks of some items; ``table`` has the place of every word in the latent space."""
    # Each item as a whole, then the passages of long items; ``owner`` is the item of each.
    parts = [(i, x.words) for i, x in enumerate(items)]
    parts += [(i, p) for i, x in enumerate(items) if len(x.passages()) > 1 for p in x.passages()]
    owner = np.array([i for i, _ in parts])
    queries = np.stack([table[p].sum(axis=0) for _, p in parts])
    lengths = np.maximum(np.linalg.norm(queries, axis=1), 1e-12)
    queries /= lengths[:, None]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _arrays(batches):
            hits = [(doc_id, *hit) for doc_id, row in zip(part.column(0).to_pylist(), rows) if len(row)
                    for hit in leaks_in(row)]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(
                list(zip(*hits)) or [[]] * 4, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                ["doc_id", "item_id", "similarity", "share"])

    def leaks_in(row: np.ndarray) -> Iterator[tuple[int, float, float]]:
        passages = _sums(table[row])
        norms = np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-12)
        best: dict[int, tuple[float, float]] = {}
        step = max(1, min(1024, CELLS // len(queries)))
        for first in range(0, len(passages), step):
            along = passages[first:first + step] @ queries.T
            cosine = along / norms[first:first + step]
            at, which = np.nonzero(reduce(np.logical_or, (
                (cosine >= least) & (along >= part * lengths) for least, part in CANDIDATES)))
            near: dict[tuple[int, int], float] = {}
            for *place, similarity in zip(((first + at) * HOP).tolist(), owner[which].tolist(),
                                          cosine[at, which].tolist()):
                near[tuple(place)] = max(similarity, near.get(tuple(place), similarity))
            for (start, i), similarity in near.items():
                if best.get(i, (0, 0))[1] == 1:
                    continue
                # The item may begin before the passage and end after it.
                length = len(items[i].words)
                share, leaked = items[i].share(row[max(0, start - length):start + PASSAGE + length].tolist())
                if leaked and share > best.get(i, (0, 0))[1]:
                    best[i] = (similarity, share)
        return ((items[i].item_id, *x) for i, x in best.items())

    return words.mapInArrow(search, "doc_id long, item_id long, similarity double, share double")
