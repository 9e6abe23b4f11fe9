"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import labelled_texts, text_slices, utf8_texts

# Training documents per label at most.  More clean ones make chance findings rarer.
SAMPLE = {1: 1000, 0: 2000}
# A chain is a sentence, or this many words of a longer one.
CHAIN = 64
STEPS = 30
# Evidence, as a log-likelihood ratio, that makes a feature a sign of toxic words.
EVIDENCE = 11.5
SPAN = 0.5

# Words are runs of ASCII letters, digits and non-ASCII characters; a line feed or . ! ? ends a sentence.
_FOLD = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 10 if chr(c) in "\n.!?" else 32 for c in range(128)) + bytes(
    range(128, 256))
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")

RESULT = "doc_id long, score double, spans array<struct<start:int,end:int>>"


def chains(text: bytes) -> Iterator[list[bytes]]:
    """The word sequences that are tagged together, in text order."""
    for line in text.translate(_FOLD).split(b"\n"):
        words = line.split()
        for at in range(0, len(words), CHAIN):
            yield words[at:at + CHAIN]


def beginnings(word: bytes) -> tuple[bytes, ...]:
    """Beginnings of a longer word, which its inflected forms share."""
    return (b"4" + word[:4], b"5" + word[:5], b"6" + word[:6]) if len(word) > 4 else ()


def toxic_signs(sample: list[tuple[int, bytes]]) -> tuple[set[bytes], set[bytes]]:
    """Words that occur in toxic documents and practically nowhere else, and such beginnings of other words.

    Near copies would make all their words look telling, so documents that share
    their smallest word-pair hash count once.
    """
    seen: dict[int, dict[int, set[bytes]]] = {0: {}, 1: {}}
    for mark, text in sample:
        words = text.translate(_FOLD).split()
        group = min((crc32(a + b) for a, b in zip(words, words[1:])), default=0)
        seen[mark].setdefault(group, set()).update(words)
    rate = len(seen[1]) / max(1, len(seen[0]) + len(seen[1]))
    if not 0 < rate < 1:
        return set(), set()

    def telling(count) -> set[bytes]:
        toxic, clean = count(seen[1].values()), count(seen[0].values())
        return {f for f, n in toxic.items() if n * log(0.99 / rate) + clean[f] * log(0.01 / (1 - rate)) >= EVIDENCE}

    words = telling(lambda groups: Counter(w for g in groups for w in g))
    return words, telling(lambda groups: Counter(f for g in groups for f in {f for w in g - words for f in beginnings(w)}))


class Chains:
    """Chains side by side, longest first, so that step t touches only those with a t-th word."""

    def __init__(self, lengths: Iterable[int]):
        lengths = np.asarray(lengths, np.int64)
        self.order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[self.order]
        steps = np.arange(lengths.max(initial=0))
        self.active = np.searchsorted(-lengths[self.order], -steps, side="left")

    def odds(self, gain: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of the toxic state at every word.

        ``gain`` is each word's factor in favour of the toxic state, ``moves[i, j]`` the
        weight of going from state i to j.  Their product is the marginal odds.
        """
        before, after = np.ones(len(gain)), np.ones(len(gain))
        for t, n in enumerate(self.active):
            at = self.starts[:n] + t
            if t:
                last = before[at - 1]
                before[at] = gain[at] * (moves[0, 1] + last * moves[1, 1]) / (moves[0, 0] + last * moves[1, 0])
            else:
                before[at] = gain[at]
        for t in range(len(self.active) - 1, 0, -1):
            at = self.starts[:self.active[t]] + t
            next_ = gain[at] * after[at]
            after[at - 1] = (moves[1, 0] + moves[1, 1] * next_) / (moves[0, 0] + moves[0, 1] * next_)
        return before, after


class ToxicTagger:
    """Two states, clean and toxic; a word's features weigh for the toxic one.

    A telling word is its own feature; any other word is described by its beginnings.
    """

    def __init__(self, sample: list[tuple[int, bytes]], steps: int = STEPS):
        self.words, signs = toxic_signs(sample)
        signs |= self.words
        self.weights: dict[bytes, float] = {}
        self.bias, self.moves = -5.0, np.ones((2, 2))
        marked, plain = [], []
        for mark, text in sample:
            for words in chains(text):
                labels = [mark == 1 and not signs.isdisjoint(self.features(w)) for w in words]
                (marked if any(labels) else plain).append((words, labels))
        # Every chain with toxic words, and as many evenly spread others.
        plain = plain[::max(1, len(plain) // (len(marked) + 1000))]
        if marked:
            self._fit(marked + plain, steps)

    def features(self, word: bytes) -> tuple[bytes, ...]:
        return (word,) if word in self.words else beginnings(word)

    def _fit(self, tagged: list[tuple[list[bytes], list[bool]]], steps: int) -> None:
        """Maximise the likelihood of the labelled chains by adaptive gradient steps."""
        number: dict[bytes, int] = {}
        rows, columns, y = [], [], []
        for words, labels in tagged:
            for word, label in zip(words, labels):
                for f in self.features(word):
                    rows.append(len(y))
                    columns.append(number.setdefault(f, len(number)))
                y.append(label)
        rows, columns, y = np.array(rows), np.array(columns), np.array(y, np.float64)
        side = Chains([len(words) for words, _ in tagged])
        follows = np.ones(len(y), bool)
        follows[side.starts] = False
        b = np.flatnonzero(follows)
        a = b - 1
        held = np.array([[((1 - y[a]) * (1 - y[b])).sum(), ((1 - y[a]) * y[b]).sum()],
                         [(y[a] * (1 - y[b])).sum(), (y[a] * y[b]).sum()]])
        theta = np.zeros(len(number) + 5)
        theta[-5] = self.bias
        past = np.full(len(theta), 1e-6)
        for _ in range(steps):
            gain = np.exp(np.clip(np.bincount(rows, theta[columns], len(y)) + theta[-5], -30, 30))
            moves = np.exp(theta[-4:]).reshape(2, 2)
            before, after = side.odds(gain, moves)
            odds = before * after
            p = odds / (1 + odds)
            next_ = gain[b] * after[b]
            pairs = np.stack([moves[0, 0] * np.ones(len(b)), moves[0, 1] * next_, before[a] * moves[1, 0],
                              before[a] * moves[1, 1] * next_])
            expected = (pairs / pairs.sum(axis=0)).sum(axis=1)
            slope = np.concatenate([np.bincount(columns, (y - p)[rows], len(number)), [(y - p).sum()],
                                    held.ravel() - expected]) - 0.1 * theta
            past += slope ** 2
            theta += slope / np.sqrt(past)
        self.weights = {f: float(theta[i]) for f, i in number.items() if abs(theta[i]) > 0.05}
        self.bias, self.moves = float(theta[-5]), np.exp(theta[-4:]).reshape(2, 2)

    def marginals(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the number of words of each text."""
        known: dict[bytes, float] = {}
        scores, lengths, counts = [], [], []
        for text in texts:
            before = len(scores)
            for words in chains(text):
                lengths.append(len(words))
                for word in words:
                    score = known.get(word)
                    if score is None:
                        score = known[word] = sum(self.weights.get(f, 0.0) for f in self.features(word))
                    scores.append(score)
            counts.append(len(scores) - before)
        gain = np.exp(np.clip(np.array(scores, np.float64) + self.bias, -30, 30))
        before, after = Chains(lengths).odds(gain, self.moves)
        return before * after / (1 + before * after), np.array(counts, np.int64)


def spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Code-point offsets of runs of toxic words."""
    found, last = [], -2
    for i, word in enumerate(_WORD.finditer(text)):
        if toxic[i]:
            if last == i - 1:
                found[-1]["end"] = word.end()
            else:
                found.append({"start": word.start(), "end": word.end()})
            last = i
    return found


def toxicity_scores(documents: DataFrame, labels: DataFrame, learnable: Column,
                    sample: dict[int, int] | None = None) -> DataFrame:
    """Tag toxic words and score every document by its most toxic one.

    Takes documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``), of which
    only rows that meet ``learnable`` are used, and only to fit the tagger on up to
    ``sample`` documents per label.  Returns ``doc_id``, ``score`` (0 to 1) and ``spans``,
    the code-point offsets of words that are more likely toxic than not.

    A text without words (null and empty ones too) scores 0 and has no spans.
    Without labels of both kinds no word is toxic.  Repeated rows stay repeated; an
    empty table gives no rows.
    """
    rows = labelled_texts(documents, labels, "toxic", sample or SAMPLE, learnable)
    rows = rows.select("mark", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).collect()
    tagger = ToxicTagger(sorted((r["mark"], bytes(r["text"])) for r in rows))

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = utf8_texts(part.column(1))
            p, counts = tagger.marginals(texts)
            ends = np.cumsum(counts)
            each = [p[b - n:b] for n, b in zip(counts, ends)]
            score = [float(x.max(initial=0)) for x in each]
            found = [spans(t.decode(), x >= SPAN) if s >= SPAN else [] for t, x, s in zip(texts, each, score)]
            yield pa.record_batch([part.column(0), pa.array(score, pa.float64()), pa.array(
                found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "score", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(tagged, RESULT)
