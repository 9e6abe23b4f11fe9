"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import saved, text_slices, utf8_texts
from roomwise.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints under one lowest index node.
LEAVES = 32
# Fingerprints in a part of a large group, and the most tasks that compare parts.
PART = 8192
MOST_TASKS = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of an ASCII-lower-cased UTF-8 text; 0 for a text without words.

    Words are runs of non-white-space, shingles are overlapping word sequences
    with repeats, and a shorter text is one shingle.  A bit is set when more than
    half of the shingle hashes have it set.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    bits = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        part = hashes[at:at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed 64-bit number) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in utf8_texts(part.column(1))], np.uint64)
            yield pa.record_batch([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def masks(max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree under at least one.

    The 64 bits fall into ``max_bits + 2`` blocks.  Differing bits touch at most
    ``max_bits`` of them, so two blocks are always equal.
    """
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray order, where neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_in_groups(group: np.ndarray, bits: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint the position of a representative it is connected with inside its group.

    ``group`` is sorted; rows of a group share a masked bit pattern, the top node
    of the index.  Inside it the fingerprints are taken in Gray order and every
    ``LEAVES`` of them form a lower node, which keeps the bits that all its leaves
    share.  Differences accumulated over the shared bits of two nodes rule out
    all their pairs at once.  Nodes already joined in one component are skipped,
    so a large group of near copies costs about its size, not its square.
    """
    order = np.lexsort((gray_rank(bits), group))
    group, bits = group[order], bits[order]
    n = len(bits)
    label = np.arange(n)
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    within = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    starts = np.flatnonzero(within % LEAVES == 0)
    ends = np.append(starts[1:], n)
    node = np.repeat(np.arange(len(starts)), ends - starts)

    left, right = [], []
    rows = np.arange(n - 1)
    for step in range(1, LEAVES):
        rows = rows[rows + step < n]
        rows = rows[node[rows] == node[rows + step]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
    if left:
        label = _joined(label, np.concatenate(left), np.concatenate(right))

    every, some = np.bitwise_and.reduceat(bits, starts), np.bitwise_or.reduceat(bits, starts)
    shared = ~(every ^ some)
    top = group[starts]
    nodes = np.arange(len(starts) - 1)
    step = 1
    while True:
        nodes = nodes[nodes + step < len(starts)]
        nodes = nodes[top[nodes] == top[nodes + step]]
        if not len(nodes):
            break
        a, b = nodes, nodes + step
        least, most = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
        open_ = np.bitwise_count((every[a] ^ every[b]) & shared[a] & shared[b]) <= max_bits
        open_ &= ~((least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b]))
        a, b = a[open_], b[open_]
        for at in range(0, len(a), 1024):
            x = np.minimum(starts[a[at:at + 1024], None] + np.arange(LEAVES), ends[a[at:at + 1024], None] - 1)
            y = np.minimum(starts[b[at:at + 1024], None] + np.arange(LEAVES), ends[b[at:at + 1024], None] - 1)
            near = np.bitwise_count(bits[x][:, :, None] ^ bits[y][:, None, :]) <= max_bits
            pair, i, j = np.nonzero(near)
            label = _joined(label, x[pair, i], y[pair, j])
        step += 1
    result = np.empty(n, np.int64)
    result[order] = order[label]
    return result


def _joined(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the components of each (left, right) pair; a label is its component's first row."""
    while True:
        a, b = label[left], label[right]
        differ = a != b
        if not differ.any():
            return label
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = label[label]
            if np.array_equal(shorter, label):
                break
            label = shorter


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` holds different fingerprints: ``bits`` and ``node``, a number that
    stands for one.  A group yields at most one link per member, not all pairs.  A
    group of more than two ``PART`` members is cut into parts, and every two parts are
    compared in a group of their own, so no task compares more than that at once.
    """
    keyed = distinct.select("node", "bits", F.posexplode(F.array(
        *(F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks(max_bits)))
    ).alias("mask", "pattern"))
    keyed = keyed.select(F.xxhash64("mask", "pattern").alias("top"), "node", "bits").repartition("top")
    found = saved(_linked(keyed, max_bits), "group-links")
    links, large = found.where("part is null").select("a", "b"), found.where("part is not null")

    parts = large.groupBy("top").agg((F.max("part") + 1).alias("parts"))
    pairs = parts.agg(F.sum(F.expr("parts * (parts - 1) / 2"))).first()[0]
    if not pairs:
        return links
    other = F.explode(F.expr("filter(sequence(0, parts - 1), x -> x <> part)")).alias("other")
    paired = large.join(parts, "top").select("top", "part", F.col("a").alias("node"), F.col("b").alias("bits"), other)
    paired = paired.select(F.xxhash64("top", F.least("part", "other"), F.greatest("part", "other")).alias("top"),
                           "node", "bits").repartition(int(min(pairs, MOST_TASKS)), "top")
    return links.union(_linked(paired, max_bits).select("a", "b"))


def _linked(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` inside the groups of ``top``; a large group's members come back as they are.

    Such a member has its node in ``a``, its fingerprint in ``b``, and its group and part of it
    in ``top`` and ``part``, which are null for links.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, large, passed = np.empty((3, 0), np.int64), None, 0
        for batch in batches:
            rows = np.hstack((rest, np.stack([c.to_numpy() for c in batch.columns])))
            if large is not None:
                more = int(np.searchsorted(rows[0], large, side="right"))
                yield members(rows[:, :more], passed)
                passed, rows = passed + more, rows[:, more:]
            # The last group may go on in the next batch.
            cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            if cut:
                yield links(rows[:, :cut])
            if rows.shape[1]:
                large = None
            rest = rows[:, cut:]
            if rest.shape[1] > 2 * PART:
                yield members(rest, 0)
                large, passed, rest = rest[0, 0], rest.shape[1], rest[:, :0]
        if rest.shape[1]:
            yield links(rest)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        top, node, bits = rows
        other = node[linked_in_groups(top, bits.view(np.uint64), max_bits)]
        keep = other != node
        none = pa.nulls(int(keep.sum()), pa.int64())
        return pa.record_batch([pa.array(node[keep]), pa.array(other[keep]), none, none], ["a", "b", "top", "part"])

    def members(rows: np.ndarray, passed: int) -> pa.RecordBatch:
        top, node, bits = rows
        return pa.record_batch(list(map(pa.array, (node, bits, top, (passed + np.arange(len(top))) // PART))),
                               ["a", "b", "top", "part"])

    return keyed.sortWithinPartitions("top").mapInArrow(linked, "a long, b long, top long, part long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id`` and ``text``.  Returns one row per document: ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of
    its group.  A document without a near copy is its own group.  Null, empty and
    blank texts have fingerprint 0 and are linked like any other; repeated rows
    stay repeated; an empty table gives no rows.

    Exact copies collapse to one fingerprint before any comparison.
    """
    hashed = saved(fingerprints(documents, shingle_words), "fingerprints")
    distinct = saved(hashed.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    grouped = connected_components(near_links(distinct, max_bits))
    named = saved(distinct.join(grouped, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")), "components")
    return hashed.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
