"""Operators with exact results, against brute force over rows made up for the tests."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roomwise.llm import simhash_dedup
from roomwise.llm.components import connected_components
from roomwise.llm.mixing import mix
from roomwise.llm.simhash_dedup import linked_in_groups, near_duplicates
from roomwise.llm.vector_search import exact_top_k

DOCS = "doc_id long, text string, source string, component_id string"


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if name[a] != name[b] and linked(a, b):
                    name[a] = name[b] = min(name[a], name[b])
                    changed = True
    return name


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("Alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(40))
                     for _ in range(n)) for n in (120, 200, 9, 3)]
    texts = [None, "", "  \n", "one two", "ÉTÉ one"]
    for t in base:
        words = t.split()
        for _ in range(8):
            changed = list(words)
            changed[rng.randrange(len(words))] = "other"
            texts += [" ".join(changed), t.upper()]
    rows = [(i, t, "s", "clash") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = {i: brute_fingerprint(t) for i, t, *_ in rows}
    want = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == want


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_index_joins_large_groups_like_all_pairs():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 6, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (900, 3)).astype(np.uint64)
    bits = centres[rng.integers(0, 6, 900)] ^ np.bitwise_xor.reduce(flips, axis=1)
    group = np.sort(rng.integers(0, 2, 900))
    found = linked_in_groups(group, bits)
    near = (np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4) & (group[:, None] == group[None, :])
    label = np.arange(900)
    while True:
        smaller = np.where(near, label[None, :], 900).min(axis=1)
        if (smaller == label).all():
            break
        label = smaller
    assert len(set(zip(label, found))) == len(set(label)) == len(set(found))


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "PART", 40)
    rng = np.random.default_rng(9)
    # Two wide families that share their upper bits, so whole groups exceed two parts, and some strangers.
    flips = np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 40, (700, 5)).astype(np.uint64), axis=1)
    bits = np.unique(np.concatenate([flips[:350], flips[350:] ^ np.uint64((1 << 30) - 1),
                                     rng.integers(0, 1 << 63, 60, np.uint64)])).view(np.int64).tolist()
    rows = spark.createDataFrame(list(enumerate(bits)), "node long, bits long")
    assert simhash_dedup._linked(rows.select(F.lit(1).alias("top"), "node", "bits").coalesce(1), 4).where(
        "part is not null").count() == len(bits)
    found = dict(connected_components(simhash_dedup.near_links(rows)).collect())
    want = components(range(len(bits)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    assert {i: found.get(i, i) for i in want} == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(90, 70), (70, 90), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 70: 70, 90: 70}


def test_top_k_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(12)], i) for i in range(400)]
    rows += [(400 + i, rows[7][1], 0) for i in range(9)]
    rows += [(500, None, 0), (501, [0.1, None], 0), (502, [float("nan")] * 12, 0), (503, [float("inf")], 0), (504, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(5)
    got = defaultdict(list)
    for r in exact_top_k(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = {q: sorted(((i, sum(a * b for a, b in zip(whole[q], v))) for i, v in whole.items() if i != q),
                      key=lambda x: (-x[1], x[0]))[:5] for q in whole if q % 50 == 0}
    assert dict(got) == want
    repeated = exact_top_k(vectors.union(vectors.where("vec_id = 50")), F.col("vec_id") == 50)
    assert [(r["vec_id"], r["score"]) for r in repeated.orderBy("rank").collect()] == want[50]


def test_top_k_with_few_or_no_candidates(spark):
    kind = "vec_id long, embedding array<float>"
    two = exact_top_k(spark.createDataFrame([(0, [1.0]), (3, [0.5])], kind), F.col("vec_id") == 0)
    assert [tuple(r) for r in two.collect()] == [(0, 1, 3, 256 * 128)]
    assert exact_top_k(spark.createDataFrame([], kind), F.col("vec_id") == 0).count() == 0


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.choice([1, 5, 40, 41, 43, 300]), f"s{min(i % 9, 4)}", "x") for i in range(3000)]
    rows += [(3000 + i, "w w", None, "x") for i in range(20)] + [(4000, None, "s0", "x"), (4001, " ", "s1", "x")]
    frame = spark.createDataFrame(rows, DOCS)
    return rows, mix(frame).collect(), mix(frame.repartition(7)).collect()


def test_mix_reaches_its_targets(mixed):
    rows, got, again = mixed
    assert sorted(got) == sorted(again)
    source = {i: s for i, _, s, _ in rows}
    sizes = {i: len((t or "").split()) for i, t, *_ in rows}
    assert {r["doc_id"]: r["size"] for r in got} == sizes and len(got) == len(rows)
    total, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        s = source[r["doc_id"]]
        total[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
    # Share by weight until no source is above three times its size.
    names = sorted(s for s in total if s) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    want, full = {}, set()
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in full)
        want = {s: 3 * total[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full)
                for s in names}
        above = {s for s in names if want[s] > 3 * total[s] and s not in full}
        if not above:
            break
        full |= above
    assert target == pytest.approx(want)
    for s in names:
        assert abs(taken[s] - want[s]) <= 0.02 * want[s] + 300, s


def test_mix_of_no_documents(spark):
    assert mix(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_runs_no_python_on_executors(spark):
    plan = mix(spark.createDataFrame([(1, "a b", "s", "x")], DOCS))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
