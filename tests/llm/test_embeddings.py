"""Whitening and hard negatives against brute force, over vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomwise.llm import hard_negatives as mining
from roomwise.llm.hard_negatives import hard_negatives, threshold_join
from roomwise.llm.whitening import polar_factor, principal_components, whiten

VECTORS = "vec_id long, embedding array<float>, label int, n string, component string"


def vectors(count, width, seed, copies=0):
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((count, width)) * np.linspace(0.2, 1, width)
    rows[:copies] = rows[0]
    return [(i, [float(np.float32(x)) for x in row], int(rng.integers(4)), "clash", "clash")
            for i, row in enumerate(rows)]


def odd_rows(first):
    return [(first, None, 1, "", ""), (first + 1, [0.5, None, 0.1], 1, "", ""), (first + 2, [math.nan, 1.0], 1, "", ""),
            (first + 3, [math.inf, 1.0], 2, "", ""), (first + 4, [0.25, -1.0], 2, "", ""), (first + 5, [], 3, "", ""),
            (first + 6, [0.3, 0.3, 0.3], None, "", "")]


def whole(rows, width):
    """Usable rows as whole numbers, padded with zeros."""
    return {i: tuple(math.floor(256 * x) for x in v) + (0,) * (width - len(v)) for i, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [2, 2, 1, 1, 0], [3, 3, 3], [1, 0, -1], [7], [1e9, 1, 1e-6, 0]])
def test_principal_components_are_eigenvectors(values):
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = principal_components(matrix, 3)
    assert np.allclose(found, sorted(values, reverse=True)[:3], atol=1e-14 * abs(values).max() * 10, rtol=0)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13 * abs(values).max())
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-13)


def test_polar_factor_turns_eigenvalues_into_signs():
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((6, 6)))[0]
    matrix = turn * np.array([5, 1, 1e-9, -1e-9, -2, -3]) @ turn.T
    signs = turn * np.array([1, 1, 1, -1, -1, -1]) @ turn.T
    assert np.allclose(polar_factor((matrix + matrix.T) / 2), signs, atol=1e-6)


def test_whitening_matches_brute_force(spark):
    rows = vectors(300, 6, 3, copies=90) + odd_rows(1000)
    rows += rows[5:8]
    got = whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    numbers = whole(rows, 6)
    different = np.array(sorted(set(numbers.values())), float)
    n, total = len(different), [sum(int(x) for x in c) for c in different.T]
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * (len(numbers) + 3)
    sign = {}
    for r in got:
        x, k = numbers[r["vec_id"]], r["component"] - 1
        assert r["n"] == n and int(r["deviation"]) == sum((n * a - s) ** 2 for a, s in zip(x, total))
        want = float((np.array(x) - different.mean(axis=0)) @ axes[:, k] / math.sqrt(values[k]))
        if abs(want) > 0.01:
            assert sign.setdefault(k, np.sign(want * r["whitened"])) == np.sign(want * r["whitened"])
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert 0 <= r["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], odd_rows(0)[:4], [(1, [0.5, 0.5], 0, "", "")] * 3, [(1, [], 0, "", "")]])
def test_whitening_without_variance_gives_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, VECTORS)).collect() == []


def test_whitening_leaves_out_axes_without_variance(spark):
    rows = [(i, [float(i), 2.0 * i, 0.0], 0, "", "") for i in range(5)]
    assert {r["component"] for r in whiten(spark.createDataFrame(rows, VECTORS)).collect()} == {1}


def test_a_window_with_a_threshold_is_searched_once_per_shard(monkeypatch):
    rng = np.random.default_rng(5)
    rows = rng.integers(-200, 200, (900, 16)).astype(float)
    ids, labels, every = np.arange(900), np.arange(900) % 3, np.arange(20)
    windows = mining.Windows(ids[:20], labels[:20], rows[:20], every, np.zeros(20), np.full(20, np.inf), False, 4)
    windows.visit(ids[:450], labels[:450], rows[:450])
    joins = []
    join = mining.threshold_join
    monkeypatch.setattr(mining, "threshold_join", lambda *a: joins.append(len(a[0])) or join(*a))
    windows.visit(ids[450:], labels[450:], rows[450:])
    assert joins == [20]
    want = [(w, i, s) for w in every for s, i in sorted(
        ((float(rows[w] @ rows[i]), int(i)) for i in ids if labels[i] != labels[w]), key=lambda x: (-x[0], x[1]))[:4]]
    assert list(zip(*(x.tolist() for x in windows.found))) == want


def test_threshold_join_finds_every_pair():
    rng = np.random.default_rng(4)
    queries, rows = (np.floor(256 * rng.standard_normal((n, 40)) * np.linspace(0.01, 1, 40)) for n in (300, 500))
    products = queries @ rows.T
    limits = np.quantile(products, 0.99, axis=1)
    limits[:5] = -np.inf, 0, np.inf, products[3].max(), -1e6
    found = {(int(q), int(v)): s for part in threshold_join(queries, limits, rows) for q, v, s in zip(*part)}
    want = {(int(q), int(v)): products[q, v] for q, v in np.argwhere(products >= limits[:, None])}
    assert found == want


def brute_negatives(rows, anchors, positives, negatives):
    width = max((len(r[1]) for r in rows if r[1]), default=0)
    numbers, label = whole(rows, width), {r[0]: r[2] for r in rows}
    usable = [i for i in numbers if label[i] is not None]
    found = set()
    for a in filter(anchors, usable):
        near = sorted((-sum(x * y for x, y in zip(numbers[a], numbers[i])), i) for i in usable if i != a)
        for p, positive in [x for x in near if label[x[1]] == label[a]][:positives]:
            own = [x for x in near if label[x[1]] != label[a] and 30 * -p <= 100 * -x[0] <= 90 * -p]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(own[:negatives], 1)}
    return found


@pytest.mark.parametrize("anchors_at_once", [7, 1000])
def test_hard_negatives_match_brute_force(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(mining, "ANCHORS", anchors_at_once)
    monkeypatch.setattr(mining, "SAMPLE", 2)
    rows = vectors(240, 12, 5, copies=60) + odd_rows(1000)
    rows += [(2000 + i, r[1], 9, "", "") for i, r in enumerate(rows[:3])] + rows[60:64]
    frame = spark.createDataFrame(rows, VECTORS).repartition(9)
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = list(map(tuple, got.collect()))
    assert len(found) == len(set(found)) > 100
    assert set(found) == brute_negatives(rows, lambda i: i % 10 == 0, 5, 10)


@pytest.mark.parametrize("rows", [[], odd_rows(0), vectors(5, 3, 6)])
def test_hard_negatives_of_few_rows(spark, rows):
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.lit(True)).collect()
    assert set(map(tuple, got)) == brute_negatives(rows, lambda i: True, 5, 10)
