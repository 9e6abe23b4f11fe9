"""Nearest neighbours by direction against brute force in high precision."""

import random
from collections import defaultdict
from decimal import Decimal, localcontext

import numpy as np
import pytest

from roomwise.operators import neighbours
from roomwise.operators.neighbours import chord, neighbour_distances
from roomwise.plans.vectors import vector_jsonl_load, vector_outliers
from support import tables_dir


def unit(v):
    v = [Decimal(x) for x in v]
    norm = sum(x * x for x in v).sqrt()
    return [x / norm for x in v]


def exact(a, b):
    with localcontext() as context:
        context.prec = 60
        return float(sum((x - y) ** 2 for x, y in zip(unit(a), unit(b))).sqrt())


def brute(rows, k=5):
    kinds = defaultdict(list)
    for i, kind, v in rows:
        if any(v):
            kinds[kind].append((i, v))
    found = {}
    for kind, own in kinds.items():
        for i, v in own:
            near = sorted(exact(v, w) for j, w in own if j != i)[:k]
            found[i] = kind, len(near), sum(near) / len(near) if near else None
    return found


def check(got, want):
    got = {r.id: tuple(r)[1:] for r in got.collect()}
    assert got.keys() == want.keys()
    for i, (kind, n, distance) in want.items():
        assert got[i][:2] == (kind, n)
        assert got[i][2] == (None if distance is None else pytest.approx(distance, rel=1e-12, abs=0))


def test_chord_is_exact_for_tiny_and_large_angles():
    rng = np.random.default_rng(1)
    a = rng.standard_normal((200, 3)) * 100
    b = a * rng.uniform(0.1, 10, (200, 1)) + rng.standard_normal((200, 3)) * 10.0 ** rng.integers(-14, 3, (200, 1))
    assert chord(a, b) == pytest.approx([exact(x, y) for x, y in zip(a.tolist(), b.tolist())], rel=1e-14, abs=0)
    assert chord(a, a * 2).max() == 0 and chord(a[:1], -a[:1])[0] == 2
    assert chord(a * 1e-200, b * 1e200) == pytest.approx(chord(a, b), rel=1e-12)


@pytest.mark.parametrize("group,pivots", [(4, 1000), (30, 5), (2000, 100)])
def test_neighbours_match_brute_force(spark, monkeypatch, group, pivots):
    monkeypatch.setattr(neighbours, "GROUP", group)
    monkeypatch.setattr(neighbours, "PIVOTS", pivots)
    rng = random.Random(2)
    rows = [(f"{i}", rng.choice(["a", "a", "a", "b", None]),
             [33 + rng.random() * 10.0 ** -rng.randrange(9), -118.0, rng.choice([0.0, -0.0, 1.0, rng.random()])])
            for i in range(260)]
    rows += [(f"same{i}", "a", [33.5, -118.0, 1.0]) for i in range(9)] + [("zero", "a", [0.0, 0.0, -0.0])]
    rows += [("alone", "c", [1.0, 2.0, 3.0]), ("d1", "d", [1.0, 0.0, 0.0]), ("d2", "d", [-2.0, 0.0, 0.0]), ("", "", [1.0] * 3)]
    frame = spark.createDataFrame(rows, "id string, type string, values array<double>").repartition(4)
    check(neighbour_distances(frame, "type"), brute(rows))


def test_only_vectors_near_a_border_meet_other_groups():
    rng = np.random.default_rng(3)
    points = np.column_stack([rng.random((20_000, 2)), np.ones(20_000)])
    pivots = neighbours._units(points[:40])
    group = neighbours._apart(neighbours._units(points), pivots).argmin(axis=1)
    visits = 0
    for number in range(40):
        own = points[group == number]
        _, reach = neighbours._nearest(own, own, np.ones(len(own), int), 5)
        visits += len(neighbours._others(own, reach, number, pivots, 5).flatten())
    assert visits < len(points) / 2


def test_the_vectors_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = [(f"{i}", None if i % 3 else "a", [1.0, float(i % 7), 2.0]) for i in range(50)]
    frame = spark.createDataFrame(rows, "id string, type string, values array<double>")
    check(neighbour_distances(frame.mapInArrow(count, frame.schema), "type"), brute(rows))
    assert computed.value == len(rows)


def test_vector_outliers_over_the_odd_table(spark):
    d = tables_dir("odd")
    rows = [(r.id, r.metadata.get("SENSOR_TYPE"), r["values"]) for r in vector_jsonl_load(spark, d).collect()]
    check(vector_outliers(spark, d), brute(rows))


def test_no_vectors_no_neighbours(spark):
    empty = spark.createDataFrame([], "id string, type string, values array<double>")
    assert neighbour_distances(empty, "type").collect() == []
