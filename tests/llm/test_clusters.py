"""Exact clusters against plain Python over made-up vectors with many ties."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from marketlens.llm import clusters


def _brute_force(rows: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple]:
    order = sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [rows[i] for i in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        at = {i: nearest(v)[1] for i, v in rows.items()}
        for j in range(len(centroids)):
            own = [rows[i] for i in rows if at[i] == j]
            if own:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: nearest(v) for i, v in rows.items()}
    inertia = {j: sum(d for d, c in found.values() if c == j) for j in range(len(centroids))}
    return {i: (i, j, d, inertia[j], sum(inertia.values()), centroids[j]) for i, (d, j) in found.items()}


@pytest.mark.parametrize("spread", [1, 3, 40, 1 << 26])
def test_tree_finds_the_nearest_centroid(spread):
    rnd = np.random.default_rng(spread)
    for k in (1, 2, 5, 40, 130):
        centroids, vectors = (rnd.integers(-spread, spread + 1, size=(n, 3)) for n in (k, 300))
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        who, best = clusters.VantageTree(centroids).nearest(vectors)
        assert who.tolist() == apart.argmin(axis=1).tolist() and best.tolist() == apart.min(axis=1).tolist()


def test_clusters_equal_brute_force(spark):
    rnd = np.random.default_rng(4)
    # Few different values make many ties and some empty clusters.
    good = rnd.integers(-3, 4, size=(300, 4)) / 2 + 0.1
    good[100:160] = good[100]
    odd = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [1e300] * 4]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*good.tolist(), *odd])], "vec_id long, embedding array<double>, cluster int")
    rows = {i: [int(np.floor(x * 256)) for x in v] for i, v in enumerate(good.tolist())}
    got = clusters.cluster_vectors(df.repartition(5), width=4, clusters=12, rounds=3).collect()
    assert {r.vec_id: tuple(r) for r in got} == _brute_force(rows, 12, 3) and len(got) == 300
    few = clusters.cluster_vectors(df.filter("vec_id in (3, 4)"), width=4).collect()
    assert sorted(r.distance for r in few) == [0, 0]
    assert clusters.cluster_vectors(df.limit(0), width=4).count() == 0
