"""Nearest neighbours against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import nearest


def _brute_force(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    away = np.linalg.norm(vectors - vectors[query], axis=1)
    return [(i, away[i]) for i in np.lexsort((np.arange(len(vectors)), away)).tolist() if i != query][:k]


def test_rotation_keeps_lengths_and_angles():
    vectors = np.random.default_rng(1).normal(size=(20, 5))
    units = nearest.unit_rows(vectors)
    turned = nearest.rotated(units, 2)
    assert turned.shape == (20, 8) and turned @ turned.T / 8**3 == pytest.approx(units @ units.T)


def test_most_neighbours_are_found(spark):
    rnd = np.random.default_rng(2)
    # Half of the vectors stand alone, a third are one vector, the rest lie near each other.
    vectors = np.concatenate([rnd.normal(size=(900, 24)), np.tile(rnd.normal(size=24), (600, 1)), rnd.normal(size=24) + rnd.normal(size=(300, 24)) / 5])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, cell_vectors=50).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"]) for r in got] == [(q, i + 1) for q in range(0, 1800, 20) for i in range(10)]
    met = 0
    for q in range(0, 1800, 20):
        expected, found = _brute_force(vectors, q, 10), [(r.vec_id, r.score) for r in got if r.query_id == q]
        assert found == sorted(found, key=lambda r: (r[1], r[0])) and all(s == pytest.approx(np.linalg.norm(vectors[v] - vectors[q]), rel=1e-12) for v, s in found)
        met += len({v for v, _ in expected} & {v for v, _ in found})
        if 900 <= q < 1500:
            assert [v for v, _ in found] == [v for v, _ in expected]
    assert met >= 0.9 * 900


def test_odd_vectors_and_few_candidates(spark):
    values = [[1.0, 2.0], [1.0, 2.0], None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [-5.0, 0.5], [3.0], [2.0, 1.0], [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, 3) for i, v in enumerate(values)], "vec_id long, embedding array<double>, rank int")
    every = nearest.nearest_neighbours(df, F.lit(True)).orderBy("query_id", "rank").collect()
    usable = [0, 1, 8, 10, 11]
    vectors = np.array([values[i] for i in usable])
    assert [(r.query_id, r.vec_id, r.score) for r in every] == [(usable[q], usable[v], pytest.approx(s)) for q in range(5) for v, s in _brute_force(vectors, q, 10)]
    assert nearest.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(df, F.lit(False)).count() == 0
