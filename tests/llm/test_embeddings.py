"""Whitening and neighbour search against dense linear algebra, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import neighbours, whitening

KIND = "vec_id long, embedding array<float>, score string, n int"
NAN, INF = float("nan"), float("inf")


def table(spark, vectors, odd=True):
    rows = [(k, None if v is None else [float(np.float32(x)) for x in v], "x", 1) for k, v in enumerate(vectors)]
    size = len(rows[0][1])
    if odd:
        broken = [None, [], [1.0], [NAN] * size, [INF] + [0.0] * (size - 1), [None] + [0.0] * (size - 1)]
        rows += [(10_000 + k, v, None, None) for k, v in enumerate(broken)]
    return spark.createDataFrame(rows, KIND).repartition(5)


def drawn(n, size, seed=1, flat=False):
    draw = np.random.default_rng(seed)
    scale = np.ones(size) if flat else 1.3 ** -np.arange(size)
    return np.float32(draw.standard_normal((n, size)) * scale * 10 + 1000).astype(float)


def dense(vectors, components):
    x = np.floor(64 * vectors)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    away = (len(x) * x - x.sum(axis=0)) ** 2
    return centred @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / len(x)), away.sum(axis=1)


@pytest.mark.parametrize("size,flat", [(12, False), (12, True), (40, False)])
def test_whitening_matches_a_dense_solver(spark, size, flat):
    vectors = drawn(300, size, flat=flat)
    got = whitening.whiten(table(spark, vectors), components=10).toPandas()
    white, explained, away = dense(vectors, 10)
    assert len(got) == 3000 and set(got.n) == {300} and got.identity_error.max() < 1e-9
    place = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(place * np.sign((place * white).sum(axis=0)), white, atol=1e-7)
    assert np.allclose(got.groupby("component").explained.first(), explained, rtol=1e-9)
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == away.tolist()


def test_whitening_of_equal_variances_and_flat_directions(spark):
    """Four axes of the same variance, one without any: each of the four is found, the fifth left out."""
    vectors = [s * np.eye(5)[k] for k in range(4) for s in (1, -1)]
    got = whitening.whiten(table(spark, vectors)).toPandas()
    assert sorted(got.component.unique()) == [1, 2, 3, 4] and np.allclose(got.explained, 0.25)
    assert got.identity_error.max() < 1e-12
    assert np.allclose((got.pivot(index="vec_id", columns="component", values="whitened") ** 2).sum(axis=1), 4)


@pytest.mark.parametrize("vectors", [[[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_whitening_without_variance(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).collect() == []
    assert whitening.whiten(table(spark, vectors).limit(0)).collect() == []


def brute(vectors, queries, most):
    found = {}
    for q in queries:
        score = [math.fsum(a * b for a, b in zip(vectors[q], v)) for v in vectors]
        order = sorted((-s, k) for k, s in enumerate(score) if k != q and any(vectors[k]))
        found[q] = [(k, -s) for s, k in order[:most]]
    return found


def test_neighbours_with_copies_and_ties(spark):
    """A third of all rows are equal, some others are opposite or zero; whole numbers make ties exact."""
    draw = np.random.default_rng(5)
    vectors = draw.integers(-2, 3, (240, 6)).astype(float)
    vectors[::3], vectors[7], vectors[20] = [2, 1, 0, 0, 0, 1], -vectors[8], 0
    got = neighbours.nearest(table(spark, vectors), F.col("vec_id") % 20 == 0, most=20, recall=1.0, sample=100)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    assert found == brute(vectors.tolist(), [k for k in range(0, 240, 20) if k != 20], 20)


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_of_learned_partitions(spark, clustered, monkeypatch):
    monkeypatch.setattr(neighbours, "PARTITION", 250)
    monkeypatch.setattr(neighbours, "CHUNK", 100)  # partitions are dealt to several tasks
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((4000, 16))
    if clustered:
        vectors = vectors / 3 + 3 * draw.standard_normal((40, 16))[draw.integers(0, 40, 4000)]
    vectors = np.float32(vectors).astype(float)
    got = neighbours.nearest(table(spark, vectors), F.col("vec_id") % 20 == 0, sample=2000).toPandas()
    near = vectors[::20] @ vectors.T
    near[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    true = {20 * k: set(row) for k, row in enumerate(np.argsort(-near, axis=1)[:, :20].tolist())}
    hits = sum(v in true[q] for q, v in zip(got.query_id, got.vec_id))
    assert len(got) == 4000 and hits / 4000 >= 0.9
    assert np.allclose(got.score, (vectors[got.query_id] * vectors[got.vec_id]).sum(axis=1), atol=1e-12)


def test_few_partitions_are_searched_where_vectors_cluster():
    draw = np.random.default_rng(4)
    sample = draw.standard_normal((3000, 16)) / 3 + 3 * draw.standard_normal((30, 16))[draw.integers(0, 30, 3000)]
    graph = neighbours.neighbour_graph(sample, 20)
    part = neighbours.balanced_partition(sample, graph, 16)
    assert np.bincount(part).max() <= np.ceil(3000 / 16 * 1.1)
    assert neighbours.learn(sample, 16, 20).probes <= 5


def test_neighbours_of_few_rows(spark):
    one = table(spark, [[1.0, 0.0]])
    assert neighbours.nearest(one, F.lit(True)).collect() == []
    assert neighbours.nearest(one.limit(0), F.lit(True)).collect() == []
