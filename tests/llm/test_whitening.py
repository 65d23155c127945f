"""Whitening against a plain eigendecomposition, on invented vectors."""

from __future__ import annotations

import math

import numpy as np

from omnisales.llm import whitening


def exact_components(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    return values[::-1], vectors[:, ::-1]


def test_rank_one_updates_equal_a_full_decomposition():
    draw = np.random.default_rng(1)
    values, vectors, scatter = np.zeros(8), np.eye(8), np.zeros((8, 8))
    rows = [draw.normal(size=8) * 10.0 ** draw.integers(-4, 4) for _ in range(200)]
    # Repeated rows, rows along an axis, null rows: all of them deflate.
    rows += [rows[0], rows[0], np.eye(8)[2], np.zeros(8), np.eye(8)[2] * 5]
    for row in rows:
        values, vectors = whitening.rank_one_update(values, vectors, row)
        scatter += np.outer(row, row)
        assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-9)
        assert np.allclose(vectors * values @ vectors.T, scatter, atol=1e-10 * np.trace(scatter))


def test_whitened_vectors_of_all_usable_rows(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(2500, 6)) @ draw.normal(size=(6, 6)) + 3).tolist()
    vectors += [vectors[0]] * 300
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1e300] * 6, [1.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(40)
    found = whitening.whiten(table, components=4).toPandas()
    x = np.floor(np.array(vectors) * 64).astype(np.int64) + whitening.OFFSET
    values, basis = exact_components(x)
    assert len(found) == 4 * len(x) and set(found.n) == {len(x)} and (found.identity_error < 1e-9).all()
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(4):
        own = found[found.component == k + 1].sort_values("vec_id")
        want = (x - x.mean(axis=0)) @ basis[:, k] / math.sqrt(values[k])
        assert min(np.abs(own.whitened - want).max(), np.abs(own.whitened + want).max()) < 1e-8
        assert np.allclose(own.explained, values[k] / values.sum(), rtol=1e-9)
        assert (own.deviation.to_numpy() == deviation).all()


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    # All variance lies on one line, so there is one component.
    line = [(i, [float(i), 2.0 * i]) for i in range(10)]
    assert whitening.whiten(spark.createDataFrame(line, schema)).count() == 10
