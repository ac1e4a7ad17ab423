"""Whitening against a plain eigenvalue solver and on odd vectors."""

import numpy as np
import pytest

from plinth.llm import whitening


@pytest.mark.parametrize("values", [
    [5.0], [2.0, 2.0, 2.0], [3.0, 1.0, 1.0, 0.0], [4.0, 2.0, 0.0], list(range(1, 40)), [2.0 ** -i for i in range(30)],
    [1e6, 1.0, 1.0 + 1e-9, 1e-3], [0.0, 0.0], [-3.0, 0.0, 3.0]])
def test_components_of_known_matrices(values):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    a = basis * values @ basis.T
    found, vectors = whitening.principal_components(a)
    size = max(np.abs(values))
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * size * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * size * len(values))


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(2)
    points = np.floor(draw.normal(size=(500, 12)) @ draw.normal(size=(12, 12)) * 20) + 1_000_000
    rows = [(i, p.tolist(), 1.0) for i, p in enumerate(points)] + [(3, points[3].tolist(), 1.0)]
    #: Made up for the test: vectors that cannot be used.
    bad = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    table = spark.createDataFrame(rows + [(1000 + i, v, 2.0) for i, v in enumerate(bad)],
                                  "vec_id long, embedding array<double>, whitened double").repartition(5)
    model = whitening.fit(table, components=7)
    used = np.array([r[1] for r in rows])
    centred = used - used.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(used))
    assert model.data.n == 501 and model.data.sums.tolist() == used.sum(0).tolist()
    assert np.allclose(model.variances, values[::-1][:7], rtol=1e-12)
    assert np.allclose(model.explained, values[::-1][:7] / values.sum(), rtol=1e-12)
    out = whitening.whiten(table, model).collect()
    assert sorted(r.vec_id for r in out) == sorted(r[0] for r in rows)
    want = dict(enumerate(np.abs(centred @ vectors[:, ::-1][:, :7] / np.sqrt(values[::-1][:7]))))
    assert all(np.allclose(np.abs(r.whitened), want[r.vec_id], atol=1e-8) for r in out)
    again = whitening.covariance(whitening.whiten(table, model).drop("embedding"), "whitened")
    assert np.allclose(again.matrix, np.eye(7), atol=1e-9)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    empty = spark.createDataFrame([], schema)
    assert whitening.whiten(empty, whitening.fit(empty)).collect() == []
    nothing = spark.createDataFrame([(1, None)], schema)
    assert whitening.whiten(nothing, whitening.fit(nothing)).collect() == []
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[], []]
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)
    assert [np.abs(r.whitened).tolist() for r in whitening.whiten(line, whitening.fit(line)).collect()] == [[1.0], [1.0]]
