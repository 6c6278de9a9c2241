"""Whitened vectors against numpy."""

import numpy as np
import pytest

from amity.llm import whitening


def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 60)      # many blocks
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 3)
    state = np.random.default_rng(3)
    vectors = state.normal(size=(500, 6)) @ state.normal(size=(6, 6)) + 1000
    vectors[100:200] = vectors[0]       # repeated rows count as often as they occur
    rows = [(i % 450, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [], "x"), (902, [1.0, None] * 3, "x"), (903, [float("inf")] * 6, "x"), (904, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, part string").repartition(7)
    found = whitening.whiten_vectors(table, components=4)
    covariance = np.cov(vectors.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert found.explained == pytest.approx(values[:4] / values.sum()) and found.identity_error < 1e-9
    got = {(r.vec_id, tuple(r.embedding)): np.array(r.whitened) for r in found.rows.collect()}
    assert found.rows.count() == 500
    for k in range(4):
        direction = np.linalg.eigh(covariance)[1][:, ::-1][:, k]
        want = (vectors - vectors.mean(0)) @ direction / np.sqrt(values[k])
        own = np.array([got[i % 450, tuple(v)][k] for i, v in enumerate(vectors)])
        assert min(np.abs(own - want).max(), np.abs(own + want).max()) < 1e-8


def test_directions_without_variance(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, embedding array<float>")
    found = whitening.whiten_vectors(table)
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in found.rows.collect())
    assert found.explained[0] == pytest.approx(1)
    same = whitening.whiten_vectors(table.limit(1))
    assert same.rows.first().whitened == [None] * 3
    assert whitening.whiten_vectors(table.limit(0)) is None
