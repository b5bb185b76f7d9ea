"""Whitening against an eigendecomposition of the whole covariance matrix."""

import numpy as np
import pytest

from dxlens.llm import whitening


def table(spark, vectors, kind="bigint"):
    return spark.createDataFrame([(i, None if v is None else [x if x is None else x.item() if hasattr(x, "item") else x
                                                              for x in v]) for i, v in enumerate(vectors)],
                                 f"vec_id long, vector array<{kind}>")


def test_rank_one_changes_keep_the_decomposition():
    rng = np.random.default_rng(1)
    matrix, roots, basis = np.zeros((12, 12)), np.zeros(12), np.eye(12)
    # Equal eigenvalues, untouched directions, tiny and repeated changes.
    changes = [*np.eye(12)[:5], *np.eye(12)[:5], *rng.standard_normal((30, 12)), np.zeros(12),
               *1e-9 * rng.standard_normal((3, 12)), *[rng.standard_normal(12)] * 4]
    for vector in changes:
        roots, basis = whitening.rank_one_change(roots, basis, 2.5, vector)
        matrix += 2.5 * np.outer(vector, vector)
        assert np.abs(basis * roots @ basis.T - matrix).max() < 1e-11 * max(1, np.abs(matrix).max())
        assert np.abs(basis.T @ basis - np.eye(12)).max() < 1e-11


def test_whitening_of_numbers_far_from_zero(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((900, 10)) * np.arange(1, 11) * 20 + 1_000_000).astype(int)
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 500, axis=0)])
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.sum(axis=0) / len(distinct)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    model = whitening.learn_whitening(table(spark, [*vectors, None, [None] * 10, vectors[0][:3]]).repartition(7), 6)
    assert model.n == len(distinct) and model.sums == distinct.sum(axis=0).tolist()
    assert np.allclose(model.variances, values[::-1][:6], rtol=1e-10)
    assert np.allclose(np.abs((model.directions * directions[:, ::-1][:, :6]).sum(axis=0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values[::-1][:6] / values.sum()) and model.identity_error < 1e-10
    rows = whitening.whiten(table(spark, [*vectors[:50], None, vectors[0][:3]]), model).orderBy("vec_id").collect()
    found = np.array([r.whitened for r in rows[:50]])
    assert np.allclose(found, (vectors[:50] - model.mean) @ model.scale()) and rows[50].whitened is rows[51].whitened is None


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4, [[float("nan"), 1.0]]])
def test_nothing_to_whiten(spark, vectors):
    model = whitening.learn_whitening(table(spark, vectors, "double"))
    assert len(model.variances) == 0
    assert all(not r.whitened for r in whitening.whiten(table(spark, vectors, "double"), model).collect())


def test_directions_without_variance_are_left_out(spark):
    model = whitening.learn_whitening(table(spark, [[float(i), 2.0 * i, 5.0] for i in range(20)], "double"))
    assert len(model.variances) == 1 and model.explained[0] == pytest.approx(1)
