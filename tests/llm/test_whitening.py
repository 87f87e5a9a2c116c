"""Whitened vectors against numpy, and eigenvectors of known matrices."""

import numpy as np
import pytest

from strata.llm.eigen import eigenvectors
from strata.llm.whitening import whiten, whitened_components
from tests.llm.conftest import table_folder

VECTORS = "vec_id LONG, embedding ARRAY<FLOAT>, n INT"


def orthogonal(size: int, seed: int = 0) -> np.ndarray:
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (1.5 * np.eye(size) - 0.5 * (q.T @ q))
    return q


@pytest.mark.parametrize("values, error", [
    (np.linspace(1, 64, 64), 1e-16),
    (np.r_[1 + np.arange(10) * 1e-9, np.linspace(2, 30, 50)], 1e-8),
    (1e6 + np.arange(16) * 1e-3, 1e-9),
    (np.r_[np.linspace(1, 2, 7), 5 + np.arange(5) * 1e-6], 1e-11)])
def test_eigenvectors_of_known_matrices(values, error):
    q = orthogonal(len(values))
    found, vectors = eigenvectors((q * values) @ q.T)
    order = np.argsort(-values)
    assert np.allclose(found.astype(float), values[order], rtol=1e-14)
    q = q[:, order]
    assert np.abs(vectors - q * np.sign((q * vectors).sum(axis=0))).max() < error
    assert np.abs(vectors.T @ vectors - np.eye(len(q))).max() < 1e-16


@pytest.mark.parametrize("values", [[0, 0, 0], [1, 1, 1, 2, 2], [0, 0, 1e-6, 3]])
def test_equal_eigenvalues_get_orthonormal_vectors(values):
    q = orthogonal(len(values), 1)
    a = (q * np.array(values)) @ q.T
    found, vectors = eigenvectors(a)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-17
    assert np.abs(vectors.T @ vectors - np.eye(len(q))).max() < 1e-17


def test_components_against_numpy(spark, tmp_path):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(400, 40)) @ rng.normal(size=(40, 40)) / 6 + rng.normal(size=40)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)] + [(7, data[7].tolist(), 1), (None, data[8].tolist(), 1)]
    odd = [(900, None, 1), (901, [None] + [0.5] * 39, 1), (902, [float("nan")] * 40, 1), (903, [], 1),
           (904, [float("-inf")] * 40, 1), (905, [1.0, 2.0], 1)]
    folder = table_folder(spark, tmp_path, embeddings=(rows + odd, VECTORS))
    found = whitened_components(spark, folder).toPandas()
    assert len(found) == 402 * 32 and found.n.eq(402).all() and found.identity_error.max() < 1e-9
    assert found.vec_id.isna().sum() == 32

    x = np.floor(np.array([r[1] for r in rows], np.float64) * 64).astype(int) + 1_000_000
    v = np.cov(x.T.astype(float), bias=True)
    e, axes = np.linalg.eigh(v)
    want = ((x - x.mean(axis=0)) @ axes / np.sqrt(e))[:, ::-1]
    for component, part in found[found.vec_id < 900].groupby("component"):
        ids = part.vec_id.astype(int).to_numpy()
        expected = want[ids, component - 1]
        sign = np.sign(expected @ part.whitened)
        assert np.allclose(part.whitened, sign * expected, atol=1e-8)
        assert np.allclose(part.explained, e[::-1][component - 1] / e.sum(), rtol=1e-9)
    deviation = {i: sum((402 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0))) for i in range(400)}
    assert all(deviation[int(i)] == d for i, d in zip(found.vec_id.fillna(8), found.deviation))


def test_directions_without_variance_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0, float(i)], 1) for i in range(5)], VECTORS)
    rows = whiten(flat).collect()
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in rows)
    assert abs(sum(r.whitened[0] ** 2 for r in rows) / 5 - 1) < 1e-12 and rows[0].explained[0] == 1
    one = whiten(flat.limit(1)).first()
    assert one.whitened == [None] * 3 and one.deviation == 0
    assert whiten(flat.limit(0)).count() == 0
