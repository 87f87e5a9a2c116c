"""Eigenvectors of symmetric matrices to double precision, refined from single precision.

The first guess is solved in float32.  Each step of Ogita and Aishima then
measures, with a few matrix products in extended precision, how far the
vectors are from being orthogonal and from diagonalising the matrix, and
corrects both; the number of right digits doubles.  The correction divides by
the differences of eigenvalues.  Where these are too small to be told apart,
the vectors of the cluster are first turned by the solution of the small problem inside
it, taken relative to the cluster's own mean, which brings its differences out.
"""

from __future__ import annotations

import numpy as np


def eigenvectors(matrix: np.ndarray, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors) by falling eigenvalue, in extended precision; the largest entry of each vector is positive.

    Equal eigenvalues get any orthonormal vectors of their common space.
    """
    a = np.asarray(matrix, np.longdouble)
    size = len(a)
    # Without their mean, the eigenvalues can't all be close together.
    middle = np.trace(a) / max(1, size)
    a = a - middle * np.eye(size)
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.full(size, middle), np.eye(size, dtype=np.longdouble)
    a = a / scale
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    best, kept = np.inf, None
    for _ in range(steps):
        vectors = _refine(a, _solve_clusters(a, vectors))
        _, _, values, gap = _residuals(a, vectors)
        if gap < best:
            best, kept = gap, (values, vectors)
    values, vectors = kept
    order = np.argsort(-values)
    values, vectors = values[order] * scale + middle, vectors[:, order]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(size)])


def _residuals(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Distance from orthogonality, the matrix seen by the vectors, eigenvalues, and the least safe gap between these."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ (a @ x)
    r, s = (r + r.T) / 2, (s + s.T) / 2
    values = np.diag(s) / (1 - np.diag(r))
    norm = lambda m: np.linalg.norm(m.astype(np.float64), 2)
    return r, s, values, 32 * (norm(s - np.diag(values)) + norm(a) * norm(r))


def _solve_clusters(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Turn the vectors of eigenvalues that lie too close together within the space that they span."""
    _, s, values, gap = _residuals(a, x)
    order = np.argsort(values)
    x = x.copy()
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        if len(cluster) == 1 or len(cluster) == len(a):
            continue
        inner = s[np.ix_(cluster, cluster)] - values[cluster].mean() * (x[:, cluster].T @ x[:, cluster])
        size = np.abs(inner).max()
        if size:
            x[:, cluster] = x[:, cluster] @ np.linalg.eigh((inner / size).astype(np.float64))[1]
    return x


def _refine(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """One correction of all vectors."""
    r, s, values, gap = _residuals(a, x)
    apart = values[None, :] - values[:, None]
    near = np.abs(apart) <= gap
    change = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, apart))
    return x + x @ change
