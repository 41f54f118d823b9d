"""The leading eigenvectors of one symmetric matrix, small enough for one machine.

The matrix is brought to tridiagonal form by Householder reflections. How many eigenvalues lie below
a number then follows from the signs of one recurrence (a Sturm count), so each leading eigenvalue is found
by bisection alone, and inverse iteration gives its vector.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the matrix's size form a cluster: inverse iteration alone
# would find nearly the same vector for them.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """diagonal, off-diagonal and the orthogonal q with matrix = q @ tridiagonal @ q.T."""
    a, q = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off_diagonal: np.ndarray, x: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are less than ``x``."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for d, e in zip(diagonal.tolist(), [0.0, *off_diagonal.tolist()]):
        pivot = d - x - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot < 0
    return count


def _eigenvalue(diagonal: np.ndarray, off_diagonal: np.ndarray, below: int, bound: float) -> float:
    """The eigenvalue that has ``below`` others under it."""
    low, high = -bound, bound
    while low < (middle := (low + high) / 2) < high and high - low > np.finfo(float).eps * max(abs(low), abs(high)):
        if eigenvalues_below(diagonal, off_diagonal, middle) > below:
            high = middle
        else:
            low = middle
    return (low + high) / 2


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding error, falling, and their unit vectors as rows."""
    size = len(matrix)
    scale = float(np.abs(matrix).max(initial=0))
    if scale == 0:
        return np.zeros(0), np.zeros((0, size))
    diagonal, off_diagonal, q = tridiagonal(matrix / scale)
    bound = float(np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)) * (1 + 1e-12)
    values = np.array([_eigenvalue(diagonal, off_diagonal, size - 1 - i, bound) for i in range(min(count, size))])
    values = values[values > size * np.finfo(float).eps * bound]

    full = np.diag(diagonal) + np.diag(off_diagonal, 1) + np.diag(off_diagonal, -1)
    rng, vectors = np.random.default_rng(3), []
    for i, value in enumerate(values):
        cluster = [v for other, v in zip(values, vectors) if other - value < CLUSTER * bound]
        # Off the eigenvalue by a rounding error each, so that the equations stay solvable.
        shifted = full - (value + (i + 1) * np.finfo(float).eps * bound) * np.eye(size)
        vector = rng.standard_normal(size)
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for known in cluster:
                    vector -= (known @ vector) * known
            vector /= np.linalg.norm(vector)
        vectors.append(vector)
    return values * scale, np.array(vectors).reshape(-1, size) @ q.T
