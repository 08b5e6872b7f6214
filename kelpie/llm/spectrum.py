"""The largest eigenvalues of a symmetric matrix, each isolated by counting.

The signs of the pivots of an LDL' factorization of ``A - s I`` tell how many
eigenvalues lie above ``s``.  Bisecting with these counts isolates the wanted
eigenvalue by its number; Rayleigh quotient iteration then finds it and its
vector in a few steps, and two more counts confirm that it is the right one.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of an orthogonally similar matrix, which
    makes each later factorization linear and free of growth."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = mirror @ mirror
        if size:
            a[k + 1:, :] -= np.outer(mirror, 2 / size * (mirror @ a[k + 1:, :]))
            a[:, k + 1:] -= np.outer(a[:, k + 1:] @ mirror, 2 / size * mirror)
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``: the positive pivots."""
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-290)
    pivot, above = diagonal[0] - shift, 0
    for a, b in zip([*diagonal[1:], 0.0], [*off, 0.0]):
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
        pivot = a - shift - b * b / pivot
    return int(above)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as
    columns.  Equal eigenvalues get orthogonal vectors."""
    n = len(matrix)
    count = min(count, n)
    values, vectors = np.zeros(count), np.zeros((n, count))
    if not count:
        return values, vectors
    diagonal, off = tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max()
    precision = 16 * n * EPS * max(reach, 1e-290)
    start = np.random.default_rng(0).standard_normal((n, count))

    def above(shift: float) -> int:
        return count_above(diagonal, off, shift)

    for j in range(count):
        low, high = -reach - precision, reach + precision
        found = False
        while not found:
            # Halve until the interval holds eigenvalue j alone, or only copies of it.
            while True:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) > j else (low, middle)
                if high - low <= precision or above(low) - above(high) == 1:
                    break
            value, vector = (low + high) / 2, start[:, j]
            for _ in range(12):
                try:
                    vector = np.linalg.solve(matrix - value * np.eye(n), vector)
                except np.linalg.LinAlgError:
                    vector = np.linalg.solve(matrix - (value + precision) * np.eye(n), vector)
                vector /= np.abs(vector).max()
                for _ in range(2):
                    vector -= vectors[:, :j] @ (vectors[:, :j].T @ vector)
                vector /= np.linalg.norm(vector)
                value = vector @ matrix @ vector
                if np.linalg.norm(matrix @ vector - value * vector) <= precision:
                    break
            # Eigenvalues that bisection can't part are the same but for rounding
            slack = (2 if high - low > precision else 64) * precision
            found = above(value - slack) > j >= above(value + slack)
            if not found and high - low <= precision:
                raise ArithmeticError(f"eigenvalue {j + 1} did not converge")
        values[j], vectors[:, j] = value, vector
    return values, vectors
