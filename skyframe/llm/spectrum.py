"""Leading eigenvalues and eigenvectors of a symmetric matrix by slicing its spectrum.

The signs in the LDLᵀ factors of a shifted matrix tell how many eigenvalues lie
above the shift. Such counts isolate each eigenvalue, Rayleigh quotient iteration
then finds it with its vector, and two more counts confirm which one it is.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues (Householder's reflections)."""
    a = matrix.astype(float)
    for i in range(len(a) - 2):
        u = a[i + 1 :, i].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        if norm := np.linalg.norm(u):
            u /= norm
            rest = a[i + 1 :, i + 1 :]
            p = rest @ u
            w = 2 * (p - (u @ p) * u)
            rest -= np.outer(u, w) + np.outer(w, u)
            a[i + 1 :, i] -= 2 * u * (u @ a[i + 1 :, i])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix's LDLᵀ factors."""
    tiny = EPSILON * EPSILON * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    count, pivot = 0, 1.0
    for d, e in zip((diagonal - shift).tolist(), [0.0, *side.tolist()]):
        pivot = d - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def _refine(matrix: np.ndarray, shift: float, fixed: bool, found: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, its vector at right angles to those in the columns of ``found``.

    Three steps of inverse iteration, then with the Rayleigh quotient as the shift (unless ``fixed``).
    """
    vector = np.random.default_rng(0).standard_normal(len(matrix))
    value = shift
    for step in range(30):
        at = shift if fixed or step < 3 else value
        try:
            new = np.linalg.solve(matrix - at * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            new = np.linalg.solve(matrix - (at + tolerance) * np.eye(len(matrix)), vector)
        new /= np.abs(new).max()
        for _ in range(2):
            new -= found @ (found.T @ new)
        vector = new / np.linalg.norm(new)
        value = float(vector @ matrix @ vector)
        if step >= 3 and np.linalg.norm(matrix @ vector - value * vector) <= tolerance:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues (all, if fewer), falling, and their unit vectors as columns.

    Each vector's largest entry is positive. Equal eigenvalues get some vectors at right angles.
    """
    size = len(matrix)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    if not size or not matrix.any():
        return np.zeros(min(k, size)), np.eye(size)[:, :k]
    diagonal, side = tridiagonal(matrix)
    reach = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0)
    tolerance = 8 * size * EPSILON * reach
    above = lambda shift: count_above(diagonal, side, shift)
    for number in range(1, min(k, size) + 1):
        # More than ``number - 1`` eigenvalues lie above low, and at most so many above high.
        low, high = -reach - tolerance, reach + tolerance
        n_low, n_high = size, 0
        while True:
            narrow = high - low <= tolerance
            if narrow or (n_low == number and n_high == number - 1):
                value, vector = _refine(matrix, (low + high) / 2, narrow, vectors, tolerance / 8)
                if narrow or above(value - tolerance) >= number > above(value + tolerance):
                    break
            middle = (low + high) / 2
            if (n := above(middle)) >= number:
                low, n_low = middle, n
            else:
                high, n_high = middle, n
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors
