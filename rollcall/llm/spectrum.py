"""The largest eigenvalues of a symmetric matrix, one by one.

Shifted by s, the matrix has as many positive pivots in its LDLᵀ
factorisation as it has eigenvalues above s. Such counts close in on an
eigenvalue of a given number until it stands alone, Rayleigh quotient iteration
finds it with its vector, and two more counts certify its number.
"""

from __future__ import annotations

import numpy as np

#: Part of the largest entry that counts as rounding error.
ROUNDING = 1e-14


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a matrix with the same eigenvalues."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        mirror = a[i + 1 :, i].copy()
        length = np.linalg.norm(mirror)
        mirror[0] += length if mirror[0] >= 0 else -length
        if norm := np.linalg.norm(mirror):
            mirror /= norm
            a[i + 1 :] -= 2 * np.outer(mirror, mirror @ a[i + 1 :])
            a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ mirror, mirror)
    return np.diagonal(a).copy(), np.diagonal(a, 1) ** 2


def count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: the positive pivots of the shifted ``tridiagonal`` form."""
    above, pivot = 0, 1.0
    for entry, side in zip(form[0].tolist(), [0.0, *form[1].tolist()], strict=True):
        pivot = entry - shift - side / pivot
        pivot = pivot or -1e-300
        above += pivot > 0
    return above


def _isolate(form: tuple[np.ndarray, np.ndarray], number: int, low: float, high: float, width: float) -> tuple[float, float]:
    """A range that holds eigenvalue ``number`` (1 for the largest) alone, or is narrower than ``width``."""
    while high - low > width:
        if count_above(form, high) == number - 1 and count_above(form, low) == number:
            break
        middle = (low + high) / 2
        if count_above(form, middle) >= number:
            low = middle
        else:
            high = middle
    return low, high


def _iterate(matrix: np.ndarray, start: np.ndarray, value: float, found: np.ndarray, error: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration, orthogonal to the vectors found before."""
    vector, close = start - found.T @ (found @ start), False
    for step in range(30):
        # The first two steps keep to the middle of the range.
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + error * np.eye(len(matrix)), vector)
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        if close:
            break
        # One more step makes the last digits right.
        close = np.linalg.norm(matrix @ vector - quotient * vector) <= error
        value = quotient if step else value
    return float(quotient), vector


def leading(matrix: np.ndarray, n: int, least: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``n`` largest eigenvalues, falling, and their unit vectors as rows.

    ``matrix`` has no negative eigenvalues; those below ``least`` times the
    trace are left out. The vectors of equal eigenvalues are any that are
    orthogonal to each other.
    """
    size = len(matrix)
    trace = float(np.trace(matrix)) if size else 0.0
    values, vectors = np.empty(0), np.empty((0, size))
    if not trace > 0:
        return values, vectors
    error = ROUNDING * trace
    top = float(np.abs(matrix).sum(axis=1).max()) + error
    form, random = tridiagonal(matrix), np.random.default_rng(5)
    for number in range(1, min(n, size) + 1):
        if count_above(form, least * trace) < number:
            break
        low, high = _isolate(form, number, least * trace, top, 16 * error)
        while True:
            value, vector = _iterate(matrix, random.standard_normal(size), (low + high) / 2, vectors, error)
            near = 16 * error
            if count_above(form, value + near) < number <= count_above(form, value - near):
                break
            # It fell to a neighbour: start closer to the one looked for.
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(form, middle) >= number else (low, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
