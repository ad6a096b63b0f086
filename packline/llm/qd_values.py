"""Singular values and right singular vectors of a small square matrix.

The matrix becomes bidiagonal by Householder reflections.  Shifted qd sweeps find the squared
singular values, each to high relative accuracy, and twisted factorisations give the vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-5  # values nearer to each other than this share get their vectors together


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right rotation of matrix = left @ bidiagonal @ right.T."""
    a, size = np.array(matrix, float), len(matrix)
    right = np.eye(size)
    for k in range(size - 1):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = _reflector(a[k, k + 1:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection maps x onto its first axis; 0 for x = 0."""
    v = x / (np.abs(x).max() or 1.0)
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / (np.linalg.norm(v) or 1.0)


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, largest first."""
    found, parts = [], [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        cut = next((k for k in reversed(range(len(e))) if e[k] <= EPS**2 * (moved + q[k])), None)
        if not e:
            found.append(moved + q[0])
        elif cut is not None:
            parts += [(q[:cut + 1], e[:cut], moved), (q[cut + 1:], e[cut + 1:], moved)]
        else:
            shift = least_bound(q, e) * (1 - 4 * len(q) * EPS)
            while (swept := sweep(q, e, shift)) is None:  # rounding put the shift above the least value
                shift /= 2
            parts.append((*swept, moved + shift))
    return np.sort(found)[::-1]


def least_bound(q: list[float], e: list[float]) -> float:
    """A lower bound of the least value: one over the sum of all values' inverses."""
    d = q[0]
    total = 1 / d if d else float("inf")
    for after, between in zip(q[1:], e):
        d *= after / (d + between)
        total += 1 / d if d else float("inf")
    return 1 / total


def sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd step that lowers all values by shift; None if one would fall below 0."""
    d, new_q, new_e = q[0] - shift, [], []
    for after, between in zip(q[1:], e):
        if d < 0:
            return None
        new_q.append(d + between)
        ratio = after / new_q[-1]
        new_e.append(between * ratio)
        d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e)


def inverse_columns(diagonal: np.ndarray, upper: np.ndarray, value: float,
                    at: int | None = None) -> np.ndarray:
    """Columns of the inverse of (bidiagonal.T @ bidiagonal - value) by twisted factorisations.

    Without at, one column: that of the twist with the smallest pivot, scaled to length 1.
    """
    size, tiny = len(diagonal), EPS**2 * max(value, np.finfo(float).tiny)
    q, e, off = diagonal**2, upper**2, diagonal[:-1] * upper
    down, rise = np.empty(size), np.empty(size)  # what each pivot adds to q and to e
    pivot_down, pivot_rise = np.empty(size), np.empty(size)
    down[0], rise[-1] = -value, q[-1] - value
    for k in range(size):
        pivot_down[k] = q[k] + down[k] or tiny
        if k + 1 < size:
            down[k + 1] = down[k] * e[k] / pivot_down[k] - value
    for k in reversed(range(size)):
        pivot_rise[k] = (e[k - 1] if k else 0.0) + rise[k] or tiny
        if k:
            rise[k - 1] = rise[k] * q[k - 1] / pivot_rise[k] - value
    twist = down + rise + value
    twist[twist == 0] = tiny
    best = int(np.argmin(np.abs(twist))) if at is None else at
    column = np.zeros(size)
    column[best] = 1.0
    for k in reversed(range(best)):
        column[k] = -off[k] / pivot_down[k] * column[k + 1]
    for k in range(best, size - 1):
        column[k + 1] = -off[k] / pivot_rise[k + 1] * column[k]
    return column / np.linalg.norm(column) if at is None else column / twist[best]


def close_directions(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal vectors of values too close to be told apart one by one.

    The inverse near these values is large in their directions only.  Its largest columns
    span them, applying it again removes the rest, and a small rotation separates them.
    """
    near = values[0] + (values[0] - values[-1]) + 16 * EPS * values[0]
    inverse = np.column_stack([inverse_columns(diagonal, upper, near, k) for k in range(len(diagonal))])
    inverse /= np.abs(inverse).max()
    left, basis = inverse.copy(), []
    for _ in values:
        pick = left[:, np.argmax(np.linalg.norm(left, axis=0))]
        basis.append(pick / np.linalg.norm(pick))
        for _ in range(2):
            left -= np.outer(basis[-1], basis[-1] @ left)
    basis = np.column_stack(basis)
    for _ in range(2):
        basis = np.linalg.qr(inverse @ basis)[0]
    image = diagonal[:, None] * basis
    image[:-1] += upper[:, None] * basis[1:]
    _, turn = np.linalg.eigh(image.T @ image - near * np.eye(len(values)))
    return basis @ turn[:, ::-1]


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values, at most most, and their right vectors as columns.

    Values that are 0 but for rounding are left out.
    """
    diagonal, upper, right = bidiagonal(matrix)
    values = squared_values(diagonal, upper)
    kept = min(most, int((values > (len(values) * EPS) ** 2 * 16 * values[0]).sum()))
    vectors, start = [], 0
    while start < kept:
        end = start + 1
        while end < len(values) and values[end - 1] - values[end] <= CLOSE * values[end - 1]:
            end += 1
        if end == start + 1:
            vectors.append(inverse_columns(diagonal, upper, values[start])[:, None])
        else:
            vectors.append(close_directions(diagonal, upper, values[start:end]))
        start = end
    directions = np.hstack(vectors)[:, :kept] if vectors else np.empty((len(right), 0))
    return values[:kept], right @ directions
