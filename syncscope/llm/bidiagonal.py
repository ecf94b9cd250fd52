"""Singular values and right singular vectors of a small triangular matrix by qd algorithms.

The matrix is reduced to an upper bidiagonal one by Householder reflections. The differential qd
algorithm with shifts (dqds) works on the squares of its entries and never subtracts large numbers,
so that small singular values come out as accurate as large ones. For each of them a twisted
factorisation, one elimination from the top and one from the bottom that meet where the remainder is
smallest, gives the vector without iteration.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
TINY = float(np.finfo(float).tiny)


def _reflection(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector v and value a with (I - 2vv')x = (a, 0, 0, ...)."""
    v, norm = x.copy(), float(np.linalg.norm(x))
    a = -norm if x[0] > 0 else norm
    v[0] -= a
    length = np.linalg.norm(v)
    return (v / length if length else v), a


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, superdiagonal b (neither negative) and orthogonal V, so that matrix @ V equals Q @ B for some orthogonal Q."""
    m, n = matrix.copy(), matrix.shape[1]
    right = np.eye(n)
    for k in range(n):
        v, _ = _reflection(m[k:, k])
        m[k:, k:] -= 2 * np.outer(v, v @ m[k:, k:])
        if k + 2 < n:
            v, _ = _reflection(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    a, b = np.diag(m).copy(), np.diag(m, 1).copy()
    column, row = 1.0, 1.0  # signs that make every entry of the bidiagonal matrix positive
    for k in range(n):
        if k:
            column = row * (-1.0 if b[k - 1] < 0 else 1.0)
            right[:, k] *= column
        row = column * (-1.0 if a[k] < 0 else 1.0)
    return np.abs(a), np.abs(b), right


def _qd_step(q: list[float], e: list[float], n: int, shift: float) -> tuple[list[float], list[float], float] | None:
    """One qd transform of the first n values, or None if the shift lies above the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(n - 1):
        if d < 0:
            return None
        if e[k] == 0:
            new_q.append(d)
            new_e.append(0.0)
            d = q[k + 1] - shift
        else:
            new_q.append(d + e[k])
            ratio = q[k + 1] / new_q[k]
            new_e.append(e[k] * ratio)
            d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e, d)


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix, in falling order."""
    scale = float(max(np.max(a, initial=0), np.max(b, initial=0)))
    if scale == 0:
        return np.zeros(len(a))
    q, e = ((a / scale) ** 2).tolist(), ((b / scale) ** 2).tolist()
    done, moved, n, guess = [], 0.0, len(q), 0.0
    while n:
        if n == 1 or e[n - 2] <= EPS * EPS * (moved + q[n - 1]) or e[n - 2] < TINY:
            done.append(moved + q[n - 1])
            n, guess = n - 1, 0.0
            continue
        step = _qd_step(q, e, n, guess) if guess else None
        if step is None:  # without a shift the transform always succeeds
            guess = 0.0
            step = _qd_step(q, e, n, 0.0)
        moved += guess
        q, e, last = step
        # The smaller eigenvalue of the last two rows, less what the next coupling may take off.
        half = (q[n - 2] + e[n - 2] + q[n - 1]) / 2
        low = q[n - 2] * q[n - 1] / (half + max(half * half - q[n - 2] * q[n - 1], 0.0) ** 0.5) if half else 0.0
        coupling = e[n - 3] if n > 2 else 0.0
        guess = max(0.0, min(low, last) * (1 - 4 * EPS) - (coupling * min(low, last)) ** 0.5) if e[n - 2] < last else 0.0
    return np.sort(np.array(done))[::-1] * scale * scale


def _twisted(q: np.ndarray, e: np.ndarray, value: float):
    """Remainders at every twist, and a function that gives the vector for one of them."""
    n = len(q)
    top, bottom = np.empty(n), np.empty(n)  # pivots from above and below
    s, p = np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n):
        top[i] = (q[i] + s[i]) or EPS * EPS
        if i + 1 < n:
            s[i + 1] = e[i] * (s[i] / top[i]) - value
    p[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        bottom[i + 1] = (p[i + 1] + e[i]) or EPS * EPS
        p[i] = q[i] * (p[i + 1] / bottom[i + 1] if e[i] else 1.0) - value
    beside = np.sqrt(q[:-1]) * np.sqrt(e)

    def vector(k: int) -> np.ndarray:
        z = np.zeros(n)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -beside[i] / top[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -beside[i] / bottom[i + 1] * z[i]
        return z / np.linalg.norm(z)

    return np.abs(s + p + value), vector


def right_singular_vectors(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """One unit row for each given squared singular value (in falling order), orthogonal to those before it."""
    scale = float(max(np.max(a, initial=0), np.max(b, initial=0))) or 1.0
    q, e = (a / scale) ** 2, (b / scale) ** 2
    out = np.zeros((0, len(a)))
    for value in squares / scale ** 2:
        remainders, vector = _twisted(q, e, float(value))
        best, size = None, -1.0
        for k in np.argsort(remainders, kind="stable"):  # the first will do, unless values coincide
            z = vector(int(k))
            for _ in range(2):
                z = z - out.T @ (out @ z)
            if np.linalg.norm(z) > size:
                best, size = z, float(np.linalg.norm(z))
            if size > 0.1:
                break
        out = np.vstack([out, best / size])
    return out
