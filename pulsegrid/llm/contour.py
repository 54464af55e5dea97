"""The largest eigenvalues of a symmetric matrix by contour integration, interval by interval (the FEAST method).

A circle around an interval of the real axis singles out the eigenvalues inside: the integral of
(z - A)^-1 along it projects onto their eigenvectors. A few points on the circle approximate it.
Counts of eigenvalues above a limit, from the signs of pivots, choose the intervals and prove that none is missing.
"""

from __future__ import annotations

import numpy as np

_POINTS = 8        # on the upper half of a circle; the lower half mirrors it
_PER_INTERVAL = 8  # eigenvalues wanted in one interval


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of ``a`` (Householder reflections)."""
    a = a.copy()
    for k in range(len(a) - 2):
        x, rest = a[k + 1:, k], a[k + 1:, k + 1:]
        v, length = x.copy(), np.copysign(np.linalg.norm(x), x[0])
        v[0] += length
        if not length:
            continue
        v /= np.linalg.norm(v)
        w = 2 * rest @ v
        w -= (v @ w) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = -length
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are larger than each limit: its positive pivots once shifted by it."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - limits
    count = (pivot > 0).astype(int)
    for d, s in zip(diagonal[1:], side):
        pivot = d - limits - s * s / np.where(np.abs(pivot) < tiny, tiny, pivot)
        count += pivot > 0
    return count


def _intervals(diagonal: np.ndarray, side: np.ndarray, low: float, high: float, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals from the top down with their numbers of eigenvalues, until ``wanted`` are in them, cut in gaps between eigenvalues."""
    above = lambda x: count_above(diagonal, side, np.asarray(x))
    found, open_ = [], [(low, high, int(above(low)), int(above(high)))]
    while open_:
        low, high, n_low, n_high = open_.pop()
        if n_high >= wanted or n_low == n_high:
            continue
        if n_low - n_high <= _PER_INTERVAL and n_low <= max(wanted, _PER_INTERVAL) or high - low < 1e-9 * abs(high):
            found.append((low, high, n_low - n_high))
            continue
        cuts = low + (high - low) * np.linspace(0.05, 0.95, 61)
        margin = (high - low) / 400
        counts, clear = above(cuts), above(cuts - margin) == above(cuts + margin)
        at = min(range(len(cuts)), key=lambda i: (not clear[i], abs(i - 30)))
        cut, n_cut = cuts[at], int(counts[at])
        open_ += [(low, cut, n_low, n_cut), (cut, high, n_cut, n_high)]  # the upper part comes next
    return found


def _inside(a: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """Eigenvectors of the eigenvalues in an interval: project onto them, extract them from the subspace, repeat until exact."""
    n, centre, radius = len(a), (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(_POINTS) + 0.5) / _POINTS)
    basis, before = rng.normal(size=(n, min(n, 2 * count + 4))), np.inf
    for _ in range(40):
        projected = sum((radius * t * np.linalg.solve((centre + radius * t) * np.eye(n) - a, basis)).real for t in turns)
        q, _ = np.linalg.qr(projected)
        values, parts = np.linalg.eigh(q.T @ a @ q)
        basis = q @ parts
        chosen = np.flatnonzero((values > low) & (values <= high))
        error = np.abs(a @ basis[:, chosen] - basis[:, chosen] * values[chosen]).max(initial=0)
        if len(chosen) == count and error >= before / 2:  # as exact as it gets
            break
        before = error if len(chosen) == count else np.inf
    return basis[:, chosen]


def largest_eigenpairs(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as columns.

    Eigenvalues that rounding can't tell from 0 are left out. A vector's largest entry is positive.
    """
    top = np.abs(a).sum(axis=0).max(initial=0)
    if not top:
        return np.zeros(0), np.zeros((len(a), 0))
    diagonal, side = tridiagonal(a)
    intervals = _intervals(diagonal, side, top * len(a) * 1e-14, top * 1.01, wanted)
    rng = np.random.default_rng(0)
    vectors = np.hstack([np.zeros((len(a), 0)), *(_inside(a, *i, rng) for i in intervals)])
    if vectors.shape[1] != sum(count for _, _, count in intervals):
        raise ArithmeticError("the eigenvalues found are not as many as the matrix has")
    q, _ = np.linalg.qr(vectors)
    values, parts = np.linalg.eigh(q.T @ a @ q)
    order = np.argsort(-values)[:wanted]
    vectors = q @ parts[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs
