"""Eigenvalues and eigenvectors of a scatter matrix, kept up to date as vectors arrive.

Adding a vector changes the matrix by a multiple of u u^T.  In the old eigenvectors' frame the
new matrix is diagonal plus rank one, and its eigenvalues are the roots of a secular
equation, one between each two old eigenvalues.  Directions that the update doesn't touch,
and all but one of those that share an eigenvalue, are deflated: they stay as they are.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


class Spectrum:
    """Number and mean of the vectors seen, and ascending ``values`` and ``vectors`` (columns) of their centred scatter."""

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector."""
        apart = x - self.mean
        self.update(apart, self.n / (self.n + 1))
        self.n += 1
        self.mean += apart / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of ``other``: its directions one by one, then the distance of the means."""
        if other.n:
            for value, vector in zip(other.values, other.vectors.T):
                self.update(vector, value)
            apart, n = other.mean - self.mean, self.n + other.n
            self.update(apart, self.n * other.n / n)
            self.mean += apart * (other.n / n)
            self.n = n

    def update(self, u: np.ndarray, rho: float) -> None:
        """Add ``rho`` u u^T (``rho`` not negative) to the scatter."""
        z = u @ self.vectors
        size = rho * (z @ z)
        if size <= 0:
            return
        least = 8 * EPS * max(size, abs(self.values[-1]))
        for low, high in _groups(self.values, least):
            self._gather(z, low, high)
        moved = np.flatnonzero(rho * np.abs(z) * np.linalg.norm(z) > least)
        if not len(moved):
            return
        values, turn = rank_one(self.values[moved], z[moved], rho)
        self.values[moved] = values
        self.vectors[:, moved] = self.vectors[:, moved] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _gather(self, z: np.ndarray, low: int, high: int) -> None:
        """Reflect directions of one eigenvalue so that only the last of them has a part of the update."""
        mirror = z[low:high].copy()
        length = np.linalg.norm(mirror)
        if length:
            sign = 1.0 if mirror[-1] >= 0 else -1.0
            mirror[-1] += sign * length
            own = self.vectors[:, low:high]
            own -= np.outer(own @ mirror, mirror * (2 / (mirror @ mirror)))
            z[low:high] = 0
            z[high - 1] = -sign * length


def _groups(values: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Ranges of two or more values whose neighbours are at most ``least`` apart."""
    near = np.concatenate([[False], np.diff(values) <= least, [False]])
    edges = np.flatnonzero(near[1:] != near[:-1])
    return [(int(a), int(b) + 1) for a, b in zip(edges[::2], edges[1::2])]


def rank_one(d: np.ndarray, z: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + rho z z^T, for ascending, distinct d and z without zeros."""
    squares, n = rho * z * z, len(d)
    ends = np.append(d[1:], d[-1] + squares.sum())
    middle = 1 + (squares[:, None] / (d[:, None] - (d + ends) / 2)).sum(axis=0)
    # count each root from the nearer pole, so that small distances keep all their digits
    origin = np.where((middle > 0) | (np.arange(n) == n - 1), np.arange(n), np.minimum(np.arange(n) + 1, n - 1))
    poles = d[:, None] - d[origin]
    low, high = d - d[origin], ends - d[origin]
    at, before = (low + high) / 2, np.tri(n, dtype=bool).T
    for _ in range(80):
        gap = poles - at
        gap[gap == 0] = EPS * EPS
        terms = squares[:, None] / gap
        value, slopes = 1 + terms.sum(axis=0), terms / gap
        done = np.abs(value) <= 4 * EPS * (1 + np.abs(terms).sum(axis=0))
        if done.all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        left, total = (slopes * before).sum(axis=0), slopes.sum(axis=0)
        a = d - d[origin] - at
        b = np.append(gap[np.arange(1, n), np.arange(n - 1)], high[-1] - at[-1] + squares.sum())
        right = total - left
        # the two nearest poles, weighted so that value and slope agree, give the next guess
        c = value - a * left - b * right
        p, q = (a + b) * value - a * b * total, a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        new = at + step
        at = np.where(done, at, np.where((new > low) & (new < high), new, (low + high) / 2))
    gap = poles - at
    gap[gap == 0] = EPS * EPS
    # weights for which these roots are exact keep the eigenvectors at right angles
    ratio = d[:, None] - d
    np.fill_diagonal(ratio, 1)
    exact = np.sqrt(np.abs(np.prod(gap / ratio, axis=1) / rho)) * np.sign(z)
    turn = exact[:, None] / gap
    return d[origin] + at, turn / np.linalg.norm(turn, axis=0)
