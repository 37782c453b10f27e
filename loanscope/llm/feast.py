"""The largest eigenvalues of a symmetric matrix by contour integration (FEAST).

The spectrum is cut into intervals.  For each, a quadrature of the resolvent
around a circle through its ends, a few solves with complex shifts, projects
random vectors onto the interval's eigenvectors; Rayleigh-Ritz then extracts
them.  Inertia counts say beforehand how many eigenvalues an interval holds, so
none can be missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8  # of the quadrature on the upper half circle
MOST_NEIGHBOURS = 16
NEGLIGIBLE = 1e-10  # eigenvalues below this share of the largest count as zero
TOLERANCE = 1e-14
ROUNDS = 50


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        norm = np.linalg.norm(v)
        if norm:
            v /= norm
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


class Spectrum:
    """Counts eigenvalues by the inertia of shifted matrices."""

    def __init__(self, matrix: np.ndarray):
        self._diagonal, off = tridiagonal(matrix)
        self._squares = np.concatenate([[0.0], off**2])
        reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
        self.highest = float((self._diagonal + reach).max())

    def above(self, shift: float) -> int:
        """How many eigenvalues exceed `shift`: the positive pivots of the shifted matrix (Sylvester)."""
        count, pivot = 0, 1.0
        for diagonal, square in zip(self._diagonal, self._squares):
            pivot = diagonal - shift - square / pivot
            if abs(pivot) < 1e-300:
                pivot = -1e-300
            count += pivot > 0
        return count

    def within(self, low: float, high: float) -> int:
        return self.above(low) - self.above(high)

    def gap(self, low: float, high: float) -> float:
        """A point near the middle of an interval with no eigenvalue right beside it."""
        width = high - low
        for step in range(len(self._diagonal) + 1):
            point = low + width * (0.5 + (-1) ** step * step / (4 * len(self._diagonal) + 4))
            if not self.within(point - 1e-6 * width, point + 1e-6 * width):
                break
        return point


def eigenvectors_within(matrix: np.ndarray, low: float, high: float, count: int, size: int) -> np.ndarray:
    """The `count` eigenvectors whose eigenvalues lie between low and high, from a subspace of `size`."""
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (places + 1))
    basis = np.random.default_rng(7).standard_normal((len(matrix), size))
    scale = np.abs(matrix).max()
    for _ in range(ROUNDS):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            shifted = (centre + radius * turn) * np.eye(len(matrix)) - matrix
            projected += weight * (radius * turn * np.linalg.solve(shifted, basis)).real
        frame, _ = np.linalg.qr(projected)
        values, turned = np.linalg.eigh(frame.T @ matrix @ frame)
        basis = frame @ turned
        inside = (values > low) & (values < high)
        found = basis[:, inside]
        wrong = np.abs(matrix @ found - found * values[inside]).max(initial=0)
        if inside.sum() == count and wrong <= TOLERANCE * len(matrix) * scale:
            return found
    raise ArithmeticError(f"{count} eigenvalues from {low} to {high} were not found in {ROUNDS} rounds")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `wanted` of the largest positive eigenvalues, falling, and unit eigenvectors as columns."""
    spectrum = Spectrum(matrix)
    top = spectrum.highest * (1 + 1e-9)
    if not top > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    found, intervals = np.empty((len(matrix), 0)), [(NEGLIGIBLE * top, top)]
    while intervals and found.shape[1] < wanted:
        low, high = intervals.pop()
        count = spectrum.within(low, high)
        # Eigenvalues within twice the radius fade slowly, so the subspace has room for them too.
        near = spectrum.within(low - (high - low) / 2, high + (high - low) / 2)
        if not count:
            continue
        if near > MOST_NEIGHBOURS and high - low > 1e-6 * high:
            middle = spectrum.gap(low, high)
            intervals += [(low, middle), (middle, high)]
            continue
        found = np.hstack([found, eigenvectors_within(matrix, low, high, count, min(len(matrix), near + 2))])
    frame, _ = np.linalg.qr(found)
    values, turned = np.linalg.eigh(frame.T @ matrix @ frame)
    return values[::-1][:wanted], (frame @ turned)[:, ::-1][:, :wanted]
