"""FEAST eigensolver (Polizzi, 2009) for the largest eigenpairs of a covariance matrix.

The contour integral of `(z - V)^-1` around an interval projects onto the eigenvectors inside it. A
quadrature of that integral is applied to a block of vectors, and Rayleigh-Ritz extracts the pairs.
Sylvester's law of inertia gives the eigenvalue count in advance, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Nodes on the upper half of the contour; those on the lower half are their conjugates.
_QUADRATURE_NODES = 16
# Beyond this many radii from the contour's center, each iteration damps an eigenvector by >400,000x.
_REACH = 1.5
_SPARE_VECTORS, _MAX_PASSES = 2, 12
# Eigenvalues below this many machine epsilons per dimension are numerically zero.
_NOISE_FACTOR = 1024


class Interval(NamedTuple):
    """A search interval with `count` eigenvalues and the subspace size `block` to find them."""

    low: float
    high: float
    count: int
    block: int


class InertiaCounter:
    """Counts eigenvalues from the pivot signs of a shifted LDL' factorization.

    The matrix is first tridiagonalized by Householder reflections, so each count takes linear time.
    """

    def __init__(self, matrix: np.ndarray):
        reduced = matrix.copy()
        for col in range(len(matrix) - 2):
            reflector = reduced[col + 1 :, col].copy()
            submatrix = reduced[col + 1 :, col + 1 :]
            reduced[col + 1, col] = norm = np.linalg.norm(reflector)
            if norm > _EPSILON**2:
                reflector[0] += np.copysign(norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update = 2 * (update - (reflector @ update) * reflector)
                submatrix -= np.column_stack([reflector, update]) @ np.stack(
                    [update, reflector]
                )
        self._diagonal = reduced.diagonal()
        self._couplings = np.append(0, reduced.diagonal(-1) ** 2)

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues greater than each shift."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for diagonal, off_diagonal_sq in zip(self._diagonal, self._couplings):
            pivots = diagonal - shifts - off_diagonal_sq / pivots
            pivots[pivots == 0] = -(_EPSILON**2)
            counts += pivots > 0
        return counts


def find_top_intervals(
    matrix: np.ndarray, k: int, batch_size: int = 32
) -> Iterator[Interval]:
    """Yield descending intervals that cover the `k` largest eigenvalues of a unit-trace matrix.

    Each interval spans at most a factor of two and ends at a spectral gap once it contains
    `batch_size` eigenvalues. Ties are never split, and numerically zero eigenvalues are excluded.
    """
    inertia = InertiaCounter(matrix)
    size = len(matrix)
    high, num_found = 1.5, 0
    while num_found < min(k, size) and high > _NOISE_FACTOR * size * _EPSILON:
        # The lower half of the grid has more cells than there are eigenvalues, so some are empty.
        grid = np.linspace(high, high / 2, 4 * size + 1)
        counts = inertia.above(grid)
        gaps = np.flatnonzero(counts[:-1] == counts[1:])
        gap = np.append(gaps[counts[gaps] >= min(k, num_found + batch_size)], gaps[-1])[
            0
        ]
        low = (grid[gap] + grid[gap + 1]) / 2
        if counts[gap] > num_found:
            padded_counts = inertia.above(
                (low + high + _REACH * (high - low) * np.array([-1, 1])) / 2
            )
            subspace_size = min(
                padded_counts[0] - padded_counts[1] + _SPARE_VECTORS, size
            )
            yield Interval(
                float(low),
                float(high),
                int(counts[gap] - num_found),
                int(subspace_size),
            )
        high, num_found = low, counts[gap]


def compute_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in the interval and their unit eigenvectors as columns.

    Raises ArithmeticError unless exactly `interval.count` eigenpairs converge.
    """
    low, high, count, subspace_size = interval
    center = (low + high) / 2
    radius = (high - low) / 2
    identity = np.eye(len(matrix))
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(_QUADRATURE_NODES) + 0.5) / _QUADRATURE_NODES
    )
    tolerance = 32 * _EPSILON * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), subspace_size))
    for _ in range(_MAX_PASSES):
        projected = sum(
            (
                offset * np.linalg.solve((center + offset) * identity - matrix, vectors)
            ).real
            for offset in node_offsets
        )
        basis = np.linalg.qr(projected / _QUADRATURE_NODES).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        is_converged = (values > low) & (values < high) & (residuals <= tolerance)
        if is_converged.sum() == count:
            return values[is_converged], vectors[:, is_converged]
    raise ArithmeticError(
        f"Found {is_converged.sum()} of {count} eigenvalues from {low} to {high}"
    )
