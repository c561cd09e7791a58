"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

In the basis of the current eigenvectors, adding `z z'` to the diagonal matrix of `poles` moves the eigenvalues to
the roots of the secular equation 1 + sum(z^2 / (poles - x)) = 0 (Bunch, Nielsen and Sorensen, 1978). The new
eigenvectors are computed from the roots, using the method of Gu and Eisenstat (1994) to preserve orthogonality.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

EPSILON = np.finfo(float).eps

# A root usually converges in five iterations. This limit lets bisection alone reach full precision.
MAX_ITERATIONS = 200


def secular_roots(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root above each of the strictly ascending `poles`, and the matrix `poles[j] - roots[i]`.

    Each root is computed as an offset from its nearest pole to avoid cancellation. Each iteration solves a rational
    approximation using the two poles around the root, falling back to bisection if the step leaves the bracket.
    """
    indices = np.arange(len(poles))
    widths = np.append(np.diff(poles), 4 * weights.sum())
    in_upper_half = (
        1 + (weights / (poles - poles[:, None] - widths[:, None] / 2)).sum(axis=1) < 0
    )
    origins = poles[indices + in_upper_half]
    shifted = poles - origins[:, None]
    at_or_below = indices <= indices[:, None]
    pole_below = np.where(in_upper_half, -widths, 0)
    pole_above = pole_below + widths
    low = pole_below
    high = pole_above
    offsets = pole_below + widths / 2
    for _ in range(MAX_ITERATIONS):
        distances = shifted - offsets[:, None]
        terms = weights / distances
        residual = 1 + terms.sum(axis=1)
        converged = np.abs(residual) <= 4 * EPSILON * len(poles) * (
            1 + np.abs(terms).sum(axis=1)
        )
        if converged.all():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        slopes = terms / distances
        slope_below = (slopes * at_or_below).sum(axis=1)
        slope_above = (slopes * ~at_or_below).sum(axis=1)
        delta_below = pole_below - offsets
        delta_above = pole_above - offsets
        a = residual - delta_below * slope_below - delta_above * slope_above
        b = (delta_below + delta_above) * residual - delta_below * delta_above * (
            slope_below + slope_above
        )
        c = delta_below * delta_above * residual
        with np.errstate(divide="ignore", invalid="ignore"):
            sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
            proposed = offsets + np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        offsets = np.where(
            converged,
            offsets,
            np.where((low < proposed) & (proposed < high), proposed, (low + high) / 2),
        )
    return origins + offsets, shifted - offsets[:, None]


@dataclass
class Spectrum:
    """The mean of `n` vectors, with the eigenvalues (ascending) and eigenvectors (columns) of their scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, n_dims: int) -> Self:
        return cls(0, np.zeros(n_dims), np.zeros(n_dims), np.eye(n_dims))

    def add_rows(self, rows: np.ndarray) -> None:
        """Update the decomposition with a batch of vectors.

        The centred batch is first reduced to its triangular QR factor. This preserves the scatter matrix and needs
        at most one rank-one update per dimension, regardless of the row count.
        """
        mean = rows.mean(axis=0)
        self._pool(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merge(self, other: "Spectrum") -> None:
        """Merge another spectrum into this one, one eigenpair at a time."""
        self._pool(other.n, other.mean, (other.axes * np.sqrt(other.values)).T)

    def _pool(self, n: int, mean: np.ndarray, scatter_factor: np.ndarray) -> None:
        for vector in scatter_factor:
            self.update(vector)
        mean_delta = mean - self.mean
        weight = n / max(self.n + n, 1)
        self.update(np.sqrt(self.n * weight) * mean_delta)
        self.n, self.mean = self.n + n, self.mean + weight * mean_delta

    def update(self, vector: np.ndarray) -> None:
        """Add the outer product of `vector` with itself to the scatter matrix."""
        z = vector @ self.axes
        active = self._deflate(z)
        if not len(active):
            return
        poles = self.values[active]
        self.values[active], distances = secular_roots(poles, z[active] ** 2)
        # Recompute z so that the computed roots are exact for it (Gu and Eisenstat).
        pole_gaps = poles - poles[:, None] - np.eye(len(active))
        eigenvectors = (
            np.copysign(np.sqrt((distances / pole_gaps).prod(axis=0)), z[active])
            / distances
        )
        self.axes[:, active] = self.axes[:, active] @ (
            eigenvectors.T / np.linalg.norm(eigenvectors, axis=1)
        )
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]

    def _deflate(self, z: np.ndarray) -> np.ndarray:
        """Deflate the problem and return the indices of the eigenpairs that need updating.

        Eigenpairs with a negligible `z` component are skipped. For a repeated eigenvalue, a Householder reflection
        is applied in place to its eigenvectors and to `z`, so that only the last of them needs updating.
        """
        z_norm = np.linalg.norm(z)
        tolerance = 8 * EPSILON * max(self.values.max(initial=0), z_norm**2)
        active = np.flatnonzero(np.abs(z) * z_norm > tolerance)
        group_ends = np.flatnonzero(
            np.diff(self.values[active], append=np.inf) > tolerance
        )
        group_sizes = np.diff(group_ends, prepend=-1)
        for last, size in zip(
            group_ends[group_sizes > 1], group_sizes[group_sizes > 1]
        ):
            tied = active[last - size + 1 : last + 1]
            normal = z[tied]
            z[tied[-1]] = -np.copysign(np.linalg.norm(normal), normal[-1])
            normal[-1] -= z[tied[-1]]
            self.axes[:, tied] -= np.outer(
                self.axes[:, tied] @ normal, 2 * normal / (normal @ normal)
            )
        return active[group_ends]
