"""Symmetric eigendecomposition, computed in single precision and refined to double precision.

The iterative refinement of Ogita and Aishima (2018) needs only matrix products and converges
quadratically. It cannot separate clustered eigenvalues, so their eigenvectors are resolved by a
smaller eigenproblem shifted to the midpoint of the cluster (Ogita and Aishima 2019).
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 30
# Two eigenvalues are well separated if their gap exceeds this multiple of the largest error.
_SEPARATION_FACTOR = 100


def float32_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Return the eigenvectors, as columns, of the matrix after scaling and casting to float32."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    return np.linalg.eigh((matrix / scale).astype(np.float32)).eigenvectors


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _cluster_eigenvalues(values: np.ndarray, max_gap: float) -> list[np.ndarray]:
    """Return the indices of each cluster of two or more values within ``max_gap`` of a neighbor."""
    order = np.argsort(values)
    clusters = np.split(order, np.flatnonzero(np.diff(values[order]) > max_gap) + 1)
    return [cluster for cluster in clusters if len(cluster) > 1]


def refine_eigenpairs(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and orthonormal eigenvectors, refined from ``vectors``.

    ``vectors`` must hold an approximation of every eigenvector.
    """
    identity = np.eye(len(matrix))
    vectors = vectors.astype(np.float64)
    tolerance = 8 * _EPSILON * np.sqrt(len(matrix))
    for _ in range(_MAX_ITERATIONS):
        ortho_error = _symmetrize(identity - vectors.T @ vectors)
        projected = _symmetrize(vectors.T @ matrix @ vectors)
        values = projected.diagonal() / (1 - ortho_error.diagonal())
        errors = (projected + values * ortho_error) * (1 - identity)
        max_error = np.abs(errors).max(initial=0)
        spectral_norm = np.abs(values).max(initial=0)
        if (
            max_error <= tolerance * spectral_norm
            and np.abs(ortho_error).max(initial=0) <= tolerance
        ):
            descending = np.argsort(-values, kind="stable")
            return values[descending], vectors[:, descending]

        # For gaps below the second bound, rounding alone rotates two vectors too far to correct.
        max_gap = max(_SEPARATION_FACTOR * max_error, np.sqrt(_EPSILON) * spectral_norm)
        gaps = values - values[:, None]
        vectors += vectors @ np.divide(
            errors, gaps, out=ortho_error / 2, where=np.abs(gaps) > max_gap
        )
        for cluster in _cluster_eigenvalues(values, max_gap):
            basis = vectors[:, cluster]
            shift = values[cluster[[0, -1]]].mean()
            _, rotation = compute_eigenpairs(
                _symmetrize(basis.T @ (matrix @ basis - shift * basis))
            )
            vectors[:, cluster] = basis @ rotation
    raise ArithmeticError(f"the eigenvectors did not settle in {_MAX_ITERATIONS} steps")


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues, descending, and its unit eigenvectors as columns."""
    return refine_eigenpairs(matrix, float32_eigenvectors(matrix))
