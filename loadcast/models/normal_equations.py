"""NumPy-only solver for the small, dense normal equations used by every least-squares fit."""

from __future__ import annotations

import numpy as np

# A feature is constant if its standard deviation is below this fraction of its magnitude.
CONSTANT_FEATURE_TOLERANCE = 1e-12
# Correlation matrix eigenvalues below this threshold indicate collinear features.
COLLINEARITY_TOLERANCE = 1e-11


def solve(means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """Solve a batch of least-squares problems from their means and covariances (label last).

    Each result contains the feature weights followed by the intercept. Rank-deficient problems
    use the minimum-norm weights, so a constant feature gets weight 0.
    """
    std = np.sqrt(np.clip(np.diagonal(covariances, axis1=1, axis2=2)[:, :-1], 0, None))
    has_variance = std > CONSTANT_FEATURE_TOLERANCE * np.maximum(
        np.abs(means[:, :-1]), 1
    )
    scale = np.where(has_variance, 1 / np.where(has_variance, std, 1), 0)[:, :, None]

    # Determine rank from the correlation matrix so that it is independent of feature units.
    eigvals, eigvecs = np.linalg.eigh(
        scale * covariances[:, :-1, :-1] * scale.swapaxes(1, 2)
    )
    is_nonzero = (eigvals > COLLINEARITY_TOLERANCE)[:, None, :]
    basis = scale * eigvecs
    inverse_factor = np.where(
        is_nonzero, basis / np.where(is_nonzero, eigvals[:, None, :], 1), 0
    )
    weights = inverse_factor @ basis.swapaxes(1, 2) @ covariances[:, :-1, -1:]

    null_basis = np.where(
        is_nonzero, 0, np.where(has_variance[:, :, None], basis, eigvecs)
    )
    weights = np.where(
        has_variance,
        (weights - null_basis @ np.linalg.pinv(null_basis) @ weights)[:, :, 0],
        0,
    )
    intercepts = means[:, -1] - np.sum(weights * means[:, :-1], axis=1)
    return np.column_stack([weights, intercepts])
