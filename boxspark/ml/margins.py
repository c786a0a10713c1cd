"""One-vs-rest linear support vector machines, trained together.

With the squared hinge loss, Newton's method reaches the exact optimum in a few steps (Keerthi and
DeCoste, 2005), where a gradient method takes a thousand passes over the rows. All classes share
each pass, which returns only one square matrix per class. The Hessian is a sum over the rows that
violate the margin, so it is updated incrementally for the rows that crossed it since the last step.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from boxspark.ml.blocks import Vectors

# Training has converged once no weight would change by more than this value.
TOLERANCE = 1e-6

FeatureMap = Callable[[np.ndarray], np.ndarray]


def fit_linear_svms(
    vectors: Vectors, expand: FeatureMap, shape: tuple[int, int], l2_penalty: float
) -> np.ndarray:
    """Return the weights, of ``shape`` (classes, features), that minimise the regularised mean loss.

    Each vector is a class label followed by the inputs, which ``expand`` maps to features.
    """
    weights = np.zeros(shape)
    steps = np.zeros(shape)
    best_costs = np.full(shape[0], np.inf)
    previous_weights = None
    hessian = l2_penalty * np.eye(shape[1])
    while True:
        trial_weights = weights + steps
        totals = vectors.reduce(
            partial(_sum_margin_violations, expand, previous_weights, trial_weights)
        )
        means = totals[:, :-1] / totals[0, -1, 0]
        costs = means[:, -1, -1] + l2_penalty * np.square(trial_weights).sum(axis=1)
        previous_weights = trial_weights
        hessian = hessian + means[:, :-1, :-1]
        negative_gradient = means[:, :-1, -1] - l2_penalty * trial_weights
        newton_steps = np.linalg.solve(hessian, negative_gradient[..., None])[..., 0]
        # Backtrack: if a step does not reduce an SVM's cost, retry with half the step length.
        improved = costs < best_costs
        weights[improved], best_costs[improved] = (
            trial_weights[improved],
            costs[improved],
        )
        steps = np.where(improved[:, None], newton_steps, steps / 2)
        if np.abs(steps).max() <= TOLERANCE:
            return weights


def _sum_margin_violations(
    expand: FeatureMap,
    before: np.ndarray | None,
    weights: np.ndarray,
    _hashes: np.ndarray,
    points: np.ndarray,
) -> np.ndarray:
    """Return each class's Gram matrix of (features, residual) over the rows violating its margin.

    Feature-by-feature entries are deltas from the previous weights, ``before``. On the first step
    ``before`` is None and the weights are 0, so every row violates the margin. An extra last row
    holds the total row count.
    """
    features = expand(points[:, 1:])
    num_classes, num_features = weights.shape
    targets = np.where(points[:, 0] == np.arange(num_classes)[:, None], 1.0, -1.0)
    residuals = _compute_margin_residuals(features, targets, weights)

    totals = np.empty((num_classes, num_features + 2, num_features + 1))
    if before is None:
        totals[:, :num_features, :num_features] = features.T @ features
    else:
        for class_totals, is_active, was_active in zip(
            totals,
            residuals != 0,
            _compute_margin_residuals(features, targets, before) != 0,
        ):
            changed_rows = features[is_active != was_active]
            signs = np.where(is_active[is_active != was_active], 1.0, -1.0)
            np.matmul(
                changed_rows.T * signs,
                changed_rows,
                out=class_totals[:num_features, :num_features],
            )
    totals[:, num_features, :num_features] = totals[:, :num_features, num_features] = (
        residuals @ features
    )
    totals[:, num_features, num_features] = np.square(residuals).sum(axis=1)
    totals[:, -1] = len(points)
    return totals


def _compute_margin_residuals(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the signed hinge residual per class and row, or 0 where the margin is satisfied."""
    return targets * np.maximum(1 - targets * (weights @ features.T), 0)
