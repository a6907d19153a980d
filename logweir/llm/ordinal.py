"""Cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data", 1980) on sparse features.

All levels share one weight per feature and differ only in their threshold:
``P(level > k) = sigmoid(features . weights - thresholds[k])``, with the thresholds in ascending order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from logweir.llm.arrays import parent_indices

# A feature is selected if its gradient is this many standard errors from zero.
_SELECTION_Z = 2.5
# L2 penalty that keeps a feature's weight finite under perfect separation.
_RIDGE = 0.02
_MAX_SWEEPS = 200
_TOLERANCE = 0.005


@dataclass(frozen=True)
class SparseColumns:
    """A feature matrix in compressed sparse column (CSC) format.

    Feature ``j`` has the values ``values[bounds[j]:bounds[j+1]]``, with row indices in the same slice of ``rows``.
    """

    rows: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def column_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which has one value per stored entry, by feature."""
        return np.bincount(
            parent_indices(self.bounds), entry_values, len(self.bounds) - 1
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    features: SparseColumns, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and thresholds. ``levels`` must cover 0, 1, ... with no gaps.

    Features are selected with a lasso, then refitted without the L1 penalty to avoid shrinking their weights.
    """
    solver = _OrdinalSolver(features, levels)
    standard_errors = np.sqrt(
        features.column_sums(features.values**2) * np.mean(solver.slopes()[0] ** 2)
    )
    solver.descend(_SELECTION_Z * standard_errors)
    solver.descend(np.where(solver.weights != 0, 0.0, np.inf))
    return solver.weights, solver.cuts[1:-1]


class _OrdinalSolver:
    """Maximises the penalised likelihood using coordinate-wise Newton steps."""

    def __init__(self, features: SparseColumns, levels: np.ndarray):
        cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
        self.cuts = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
        self.weights = np.zeros(len(features.bounds) - 1)
        self._features = features
        self._levels = levels
        self._scores = np.zeros(len(levels))

    def slopes(
        self, rows: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and curvature of each example's log-likelihood with respect to its score."""
        scores = self._scores[rows]
        levels = self._levels[rows]
        p_at_least = sigmoid(scores - self.cuts[levels])
        p_above = sigmoid(scores - self.cuts[levels + 1])
        return 1 - p_at_least - p_above, p_at_least * (1 - p_at_least) + p_above * (
            1 - p_above
        )

    def descend(self, l1_penalties: np.ndarray) -> None:
        """Run coordinate descent with a per-weight L1 penalty, until convergence or ``_MAX_SWEEPS`` iterations."""
        features = self._features
        for _ in range(_MAX_SWEEPS):
            abs_gradients = np.abs(
                features.column_sums(features.values * self.slopes()[0][features.rows])
            )
            active_set = np.flatnonzero(
                (self.weights != 0) | (abs_gradients > l1_penalties)
            )
            steps = [
                self._move_weight(feature, l1_penalties[feature])
                for feature in active_set
            ]
            steps += [self._move_cut(level) for level in range(1, len(self.cuts) - 1)]
            if max(map(abs, steps), default=0) < _TOLERANCE:
                return

    def _move_weight(self, feature: int, l1_penalty: float) -> float:
        entries = slice(*self._features.bounds[feature : feature + 2])
        rows = self._features.rows[entries]
        values = self._features.values[entries]
        weight = self.weights[feature]
        gradients, curvatures = self.slopes(rows)
        curvature = np.sum(curvatures * values**2)
        linear_term = weight * curvature + np.sum(gradients * values)
        target_weight = (
            np.sign(linear_term)
            * max(abs(linear_term) - l1_penalty, 0)
            / (curvature + _RIDGE)
        )
        step = min(max(target_weight - weight, -1.0), 1.0)
        self.weights[feature] += step
        self._scores[rows] += step * values
        return step

    def _move_cut(self, level: int) -> float:
        gaps = np.diff(self.cuts[level - 1 : level + 2])
        gap_gradients = np.exp(-gaps) / -np.expm1(-gaps)
        p_above = sigmoid(self._scores[self._levels == level - 1] - self.cuts[level])
        p_below = sigmoid(self.cuts[level] - self._scores[self._levels == level])
        gradient = np.sum(p_above + gap_gradients[0]) - np.sum(
            p_below + gap_gradients[1]
        )
        curvature = sum(
            np.sum(p * (1 - p) + g * (1 + g))
            for p, g in zip((p_above, p_below), gap_gradients)
        )
        # Clip the step to half the gap to each adjacent threshold so the thresholds stay ordered.
        step = min(
            max(gradient / (curvature + _RIDGE), -1.0, -gaps[0] / 2), 1.0, gaps[1] / 2
        )
        self.cuts[level] += step
        return step
