"""Fit linear models with sparse features on a sample of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

LBFGS_HISTORY_SIZE = 12


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class SparseFeatureMatrix:
    """A sparse design matrix built from each example's feature indices. Repeated indices are counted each time.

    Only features that occur get a column; ``used`` holds their indices.
    """

    def __init__(self, examples: Sequence[Sequence[int]]) -> None:
        self.count = len(examples)
        self._rows = np.repeat(
            np.arange(self.count), [len(features) for features in examples]
        )
        self.used, self._columns = np.unique(
            np.fromiter(chain.from_iterable(examples), np.int64), return_inverse=True
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X @ weights``, the sum of feature weights for each example."""
        return np.bincount(self._rows, weights[self._columns], self.count)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Return ``X.T @ values``, the sum of example values for each column."""
        return np.bincount(self._columns, values[self._rows], len(self.used))

    def laid_out(self, weights: np.ndarray, num_features: int) -> np.ndarray:
        """Scatter the column weights into a dense vector of length ``num_features``, with 0 for unused features."""
        return np.bincount(self.used, weights, num_features).astype(np.float64)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS, starting from zero. ``objective`` returns the loss and gradient at a point."""
    params = np.zeros(num_params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        direction /= max(np.abs(direction).max(initial=0), 1)
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
            if np.abs(direction).max() < 1e-12:
                return params
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= 1e-9 * abs(loss):
            break
    return params


def fit_logistic(
    examples: Sequence[Sequence[int]],
    positives: np.ndarray,
    totals: np.ndarray,
    num_features: int,
    l2_penalty: float,
) -> np.ndarray:
    """Return ``num_features`` logistic regression weights, fitted to ``positives`` out of ``totals`` for each example."""
    matrix = SparseFeatureMatrix(examples)
    # Precondition by rescaling, because frequent and rare features have very different curvature.
    scale = 10 / np.sqrt(matrix.spread(totals) / 20 + l2_penalty)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scale
        logits = matrix.scores(weights)
        loss = (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + l2_penalty / 2 * weights @ weights
        )
        return loss, scale * (
            matrix.spread(totals * sigmoid(logits) - positives) + l2_penalty * weights
        )

    return matrix.laid_out(
        minimize(objective, len(matrix.used), 400) * scale, num_features
    )
