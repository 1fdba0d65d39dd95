"""Design matrix and L-BFGS optimizer for fitting sparse linear models on a bounded sample."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-9


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, one score per row."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def gradient(self, score_gradients: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to the weights, given the gradient of each row's score."""
        return np.bincount(
            self.columns, self.values * score_gradients[self.rows], self.shape[1]
        )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert logits, which may be infinite, to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 500,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS. ``objective`` returns its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _descent_direction(gradient, history)
        while True:
            if -(step @ gradient) <= _TOLERANCE * (1 + abs(value)):
                return x
            new_value, new_gradient = objective(x + step)
            if new_value <= value + _SUFFICIENT_DECREASE * (step @ gradient):
                break
            step = step / 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton step by two-loop recursion over past steps and gradient deltas."""
    if not history:
        return -gradient / max(np.abs(gradient).max(), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction
