"""Ridge logistic regression and Platt scaling for a sparse sample of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tidecast.llm.texts import sum_per_text

_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8


class SparseRows(NamedTuple):
    """A feature matrix in compressed sparse row (CSR) format, with a target between 0 and 1 for each row."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    targets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return sum_per_text(
            weights.astype(self.values.dtype).take(self.columns) * self.values,
            self.bounds,
            float,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    batches: Sequence[SparseRows], n_features: int, ridge: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the summed log loss plus ``ridge / 2 * ||weights||^2``."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        loss = ridge / 2 * _dot(weights, weights)
        grad = np.append(ridge * weights, 0).astype(batches[0].values.dtype)
        for batch in batches:
            margins = batch.times(weights) + params[-1]
            errors = sigmoid(margins) - batch.targets
            np.add.at(
                grad,
                batch.columns,
                errors.astype(grad.dtype).repeat(np.diff(batch.bounds)) * batch.values,
            )
            grad[-1] += errors.sum()
            loss += (np.logaddexp(0, margins) - batch.targets * margins).sum()
        return loss, grad.astype(float)

    solution = _minimise(objective, np.zeros(n_features + 1))
    return solution[:-1], float(solution[-1])


def fit_calibration(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds, using the smoothed targets of Platt (1999)."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    rows = SparseRows(
        np.zeros(len(margins), np.intp), margins, np.arange(len(margins) + 1), targets
    )
    (slope,), intercept = fit_logistic([rows], 1, ridge=1e-3)
    if slope <= 0:
        return 0.0, float(np.log(targets.sum() / (1 - targets).sum()))
    return float(slope), intercept


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product. With ``@``, rounding would depend on the thread count."""
    return np.einsum("i,i", a, b)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -grad, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(_dot(param_delta, step) / curvature)
            step = step - alphas[-1] * grad_delta
        if history:
            _, grad_delta, curvature = history[-1]
            step *= curvature / _dot(grad_delta, grad_delta)
        else:
            step /= max(_dot(grad, grad) ** 0.5, 1)
        for (param_delta, grad_delta, curvature), alpha in zip(
            history, reversed(alphas)
        ):
            step += (alpha - _dot(grad_delta, step) / curvature) * param_delta
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            grad, step
        ) and _dot(step, step) > 1e-20:
            step /= 2
        grad_delta = trial[1] - grad
        improvement = loss - trial[0]
        params, (loss, grad) = params + step, trial
        if improvement <= 1e-5 * loss or (curvature := _dot(step, grad_delta)) <= 0:
            break
        history.append((step, grad_delta, curvature))
    return params
