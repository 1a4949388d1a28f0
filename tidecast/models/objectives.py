"""Objective functions for gradient-boosted trees: squared error, logistic loss and softmax loss."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tidecast.models.trees import quantise
from tidecast.operators.quantiles import Histogram

_MIN_HESSIAN = 1e-6


class Objective(NamedTuple):
    """A training objective with initial margins ``base``. Regression has ``n_classes=0`` and target scale ``unit``."""

    n_classes: int
    base: Sequence[float]
    unit: float = 1.0

    @property
    def outputs(self) -> int:
        """The number of margins per row: one per class for multiclass classification, otherwise one."""
        return len(self.base)

    def start(self, n_rows: int) -> np.ndarray:
        """Return the initial margins, with one row per output."""
        return np.repeat(np.array(self.base)[:, None], n_rows, axis=1)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to probabilities, with one row per class."""
        if self.outputs == 1:
            positive_prob = 0.5 + 0.5 * np.tanh(margins[0] / 2)
            return np.array([1 - positive_prob, positive_prob])
        exp_margins = np.exp(margins - margins.max(axis=0))
        return exp_margins / exp_margins.sum(axis=0)

    def statistics(self, margins: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Return ``-gradient + 1j * hessian`` for each output and row."""
        if not self.n_classes:
            return quantise(target / self.unit - margins) + 1j
        probs = self.probabilities(margins)[-self.outputs :]
        one_hot_labels = (
            target == np.arange(max(self.n_classes, 2))[-self.outputs :, None]
        )
        hessian = np.maximum(probs * (1 - probs) * min(self.outputs, 2), _MIN_HESSIAN)
        return quantise(one_hot_labels - probs) + 1j * quantise(hessian)

    def error_sum(self, margins: np.ndarray, target: np.ndarray) -> float:
        """Return the additive part of the validation loss: squared error, or the negated count of correct predictions."""
        if not self.n_classes:
            return float(np.square(margins[0] * self.unit - target).sum())
        return -float((self.probabilities(margins).argmax(axis=0) == target).sum())

    def loss(self, error_sum: float, n_rows: int) -> float:
        """Return RMSE for regression or negative accuracy for classification."""
        return error_sum / n_rows if self.n_classes else math.sqrt(error_sum / n_rows)


def fit_objective(
    histogram: Histogram, n_classes: int, mean: float | None = None
) -> Objective:
    """Initialise an objective from the training target's class priors or ``mean`` (default: the histogram mean)."""
    midpoints = histogram.lows / 2 + histogram.highs / 2
    if not n_classes:
        centre = np.average(midpoints, weights=histogram.counts)
        scale = (
            float(np.average(np.abs(midpoints - centre), weights=histogram.counts))
            or 1.0
        )
        return Objective(
            0,
            [
                float(
                    centre / scale
                    + (0 if mean is None else quantise((mean - centre) / scale))
                )
            ],
            scale,
        )
    log_counts = np.log(
        np.bincount(midpoints.astype(int), histogram.counts, max(n_classes, 2)) + 1e-9
    )
    return Objective(
        n_classes,
        (
            log_counts - log_counts.max() if n_classes > 2 else np.diff(log_counts)
        ).tolist(),
    )
