"""Maximum a posteriori (MAP) estimation of forecaster coefficients from moments alone (Taylor and Letham, 2018).

The model is ``trend + effect`` or ``trend * (1 + effect)``. Slope changes have a Laplace prior; the initial
level and slope, the seasonal terms and the regressors have normal priors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tidecast.models.design import CHANGEPOINTS, Design, Moments

SEASONALITY_MODES = ("additive", "multiplicative")
GROWTHS = ("flat", "linear")
SPACINGS = ("time", "observations")

# Prior scales, in units where the largest target and the length of the history are 1.
TREND_SCALE = 5.0
REGRESSOR_SCALE = 10.0
NOISE_SCALE = 0.5

_MAX_ITERATIONS = 50
_IRLS_ITERATIONS = 20
_MIN_VARIANCE = 1e-10
# Entry [k, l] is the moment order for the product of the k-th and l-th coefficients of two lines.
_POWER = np.array([[0, 1], [1, 2]])


@dataclass(frozen=True)
class AdditiveParams:
    """Forecaster hyperparameters: prior scales, seasonality mode, growth type and changepoint placement.

    The ``changepoints`` lie in the first 80% of the history, evenly spaced by time or by distinct observation
    times. Fewer are used if the history is too short.
    """

    changepoint_scale: float = 0.05
    seasonality_scale: float = 10.0
    seasonality_mode: str = "additive"
    growth: str = "linear"
    changepoints: int = CHANGEPOINTS
    changepoint_spacing: str = "time"

    def __post_init__(self) -> None:
        if self.seasonality_mode not in SEASONALITY_MODES or self.growth not in GROWTHS:
            raise ValueError(
                f"seasonality_mode must be in {SEASONALITY_MODES} and growth in {GROWTHS}: {self}"
            )
        if not (self.changepoint_scale > 0 and self.seasonality_scale > 0):
            raise ValueError(f"prior scales must be positive: {self}")
        if self.changepoints < 0 or self.changepoint_spacing not in SPACINGS:
            raise ValueError(
                f"changepoints must not be negative, and their spacing must be in {SPACINGS}: {self}"
            )

    @property
    def layout(self) -> tuple[int, str]:
        """The settings that determine the trend segments. Models with the same layout share their moments."""
        return self.changepoints, self.changepoint_spacing


class Coefficients(NamedTuple):
    """Each segment's trend ``(intercept, slope)``, and the weights of all terms except the constant and the target."""

    lines: np.ndarray
    weights: np.ndarray
    is_multiplicative: bool

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """Return vectors ``w`` and ``v`` such that a row's residual is ``z.w - trend * z.v``."""
        if self.is_multiplicative:
            return np.concatenate([[0, 1], 0 * self.weights]), np.concatenate(
                [[1, 0], self.weights]
            )
        return np.concatenate([[0, 1], -self.weights]), np.concatenate(
            [[1, 0], 0 * self.weights]
        )

    def squared_error(self, moments: Moments) -> float:
        """Compute the sum of squared residuals from the aggregated moments."""
        w, v = self.sides()
        moments_w = moments.times(w)
        cross_term = (self.lines * (moments_w @ v)[:, :2]).sum()
        trend_term = (_square_lines(self.lines) * (moments.times(v) @ v)).sum()
        return max(
            float((moments_w[:, 0] @ w).sum() - 2 * cross_term + trend_term), 0.0
        )


def _square_lines(lines: np.ndarray) -> np.ndarray:
    a, b = lines.T
    return np.column_stack([a * a, 2 * a * b, b * b])


def fit_coefficients(
    design: Design, moments: Moments, params: AdditiveParams
) -> Coefficients:
    """Maximise the posterior with damped Gauss-Newton steps, re-estimating the noise variance after each step."""
    basis = _trend_basis(design, params.growth)
    n_trend = basis.shape[-1]
    n_seasonal = 2 * len(design.frequencies)
    prior_scales = np.full(n_trend + design.n_terms - 2, REGRESSOR_SCALE)
    prior_scales[:n_trend] = np.where(np.arange(n_trend) < 2, TREND_SCALE, np.inf)
    prior_scales[n_trend : n_trend + n_seasonal] = params.seasonality_scale
    precisions = prior_scales**-2.0
    n_rows = moments.n_rows

    def to_coefficients(theta: np.ndarray) -> Coefficients:
        return Coefficients(
            basis @ theta[:n_trend],
            theta[n_trend:],
            params.seasonality_mode == "multiplicative",
        )

    def evaluate_objective(theta: np.ndarray) -> tuple[float, float]:
        """Return the negative log posterior at the optimal noise variance for ``theta``, and that variance."""
        sse = to_coefficients(theta).squared_error(moments)
        variance = max(
            2 * sse / (n_rows + math.sqrt(n_rows**2 + 4 * sse / NOISE_SCALE**2)),
            _MIN_VARIANCE,
        )
        likelihood_term = (
            n_rows * math.log(variance) + sse / variance + variance / NOISE_SCALE**2
        )
        l1_penalty = np.abs(theta[2:n_trend]).sum() / params.changepoint_scale
        return (likelihood_term + precisions @ theta**2) / 2 + l1_penalty, variance

    theta = np.zeros(len(prior_scales))
    theta[0] = moments.dense[:, 0, 0, 1].sum() / n_rows
    cost, variance = evaluate_objective(theta)
    for _ in range(_MAX_ITERATIONS):
        hessian, neg_gradient = _build_normal_equations(
            moments, basis, to_coefficients(theta)
        )
        rhs = hessian @ theta + neg_gradient
        hessian[np.diag_indices_from(hessian)] += variance * precisions + 1e-13 * n_rows
        solution = _solve_l1_penalised(
            hessian, rhs, theta[:n_trend], variance / params.changepoint_scale
        )
        for step_size in 0.5 ** np.arange(8):
            new_theta = theta + step_size * (solution - theta)
            new_cost, new_variance = evaluate_objective(new_theta)
            if new_cost < cost:
                break
        else:
            break
        theta, variance, cost, improvement = (
            new_theta,
            new_variance,
            new_cost,
            cost - new_cost,
        )
        if improvement < max(1e-2, 1e-9 * n_rows):
            break
    return to_coefficients(theta)


def _trend_basis(design: Design, growth: str) -> np.ndarray:
    """Build the basis that maps the level, slope and slope changes to each segment's trend line."""
    starts = np.array(design.starts)
    elapsed = starts[:, None] - starts
    basis = np.zeros((len(starts), 2, len(starts) + 1))
    basis[:, 0, 0] = 1
    basis[:, 0, 1:], basis[:, 1, 1:] = np.maximum(elapsed, 0), elapsed >= 0
    return basis[..., :1] if growth == "flat" else basis


def _build_normal_equations(
    moments: Moments, basis: np.ndarray, coefs: Coefficients
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``J'J`` and ``J'r``, where ``J`` is the Jacobian of the predictions and ``r`` the residual vector."""
    w, v = coefs.sides()
    moments_w = moments.times(w)
    moments_v = moments.times(v)[:, _POWER]
    # Effect terms are scaled by the trend in multiplicative mode, and by the constant line 1 in additive mode.
    multiplier = (
        coefs.lines
        if coefs.is_multiplicative
        else np.broadcast_to([1.0, 0.0], coefs.lines.shape)
    )
    residual = moments_w[:, :2] - np.einsum("sl,sklp->skp", coefs.lines, moments_v)
    flat_basis = basis.reshape(-1, basis.shape[-1]).T
    trend_trend = flat_basis @ ((moments_v @ v) @ basis).reshape(flat_basis.T.shape)
    trend_effect = (
        flat_basis
        @ np.einsum("sl,sklp->skp", multiplier, moments_v).reshape(-1, len(v))
    )[:, 2:]
    effect_effect = moments.combined(_square_lines(multiplier))[2:, 2:]
    neg_gradient = np.concatenate(
        [flat_basis @ (residual @ v).ravel(), np.tensordot(multiplier, residual)[2:]]
    )
    return (
        np.block([[trend_trend, trend_effect], [trend_effect.T, effect_effect]]),
        neg_gradient,
    )


def _solve_l1_penalised(
    hessian: np.ndarray, rhs: np.ndarray, trend: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise a quadratic plus ``penalty`` times the L1 norm of the slope changes, starting near ``trend``.

    The effect weights are eliminated first, so iteratively reweighted least squares (IRLS) only involves the trend.
    """
    n = len(trend)
    effect_solution = np.linalg.solve(
        hessian[n:, n:], np.column_stack([hessian[n:, :n], rhs[n:]])
    )
    reduced_system = (
        np.column_stack([hessian[:n, :n], rhs[:n]]) - hessian[:n, n:] @ effect_solution
    )
    penalties = np.where(np.arange(n) < 2, 0.0, penalty)
    magnitudes = np.abs(trend) + 0.01
    for _ in range(_IRLS_ITERATIONS if n > 2 else 1):
        trend = np.linalg.solve(
            reduced_system[:, :n] + np.diag(penalties / magnitudes),
            reduced_system[:, n],
        )
        magnitudes = np.abs(trend) + 1e-12
    return np.concatenate(
        [trend, effect_solution[:, n] - effect_solution[:, :n] @ trend]
    )
