"""Gamma and Huber regression using a damped Newton method.

Each iteration sums the loss, gradient and Hessian at several trial points in one pass over the data, then keeps
the best point. This usually converges in six passes where a first-order method needs a hundred, and unlike undamped
iteratively reweighted least squares it is not destabilised by a single extreme price outlier.

A point is a parameter vector: the standardised feature coefficients, the intercept and, for Huber loss, the scale.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from nightrate.columns import FEATURES, LABEL
from nightrate.models.linear import (
    LinearModel,
    ConvergenceError,
    solve,
    solve_symmetric,
    squared_error_metrics,
)
from nightrate.models.moments import Moments, total_moments
from nightrate.models.sums import sum_over_rows
from nightrate.session import cached

HUBER_THRESHOLD = 1.35

_DAMPINGS = (1e-9, 1e-4, 1e-2, 0.1, 1.0, 10.0, 1e3)
_SCALE_DAMPING = 0.01
_MOST_PASSES = 200

# Stop when the dimensionless gradient, or the relative loss improvement over three passes, is within tolerance.
_GRADIENT_TOLERANCE = 1e-7
_LOSS_TOLERANCE = 1e-9

# The scale tends to 0 if half the rows can be fitted exactly (e.g. duplicates). Floor it at this fraction of the loss.
_MIN_SCALE = 1e-8


class GammaFit(NamedTuple):
    """A linear model for the log of the expected label, with its mean deviance."""

    log_model: LinearModel
    mean_deviance: float


class HuberFit(NamedTuple):
    """A robust linear model, the residual scale that sets where the loss becomes linear, and the mean loss."""

    model: LinearModel
    scale: float
    objective: float


class _LocalLoss(NamedTuple):
    """The loss, gradient and Hessian at a point, with the damping matrix added to the Hessian to shorten a step."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    damping: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray, n_params: int) -> "_LocalLoss":
        """Deserialise the four fields from a flat array, for a point with `n_params` parameters."""
        return cls(
            float(packed[0]),
            packed[1 : 1 + n_params],
            *packed[1 + n_params :].reshape(2, n_params, n_params),
        )


# Sums the loss and its derivatives over rows, given the design matrix, the labels and a point.
_Loss = Callable[[np.ndarray, np.ndarray, np.ndarray], _LocalLoss]

# Returns the next point, given the current point, its local loss and a damping factor.
_Step = Callable[[np.ndarray, _LocalLoss, float], np.ndarray]


def fit_gamma(
    df: DataFrame, feature_cols: Sequence[str] = FEATURES, label_col: str = LABEL
) -> GammaFit | None:
    """Fit a generalized linear model with gamma family and log link. The label must be positive."""
    with cached(df.select(label_col, *feature_cols)) as train_df:
        moments = total_moments(train_df, train_df.columns)
        if not moments:
            return None
        initial_point = np.append(np.zeros(len(feature_cols)), np.log(moments.mean[0]))
        point, deviance = _minimise(
            train_df, moments, _gamma_loss, _gamma_step, initial_point
        )
    return GammaFit(
        LinearModel(feature_cols, _unstandardise_weights(point, moments)), deviance
    )


def fit_huber(
    df: DataFrame, feature_cols: Sequence[str] = FEATURES, label_col: str = LABEL
) -> HuberFit | None:
    """Jointly fit a linear model and its residual scale with Huber loss, initialised from least squares."""
    with cached(df.select(label_col, *feature_cols)) as train_df:
        moments = total_moments(train_df, train_df.columns)
        if not moments:
            return None
        weights = solve(moments)
        scale = max(
            squared_error_metrics(weights, moments)["rmse"],
            1e-12 * (abs(moments.mean[0]) or 1.0),
        )
        initial_point = np.append(
            weights[:-1] * moments.std[1:], [moments.mean[0], scale]
        )
        point, loss = _minimise(
            train_df, moments, _huber_loss, _huber_step, initial_point
        )
    return HuberFit(
        LinearModel(feature_cols, _unstandardise_weights(point[:-1], moments)),
        float(point[-1]),
        loss,
    )


def _weighted_gram(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (design.T * weights) @ design


def _gamma_loss(
    design: np.ndarray, labels: np.ndarray, point: np.ndarray
) -> _LocalLoss:
    log_ratio = np.log(labels) - design @ point
    residuals = np.expm1(log_ratio)
    # The loss is nearly linear for large overpredictions, so those rows need damping.
    hessian = _weighted_gram(design, 2 * (residuals + 1))
    damping = _weighted_gram(design, 2 * np.maximum(-residuals, 0))
    return _LocalLoss(
        2 * np.sum(residuals - log_ratio), -2 * residuals @ design, hessian, damping
    )


def _gamma_step(point: np.ndarray, local_loss: _LocalLoss, factor: float) -> np.ndarray:
    return point + _newton_step(
        local_loss.hessian + factor * local_loss.damping, local_loss.gradient
    )


def _huber_loss(
    design: np.ndarray, labels: np.ndarray, point: np.ndarray
) -> _LocalLoss:
    scale = point[-1]
    residuals = (labels - design @ point[:-1]) / scale
    clipped = np.clip(residuals, -HUBER_THRESHOLD, HUBER_THRESHOLD)
    gradient = np.append(-clipped @ design, np.sum(1 - clipped**2) / 2)
    hessian = _weighted_gram(np.column_stack([design, residuals]), clipped == residuals)
    # The loss is linear beyond the threshold, so use its quadratic upper bound for damping.
    damping = np.pad(
        _weighted_gram(
            design, HUBER_THRESHOLD / np.maximum(np.abs(residuals), HUBER_THRESHOLD)
        ),
        (0, 1),
    )
    damping[-1, -1] = _SCALE_DAMPING * len(labels)
    loss = scale * np.sum(1 + clipped * (2 * residuals - clipped)) / 2
    return _LocalLoss(loss, gradient, hessian / scale, damping / scale)


def _huber_step(point: np.ndarray, local_loss: _LocalLoss, factor: float) -> np.ndarray:
    """Update the scale, floored at a fifth of its current value, then update the coefficients for the new scale."""
    damped_hessian = local_loss.hessian + factor * local_loss.damping
    scale = point[-1]
    scale_step = (
        max(
            scale + _newton_step(damped_hessian, local_loss.gradient)[-1],
            scale / 5,
            _MIN_SCALE * local_loss.loss,
        )
        - scale
    )
    adjusted_gradient = local_loss.gradient[:-1] + scale_step * damped_hessian[:-1, -1]
    return point + np.append(
        _newton_step(damped_hessian[:-1, :-1], adjusted_gradient), scale_step
    )


def _newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1.0
    return solve_symmetric(hessian / np.outer(scale, scale), -gradient / scale) / scale


def _unstandardise_weights(point: np.ndarray, moments: Moments) -> list[float]:
    coefs = np.where(moments.std[1:] > 0, point[:-1] / moments.units[1:], 0.0)
    return [*coefs.tolist(), float(point[-1] - coefs @ moments.mean[1:])]


def _evaluate_trial_points(
    loss_fn: _Loss, moments: Moments, points: list[np.ndarray], values: np.ndarray
) -> np.ndarray:
    standardised = (values[:, 1:] - moments.mean[1:]) / moments.units[1:]
    design = np.column_stack([standardised, np.ones(len(values))])
    with np.errstate(over="ignore", invalid="ignore"):
        return np.concatenate(
            [
                np.ravel(field)
                for point in points
                for field in loss_fn(design, values[:, 0], point)
            ]
        )


def _minimise(
    train_df: DataFrame,
    moments: Moments,
    loss_fn: _Loss,
    step_fn: _Step,
    initial_point: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise the mean loss and return the optimal point and its loss."""
    point, trial_points, loss_history = initial_point, [initial_point], [np.inf] * 3
    for _ in range(_MOST_PASSES):
        sums = sum_over_rows(
            train_df, partial(_evaluate_trial_points, loss_fn, moments, trial_points)
        )
        means = sums.reshape(len(trial_points), -1) / moments.n
        best_index = np.argmin(
            np.where(np.isfinite(means).all(axis=1), means[:, 0], np.inf)
        )
        local_loss = _LocalLoss.unpack(means[best_index], len(initial_point))
        if not local_loss.loss < loss_history[-1]:
            break
        point = trial_points[best_index]
        loss_history.append(local_loss.loss)
        stalled = loss_history[-4] - local_loss.loss <= _LOSS_TOLERANCE * max(
            local_loss.loss, 1.0
        )
        if stalled or np.abs(local_loss.gradient).max() <= _GRADIENT_TOLERANCE:
            break
        trial_points = [step_fn(point, local_loss, factor) for factor in _DAMPINGS]
    else:
        raise ConvergenceError(
            f"The fit was still improving after {_MOST_PASSES} passes."
        )
    return point, loss_history[-1]
