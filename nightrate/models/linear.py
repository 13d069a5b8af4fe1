"""Least-squares, ridge and elastic-net models, solved from `Moments` whose first column is the label.

The objective matches MLlib's `LinearRegression`, where s and sy are the standard deviations of a feature and of
the label:  SSE / 2n  +  penalty * l1_ratio * sum |b s|  +  penalty * (1 - l1_ratio) / (2 sy) * sum (b s)^2.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, LABEL
from nightrate.functions.literals import double_array
from nightrate.functions.missing import all_finite
from nightrate.functions.names import quoted
from nightrate.models.moments import Moments, merge_moments, total_moments
from nightrate.session import create_small_dataframe

INTERCEPT = "intercept"

# Singular values below this fraction of the largest are treated as collinearity among the standardised features.
_RANK_TOLERANCE = 1e-13
_MOST_SWEEPS = 20_000


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver reaches its iteration limit without converging."""


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. `weights` holds one unstandardised coefficient per feature, followed by the intercept."""

    features: Sequence[str]
    weights: Sequence[float]

    def coefficients(self) -> dict[str, float]:
        """Return the coefficients by feature name, including 'intercept'."""
        return dict(zip([*self.features, INTERCEPT], self.weights))

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null where any feature is not finite."""
        return with_linear_prediction(
            df.withColumn("weights", double_array(self.weights)),
            self.features,
            output_col,
        )


def with_linear_prediction(
    df: DataFrame,
    feature_cols: Sequence[str] = FEATURES,
    output_col: str = "prediction",
) -> DataFrame:
    """Add a prediction computed from each row's `weights` array, then drop `weights`."""
    products = [f"weights[{i}] * {quoted(name)}" for i, name in enumerate(feature_cols)]
    prediction = F.expr(" + ".join([f"weights[{len(feature_cols)}]", *products]))
    return df.withColumn(
        output_col, F.when(all_finite(*feature_cols), prediction)
    ).drop("weights")


def with_keyed_predictions(
    df: DataFrame,
    join_key: str,
    weights: Mapping[object, Sequence[Sequence[float]]],
    feature_cols: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score each row with every model listed for its join key in one pass; `model_no` is the index in that list.

    Unmatched rows are kept with a null prediction. The weights are broadcast, so this is intended for
    low-cardinality keys such as those accepted by `collect_moments`.
    """
    model_rows = [
        (key, i, model)
        for key, models in weights.items()
        for i, model in enumerate(models)
    ]
    schema = f"{join_key} {df.schema[join_key].dataType.simpleString()}, model_no int, weights array<double>"
    models_df = create_small_dataframe(df.sparkSession, model_rows, schema)
    return with_linear_prediction(
        df.join(F.broadcast(models_df), join_key, "left"), feature_cols
    )


def fit_linear_model(
    df: DataFrame,
    penalty: float = 0.0,
    feature_cols: Sequence[str] = FEATURES,
    label_col: str = LABEL,
) -> LinearModel | None:
    """Fit a least-squares or ridge model in one scan. Return None if the input is empty."""
    moments = total_moments(df, [label_col, *feature_cols])
    return LinearModel(feature_cols, solve(moments, penalty)) if moments else None


def solve(
    moments: Moments,
    penalty: float = 0.0,
    l1_ratio: float = 0.0,
    feature_indices: Sequence[int] | None = None,
) -> list[float]:
    """Return the weights that minimise the objective, optionally restricted to `feature_indices`.

    Unused and constant features get a weight of 0. For collinear features, the minimum-norm solution is used.
    """
    label_std, std = moments.std[0], moments.std[1:]
    coefs = np.zeros(len(std))
    active = np.array(
        [
            j
            for j in (range(len(std)) if feature_indices is None else feature_indices)
            if std[j] > 0
        ],
        dtype=int,
    )
    if label_std > 0 and len(active):
        l2_penalty = penalty * (1 - l1_ratio) / label_std
        l1_penalty = penalty * l1_ratio
        gram = moments.correlations[
            np.ix_(active + 1, active + 1)
        ] + l2_penalty * np.eye(len(active))
        rhs = moments.correlations[0, active + 1] * label_std
        coefs[active] = (
            _solve_lasso(gram, rhs, l1_penalty)
            if l1_penalty
            else solve_symmetric(gram, rhs)
        ) / std[active]
    return [*coefs.tolist(), float(moments.mean[0] - coefs @ moments.mean[1:])]


def solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a well-scaled symmetric system, returning the minimum-norm solution if it is rank-deficient."""
    return np.linalg.lstsq(matrix, rhs, rcond=_RANK_TOLERANCE)[0]


def _solve_lasso(gram: np.ndarray, rhs: np.ndarray, l1_penalty: float) -> np.ndarray:
    """Minimise b'Gb / 2 - rhs'b + l1_penalty * |b|.

    Coordinate descent finds the signs long before the values converge. With fixed signs the problem is linear, so
    each new sign pattern is solved directly, and the result is accepted if it meets the optimality conditions.
    """
    tol = 1e-10 * max(l1_penalty, np.abs(rhs).max())

    def is_optimal(point: np.ndarray) -> bool:
        residuals = rhs - gram @ point
        return (
            np.where(
                point != 0,
                np.abs(residuals - l1_penalty * np.sign(point)),
                np.abs(residuals) - l1_penalty,
            ).max()
            <= tol
        )

    coefs, prev_signs = np.zeros(len(rhs)), None
    for _ in range(_MOST_SWEEPS):
        for j, row in enumerate(gram):
            partial_residual = rhs[j] - row @ coefs + row[j] * coefs[j]
            coefs[j] = (
                math.copysign(
                    max(abs(partial_residual) - l1_penalty, 0.0), partial_residual
                )
                / row[j]
            )
        signs = np.sign(coefs)
        if not np.array_equal(signs, prev_signs):
            prev_signs = signs
            active = signs != 0
            exact_coefs = np.zeros(len(rhs))
            exact_coefs[active] = solve_symmetric(
                gram[np.ix_(active, active)], rhs[active] - l1_penalty * signs[active]
            )
            if is_optimal(exact_coefs):
                return exact_coefs
        if is_optimal(coefs):
            return coefs
    raise ConvergenceError(
        f"The lasso was still improving after {_MOST_SWEEPS} sweeps."
    )


def squared_error_metrics(
    weights: Sequence[float], moments: Moments
) -> dict[str, float | None]:
    """Compute a linear model's rmse, mse, r2 and explained_var from moments, without rescanning the data."""
    coefs = np.asarray(weights[:-1])
    bias = moments.mean[0] - coefs @ moments.mean[1:] - weights[-1]
    rmse = math.hypot(moments.std_of_sum(np.append(1.0, -coefs)), bias)
    explained_std = math.hypot(moments.std_of_sum(np.append(0.0, coefs)), bias)
    label_std = float(moments.std[0])
    return {
        "rmse": rmse,
        "mse": rmse * rmse,
        "r2": 1 - rmse * rmse / label_std / label_std if label_std else None,
        "explained_var": explained_std * explained_std,
    }


def cross_validate_moments(
    folds: Sequence[Moments | None],
    penalty: float = 0.0,
    l1_ratio: float = 0.0,
    feature_indices: Sequence[int] | None = None,
) -> list[dict[str, float | None]]:
    """Return `squared_error_metrics` for each fold after fitting on the others, or {} where either split is empty."""
    metrics = []
    for i, val_moments in enumerate(folds):
        train_moments = merge_moments([*folds[:i], *folds[i + 1 :]])
        if val_moments and train_moments:
            metrics.append(
                squared_error_metrics(
                    solve(train_moments, penalty, l1_ratio, feature_indices),
                    val_moments,
                )
            )
        else:
            metrics.append({})
    return metrics


def objective(
    weights: Sequence[float], moments: Moments, penalty: float, l1_ratio: float = 0.0
) -> float:
    """Evaluate the objective that `solve` minimises. Return 0 if the label is constant."""
    if not moments.std[0]:
        return 0.0
    scaled_coefs = np.asarray(weights[:-1]) * moments.std[1:]
    reg_term = l1_ratio * np.abs(scaled_coefs).sum() + (1 - l1_ratio) / (
        2 * moments.std[0]
    ) * (scaled_coefs @ scaled_coefs)
    return squared_error_metrics(weights, moments)["mse"] / 2 + penalty * float(
        reg_term
    )
