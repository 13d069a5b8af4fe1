"""Simple, unoptimised reference implementations of the models that operate on in-memory tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from nightrate.columns import FEATURES

Predictor = Callable[[pd.DataFrame], np.ndarray]


@dataclass
class Linear:
    features: Sequence[str]
    slopes: np.ndarray
    intercept: float

    @classmethod
    def reported(cls, report: pd.DataFrame) -> "Linear":
        """Rebuild a model from a report with `term` and `coefficient` columns."""
        coefficients = report.set_index("term").coefficient
        return cls(
            FEATURES, coefficients[list(FEATURES)].to_numpy(), coefficients["intercept"]
        )

    def __call__(self, df: pd.DataFrame) -> np.ndarray:
        return df[list(self.features)].to_numpy(float) @ self.slopes + self.intercept

    def terms(self) -> list[tuple[str, float]]:
        return [*zip(self.features, self.slopes), ("intercept", self.intercept)]


def standardise_features(
    df: pd.DataFrame, features: Sequence[str] = FEATURES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standardised features and their scale factors (0 for constant features)."""
    x = df[list(features)].to_numpy(float)
    scale_factors = np.divide(
        1, x.std(axis=0), out=np.zeros(len(features)), where=np.ptp(x, axis=0) > 0
    )
    return (x - x.mean(axis=0)) * scale_factors, scale_factors


def linear(
    df: pd.DataFrame,
    penalty: float = 0.0,
    l1_share: float = 0.0,
    features: Sequence[str] = FEATURES,
) -> Linear:
    """Fit a linear model using augmented least squares for L2, then proximal gradient descent for any L1 penalty."""
    z, scale_factors = standardise_features(df, features)
    y = df.price.to_numpy() - df.price.mean()
    n = len(df)
    k = len(features)
    ridge = penalty * (1 - l1_share) / (y.std() or 1)
    design = np.vstack([z / np.sqrt(n), np.sqrt(ridge) * np.eye(k)])
    target = np.append(y / np.sqrt(n), np.zeros(k))
    weights = np.linalg.lstsq(design, target)[0]
    if penalty * l1_share:
        gram, xty = design.T @ design, design.T @ target
        step_size = 1 / np.linalg.eigvalsh(gram).max()
        for _ in range(30_000):
            prev_weights = weights
            updated = weights + step_size * (xty - gram @ weights)
            weights = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * penalty * l1_share, 0
            )
            if (
                np.abs(weights - prev_weights).max()
                <= 1e-15 * np.abs(prev_weights).max()
            ):
                break
    slopes = weights * scale_factors
    return Linear(
        features,
        slopes,
        df.price.mean() - df[list(features)].to_numpy(float).mean(axis=0) @ slopes,
    )


def objective(
    model: Linear, df: pd.DataFrame, penalty: float, l1_share: float = 0.0
) -> float:
    weights = model.slopes * df[list(model.features)].to_numpy(float).std(axis=0)
    reg_term = (
        l1_share * np.abs(weights).sum()
        + (1 - l1_share) / (2 * df.price.std(ddof=0)) * (weights**2).sum()
    )
    return ((df.price - model(df)) ** 2).mean() / 2 + penalty * reg_term


def tree(train: pd.DataFrame, min_gain: float = 0.0, max_depth: float = 5) -> Predictor:
    """Fit a greedy regression tree over all splits between adjacent training values, taking the first on ties."""

    def build_node(node_df: pd.DataFrame, depth: int) -> Predictor:
        best_gain, feature, left_max = 0.0, None, None
        for name in FEATURES if depth < max_depth else ():
            left_stats = (
                (node_df.price - node_df.price.mean())
                .groupby(node_df[name])
                .agg(["size", "sum"])
                .cumsum()
                .iloc[:-1]
            )
            gains = left_stats["sum"] ** 2 / (
                left_stats["size"] * (len(node_df) - left_stats["size"])
            )
            if gains.max() > best_gain:
                best_gain, feature, left_max = gains.max(), name, gains.idxmax()
        if not feature or best_gain < min_gain:
            return lambda df: np.full(len(df), node_df.price.mean())
        threshold = (left_max + train[feature][train[feature] > left_max].min()) / 2
        left, right = (
            build_node(child_df, depth + 1)
            for _, child_df in node_df.groupby(node_df[feature] > threshold)
        )
        return lambda df: np.where(df[feature] <= threshold, left(df), right(df))

    return build_node(train[["price", *FEATURES]], 0)


def metrics(
    labels: pd.Series, predictions: np.ndarray | pd.Series
) -> dict[str, float | None]:
    errors = labels - predictions
    mse = (errors**2).mean()
    return {
        "rmse": np.sqrt(mse),
        "mse": mse,
        "mae": errors.abs().mean(),
        "r2": 1 - mse / labels.var(ddof=0) if labels.nunique() > 1 else None,
        "explained_var": ((predictions - labels.mean()) ** 2).mean(),
    }


def scores(model: Predictor, df: pd.DataFrame) -> dict[str, float | None]:
    return metrics(df.price, model(df))


def fold_scores(
    train: pd.DataFrame, folds: int, fit: Callable[..., Predictor], *args, **kwargs
) -> list[dict]:
    fold_ids = train.bucket % folds
    return [
        scores(fit(train[fold_ids != i], *args, **kwargs), train[fold_ids == i])
        for i in range(folds)
    ]


def cv_score(
    train: pd.DataFrame,
    folds: int,
    metric: str,
    fit: Callable[..., Predictor],
    *args,
    **kwargs,
) -> float:
    return np.mean(
        [fold[metric] for fold in fold_scores(train, folds, fit, *args, **kwargs)]
    )
