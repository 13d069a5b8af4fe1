"""Generate predictions, compute metrics and rank fitted models of any type."""

import math
from collections.abc import Sequence
from statistics import fmean
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.columns import LABEL
from nightrate.operators.evaluation import compute_grouped_metrics

METRICS = ("rmse", "mse", "mae", "r2", "explained_var")
_GREATER_IS_BETTER = ("r2", "explained_var")

Metrics = dict[str, float | None]


class Model(Protocol):
    """Common interface for fitted linear, tree, MLlib pipeline and formula models."""

    features: Sequence[str]

    def coefficients(self) -> dict[str, float] | None:
        """Return coefficients keyed by feature name and 'intercept', or None if the model type has none."""

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column to parsed rows. The prediction is null if any feature is not finite."""


def metric_name(metric: str) -> str:
    """Validate and normalise a metric name. MLlib's 'var' is an alias for 'explained_var'."""
    name = "explained_var" if metric == "var" else metric
    if name not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {METRICS}.")
    return name


def mean_score(fold_metrics: Sequence[Metrics], metric: str) -> float | None:
    """Average a metric across folds. Return None if any fold's value is missing or NaN."""
    values = [metrics.get(metric) for metrics in fold_metrics]
    return (
        None
        if any(value is None or math.isnan(value) for value in values)
        else fmean(values)
    )


def places(
    scores: Sequence[float | None], metric: str, precision: str | None = None
) -> list[int | None]:
    """Return the rank of each score (1 is best), or None for a missing score.

    Scores are rounded with the `precision` format spec, and ties are broken by input order. The default prevents
    floating-point noise from affecting the ranking: nine decimals for r2, six for metrics in the label's units.
    """
    precision = precision or (".9f" if metric == "r2" else ".6f")
    direction = -1 if metric in _GREATER_IS_BETTER else 1
    sort_keys = [
        (direction * float(format(score, precision)), i)
        for i, score in enumerate(scores)
        if score is not None
    ]
    rank_by_index = {i: rank for rank, (_, i) in enumerate(sorted(sort_keys), start=1)}
    return [rank_by_index.get(i) for i in range(len(scores))]


def best_position(
    scores: Sequence[float | None], metric: str, precision: str | None = None
) -> int | None:
    """Return the index of the best score, or None if all scores are missing."""
    ranks = places(scores, metric, precision)
    return ranks.index(1) if 1 in ranks else None


def predict(
    model: Model | None, df: DataFrame, output: str = "prediction"
) -> DataFrame:
    """Add a prediction column to parsed rows. All predictions are null if `model` is None."""
    return (
        model.transform(df, output)
        if model
        else df.withColumn(output, F.lit(None).cast("double"))
    )


def score(model: Model | None, df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add `prediction` and `label` columns to parsed rows for evaluation."""
    return predict(model, df).withColumn("label", F.col(label).cast("double"))


def evaluate(
    models: Sequence[Model], df: DataFrame, label: str = LABEL
) -> list[Metrics]:
    """Compute all metrics for multiple models in a single pass over the data."""
    prediction_cols = [f"prediction_{i}" for i in range(len(models))]
    for model, prediction_col in zip(models, prediction_cols):
        df = model.transform(df, prediction_col)
    predictions_df = df.select(
        F.col(label).alias("label"),
        F.posexplode(F.array(*prediction_cols)).alias("model_no", "prediction"),
    )
    metrics_by_model = {
        row.model_no: row.asDict()
        for row in compute_grouped_metrics(predictions_df, ["model_no"]).collect()
    }
    return [metrics_by_model.get(i, {}) for i in range(len(models))]
