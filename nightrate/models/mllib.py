"""Fit any MLlib regressor on named feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, LABEL
from nightrate.functions.missing import all_finite
from nightrate.functions.names import quoted
from nightrate.models.linear import INTERCEPT
from nightrate.session import MAX_SUMMARY_TASKS, get_parallelism

_VECTOR_COLUMN = "assembled_features"
_OUTPUT_COLUMN = "model_output"
_BYTES_PER_TASK = 256 << 20


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib regressor and the columns in its feature vector."""

    features: Sequence[str]
    regressor: Transformer

    def coefficients(self) -> dict[str, float] | None:
        """Return the coefficients by feature name, including 'intercept', or None if the model has none."""
        return get_coefficients(self.regressor, self.features)

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null where any feature is not finite."""
        scored_df = self.regressor.transform(
            df.select("*", _assemble_vector(self.features))
        )
        return scored_df.withColumn(
            output_col, F.when(all_finite(*self.features), F.col(_OUTPUT_COLUMN))
        ).drop(_VECTOR_COLUMN, _OUTPUT_COLUMN)


def get_coefficients(
    regressor: Transformer, feature_names: Sequence[str]
) -> dict[str, float] | None:
    """Return a fitted MLlib model's coefficients and intercept by name, or None if it has none (e.g. a tree)."""
    if not hasattr(regressor, "coefficients"):
        return None
    return dict(zip(feature_names, regressor.coefficients.toArray().tolist())) | {
        INTERCEPT: regressor.intercept
    }


def fit_regressor(
    df: DataFrame,
    regressor: Estimator,
    feature_cols: Sequence[str] = FEATURES,
    label_col: str = LABEL,
) -> MllibModel:
    """Fit a regressor on a non-empty DataFrame of finite values. MLlib scans it repeatedly, so caching is advised."""
    estimator = (
        regressor.copy()
        .setFeaturesCol(_VECTOR_COLUMN)
        .setLabelCol(label_col)
        .setPredictionCol(_OUTPUT_COLUMN)
    )
    # Every partition sends fixed-size statistics on each pass, so coalesce narrow rows into fewer partitions.
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    n_partitions = max(
        2 * get_parallelism(df.sparkSession),
        min(n_bytes // _BYTES_PER_TASK, MAX_SUMMARY_TASKS),
    )
    return MllibModel(
        feature_cols,
        estimator.fit(
            df.select(label_col, _assemble_vector(feature_cols)).coalesce(n_partitions)
        ),
    )


def _assemble_vector(feature_cols: Sequence[str]) -> Column:
    elements_sql = ", ".join(
        f"nvl({quoted(name)}, double('NaN'))" for name in feature_cols
    )
    return array_to_vector(F.expr(f"array({elements_sql})")).alias(_VECTOR_COLUMN)
