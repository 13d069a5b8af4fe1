"""Predict prices for rows with missing features by imputing per-market medians."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import FEATURES
from nightrate.functions.literals import double_array
from nightrate.functions.missing import is_finite
from nightrate.models.linear import fit_linear_model
from nightrate.models.scoring import Model, predict
from nightrate.models.store import load_model, save_model
from nightrate.operators.lookup import lookup_join
from nightrate.operators.ranking import lower_medians
from nightrate.session import checkpoint_dataframe
from nightrate.sources.outputs import OutputTable

_ALL_MARKETS = "all"


@dataclass(frozen=True)
class FillingModel:
    """A model and its imputation values: `medians` keyed by feature index for each `scope` (one market or global)."""

    fill_values: DataFrame
    model: Model | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing features in typed rows, and add the `n_filled` and `prediction` columns."""
        return predict(self.model, impute_features(df, self.fill_values))

    def save(self, path: str) -> None:
        """Save the `fill_values` table and the `model` to the directory `path`."""
        OutputTable(self.fill_values.sparkSession, f"{path}/fill_values").replace(
            self.fill_values
        )
        save_model(self.fill_values.sparkSession, self.model, f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FillingModel":
        """Load the model and fill values most recently saved to `path`."""
        return cls(
            OutputTable(spark, f"{path}/fill_values").read(),
            load_model(spark, f"{path}/model"),
        )


def fit_imputation_model(train: DataFrame, penalty: float) -> FillingModel:
    """Compute exact medians from typed rows with a `market` column, and fit a ridge model on the imputed rows."""
    feature_values = train.select(
        _market_key().alias("scope"),
        F.posexplode(F.array(*FEATURES)).alias("position", "value"),
    )
    counts = (
        feature_values.filter(is_finite(F.col("value")))
        .groupBy("scope", "position", "value")
        .count()
    )
    scoped_counts = counts.withColumn(
        "scope", F.explode(F.array("scope", F.lit(_ALL_MARKETS)))
    )
    medians = lower_medians(scoped_counts, ["scope", "position"]).groupBy("scope")
    median_map = F.map_from_entries(F.collect_list(F.struct("position", "median")))
    fill_values = checkpoint_dataframe(medians.agg(median_map.alias("medians")))
    return FillingModel(
        fill_values, fit_linear_model(impute_features(train, fill_values), penalty)
    )


def impute_features(df: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Replace null or non-finite features with the market median, falling back to the global median and then 0."""
    global_row = fill_values.filter(F.col("scope") == _ALL_MARKETS).first()
    fallback = double_array(
        global_row.medians.get(i, 0.0) if global_row else 0.0
        for i in range(len(FEATURES))
    )
    finite_values = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in FEATURES
    }
    imputed = {
        name: F.coalesce(finite_values[name], F.col("medians")[i], fallback[i])
        for i, name in enumerate(FEATURES)
    }
    n_filled = sum(value.isNull().cast("int") for value in finite_values.values())
    joined = lookup_join(df.withColumn("scope", _market_key()), fill_values, "scope")
    return joined.withColumns(imputed | {"n_filled": n_filled}).drop("scope", "medians")


def _market_key() -> Column:
    """Build a join key that treats null as its own market and cannot collide with the global scope."""
    return F.concat_ws("=", F.lit("market"), "market")
