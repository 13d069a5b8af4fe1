"""Jobs that evaluate logged predictions. A finite pair is a row whose label and prediction are both finite."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators import evaluation
from nightrate.sources.tables import read_table

_MODEL_KEYS = ("model_name",)
_MODEL_MARKET_KEYS = ("model_name", "market")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MSE, MAE, r2 and explained variance for each logged model.

    Returns one row per `model_name`, with counts of finite and skipped pairs. All metrics are null if there are no
    finite pairs, and r2 is also null if the labels are constant.
    """
    return evaluation.compute_grouped_metrics(
        read_table(spark, data_dir, "prediction_log"), _MODEL_KEYS
    )


def actual_vs_predicted_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's finite pairs in 2D bins of width 25, keeping chart data small for any input size.

    Returns one row per model and non-empty bin. Bin indices are clamped to the range -40 to 200.
    """
    return evaluation.count_pair_bins(
        read_table(spark, data_dir, "prediction_log"), _MODEL_KEYS
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, *, size: int = 1000
) -> DataFrame:
    """Randomly sample up to `size` finite pairs per model for a scatter plot.

    Sampling is based on a hash of `log_id`, so it is deterministic across runs.
    """
    log_df = read_table(spark, data_dir, "prediction_log").select(
        "log_id", *_MODEL_KEYS, "label", "prediction"
    )
    return evaluation.sample_pairs(log_df, _MODEL_KEYS, "log_id", size)


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 absolute error per model and market.

    Returns one row per model, market and `percent_point`. Each `abs_error` is an observed value with a relative
    rank error of at most 0.001.
    """
    return evaluation.error_quantiles(
        read_table(spark, data_dir, "prediction_log"), _MODEL_MARKET_KEYS, (50, 90, 99)
    )


def worst_predictions(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the `k` finite pairs with the largest absolute error per model and market, for manual review.

    `place` 1 is the largest error. Ties are broken by ascending `log_id`.
    """
    worst_df = evaluation.largest_errors(
        read_table(spark, data_dir, "prediction_log"), _MODEL_MARKET_KEYS, "log_id", k
    )
    return worst_df.select(
        *_MODEL_MARKET_KEYS,
        "place",
        "log_id",
        "listing_id",
        "label",
        "prediction",
        "abs_error"
    )


def prediction_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by prediction decile to show where each model over- or underpredicts prices.

    Returns one row per model and non-empty `decile` (1-based), with the mean prediction and mean label. Deciles
    are exact, and tied predictions always fall in the same decile.
    """
    return evaluation.calibration_deciles(
        read_table(spark, data_dir, "prediction_log"), _MODEL_KEYS
    )
