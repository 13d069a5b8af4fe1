"""Regression evaluation operators. Input DataFrames must have `label` and `prediction` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.functions.missing import all_finite
from nightrate.functions.quantiles import approx_percentile_map
from nightrate.operators.lookup import lookup_join
from nightrate.operators.ranking import (
    sum_preceding_rows,
    top_per_group,
    with_quantile_blocks,
)
from nightrate.operators.splitting import SEED
from nightrate.session import checkpoint_dataframe, cap_partitions


def _residual() -> Column:
    return F.col("label") - F.col("prediction")


def filter_finite_pairs(scored_df: DataFrame) -> DataFrame:
    """Keep the rows whose label and prediction are both finite."""
    return scored_df.filter(all_finite("label", "prediction"))


def compute_grouped_metrics(
    scored_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MSE, MAE, r2 and explained variance over each group's finite pairs, and count skipped rows.

    This is a single aggregation, so it also supports streaming DataFrames. r2 is null when all labels are equal.
    """
    is_valid = all_finite("label", "prediction")
    pairs = scored_df.select(
        *keys,
        *[
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("label", "prediction")
        ],
    )
    error = _residual()
    mse = F.avg(error * error)
    return pairs.groupBy(*keys).agg(
        F.count("label").alias("n_pairs"),
        (F.count("*") - F.count("label")).alias("n_skipped"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min("label") < F.max("label"), 1 - F.try_divide(mse, F.var_pop("label"))
        ).alias("r2"),
        (F.var_pop("prediction") + F.avg(error) ** 2).alias("explained_var"),
    )


def summarise_errors(scored_df: DataFrame, key: str, entity_col: str) -> DataFrame:
    """Compute the row count, distinct entity count, mean error and RMSE per group.

    The distinct count pre-aggregates by entity, which distributes a skewed group across all tasks.
    """
    error = _residual()
    return scored_df.groupBy(key).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(entity_col).alias("n_entities"),
        F.avg(error).alias("mean_error"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def count_pair_bins(
    scored_df: DataFrame,
    keys: Sequence[str],
    bin_width: float = 25.0,
    min_bin: int = -40,
    max_bin: int = 200,
) -> DataFrame:
    """Compute a 2D histogram of finite pairs. Out-of-range values are clamped to the outermost bins."""

    def bin_index(name: str) -> Column:
        clamped = F.greatest(
            F.least(F.col(name) / bin_width, F.lit(max_bin)), F.lit(min_bin)
        )
        return F.floor(clamped).cast("int").alias(f"{name}_bin")

    pairs = filter_finite_pairs(scored_df)
    return pairs.groupBy(*keys, bin_index("label"), bin_index("prediction")).agg(
        F.count("*").alias("n_pairs")
    )


def sample_pairs(
    scored_df: DataFrame, keys: Sequence[str], id_col: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample `size` finite pairs per group without replacement by taking the lowest ID hashes."""
    return top_per_group(
        filter_finite_pairs(scored_df),
        keys,
        [F.xxhash64(F.lit(seed), id_col), id_col],
        size,
    ).drop("place")


def error_quantiles(
    scored_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of the absolute error per group."""
    return (
        cap_partitions(filter_finite_pairs(scored_df))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_pairs"),
            approx_percentile_map(F.abs(_residual()), percentiles).alias("quantiles"),
        )
        .select(
            *keys, "n_pairs", F.explode("quantiles").alias("percent_point", "abs_error")
        )
        .select(*keys, "percent_point", "n_pairs", "abs_error")
    )


def largest_errors(
    scored_df: DataFrame, keys: Sequence[str], id_col: str, k: int
) -> DataFrame:
    """Return the `k` finite pairs with the largest `abs_error` per group, breaking ties by ascending ID."""
    pairs = filter_finite_pairs(scored_df).withColumn("abs_error", F.abs(_residual()))
    return top_per_group(pairs, keys, [F.desc("abs_error"), id_col], k)


def _decile(n_smaller_expr: str) -> Column:
    return F.expr(f"int(1 + 10 * ({n_smaller_expr}) div n_overall)")


def calibration_deciles(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean prediction and mean label per group and exact prediction decile. Ties share a decile.

    Pairs are pre-aggregated into blocks by prediction range, most of which fall within a single decile. Only blocks
    that span a decile boundary (at most nine per group) are rescanned and ranked by individual value.
    """
    pairs = with_quantile_blocks(
        filter_finite_pairs(scored_df).select(*keys, "label", "prediction"),
        "prediction",
    )
    agg_exprs = [
        F.count("*").alias("n"),
        F.sum("prediction").alias("predictions"),
        F.sum("label").alias("labels"),
    ]
    block_key = F.struct(*keys, "block").alias("block_key")
    blocks = checkpoint_dataframe(
        pairs.groupBy(*keys, "block")
        .agg(*agg_exprs)
        .withColumn("n_before", sum_preceding_rows("n", keys, "block"))
        .withColumn("n_overall", F.sum("n").over(Window.partitionBy(*keys)))
        .withColumn("is_cut", _decile("n_before") < _decile("n_before + n - 1"))
    )
    boundary_blocks = blocks.filter("is_cut").select(block_key, "n_before", "n_overall")
    boundary_values = (
        lookup_join(pairs.select("*", block_key), boundary_blocks, "block_key", "inner")
        .groupBy(*keys, "block", "prediction", "n_before", "n_overall")
        .agg(*agg_exprs)
        .withColumn(
            "n_before",
            F.col("n_before") + sum_preceding_rows("n", [*keys, "block"], "prediction"),
        )
    )
    return (
        boundary_values.unionByName(
            blocks.filter("NOT is_cut"), allowMissingColumns=True
        )
        .groupBy(*keys, _decile("n_before").alias("decile"))
        .agg(
            F.sum("n").alias("n_pairs"),
            (F.sum("predictions") / F.sum("n")).alias("mean_prediction"),
            (F.sum("labels") / F.sum("n")).alias("mean_label"),
        )
    )
