"""Fit a separate ridge model for each group, such as a market.

Rows are aggregated into moments before the shuffle, so groups can be of any size. Models are solved on the
executors, so there can be any number of groups.
"""

from collections.abc import Sequence
from statistics import fmean

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightrate.columns import MODEL_COLUMNS
from nightrate.models.linear import cross_validate_moments, solve
from nightrate.models.moments import Moments, moments_by


def solve_per_group(moments_df: DataFrame, penalty: float) -> DataFrame:
    """Fit a ridge model for each group from `moments_by`, replacing `moments` with `n_train` and `weights`."""

    @F.pandas_udf("array<double>")
    def solve_weights(moments: pd.Series) -> pd.Series:
        return moments.map(lambda packed: solve(Moments.unpack(packed), penalty))

    n_train = F.col("moments")[0].cast("bigint")
    return moments_df.withColumns(
        {"n_train": n_train, "weights": solve_weights("moments")}
    ).drop("moments")


def rank_penalties_per_group(
    df: DataFrame,
    group_col: str,
    n_folds: int,
    penalties: Sequence[float],
    value_cols: Sequence[str] = MODEL_COLUMNS,
) -> DataFrame:
    """Cross-validate the penalties within each group using the `fold` column, and rank them by mean RMSE.

    Groups with an empty fold get null scores and ranks.
    """
    penalties = [float(penalty) for penalty in penalties]

    def score_group(packed_folds: Sequence) -> list[float | None]:
        fold_moments = [Moments.unpack(packed) for packed in packed_folds]
        if len(fold_moments) < n_folds:
            return [None] * len(penalties)
        return [
            fmean(
                fold["rmse"] for fold in cross_validate_moments(fold_moments, penalty)
            )
            for penalty in penalties
        ]

    @F.pandas_udf("array<double>")
    def compute_mean_rmse(groups: pd.Series) -> pd.Series:
        return groups.map(score_group)

    rank_window = Window.partitionBy(group_col).orderBy(
        F.round("mean_rmse", 6), "penalty"
    )
    rmse_by_penalty = F.map_from_arrays(F.lit(penalties), compute_mean_rmse("folds"))
    return (
        moments_by(df, [group_col, "fold"], value_cols)
        .groupBy(group_col)
        .agg(
            F.sum(F.col("moments")[0]).cast("bigint").alias("n_train"),
            F.collect_list("moments").alias("folds"),
        )
        .select(
            group_col,
            "n_train",
            F.explode(rmse_by_penalty).alias("penalty", "mean_rmse"),
        )
        .withColumn(
            "place", F.when(F.isnotnull("mean_rmse"), F.row_number().over(rank_window))
        )
        .select(group_col, "penalty", "n_train", "mean_rmse", "place")
    )
