"""Jobs that validate the linear price model across folds, feature subsets, training set sizes and time.

All models are fitted from moments computed in one scan. Only absolute error and per-row predictions need a second scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, LABEL, LISTING_KEY, MODEL_COLUMNS
from nightrate.models.candidates import GLM, build_grid
from nightrate.models.linear import solve, squared_error_metrics, with_keyed_predictions
from nightrate.models.moments import collect_moments, merge_moments
from nightrate.models.per_group import rank_penalties_per_group
from nightrate.models.scoring import METRICS, best_position, evaluate, mean_score
from nightrate.models.validation import CrossValidation, select_cv_train_rows
from nightrate.operators.evaluation import compute_grouped_metrics
from nightrate.operators.splitting import (
    TRAIN_BUCKETS,
    filter_test_rows,
    filter_train_rows,
    with_folds,
)
from nightrate.plans.inputs import model_rows
from nightrate.session import cached, create_small_dataframe


def cv_fold_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = (0.0, 0.5, 1.0),
    folds: int = 5,
) -> DataFrame:
    """Compute per-fold metrics to compare the effect of the ridge penalty with the variation between folds.

    Returns one row per penalty and fold, with training and validation row counts and all five metrics. Metrics are
    null if either set is empty.
    """
    with cached(select_cv_train_rows(model_rows(spark, data_dir), folds)) as train_df:
        cv = CrossValidation(train_df, folds)
        results = cv.fold_metrics(build_grid(GLM, {"penalty": penalties}), METRICS)
    rows = [
        (
            penalty,
            fold,
            cv.n_rows - fold_size,
            fold_size,
            *map(fold_metrics[fold].get, METRICS),
        )
        for penalty, fold_metrics in zip(penalties, results)
        for fold, fold_size in enumerate(cv.fold_sizes)
    ]
    metric_fields = ", ".join(f"{metric} double" for metric in METRICS)
    return create_small_dataframe(
        spark,
        rows,
        f"penalty double, fold int, n_fit bigint, n_valid bigint, {metric_fields}",
    )


def cv_best_by_metric(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = (0.0, 0.5, 1.0, 10.0, 100.0),
    folds: int = 2,
) -> DataFrame:
    """Select the best ridge penalty for each metric, to show whether the choice of metric matters.

    Returns one row per metric, with the best penalty (the smallest on ties), its mean cross-validation score, and its
    test score after refitting.
    """
    df = model_rows(spark, data_dir)
    candidates = build_grid(GLM, {"penalty": sorted(penalties)})
    with cached(select_cv_train_rows(df, folds)) as train_df:
        cv = CrossValidation(train_df, folds)
        results = cv.fold_metrics(candidates, METRICS)
    test_metrics = (
        evaluate(list(map(cv.refit, candidates)), filter_test_rows(df))
        if cv.n_rows
        else []
    )

    def select_best_penalty(metric: str) -> tuple:
        scores = [mean_score(fold_metrics, metric) for fold_metrics in results]
        best_idx = best_position(scores, metric, precision=".10g")
        if best_idx is None:
            return metric, None, None, None
        return (
            metric,
            candidates[best_idx].params["penalty"],
            scores[best_idx],
            test_metrics[best_idx].get(metric),
        )

    schema = "metric string, best_penalty double, cv_value double, test_value double"
    return create_small_dataframe(spark, map(select_best_penalty, METRICS), schema)


def cv_out_of_fold_predictions(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Compute out-of-fold least squares predictions, avoiding the optimistic bias of in-sample errors.

    Returns one row per training row, with its `fold`. The prediction is null if all other folds are empty.
    """
    train_df = with_folds(filter_train_rows(model_rows(spark, data_dir)), folds)
    cv = CrossValidation(train_df, folds)
    weights = {
        fold: [solve(train_moments)]
        for fold in range(folds)
        if (train_moments := cv.outside(fold))
    }
    scored_df = with_keyed_predictions(train_df, "fold", weights)
    return scored_df.select(
        *LISTING_KEY, "fold", F.col(LABEL).alias("label"), "prediction"
    )


def cv_per_market(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = (0.5, 1.0, 10.0, 100.0),
    folds: int = 2,
) -> DataFrame:
    """Tune the ridge penalty separately for each market, since smaller markets tend to benefit from more shrinkage.

    Returns one row per market and penalty, ranked by mean rmse within the market. A market with an empty fold has no
    scores.
    """
    train_df = with_folds(filter_train_rows(model_rows(spark, data_dir)), folds)
    return rank_penalties_per_group(train_df, "market", folds, penalties)


def cv_drop_one_feature(
    spark: SparkSession, data_dir: str, *, folds: int = 2
) -> DataFrame:
    """Measure each feature's importance by cross-validating a least squares model without it.

    Returns one row per `dropped_feature`, plus a 'none' row as the baseline.
    """
    cv = CrossValidation(
        select_cv_train_rows(model_rows(spark, data_dir), folds), folds
    )
    rows = []
    for dropped_feature in ("none", *FEATURES):
        fold_metrics = cv.linear_metrics(
            features=[name for name in FEATURES if name != dropped_feature]
        )
        rows.append(
            (
                dropped_feature,
                mean_score(fold_metrics, "r2"),
                mean_score(fold_metrics, "rmse"),
            )
        )
    return create_small_dataframe(
        spark, rows, "dropped_feature string, mean_r2 double, mean_rmse double"
    )


def forward_formula_search(
    spark: SparkSession, data_dir: str, *, folds: int = 2, min_rise: float = 1e-4
) -> DataFrame:
    """Run forward feature selection, adding the best feature while mean r2 improves by more than `min_rise`.

    Returns one row per step, with the added feature and resulting score. Step 0 is the intercept-only model.
    """
    cv = CrossValidation(
        select_cv_train_rows(model_rows(spark, data_dir), folds), folds
    )
    steps = [
        (step_no, *step) for step_no, step in enumerate(cv.forward_selection(min_rise))
    ]
    return create_small_dataframe(
        spark, steps, "step_no int, feature string, mean_r2 double"
    )


def learning_curve(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.5, step: int = 7
) -> DataFrame:
    """Fit a ridge model on an increasing number of training buckets, to show whether more data still helps.

    Returns one row per `bucket_limit`, with the training row count, training error, and error on the full test set.
    """
    df = model_rows(spark, data_dir).withColumn(
        "bucket", F.least("bucket", F.lit(TRAIN_BUCKETS))
    )
    moments_by_bucket = collect_moments(df, "bucket", MODEL_COLUMNS)
    test_moments = moments_by_bucket.get(TRAIN_BUCKETS)

    def compute_curve_point(limit: int) -> tuple:
        train_moments = merge_moments(map(moments_by_bucket.get, range(limit)))
        if not train_moments:
            return limit, 0, None, None, None
        weights = solve(train_moments, penalty)
        test_metrics = (
            squared_error_metrics(weights, test_moments) if test_moments else {}
        )
        return (
            limit,
            train_moments.n,
            squared_error_metrics(weights, train_moments)["rmse"],
            test_metrics.get("rmse"),
            test_metrics.get("r2"),
        )

    schema = "bucket_limit int, n_fit bigint, fit_rmse double, test_rmse double, test_r2 double"
    return create_small_dataframe(
        spark, map(compute_curve_point, range(step, TRAIN_BUCKETS + 1, step)), schema
    )


def backtest_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each snapshot with a least squares fit on all earlier snapshots.

    Uses both training and test rows. Returns one row per snapshot; the first has no training data and so no metrics.
    """
    with cached(
        model_rows(spark, data_dir).select("snapshot_date", *MODEL_COLUMNS)
    ) as df:
        moments_by_date = collect_moments(df, "snapshot_date", MODEL_COLUMNS)
        train_moments, weights, n_fit = None, {}, {}
        for date in sorted(moments_by_date):
            weights[date], n_fit[date] = (
                ([solve(train_moments)], train_moments.n) if train_moments else ([], 0)
            )
            train_moments = merge_moments([train_moments, moments_by_date[date]])
        scored_df = with_keyed_predictions(df, "snapshot_date", weights).withColumn(
            "label", F.col(LABEL)
        )
        metrics = (
            compute_grouped_metrics(scored_df, ["snapshot_date"])
            .select("snapshot_date", "rmse", "mae", "r2")
            .collect()
        )
    rows = [
        (date, n_fit[date], moments_by_date[date].n, *values)
        for date, *values in metrics
    ]
    schema = "snapshot_date date, n_fit bigint, n_scored bigint, rmse double, mae double, r2 double"
    return create_small_dataframe(spark, rows, schema)
