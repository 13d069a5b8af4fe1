"""Check that linear model validation jobs match a reference model refitted from scratch."""

import numpy as np

from nightrate.columns import FEATURES, LISTING_KEY
from nightrate.models.scoring import METRICS
from nightrate.plans import validation
from tests.support.brute_force import cv_score, fold_scores, linear, scores
from tests.support.compare import assert_same_rows
from tests.support.made_up import listing
from tests.support.tables import Tables


def test_fold_metrics(spark, tables):
    train = tables.train
    fold_sizes = (tables.train.bucket % 5).value_counts()
    expected = [
        (
            penalty,
            fold,
            len(train) - fold_sizes[fold],
            fold_sizes[fold],
            *metrics.values(),
        )
        for penalty in (0.0, 0.5, 1.0)
        for fold, metrics in enumerate(fold_scores(train, 5, linear, penalty))
    ]
    assert_same_rows(validation.cv_fold_metrics(spark, tables.folder), expected)


def test_best_by_metric(spark, tables):
    expected = []
    for metric in METRICS:
        means = {
            penalty: cv_score(tables.train, 2, metric, linear, penalty)
            for penalty in (0.0, 0.5, 1.0, 10.0, 1e2)
        }
        best = (max if metric in ("r2", "explained_var") else min)(means, key=means.get)
        expected.append(
            (
                metric,
                best,
                means[best],
                scores(linear(tables.train, best), tables.test)[metric],
            )
        )
    assert_same_rows(validation.cv_best_by_metric(spark, tables.folder), expected)


def test_out_of_fold_predictions(spark, tables):
    train = tables.train.assign(fold=lambda df: df.bucket % 5)
    predictions = np.choose(
        train.fold, [linear(train[train.fold != fold])(train) for fold in range(5)]
    )
    expected = train[[*LISTING_KEY, "fold", "price"]].assign(prediction=predictions)
    assert_same_rows(
        validation.cv_out_of_fold_predictions(spark, tables.folder), expected
    )


def test_grid_search_per_market(spark, tables):
    penalties, expected = (0.5, 1.0, 10.0, 100.0), []
    for _, market_df in tables.train.groupby("market", dropna=False):
        market = market_df.market.iloc[0]
        if (market_df.bucket % 2).nunique() < 2:
            expected += [
                (market, penalty, len(market_df), None, None) for penalty in penalties
            ]
            continue
        means = {
            penalty: cv_score(market_df, 2, "rmse", linear, penalty)
            for penalty in penalties
        }
        ranking = enumerate(
            sorted((round(mean, 6), penalty) for penalty, mean in means.items()),
            start=1,
        )
        expected += [
            (market, penalty, len(market_df), means[penalty], rank)
            for rank, (_, penalty) in ranking
        ]
    assert_same_rows(validation.cv_per_market(spark, tables.folder), expected)


def test_feature_ablation(spark, tables):
    def cross_validate_without(dropped):
        remaining_features = [name for name in FEATURES if name != dropped]
        return [
            cv_score(tables.train, 2, metric, linear, features=remaining_features)
            for metric in ("r2", "rmse")
        ]

    expected = [
        (dropped, *cross_validate_without(dropped)) for dropped in ("none", *FEATURES)
    ]
    assert_same_rows(validation.cv_drop_one_feature(spark, tables.folder), expected)


def test_forward_feature_selection(spark, tables):
    train = tables.train[["bucket", "price", *FEATURES]]
    selected_features = []
    steps = [(0, None, cv_score(train, 2, "r2", linear, features=[]))]
    while candidates := [name for name in FEATURES if name not in selected_features]:
        means = {
            name: cv_score(train, 2, "r2", linear, features=[*selected_features, name])
            for name in candidates
        }
        best = max(means, key=means.get)
        if means[best] - steps[-1][2] <= 1e-4:
            break
        selected_features.append(best)
        steps.append((len(selected_features), best, means[best]))
    assert_same_rows(validation.forward_formula_search(spark, tables.folder), steps)


def test_learning_curve(spark, tables):
    expected = []
    for limit in range(7, 71, 7):
        train_subset = tables.train[tables.train.bucket < limit]
        train_metrics, test_metrics = (
            scores(linear(train_subset, 0.5), df) for df in (train_subset, tables.test)
        )
        expected.append(
            (
                limit,
                len(train_subset),
                train_metrics["rmse"],
                test_metrics["rmse"],
                test_metrics["r2"],
            )
        )
    assert_same_rows(validation.learning_curve(spark, tables.folder), expected)


def test_backtest(spark, tables):
    expected = []
    for snapshot_date, snapshot_df in tables.model_rows.groupby("snapshot_date"):
        history_df = tables.model_rows[tables.model_rows.snapshot_date < snapshot_date]
        metrics = scores(linear(history_df), snapshot_df) if len(history_df) else {}
        expected.append(
            (
                snapshot_date,
                len(history_df),
                len(snapshot_df),
                *map(metrics.get, ("rmse", "mae", "r2")),
            )
        )
    assert_same_rows(validation.backtest_by_snapshot(spark, tables.folder), expected)


def test_extreme_outlier_does_not_affect_other_markets(spark, tmp_path):
    rows = [listing(i, market="sound") for i in range(100)]
    tables = Tables.create(tmp_path, listings=rows)
    before = validation.cv_per_market(spark, tables.folder).collect()
    tables.add(
        "listings",
        [
            listing(i, market="wild", beds="1e300" if i % 20 == 0 else "1")
            for i in range(100, 160)
        ],
    )
    after = validation.cv_per_market(spark, tables.folder).collect()
    assert_same_rows([row for row in after if row.market == "sound"], before)
    assert sorted(row.place for row in after if row.market == "wild") == [1, 2, 3, 4]


def test_single_nonempty_fold_cannot_be_scored(spark, tmp_path):
    data_dir = Tables.create(tmp_path, listings=[listing(1, price="$70.00")] * 2).folder
    predictions = validation.cv_out_of_fold_predictions(spark, data_dir)
    assert_same_rows(predictions.select("label", "prediction"), [(70.0, None)] * 2)
    metrics = validation.cv_fold_metrics(spark, data_dir).select(
        "n_fit", "n_valid", "rmse", "mae"
    )
    assert_same_rows(metrics, [(0, 2, None, None)] * 3 + [(2, 0, None, None)] * 12)
    assert validation.forward_formula_search(spark, data_dir).isEmpty()
