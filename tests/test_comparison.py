"""Tests for comparing model families and for refitting, saving and scoring the best model."""

from collections import Counter
from math import nan

import pytest
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    FMRegressor,
    IsotonicRegression,
    LinearRegression,
)

from nightrate.columns import FEATURES, LISTING_KEY
from nightrate.models.candidates import FOREST, GLM, LINEAR, TREE, Candidate, build_grid
from nightrate.models.scoring import mean_score, places
from nightrate.models.search import search
from nightrate.models.store import load_model, save_model
from nightrate.models.validation import work_key
from nightrate.operators.splitting import filter_test_rows
from nightrate.plans import comparison
from nightrate.plans.inputs import model_rows
from nightrate.sources.outputs import OutputTable
from tests.support.brute_force import cv_score, linear, scores, tree
from tests.support.compare import assert_same_rows
from tests.support.made_up import listing
from tests.support.tables import Tables


def sort_by_candidate_no(leaderboard):
    return leaderboard.toPandas().sort_values("candidate_no")


def ranks(mean_scores):
    return list(mean_scores.rank(method="first"))


def test_grid_varies_last_parameter_fastest_and_skips_unknown_parameters(caplog):
    candidates = build_grid(
        LINEAR, {"regParam": [1.0, 2.0], "knots": [3], "l1_share": [0.0, 0.5]}
    )
    assert [candidate.name for candidate in candidates] == [
        f"linear[{a}, {b}]" for a in (1.0, 2.0) for b in (0.0, 0.5)
    ]
    assert "no parameter 'knots'" in caplog.text
    assert [candidate.name for candidate in build_grid(FMRegressor)] == [
        "FMRegressor[]"
    ]
    assert build_grid(GLM, {"penalty": []}) == []


def test_work_key_groups_candidates_that_share_computation():
    def count_work_keys(*candidates):
        return len(set(map(work_key, candidates)))

    assert (
        count_work_keys(
            *build_grid(LINEAR, {"penalty": [0.0, 1.0], "l1_share": [0.5]}),
            *build_grid(GLM),
        )
        == 1
    )
    assert (
        count_work_keys(
            *build_grid(TREE, {"min_gain": [0.0, 1.0], "max_depth": [2, 8]}),
            *build_grid(TREE),
        )
        == 1
    )
    assert (
        count_work_keys(
            *build_grid(TREE, {"maxBins": [8, 16]}),
            *build_grid(TREE, {"max_depth": [9, 10, 10]}),
        )
        == 4
    )


def test_ranking_handles_metric_direction_ties_and_missing_scores():
    mean_scores = [0.5, None, 0.7, 0.7 + 1e-12]
    assert places(mean_scores, "r2") == [3, None, 1, 2]
    assert places(mean_scores, "rmse") == [1, None, 2, 3]
    assert mean_score([{"r2": 0.5}, {"r2": nan}], "r2") is None


def test_default_comparison_matches_reference_scores(spark, tables, tmp_path):
    actual = sort_by_candidate_no(
        comparison.compare_price_models(spark, tables.folder, output_dir=str(tmp_path))
    )
    assert list(actual.candidate) == [
        "linear[0.5]",
        "linear[1.0]",
        "glm[0.5]",
        "glm[1.0]",
        "tree[0.01]",
        "tree[0.3]",
    ]
    linear_scores = [
        cv_score(tables.train, 2, "r2", linear, penalty) for penalty in (0, 0, 0.5, 1)
    ]
    tree_scores = [
        cv_score(tables.train, 2, "r2", tree, min_gain) for min_gain in (0.01, 0.3)
    ]
    assert list(actual.mean_r2[:4]) == pytest.approx(linear_scores, rel=1e-9)
    assert list(actual.mean_r2[4:]) == pytest.approx(tree_scores, abs=0.05)
    assert list(actual.place) == ranks(-actual.mean_r2.round(9))
    assert_same_rows(OutputTable(spark, f"{tmp_path}/leaderboard").read(), actual)


def test_compares_families_with_shared_parameter_grid(spark, tables, caplog):
    actual = sort_by_candidate_no(
        comparison.compare_models_shared_params(spark, tables.folder)
    )
    penalties = (0.0, 0.5, 1.0)
    assert list(actual.candidate) == [
        f"{family}[{p}]" for family in ("linear", "glm") for p in penalties
    ] + ["tree[]"]
    linear_scores = [
        cv_score(tables.train, 3, "rmse", linear, penalty) for penalty in penalties
    ]
    assert list(actual.mean_rmse[:6]) == pytest.approx(linear_scores * 2, rel=1e-9)
    assert actual.mean_rmse.iloc[6] == pytest.approx(
        cv_score(tables.train, 3, "rmse", tree), rel=0.05
    )
    assert list(actual.place) == ranks(actual.mean_rmse.round(6))
    assert "The tree family has no parameter 'penalty'" in caplog.text


def test_best_elastic_net_model_is_refitted_and_saved(spark, tables, tmp_path):
    actual = comparison.cv_penalty_leaderboard(
        spark, tables.folder, output_dir=str(tmp_path)
    ).collect()
    assert len({row[:2] for row in actual}) == 12
    for penalty, l1_share, mean_rmse, _ in actual:
        assert mean_rmse == pytest.approx(
            cv_score(tables.train, 3, "rmse", linear, penalty, l1_share)
        )
    ranking = sorted(actual, key=lambda row: (row.mean_rmse, row.penalty, row.l1_share))
    assert [row.place for row in ranking] == list(range(1, 13))
    saved_coefficients = load_model(spark, f"{tmp_path}/model").coefficients()
    assert_same_rows(
        saved_coefficients.items(), linear(tables.train, *ranking[0][:2]).terms(), 1e-5
    )


def test_comparison_supports_arbitrary_regressor_classes(spark, made_up):
    families = [
        (IsotonicRegression, {"featureIndex": [FEATURES.index("beds")]}),
        (LinearRegression, {"regParam": [5.0], "solver": ["normal"]}),
        (DecisionTreeRegressor, {"max_depth": [1, 2]}),
    ]
    actual = sort_by_candidate_no(
        comparison.compare_any_regressors(
            spark, made_up.folder, families=families, metric="mae"
        )
    )
    tree_scores = [
        cv_score(made_up.train, 2, "mae", tree, max_depth=depth) for depth in (1, 2)
    ]
    assert list(actual.mean_mae[1:]) == pytest.approx(
        [cv_score(made_up.train, 2, "mae", linear, 5.0), *tree_scores]
    )
    assert list(actual.place) == ranks(actual.mean_mae)
    assert list(actual.test_mae.dropna()) == pytest.approx(
        [scores(linear(made_up.train, 5.0), made_up.test)["mae"]]
    )


def test_best_linear_model_summary_predictions_and_bins_match_reference(spark, made_up):
    penalties = {"linear[0.5]": 0.0, "glm[0.5]": 0.5, "glm[1.0]": 1.0}
    best_candidate = max(
        penalties,
        key=lambda name: cv_score(made_up.train, 2, "r2", linear, penalties[name]),
    )
    model = linear(made_up.train, penalties[best_candidate])
    test_df = made_up.test

    summary = [
        (term, best_candidate, coefficient, len(made_up.train))
        for term, coefficient in model.terms()
    ]
    assert_same_rows(comparison.best_model_summary(spark, made_up.folder), summary)
    scored_df = test_df[[*LISTING_KEY, "price"]].assign(
        candidate=best_candidate, prediction=model(test_df)
    )
    assert_same_rows(
        comparison.best_model_test_scores(spark, made_up.folder), scored_df
    )
    bin_counts = Counter(
        zip(
            (scored_df.price // 25).astype(int),
            (scored_df.prediction // 25).astype(int),
        )
    )
    expected = [
        (best_candidate, *bin_key, n_pairs) for bin_key, n_pairs in bin_counts.items()
    ]
    assert_same_rows(comparison.best_model_chart_bins(spark, made_up.folder), expected)


def test_best_tree_model_has_predictions_but_no_coefficients(spark, tmp_path, caplog):
    rows = [
        listing(i, beds=str(i % 3), price="$500.00" if i % 3 == 1 else "$50.00")
        for i in range(300)
    ]
    tables = Tables.create(tmp_path, listings=rows)
    summary = [
        (term, "tree[0.01]", None, len(tables.train))
        for term in (*FEATURES, "intercept")
    ]
    assert_same_rows(comparison.best_model_summary(spark, tables.folder), summary)
    assert "has no coefficients" in caplog.text
    scored_df = comparison.best_model_test_scores(spark, tables.folder).select(
        "listing_id", "prediction"
    )
    assert_same_rows(scored_df, tables.test[["listing_id", "price"]])


@pytest.mark.parametrize(
    "candidate",
    [
        Candidate(GLM, {"penalty": 1.0}),
        Candidate(TREE, {"max_depth": 2}),
        Candidate(FOREST, {"numTrees": 2, "max_depth": 2}),
        Candidate(LINEAR, {"penalty": 1.0}, "price ~ beds * bedrooms + room_type"),
    ],
    ids=lambda candidate: candidate.family.name,
)
def test_save_and_load_preserves_predictions(spark, made_up, tmp_path, candidate):
    df = model_rows(spark, made_up.folder)
    model = search(df, [candidate]).model
    save_model(spark, model, str(tmp_path))
    test_df = filter_test_rows(df).select(*LISTING_KEY, "room_type", *FEATURES)
    assert_same_rows(
        load_model(spark, str(tmp_path)).transform(test_df),
        model.transform(test_df),
        tolerance=0,
    )


def test_search_rejects_invalid_arguments(spark, made_up):
    df = model_rows(spark, made_up.folder)
    with pytest.raises(ValueError, match="Unknown metric"):
        search(df, build_grid(GLM), metric="accuracy")
    with pytest.raises(ValueError, match="finite penalty"):
        search(df, build_grid(GLM, {"penalty": [-1.0]}))
    with pytest.raises(ValueError, match="must explain 'price'"):
        search(df, build_grid(GLM, formula="beds ~ bedrooms"))
