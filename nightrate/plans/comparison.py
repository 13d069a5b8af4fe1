"""Jobs that compare model families by cross-validation and report on the best model."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from nightrate.columns import LISTING_KEY
from nightrate.models.candidates import (
    BOOSTED,
    FOREST,
    LINEAR,
    TREE,
    Candidate,
    Family,
    ParameterLists,
    build_grid,
    build_standard_candidates,
)
from nightrate.models.scoring import score
from nightrate.models.search import SearchResult, get_required_columns, search
from nightrate.models.store import save_search
from nightrate.operators.evaluation import count_pair_bins
from nightrate.operators.splitting import filter_test_rows
from nightrate.plans.inputs import model_rows
from nightrate.session import create_small_dataframe, resolve_work_folder
from nightrate.sources.outputs import OutputTable

_MIXED_FAMILIES = (
    (LINEAR, {"penalty": [0.5, 5.0], "l1_share": [0.0, 1.0]}),
    (TREE, {"max_depth": [3, 6]}),
    (FOREST, {"numTrees": [10]}),
    (BOOSTED, {"maxIter": [3]}),
)


def compare_listing_models(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[Candidate],
    *,
    output_dir: str | None = None,
    **search_options,
) -> SearchResult:
    """Run `search` on the listings, save the `leaderboard` and refitted `model`, and return the result with that model.

    The jobs below return only the leaderboard; use `load_model` to load their best model from `<output_dir>/model`.
    """
    result = search(
        model_rows(spark, data_dir, get_required_columns(candidates)),
        candidates,
        **search_options,
    )
    save_search(spark, result, resolve_work_folder(spark, output_dir))
    return result


def compare_price_models(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 2,
    metric: str = "r2",
    output_dir: str | None = None,
) -> DataFrame:
    """Compare linear, ridge and decision tree models for listing prices, with two candidates per family.

    Returns one row per candidate, with its mean cross-validation score on the training set and its rank (`place`).
    Both are null if the candidate cannot be scored on every fold.
    """
    candidates = build_standard_candidates()
    result = compare_listing_models(
        spark, data_dir, candidates, folds=folds, metric=metric, output_dir=output_dir
    )
    return result.leaderboard(spark)


def compare_models_shared_params(
    spark: SparkSession,
    data_dir: str,
    *,
    params: ParameterLists | None = None,
    folds: int = 3,
    metric: str = "rmse",
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the same three families as `compare_price_models`, using a shared parameter grid.

    Each family ignores unsupported parameters with a warning. The default grid only has three penalty values, so it
    produces a single, untuned tree candidate.
    """
    candidates = build_standard_candidates(params or {"penalty": [0.0, 0.5, 1.0]})
    result = compare_listing_models(
        spark, data_dir, candidates, folds=folds, metric=metric, output_dir=output_dir
    )
    return result.leaderboard(spark)


def compare_any_regressors(
    spark: SparkSession,
    data_dir: str,
    *,
    families: Sequence[
        tuple[Family | type[Estimator], ParameterLists]
    ] = _MIXED_FAMILIES,
    folds: int = 2,
    metric: str = "r2",
    output_dir: str | None = None,
) -> DataFrame:
    """Compare arbitrary MLlib regressors, each with its own parameter grid, and evaluate the refitted best model.

    Returns one row per candidate, with its mean score, rank (`place`) and the training and test row counts. The best
    candidate's row also includes its test score.
    """
    candidates = [
        candidate
        for family, param_grid in families
        for candidate in build_grid(family, param_grid)
    ]
    result = compare_listing_models(
        spark, data_dir, candidates, folds=folds, metric=metric, output_dir=output_dir
    )
    return result.report(
        score(result.model, filter_test_rows(model_rows(spark, data_dir)))
    )


def cv_penalty_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = (0.5, 1.0, 5.0, 25.0),
    l1_shares: Sequence[float] = (0.0, 0.5, 1.0),
    folds: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank all combinations of penalty and L1 ratio by cross-validated RMSE in a single scan.

    Returns one row per combination, ranked in `place`. Ties are broken by ascending penalty, then ascending L1 ratio.
    """
    candidates = build_grid(
        LINEAR, {"penalty": sorted(penalties), "l1_share": sorted(l1_shares)}
    )
    result = compare_listing_models(
        spark,
        data_dir,
        candidates,
        folds=folds,
        metric="rmse",
        precision=".17g",
        output_dir=output_dir,
    )
    rows = [
        (*candidate.params.values(), *score_and_rank)
        for candidate, *score_and_rank in zip(candidates, result.scores, result.places)
    ]
    return create_small_dataframe(
        spark, rows, "penalty double, l1_share double, mean_rmse double, place int"
    )


def best_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the best model from `compare_price_models`, refitted on the full training set.

    There is one row per feature and one for 'intercept'. For a tree, the coefficients are null and a warning is logged.
    """
    return search(model_rows(spark, data_dir), build_standard_candidates()).summary(
        spark
    )


def _score_test_rows_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    listings_df = model_rows(spark, data_dir)
    return search(listings_df, build_standard_candidates()).score(
        filter_test_rows(listings_df)
    )


def best_model_test_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with the best model from `compare_price_models` and write the `test_scores` table.

    Returns each test row's `label`, candidate name and `prediction`. The result is empty if no model was selected.
    """
    scored_df = _score_test_rows_with_best_model(spark, data_dir).select(
        *LISTING_KEY, "label", "candidate", "prediction"
    )
    return OutputTable(
        spark, f"{resolve_work_folder(spark, output_dir)}/test_scores"
    ).replace(scored_df)


def best_model_chart_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the best model's test predictions in 2D bins of width 25, for an actual vs. predicted price chart."""
    return count_pair_bins(
        _score_test_rows_with_best_model(spark, data_dir), ["candidate"]
    )
