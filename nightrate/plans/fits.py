"""Jobs that each fit one type of price model on the full training set. No model is fitted if that set is empty."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, LISTING_KEY, MODEL_COLUMNS
from nightrate.functions.literals import string_array
from nightrate.models.candidates import BOOSTED, FOREST, TREE, Candidate
from nightrate.models.linear import INTERCEPT, objective, solve
from nightrate.models.mllib import MllibModel, fit_regressor
from nightrate.models.moments import Moments, moments_by, total_moments
from nightrate.models.newton import fit_gamma, fit_huber
from nightrate.models.per_group import solve_per_group
from nightrate.models.scoring import score
from nightrate.models.tree import TreeModel
from nightrate.operators.splitting import filter_train_rows
from nightrate.plans.inputs import model_rows
from nightrate.session import cached, create_small_dataframe

_TERMS = (*FEATURES, INTERCEPT)
_COEFFICIENTS_SCHEMA = "term string, coefficient double"


def _load_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_train_rows(model_rows(spark, data_dir)).select(*MODEL_COLUMNS)


def _compute_train_moments(spark: SparkSession, data_dir: str) -> Moments | None:
    return total_moments(_load_train_rows(spark, data_dir), MODEL_COLUMNS)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ordinary least squares regression of nightly price on the features.

    Returns one row per feature and one for 'intercept', in the original units. A constant feature has coefficient 0.
    """
    moments = _compute_train_moments(spark, data_dir)
    return create_small_dataframe(
        spark, zip(_TERMS, solve(moments)) if moments else [], _COEFFICIENTS_SCHEMA
    )


def fit_glm_ridge(
    spark: SparkSession, data_dir: str, *, penalties: Sequence[float] = (0.5, 1.0)
) -> DataFrame:
    """Fit a Gaussian GLM with identity link for each ridge penalty, using a single scan of the data.

    Returns the same terms as `fit_linear` for each `penalty`. See `nightrate.models.linear` for the objective.
    """
    moments = _compute_train_moments(spark, data_dir)
    rows = [
        (penalty, *term)
        for penalty in penalties
        if moments
        for term in zip(_TERMS, solve(moments, penalty))
    ]
    return create_small_dataframe(
        spark, rows, f"penalty double, {_COEFFICIENTS_SCHEMA}"
    )


def fit_elastic_net(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = (0.5, 1.0, 5.0, 25.0),
    l1_shares: Sequence[float] = (0.5, 1.0),
) -> DataFrame:
    """Fit an elastic net for each combination of penalty and L1 ratio, showing how the L1 term zeroes coefficients.

    Returns the same terms as `fit_linear` for each combination, with its final `objective` value.
    """
    moments = _compute_train_moments(spark, data_dir)
    rows = []
    for params in product(penalties, l1_shares) if moments else []:
        weights = solve(moments, *params)
        rows += [
            (*params, *term, objective(weights, moments, *params))
            for term in zip(_TERMS, weights)
        ]
    return create_small_dataframe(
        spark,
        rows,
        f"penalty double, l1_share double, {_COEFFICIENTS_SCHEMA}, objective double",
    )


def fit_glm_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gamma GLM with log link, so that feature effects on price are multiplicative rather than additive.

    Returns the same terms as `fit_linear`, with coefficients for the log of the expected price, and the model's
    `mean_deviance`.
    """
    fit = fit_gamma(_load_train_rows(spark, data_dir))
    rows = (
        [(*term, fit.mean_deviance) for term in fit.log_model.coefficients().items()]
        if fit
        else []
    )
    return create_small_dataframe(
        spark, rows, f"{_COEFFICIENTS_SCHEMA}, mean_deviance double"
    )


def fit_linear_huber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model with Huber loss, which penalizes large residuals linearly for robustness to price outliers.

    Returns the same terms as `fit_linear` plus the fitted residual 'scale', each with the final `objective` value.
    """
    fit = fit_huber(_load_train_rows(spark, data_dir))
    terms = fit.model.coefficients() | {"scale": fit.scale} if fit else {}
    return create_small_dataframe(
        spark,
        [(*term, fit.objective) for term in terms.items()],
        f"{_COEFFICIENTS_SCHEMA}, objective double",
    )


def fit_per_market(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.5
) -> DataFrame:
    """Fit an independent ridge model for each market.

    Returns the same terms as `fit_linear` for each `market`, with its training row count. Null is its own group.
    """
    models = solve_per_group(
        moments_by(
            filter_train_rows(model_rows(spark, data_dir)), ["market"], MODEL_COLUMNS
        ),
        penalty,
    )
    terms = F.explode(F.map_from_arrays(string_array(_TERMS), "weights")).alias(
        "term", "coefficient"
    )
    return models.select("market", terms, "n_train")


def _fit_price_tree(
    spark: SparkSession, data_dir: str, min_gain: float, max_depth: int
) -> TreeModel:
    regressor = Candidate(
        TREE, {"min_gain": min_gain, "max_depth": max_depth}
    ).estimator()
    with cached(_load_train_rows(spark, data_dir)) as train_df:
        if not train_df.count():
            return TreeModel(FEATURES, {})
        # Prune because MLlib can mistake floating-point error for information gain when prices are very large.
        return TreeModel.from_mllib(fit_regressor(train_df, regressor)).pruned(
            min_gain, max_depth
        )


def fit_tree(
    spark: SparkSession, data_dir: str, *, min_gain: float = 0.01, max_depth: int = 5
) -> DataFrame:
    """Fit a regression tree and return one row per node, so that its split rules can be inspected.

    The root has `node_id` 1. Node i routes rows whose `feature` is at most `threshold` to node 2i, and the others to
    2i + 1. Each node has its row count and mean price. Non-leaf nodes also have a `gain`, the split's variance
    reduction.
    """
    nodes = _fit_price_tree(spark, data_dir, min_gain, max_depth).nodes
    rows = [
        (i, node.feature, node.threshold, node.n_rows, node.prediction, node.gain)
        for i, node in nodes.items()
    ]
    schema = "node_id int, feature string, threshold double, n_rows bigint, prediction double, gain double"
    return create_small_dataframe(spark, rows, schema)


def tree_feature_importance(
    spark: SparkSession, data_dir: str, *, min_gain: float = 0.01, max_depth: int = 5
) -> DataFrame:
    """Compute feature importances for the tree fitted by `fit_tree`.

    Returns one row per feature, with its split count and its fraction of the total reduction in squared error.
    """
    importances = _fit_price_tree(spark, data_dir, min_gain, max_depth).importances()
    rows = [(feature, *stats) for feature, stats in importances.items()]
    return create_small_dataframe(
        spark, rows, "feature string, n_splits int, importance double"
    )


def _score_all_rows(
    spark: SparkSession, data_dir: str, model: MllibModel | None
) -> DataFrame:
    scored_df = score(model, model_rows(spark, data_dir)).filter(
        F.lit(model is not None)
    )
    return scored_df.select(*LISTING_KEY, "side", "label", "prediction")


def fit_forest(
    spark: SparkSession, data_dir: str, *, n_trees: int = 20, max_depth: int = 5
) -> DataFrame:
    """Fit a random forest with feature subsampling and predict a price for every row.

    Bootstrapping is disabled because a resample would often omit the one extreme price that dominates the error.
    Returns one row per model input row, with its `side`, so that train and test accuracy can be measured separately.
    """
    regressor = Candidate(
        FOREST, {"numTrees": n_trees, "max_depth": max_depth}
    ).estimator(bootstrap=False)
    with cached(_load_train_rows(spark, data_dir)) as train_df:
        return _score_all_rows(
            spark,
            data_dir,
            fit_regressor(train_df, regressor) if train_df.count() else None,
        )


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    n_trees: int = 20,
    max_depth: int = 5,
    step_size: float = 0.1,
) -> DataFrame:
    """Fit gradient-boosted trees with squared error loss. Returns predictions in the same format as `fit_forest`."""
    regressor = Candidate(
        BOOSTED, {"maxIter": n_trees, "max_depth": max_depth, "stepSize": step_size}
    ).estimator()
    with cached(_load_train_rows(spark, data_dir)) as train_df:
        return _score_all_rows(
            spark,
            data_dir,
            fit_regressor(train_df, regressor) if train_df.count() else None,
        )
