"""Test individual models against brute-force fits, optimality conditions and MLlib."""

from itertools import combinations, product

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression

from nightrate.columns import FEATURES, LISTING_KEY, MODEL_COLUMNS
from nightrate.models.linear import ConvergenceError, solve
from nightrate.models.mllib import fit_regressor
from nightrate.models.moments import total_moments
from nightrate.models.newton import fit_huber
from nightrate.operators.splitting import filter_train_rows
from nightrate.plans import fits
from nightrate.plans.inputs import model_rows
from nightrate.session import create_small_dataframe
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.made_up import listing
from tests.support.tables import Tables


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    """Create listings with a constant feature, two identical features, extreme feature values and price outliers."""
    rows = [listing(i, minimum_nights="0.1") for i in range(300)]
    rows += [
        listing(i, minimum_nights="0.1", maximum_nights="2147483647")
        for i in range(300, 310)
    ]
    rows += [
        listing(i, minimum_nights="0.1", price="$899,999,999.00")
        for i in range(310, 314)
    ]
    return Tables.create(
        tmp_path_factory.mktemp("awkward"),
        listings=[row | {"beds": row["bedrooms"]} for row in rows],
    )


@pytest.fixture(params=["made_up", "sample", "awkward"])
def hard_tables(request):
    return request.getfixturevalue(request.param)


def test_least_squares_matches_brute_force(spark, hard_tables):
    assert_same_rows(
        fits.fit_linear(spark, hard_tables.folder),
        brute_force.linear(hard_tables.train).terms(),
    )


def test_ridge_matches_brute_force(spark, tables):
    models = {
        penalty: brute_force.linear(tables.train, penalty) for penalty in (0.5, 1.0)
    }
    expected = [
        (penalty, *term) for penalty, model in models.items() for term in model.terms()
    ]
    assert_same_rows(fits.fit_glm_ridge(spark, tables.folder), expected)


def test_elastic_net_converges_to_minimum(spark, hard_tables):
    train = hard_tables.train
    reports = (
        fits.fit_elastic_net(spark, hard_tables.folder)
        .toPandas()
        .groupby(["penalty", "l1_share"])
    )
    assert list(reports.groups) == list(product((0.5, 1, 5, 25), (0.5, 1)))
    for params, report in reports:
        objective = brute_force.objective(
            brute_force.Linear.reported(report), train, *params
        )
        assert report.objective.tolist() == pytest.approx([objective] * 16, rel=1e-9)
        assert objective == pytest.approx(
            brute_force.objective(brute_force.linear(train, *params), train, *params)
        )


def test_regularization_matches_mllib(spark, made_up):
    train_df = filter_train_rows(model_rows(spark, made_up.folder))
    moments = total_moments(train_df, MODEL_COLUMNS)
    regressors = {
        (20.0, 0.0): GeneralizedLinearRegression(regParam=20.0),
        (20.0, 0.5): LinearRegression(
            regParam=20.0, elasticNetParam=0.5, tol=1e-14, maxIter=1000
        ),
    }
    for params, regressor in regressors.items():
        expected = list(fit_regressor(train_df, regressor).coefficients().values())
        assert solve(moments, *params) == pytest.approx(expected, abs=1e-4)


def assert_zero_gradient(train, pseudo_residuals):
    """Assert that the gradient is zero for the intercept and every feature, as at the minimum of a convex loss."""
    assert abs(pseudo_residuals.mean()) < 1e-5
    assert (
        np.abs(
            pseudo_residuals.to_numpy()
            @ brute_force.standardise_features(train)[0]
            / len(train)
        ).max()
        < 1e-5
    )


def test_gamma_converges_to_minimum(spark, hard_tables):
    train = hard_tables.train
    report = fits.fit_glm_gamma(spark, hard_tables.folder).toPandas()
    ratio = train.price / np.exp(brute_force.Linear.reported(report)(train))
    assert report.mean_deviance.tolist() == pytest.approx(
        [2 * (ratio - 1 - np.log(ratio)).mean()] * 16, rel=1e-9
    )
    assert_zero_gradient(train, ratio - 1)


def test_huber_converges_to_minimum(spark, hard_tables):
    train = hard_tables.train
    report = fits.fit_linear_huber(spark, hard_tables.folder).toPandas()
    scale = report.set_index("term").coefficient["scale"]
    z = (train.price - brute_force.Linear.reported(report)(train)) / scale
    loss = np.where(z.abs() < 1.35, z**2, 2.7 * z.abs() - 1.35**2)
    assert report.objective.tolist() == pytest.approx(
        [(scale + scale * loss).mean() / 2] * 17, rel=1e-9
    )
    assert_zero_gradient(train, z.clip(-1.35, 1.35))
    assert (z.clip(-1.35, 1.35) ** 2).mean() == pytest.approx(1, abs=1e-4)


def test_huber_converges_when_two_thirds_of_rows_are_duplicates(spark, caplog):
    """The optimal scale is zero, giving the least absolute deviations line, which passes through two of the points."""
    rng = np.random.default_rng(0)
    x = rng.uniform(1, 9, 60)
    points = np.column_stack([x, 40 * x + rng.exponential(50, len(x))])
    rows = np.vstack([points, [points[0]] * 120])
    lines = (np.polyfit(*zip(*pair), 1) for pair in combinations(points, 2))
    min_mae = min(
        np.abs(rows[:, 1] - np.polyval(line, rows[:, 0])).mean() for line in lines
    )
    fit = fit_huber(
        create_small_dataframe(spark, rows.tolist(), "x double, price double").coalesce(
            1
        ),
        ["x"],
    )
    assert fit.objective == pytest.approx(1.35 * min_mae, rel=1e-7)
    assert "still improving" not in caplog.text


def test_fits_one_model_per_market(spark, tables):
    expected = [
        (rows.market.iloc[0], *term, len(rows))
        for _, rows in tables.train.groupby("market", dropna=False)
        for term in brute_force.linear(rows, 0.5).terms()
    ]
    assert_same_rows(fits.fit_per_market(spark, tables.folder), expected)


def test_constant_price_yields_intercept_only_model(spark, tmp_path):
    folder = Tables.create(
        tmp_path, listings=[listing(i, price="$80.10") for i in range(60)]
    ).folder
    intercepts = {
        fits.fit_elastic_net: 80.1,
        fits.fit_linear_huber: 80.1,
        fits.fit_glm_gamma: np.log(80.1),
    }
    for job, intercept in intercepts.items():
        for *_, term, coefficient, loss in job(spark, folder).collect():
            assert (coefficient, loss) == pytest.approx(
                (intercept if term == "intercept" else 0, 0), abs=1e-9
            )


def test_tree_node_statistics_match_training_rows(spark, hard_tables):
    nodes = {
        node.node_id: node
        for node in fits.fit_tree(spark, hard_tables.folder).collect()
    }

    def squared_error(node_id, rows):
        node = nodes.pop(node_id)
        assert (node.n_rows, node.prediction) == (
            len(rows),
            pytest.approx(rows.price.mean(), rel=1e-9),
        )
        if node.feature is None:
            assert (node.threshold, node.gain) == (None, None)
            return len(rows) * rows.price.var(ddof=0)
        left = rows[rows[node.feature] <= node.threshold]
        right = rows[rows[node.feature] > node.threshold]
        child_variance = sum(
            len(child) / len(rows) * child.price.var(ddof=0) for child in (left, right)
        )
        assert node.gain == pytest.approx(rows.price.var(ddof=0) - child_variance)
        assert node.gain >= 0.01 and node_id < 32
        return squared_error(2 * node_id, left) + squared_error(2 * node_id + 1, right)

    train = hard_tables.train
    r2 = 1 - squared_error(1, train) / len(train) / train.price.var(ddof=0)
    assert not nodes
    assert r2 >= brute_force.scores(brute_force.tree(train, 0.01), train)["r2"] - 0.01


def test_feature_importances_match_reported_tree(spark, made_up):
    nodes = fits.fit_tree(spark, made_up.folder).toPandas()
    gain_shares = nodes.n_rows * nodes.gain / (nodes.n_rows * nodes.gain).sum()
    expected = [
        (name, (nodes.feature == name).sum(), gain_shares[nodes.feature == name].sum())
        for name in FEATURES
    ]
    assert_same_rows(fits.tree_feature_importance(spark, made_up.folder), expected)


@pytest.mark.parametrize("job", [fits.fit_forest, fits.fit_boosted_trees])
def test_ensembles_score_all_rows_with_r2_comparable_to_baseline_tree(
    spark, large_sample, job
):
    predictions = job(spark, large_sample.folder).toPandas()
    listings = large_sample.model_rows
    assert_same_rows(
        predictions.drop(columns="prediction"),
        listings[[*LISTING_KEY, "side", "price"]],
    )
    tree = brute_force.tree(large_sample.train, 0.01)
    for split, rows in predictions.groupby("side"):
        baseline_r2 = brute_force.scores(tree, listings[listings.side == split])["r2"]
        assert (
            brute_force.metrics(rows.label, rows.prediction)["r2"] >= baseline_r2 - 0.02
        )


def test_forest_trained_on_single_row_predicts_its_price(spark, tmp_path):
    tables = Tables.create(tmp_path, listings=[listing(1, price="$70.00")])
    assert len(tables.train) == 1
    assert_same_rows(
        fits.fit_forest(spark, tables.folder).select("prediction"), [(70.0,)]
    )


def test_forest_r2_is_comparable_to_baseline_tree_with_price_outliers(
    spark, awkward, tmp_path
):
    single_outlier = Tables.create(
        tmp_path,
        listings=[listing(1, price="$99,999.00"), *map(listing, range(2, 3000))],
    )
    for tables in (awkward, single_outlier):
        predictions = (
            fits.fit_forest(spark, tables.folder).where("side = 'train'").toPandas()
        )
        baseline_r2 = brute_force.scores(
            brute_force.tree(tables.train, 0.01), tables.train
        )["r2"]
        assert (
            brute_force.metrics(predictions.label, predictions.prediction)["r2"]
            >= baseline_r2 - 0.1
        )


# The monkeypatch target strings must match the constant names: linear._MOST_SWEEPS and newton._MOST_PASSES.
@pytest.mark.parametrize(
    ("job", "limit"),
    [
        (fits.fit_elastic_net, "linear._MOST_SWEEPS"),
        (fits.fit_glm_gamma, "newton._MOST_PASSES"),
    ],
)
def test_raises_convergence_error_at_iteration_limit(
    spark, sample, monkeypatch, job, limit
):
    monkeypatch.setattr(f"nightrate.models.{limit}", 1)
    with pytest.raises(ConvergenceError):
        job(spark, sample.folder)
