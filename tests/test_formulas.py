"""Tests for formula-based feature encoding and model fitting."""

import logging
from hashlib import md5
from math import nan

import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from nightrate.columns import FEATURES, LISTING_KEY
from nightrate.models.formula import fit_formula, fit_formula_model
from nightrate.models.formula_moments import FormulaMoments
from nightrate.plans import formulas
from nightrate.plans.preparation_sql import parse_columns_sql
from nightrate.session import create_small_dataframe
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.made_up import listing
from tests.support.tables import Tables

CATEGORIES = ["room_type", "market", "neighbourhood"]
SCHEMA = "y double, x double, z double, kind string, same string"
ROWS = [
    (3.0, 1.0, 5.0, "b", "s"),
    (6.0, 2.0, 1.0, "b", "s"),
    (9.0, 3.0, 4.0, None, "s"),
    (12.0, 4.0, 2.0, "", "s"),
    (15.0, 5.0, 9.0, "a", "s"),
]


@pytest.mark.parametrize(
    ("formula", "terms"),
    [
        ("y ~ .", ["x", "z"]),
        ("x ~ .", ["z"]),
        ("y ~ x * z", ["x", "z", "x:z"]),
        ("y ~ (x + z)^2 - x", ["z", "x:z"]),
        ("y ~ x + kind + same", ["x", "kind[]", "kind[b]"]),
        ("y ~ x:kind", ["x:kind[]", "x:kind[b]", "x:kind[a]"]),
    ],
)
def test_formula_expands_to_expected_terms(spark, formula, terms):
    assert (
        list(
            fit_formula(
                create_small_dataframe(spark, ROWS, SCHEMA), formula, dot=["x", "z"]
            ).terms
        )
        == terms
    )


@pytest.mark.parametrize(
    ("formula", "complaint"),
    [
        ("y ~ w", "do not have"),
        ("kind ~ x", "is text"),
        ("y ~ x +", "not a valid formula"),
    ],
)
def test_rejects_invalid_formulas(spark, formula, complaint):
    with pytest.raises(ValueError, match=complaint):
        fit_formula(create_small_dataframe(spark, ROWS, SCHEMA), formula)


def test_model_without_intercept_scores_unlabelled_rows(spark):
    train = create_small_dataframe(
        spark, [*ROWS, (nan, 1.0, 1.0, "a", "s"), (4.0, None, 1.0, "a", "s")], SCHEMA
    )
    model = fit_formula_model(train, "y ~ x - 1", LinearRegression())
    assert model.coefficients() == {"x": pytest.approx(3), "intercept": 0}
    unlabelled_df = create_small_dataframe(spark, [(7.0,), (None,), (nan,)], "x double")
    assert_same_rows(
        model.transform(unlabelled_df), [(7.0, 21.0), (None, None), (nan, None)]
    )


def test_logs_default_formula(spark, empty, caplog):
    caplog.set_level(logging.INFO, "nightrate")
    formulas.formula_default_features(spark, empty.folder)
    assert f"price ~ {' + '.join(FEATURES)}\n" in caplog.text


def filter_listings(tables, condition):
    """Return parsed listings that have a valid price and match the condition, with their train/test assignment."""
    rows = tables.frame(
        f"SELECT * FROM ({parse_columns_sql('listings')}) WHERE price > 0 AND price < 900000000 AND {condition}"
    )
    buckets = [
        int(md5(str(listing_id).encode()).hexdigest()[:7], 16) % 100
        for listing_id in rows.listing_id
    ]
    return rows.assign(side=["train" if bucket < 70 else "test" for bucket in buckets])


def test_drops_rows_based_only_on_formula_columns(spark, sample):
    scored_df = formulas.fit_any_formula(
        spark, sample.folder, formula="price ~ accommodates + room_type + beds - beds"
    )
    assert (
        scored_df.count()
        == len(filter_listings(sample, "isfinite(accommodates)"))
        > len(sample.model_rows)
    )


def test_encodes_all_model_rows_regardless_of_formula(spark, made_up):
    def encode_features(formula):
        return formulas.formula_interaction_features(
            spark, made_up.folder, formula=formula
        )

    assert_same_rows(
        encode_features("price ~ . - bathrooms"), encode_features("price ~ .")
    )
    feature_vectors = [
        row.features
        for row in encode_features(
            "price ~ beds + bathrooms + beds:bathrooms"
        ).collect()
    ]
    assert len(feature_vectors) == len(made_up.model_rows)
    assert all(
        interaction == (None if baths is None else beds * baths)
        for beds, baths, interaction in feature_vectors
    )
    assert any(baths is None for _, baths, _ in feature_vectors)


def test_moment_based_scores_match_per_fold_fits(spark, made_up, monkeypatch, caplog):
    caplog.set_level(logging.INFO, "nightrate")
    moment_scores = formulas.compare_formulas(spark, made_up.folder)
    assert caplog.text.count("Using the formula") == 1
    monkeypatch.setattr(FormulaMoments, "can_serve", lambda train, formula: False)
    assert_same_rows(moment_scores, formulas.compare_formulas(spark, made_up.folder))


def test_formula_predictions_match_ridge_on_expanded_terms(spark, made_up):
    rows = filter_listings(
        made_up, "bedrooms > 0 AND isfinite(accommodates + beds + bedrooms)"
    )
    rows = rows.fillna({"room_type": ""}).assign(
        product=lambda df: df.beds * df.bedrooms
    )
    counts = rows.query("side == 'train'").room_type.value_counts()
    levels = sorted(counts.index, key=lambda level: (-counts[level], level))[:-1]
    rows = rows.assign(**{level: rows.room_type == level for level in levels})
    model = brute_force.linear(
        rows[rows.side == "train"], 0.5, features=["accommodates", "product", *levels]
    )
    expected = rows[[*LISTING_KEY, "side", "price"]].assign(prediction=model(rows))
    actual = formulas.fit_any_formula(
        spark,
        made_up.folder,
        formula="price ~ accommodates + beds:bedrooms + room_type",
    )
    assert_same_rows(actual, expected)


def test_market_and_room_type_improve_r2_over_baseline(spark, sample):
    held_out = (
        formulas.fit_any_formula(spark, sample.folder).where("side = 'test'").toPandas()
    )
    baseline = brute_force.scores(brute_force.linear(sample.train), sample.test)
    assert (
        brute_force.metrics(held_out.label, held_out.prediction)["r2"] > baseline["r2"]
    )


def test_formulas_are_ranked_by_cross_validation(spark, made_up):
    train = made_up.train.assign(product=lambda df: df.beds * df.bedrooms)
    ranked_formulas = {
        "price ~ . + beds:bedrooms": [*FEATURES, "product"],
        "price ~ .": FEATURES,
        "price ~ beds": ["beds"],
    }
    expected = [
        (
            formula,
            brute_force.cv_score(
                train, 2, "r2", brute_force.linear, 0.5, features=features
            ),
            rank,
        )
        for rank, (formula, features) in enumerate(ranked_formulas.items(), start=1)
    ]
    assert_same_rows(
        formulas.compare_formulas(
            spark, made_up.folder, formulas=sorted(ranked_formulas)
        ),
        expected,
    )


def reference_wide_ridge(train):
    indicators = pd.get_dummies(train[CATEGORIES].fillna(""), prefix_sep="=")
    rows = train.join(indicators)
    model = brute_force.linear(rows, 1.0, features=[*FEATURES, *indicators.columns])
    objective = (
        brute_force.objective(model, rows, 1.0) if train.price.nunique() > 1 else 0.0
    )
    return [
        (*name.partition("=")[::2], coefficient, objective)
        for name, coefficient in model.terms()
    ]


def test_neighbourhood_model_matches_reference(spark, tables):
    assert_same_rows(
        formulas.fit_neighbourhood_formula(spark, tables.folder),
        reference_wide_ridge(tables.train),
        1e-6,
    )


@pytest.mark.parametrize(
    "cells",
    [{"price": "$80.00"}, {"neighbourhood": None}, {"market": "m", "beds": "2"}],
)
def test_neighbourhood_model_handles_constant_columns(spark, tmp_path, cells):
    tables = Tables.create(tmp_path, listings=[listing(i, **cells) for i in range(80)])
    assert_same_rows(
        formulas.fit_neighbourhood_formula(spark, tables.folder),
        reference_wide_ridge(tables.train),
        1e-6,
    )


def test_neighbourhood_model_handles_high_cardinality_market_column(spark, tmp_path):
    locations = [
        {
            "market": f"m{i % 1800}",
            "neighbourhood": f"n{i % 1800 // 9}" if i % 7 else "",
        }
        for i in range(5400)
    ]
    train = (
        tables := Tables.create(
            tmp_path,
            listings=[listing(i, **location) for i, location in enumerate(locations)],
        )
    ).train
    assert train.market.nunique() > 1500
    actual = formulas.fit_neighbourhood_formula(spark, tables.folder).collect()
    weights = pd.Series(
        {
            f"{term}={level}" if term in CATEGORIES else term: value
            for term, level, value, _ in actual
        }
    )
    indicators = pd.get_dummies(train[CATEGORIES].fillna(""), prefix_sep="=")
    design = train.join(indicators).assign(intercept=1)[weights.index].astype(float)
    l2_penalty = ((weights * design.std(ddof=0)) ** 2).sum() / train.price.std(ddof=0)
    recomputed_objective = (
        ((train.price - design @ weights) ** 2).mean() + l2_penalty
    ) / 2
    assert [actual[0].objective, reference_wide_ridge(train)[0][-1]] == pytest.approx(
        [recomputed_objective] * 2, rel=1e-9
    )
