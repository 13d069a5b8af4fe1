"""Jobs that build features and fit models from R-style formulas."""

from collections.abc import Sequence
from math import inf

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import LISTING_KEY, MODEL_COLUMNS, NUMERIC_COLUMNS
from nightrate.functions.missing import is_finite
from nightrate.models.candidates import LINEAR, Candidate
from nightrate.models.formula import (
    default_formula,
    fit_formula,
    fit_formula_model,
    parse_formula,
)
from nightrate.models.scoring import score
from nightrate.models.search import get_required_columns, search
from nightrate.models.store import save_model
from nightrate.models.wide import fit_wide_ridge
from nightrate.operators.cleaning import prepare, parse_columns
from nightrate.operators.splitting import filter_train_rows
from nightrate.plans.inputs import model_rows
from nightrate.session import create_small_dataframe, resolve_work_folder
from nightrate.sources.tables import read_table

INTERACTION_FORMULA = (
    "price ~ . - availability_60 - availability_90 + (accommodates + bedrooms + beds)^2"
)
CATEGORY_FORMULA = "price ~ accommodates + room_type + property_type"
MARKET_FORMULA = "price ~ . + accommodates:bathrooms_text + review_scores_location + room_type + market"

# A small ridge penalty keeps the coefficients of rare category levels identifiable.
_WEAK_RIDGE_PENALTY = 0.5


def _encode_feature_arrays(
    df: DataFrame, train_df: DataFrame, formula: str
) -> DataFrame:
    encoder = fit_formula(train_df, formula)
    # MLlib rejects null and NaN when assembling vectors, so infinity is used as a sentinel for missing values.
    encoded_df = encoder.transform(
        df.select(*LISTING_KEY, *encoder.columns), missing_as=inf
    )
    label = F.col(encoder.columns[0]).cast("double").alias("label")
    return encoded_df.select(
        *LISTING_KEY, label, vector_to_array("features").alias("features")
    )


def _encode_model_rows(spark: SparkSession, data_dir: str, formula: str) -> DataFrame:
    """Encode all model input rows. A feature is null if it depends on a missing value in an extra numeric column."""
    extra_columns = [
        name
        for name in parse_formula(formula).columns
        if name in NUMERIC_COLUMNS and name not in MODEL_COLUMNS
    ]
    df = parse_columns(model_rows(spark, data_dir), extra_columns)
    features = (
        F.transform("features", lambda value: F.when(is_finite(value), value))
        if extra_columns
        else F.col("features")
    )
    return _encode_feature_arrays(df, filter_train_rows(df), formula).withColumn(
        "features", features
    )


def formula_default_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the prepared rows with the default formula, which regresses price on all other model columns.

    Returns one row per prepared row, with its `label` and `features` array. The formula is logged.
    """
    df = prepare(
        read_table(spark, data_dir, "listings").select(*LISTING_KEY, *MODEL_COLUMNS)
    )
    return _encode_feature_arrays(
        df, df, default_formula(df.drop(*LISTING_KEY).columns)
    )


def formula_interaction_features(
    spark: SparkSession, data_dir: str, *, formula: str = INTERACTION_FORMULA
) -> DataFrame:
    """Encode features with a formula. The default drops two features and adds pairwise interactions of three others.

    Returns one row per model input row, with its `label` and a `features` array in formula term order.
    """
    return _encode_model_rows(spark, data_dir, formula)


def formula_category_features(
    spark: SparkSession, data_dir: str, *, formula: str = CATEGORY_FORMULA
) -> DataFrame:
    """Encode the model input rows with a formula, one-hot encoding its categorical columns.

    Levels are learned from the training set only and ordered by descending frequency. The least frequent level and
    any level unseen in training are encoded as all zeros.
    """
    return _encode_model_rows(spark, data_dir, formula)


def fit_any_formula(
    spark: SparkSession,
    data_dir: str,
    *,
    formula: str = MARKET_FORMULA,
    regressor: Estimator | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a formula over any numeric and categorical columns on the training set, and score both splits.

    A listing is included if the numeric values the formula uses are finite and pass the cleaning rules; other columns
    are ignored. Defaults to ridge with a small penalty. If `output_dir` is set, the model is saved there as `model`.
    """
    parsed_formula = parse_formula(formula)
    df = model_rows(spark, data_dir, parsed_formula.columns)
    model = fit_formula_model(
        filter_train_rows(df),
        formula,
        regressor or LinearRegression(regParam=_WEAK_RIDGE_PENALTY),
    )
    if output_dir:
        save_model(spark, model, f"{resolve_work_folder(spark, output_dir)}/model")
    return score(model, df, parsed_formula.label).select(
        *LISTING_KEY, "side", "label", "prediction"
    )


def compare_formulas(
    spark: SparkSession,
    data_dir: str,
    *,
    formulas: Sequence[str] = (INTERACTION_FORMULA, CATEGORY_FORMULA, MARKET_FORMULA),
    folds: int = 2,
    metric: str = "r2",
    output_dir: str | None = None,
) -> DataFrame:
    """Rank price formulas by cross-validating a weakly regularized ridge model for each on the same rows.

    Only listings with values in all numeric columns used by any formula are included. If `output_dir` is set, the
    refitted best model is saved there as `model`.
    """
    candidates = [
        Candidate(LINEAR, {"penalty": _WEAK_RIDGE_PENALTY}, formula)
        for formula in formulas
    ]
    result = search(
        model_rows(spark, data_dir, get_required_columns(candidates)),
        candidates,
        folds,
        metric,
    )
    if output_dir:
        save_model(
            spark, result.model, f"{resolve_work_folder(spark, output_dir)}/model"
        )
    schema = f"formula string, mean_{result.metric} double, place int"
    return create_small_dataframe(
        spark, zip(formulas, result.scores, result.places), schema
    )


def fit_neighbourhood_formula(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Estimate location effects on price with a ridge model that one-hot encodes room type, market and neighbourhood.

    Returns one row per coefficient, with the final `objective` value. For an indicator, `term` is the column name and
    `level_text` is the category level.
    """
    return fit_wide_ridge(
        filter_train_rows(model_rows(spark, data_dir)),
        ["room_type", "market"],
        "neighbourhood",
        penalty,
    )
