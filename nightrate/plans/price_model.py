"""End-to-end regression job: ingest downloaded CSV files, rank candidate models, and evaluate and save the best."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nightrate.columns import FEATURES, MODEL_COLUMNS
from nightrate.models.candidates import ParameterLists, build_standard_candidates
from nightrate.models.formula import default_formula
from nightrate.models.scoring import Model, metric_name, score
from nightrate.models.search import search
from nightrate.models.store import load_model, save_search
from nightrate.operators.cleaning import ParseOptions, filter_finite_rows, parse_columns
from nightrate.operators.listing_files import (
    validate_and_quarantine_files,
    load_prepared,
    read_valid_records,
)
from nightrate.operators.splitting import (
    hash_split,
    filter_test_rows,
    limit_rows_per_split,
)
from nightrate.plans.inputs import resolve_input_files
from nightrate.session import checkpoint_dataframe, resolve_work_folder
from nightrate.sources.outputs import OutputTable

log = logging.getLogger(__name__)

_SCORE_COLUMNS = ("file_id", "listing_id", "label", "prediction")


class PriceModelRun(NamedTuple):
    """The leaderboard with row counts and the best model's test score, and that model for scoring new data."""

    report: DataFrame
    model: Model | None


def run_price_model(
    files: DataFrame,
    output_dir: str | None = None,
    *,
    params: ParameterLists | None = None,
    formula: str | None = None,
    folds: int = 2,
    metric: str = "r2",
    limit: int | None = None,
    readings: ParseOptions = ParseOptions(),
    id_column: str = "listing_id",
) -> PriceModelRun:
    """Prepare the given CSV files, compare the candidates on the training set, and test the refitted best model.

    `params` overrides the default hyperparameter grids of all three model families, `formula` overrides the default
    additive formula, and `limit` caps the rows per split for a trial run. Writes the `prepared`, `quarantine`,
    `leaderboard`, `coefficients` and `test_scores` tables to `output_dir`, and saves the best model there as `model`.
    """
    spark = files.sparkSession
    metric = metric_name(metric)
    candidates = build_standard_candidates(params, formula)
    work_dir = resolve_work_folder(spark, output_dir)
    split_df = hash_split(
        filter_finite_rows(load_prepared(files, work_dir, readings, id_column))
    )
    if limit:
        split_df = checkpoint_dataframe(limit_rows_per_split(split_df, limit))

    log.info("Using the formula %s", formula or default_formula(MODEL_COLUMNS))
    result = search(split_df, candidates, folds, metric)
    save_search(spark, result, work_dir)
    OutputTable(spark, f"{work_dir}/coefficients").replace(
        result.summary(spark).coalesce(1)
    )

    scored_df = score(result.model, filter_test_rows(split_df)).select(*_SCORE_COLUMNS)
    test_scores = OutputTable(spark, f"{work_dir}/test_scores").replace(scored_df)
    log.info("Wrote the results to %s.", work_dir)
    return PriceModelRun(result.report(test_scores), result.model)


def price_model_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Land the downloads in `listing_files`, pass them to `run_price_model`, and return its report."""
    return run_price_model(
        resolve_input_files(spark, data_dir), output_dir, **options
    ).report


def score_files(
    files: DataFrame,
    model_dir: str,
    output_dir: str | None = None,
    *,
    readings: ParseOptions = ParseOptions(),
    id_column: str = "listing_id",
) -> DataFrame:
    """Score every record in the valid files with a saved model, and write the `scores` table.

    Only the feature columns are required. No records are dropped: a missing price gives a null `label`, and a missing
    feature gives a null `prediction`.
    """
    spark = files.sparkSession
    model = load_model(spark, model_dir)
    work_dir = resolve_work_folder(spark, output_dir)
    records = read_valid_records(
        validate_and_quarantine_files(files, work_dir, FEATURES, id_column)
    )
    scored_df = score(model, parse_columns(records, readings=readings)).select(
        *_SCORE_COLUMNS
    )
    return OutputTable(spark, f"{work_dir}/scores").replace(scored_df)
