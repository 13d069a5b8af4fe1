"""Jobs for CSV exports whose schema varies by source and may lack an id or price column.

Each job lands the CSV text in `listing_exports` as gzip files, or reads the files at `paths` instead. Invalid files
are recorded in the `quarantine` table.
"""

import logging
import uuid
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, MODEL_COLUMNS
from nightrate.functions.missing import is_finite
from nightrate.models.candidates import build_standard_candidates
from nightrate.models.scoring import Model, score
from nightrate.models.search import search
from nightrate.models.stages import NumericCellParser, ModelStage
from nightrate.models.store import save_search
from nightrate.operators.cleaning import filter_finite_rows, prepare
from nightrate.operators.listing_files import (
    validate_and_quarantine_files,
    read_valid_records,
)
from nightrate.operators.splitting import SEED, random_split, with_folds
from nightrate.plans.inputs import resolve_input_files, model_rows
from nightrate.session import checkpoint_dataframe, resolve_work_folder
from nightrate.sources.csv_files import Paths
from nightrate.sources.outputs import OutputTable

log = logging.getLogger(__name__)


class RandomSplitComparison(NamedTuple):
    """All rows with their split, fold and prediction, and the refitted best model for scoring new data."""

    scores: DataFrame
    model: Model | None


def compare_on_random_split(
    files: DataFrame,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
    folds: int = 2,
    metric: str = "r2",
) -> RandomSplitComparison:
    """Compare the standard candidates on the given files, randomly assigning each record a split and a fold.

    Assignments are determined by the seed and the record's position in its file. Writes the `quarantine`,
    `leaderboard` and `coefficients` tables to `output_dir`, and saves the best model there as `model`.
    """
    spark = files.sparkSession
    work_dir = resolve_work_folder(spark, output_dir)
    records = read_valid_records(
        validate_and_quarantine_files(files, work_dir, MODEL_COLUMNS),
        MODEL_COLUMNS,
        numbered=True,
    )
    split_df = random_split(
        checkpoint_dataframe(filter_finite_rows(prepare(records))),
        seed=seed,
        row_key=["file_id", "record_no"],
    )
    result = search(split_df, build_standard_candidates(), folds, metric)
    save_search(spark, result, work_dir)
    OutputTable(spark, f"{work_dir}/coefficients").replace(
        result.summary(spark).coalesce(1)
    )

    best_score = result.scores[result.places.index(1)] if result.winner else None
    scored_df = score(result.model, with_folds(split_df, folds)).select(
        "file_id",
        "label",
        F.array(*FEATURES).alias("features"),
        "side",
        "fold",
        F.lit(result.winner_name).cast("string").alias("candidate"),
        F.lit(best_score).cast("double").alias(f"mean_{result.metric}"),
        "prediction",
    )
    return RandomSplitComparison(scored_df, result.model)


def compare_models_without_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Paths = (),
    output_dir: str | None = None,
    seed: int = SEED,
    folds: int = 2,
    metric: str = "r2",
) -> DataFrame:
    """Select the best price model with `compare_on_random_split`, which does not require an id column.

    Returns one row per record that passes cleaning, with its `side` and `fold`, and the best model's name, mean score
    and `prediction`. The last three are null if no model was selected.
    """
    files = resolve_input_files(spark, data_dir, paths, "listing_exports")
    return compare_on_random_split(
        files, output_dir, seed=seed, folds=folds, metric=metric
    ).scores


def price_files_with_winner(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Paths = (),
    pipeline_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict a price for every record in files that have all feature columns, and write the `priced` table.

    Uses the `PipelineModel` in `pipeline_dir`. If none is given, the best model from `compare_price_models` is first
    saved as a pipeline. Returns one row per file and 1-based `record_no`. `n_missing` counts the missing or
    non-finite features; the prediction is null if there are any.
    """
    work_dir = resolve_work_folder(spark, output_dir)
    pipeline = PipelineModel.load(
        pipeline_dir or _save_best_model(spark, data_dir, work_dir)
    )
    candidate_name = next(
        (stage.name for stage in pipeline.stages if isinstance(stage, ModelStage)), None
    )
    files = validate_and_quarantine_files(
        resolve_input_files(spark, data_dir, paths, "listing_exports"),
        work_dir,
        FEATURES,
    )
    scored_df = pipeline.transform(
        read_valid_records(files, FEATURES, numbered=True)
    ).select(
        "file_id",
        "record_no",
        sum(
            F.when(is_finite(F.col(feature)), 0).otherwise(1) for feature in FEATURES
        ).alias("n_missing"),
        F.lit(candidate_name).cast("string").alias("candidate"),
        "prediction",
    )
    return OutputTable(spark, f"{work_dir}/priced").replace(scored_df)


def _save_best_model(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    """Save the best model as a pipeline in a new directory, since MLlib can only overwrite one by deleting it."""
    result = search(model_rows(spark, data_dir), build_standard_candidates())
    pipeline_dir = f"{work_dir}/pipeline-{uuid.uuid4().hex[:12]}"
    PipelineModel(
        [NumericCellParser(), ModelStage(result.model, result.winner_name)]
    ).save(pipeline_dir)
    log.info("Saved the pipeline with the winner to %s.", pipeline_dir)
    return pipeline_dir
