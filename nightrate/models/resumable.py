"""Hyperparameter search over stored candidates that checkpoints its scores and resumes after an interruption."""

import logging
from itertools import batched, groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from nightrate.models.candidates import FAMILIES, Candidate
from nightrate.models.scoring import mean_score
from nightrate.models.validation import CrossValidation, select_cv_train_rows, work_key
from nightrate.operators.grids import GRID_FAMILIES, GRID_PARAMETERS
from nightrate.session import cached, create_small_dataframe
from nightrate.sources.outputs import OutputTable

log = logging.getLogger(__name__)

_SETTING_FIELDS = ("model_family", *GRID_PARAMETERS)
_SETTING_TYPE = (
    "struct<model_family: string, "
    + ", ".join(f"{name}: double" for name in GRID_PARAMETERS)
    + ">"
)
_SCORES_SCHEMA = f"train_rows string, setting {_SETTING_TYPE}, mean_r2 double"


def run_resumable_search(
    split_df: DataFrame,
    candidates_df: DataFrame,
    results_path: str,
    n_folds: int = 2,
    scores_per_commit: int = 256,
) -> DataFrame:
    """Score `expand_grids` candidates by mean r2 on a hash split's training rows, and rank them within each grid.

    Scores are keyed by hyperparameter setting, so a setting shared by several grids is fitted only once. They are
    also keyed by a fingerprint of the training rows and folds, so scores from different data are never reused.
    """
    results_table = OutputTable(split_df.sparkSession, results_path, _SCORES_SCHEMA)
    candidates_df = candidates_df.withColumn("setting", F.struct(*_SETTING_FIELDS))
    for invalid in candidates_df.filter(~F.col("is_valid")).toLocalIterator():
        log.warning(
            "Candidate %d of grid %r is invalid: %s",
            invalid.candidate_no,
            invalid.grid_name,
            invalid.setting,
        )

    with cached(select_cv_train_rows(split_df, n_folds)) as train_df:
        fingerprint = _fingerprint(train_df, n_folds)

        def read_saved_scores() -> DataFrame:
            return results_table.read().filter(F.col("train_rows") == fingerprint)

        pending_df = (
            candidates_df.filter("is_valid")
            .select("setting")
            .distinct()
            .join(read_saved_scores(), "setting", "left_anti")
        )
        # Run least squares first, then shallow trees together, then each deep tree. An interruption loses one batch.
        settings = (
            row.setting
            for row in pending_df.orderBy("setting.max_depth").toLocalIterator()
        )
        cv = None
        for _, setting_group in groupby(
            settings, lambda setting: work_key(_build_candidate(setting))
        ):
            for batch in batched(setting_group, scores_per_commit):
                cv = cv or CrossValidation(train_df, n_folds)
                metrics = cv.fold_metrics(
                    [_build_candidate(setting) for setting in batch], ["r2"]
                )
                mean_scores = [mean_score(per_fold, "r2") for per_fold in metrics]
                score_rows = [
                    (fingerprint, setting.asDict(), mean_r2)
                    for setting, mean_r2 in zip(batch, mean_scores)
                ]
                results_table.append(
                    create_small_dataframe(
                        split_df.sparkSession, score_rows, _SCORES_SCHEMA
                    ).coalesce(1)
                )

    rank_window = Window.partitionBy("grid_name").orderBy(
        F.round("mean_r2", 9).desc_nulls_last(), "candidate_no"
    )
    rank = F.when(F.isnotnull("mean_r2"), F.row_number().over(rank_window)).alias(
        "place"
    )
    return candidates_df.join(read_saved_scores(), "setting", "left").select(
        "grid_name", "candidate_no", "model_family", "mean_r2", rank
    )


def _build_candidate(setting: Row) -> Candidate:
    params = {name: setting[name] for name in GRID_FAMILIES[setting.model_family]}
    return Candidate(FAMILIES[setting.model_family], params)


def _fingerprint(train_df: DataFrame, n_folds: int) -> str:
    n_rows, digest = train_df.agg(
        F.count("*"), F.sum(F.xxhash64(*train_df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows} rows in {n_folds} folds, digest {digest}"
