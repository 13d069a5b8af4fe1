"""Hyperparameter tuning jobs for the grids stored in `tuning_grids`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from nightrate.models.resumable import run_resumable_search
from nightrate.operators.grids import expand_grids, find_ignored_entries
from nightrate.plans.inputs import model_rows
from nightrate.session import checkpoint_dataframe, resolve_work_folder
from nightrate.sources.tables import read_table

log = logging.getLogger(__name__)


def expand_tuning_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each stored grid into its candidates so they can be reviewed before running the search.

    Returns one row per grid, model family and parameter combination, with a validity flag. Entries with an unknown
    family or parameter are skipped with a warning.
    """
    entries = read_table(spark, data_dir, "tuning_grids")
    for entry in find_ignored_entries(entries).toLocalIterator():
        log.warning(
            "Entry %d of grid %r (family %r, parameter %r) names an unknown %s.", *entry
        )
    return expand_grids(entries)


def cv_stored_grids(
    spark: SparkSession, data_dir: str, *, folds: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the candidates from `expand_tuning_grids` and rank them by mean r2 within each grid.

    Invalid candidates are logged and not scored. Scores are written to the `scores` table as they complete, so
    rerunning with the same `output_dir` resumes the search.
    """
    candidates = checkpoint_dataframe(expand_tuning_grids(spark, data_dir))
    return run_resumable_search(
        model_rows(spark, data_dir),
        candidates,
        f"{resolve_work_folder(spark, output_dir)}/scores",
        folds,
    )
