"""Cross-validate and rank candidates across model families, then refit the best one."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, LABEL
from nightrate.models.candidates import Candidate
from nightrate.models.formula import parse_formula
from nightrate.models.linear import INTERCEPT
from nightrate.models.scoring import (
    Model,
    best_position,
    mean_score,
    metric_name,
    places,
    score,
)
from nightrate.models.validation import CrossValidation, select_cv_train_rows
from nightrate.operators.evaluation import compute_grouped_metrics
from nightrate.session import cached, create_small_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchResult:
    """Mean scores and ranks in candidate order, plus the best candidate (if any) refitted on the full training set."""

    metric: str
    candidates: Sequence[Candidate]
    scores: Sequence[float | None]
    places: Sequence[int | None]
    n_train: int
    winner: Candidate | None
    model: Model | None

    @property
    def winner_name(self) -> str | None:
        """The best candidate's name, as shown on the leaderboard."""
        return self.winner.name if self.winner else None

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate with its number, name, mean score and rank."""
        entries = enumerate(zip(self.candidates, self.scores, self.places), start=1)
        rows = [
            (candidate_no, candidate.name, score, rank)
            for candidate_no, (candidate, score, rank) in entries
        ]
        return create_small_dataframe(
            spark,
            rows,
            f"candidate_no int, candidate string, mean_{self.metric} double, place int",
        )

    def report(self, test_predictions_df: DataFrame) -> DataFrame:
        """Return the leaderboard with train and test row counts and the best candidate's test metric."""
        test_metrics = compute_grouped_metrics(test_predictions_df).first()
        report_cols = {
            "n_train": F.lit(self.n_train).cast("bigint"),
            "n_test": F.lit(test_metrics.n_pairs + test_metrics.n_skipped).cast(
                "bigint"
            ),
            f"test_{self.metric}": F.when(
                F.col("place") == 1, F.lit(test_metrics[self.metric]).cast("double")
            ),
        }
        return self.leaderboard(test_predictions_df.sparkSession).withColumns(
            report_cols
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the best model's coefficient for each term. If it has none, log a warning and return nulls."""
        rows = []
        if self.winner:
            coefficients = self.model.coefficients()
            if coefficients is None:
                log.warning("The winner, %s, has no coefficients.", self.winner.name)
                coefficients = dict.fromkeys([*self.model.features, INTERCEPT])
            rows = [
                (term, self.winner.name, value, self.n_train)
                for term, value in coefficients.items()
            ]
        return create_small_dataframe(
            spark,
            rows,
            "term string, candidate string, coefficient double, n_train bigint",
        )

    def score(self, df: DataFrame, label: str = LABEL) -> DataFrame:
        """Add `label`, `prediction` and `candidate` columns for the best model. Return no rows if there is none."""
        scored_df = score(self.model, df, label).withColumn(
            "candidate", F.lit(self.winner_name or "")
        )
        return scored_df.filter(F.lit(self.winner is not None))


def search(
    split_df: DataFrame,
    candidates: Sequence[Candidate],
    folds: int = 2,
    metric: str = "r2",
    *,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    precision: str | None = None,
    parallelism: int = 4,
) -> SearchResult:
    """Cross-validate candidates on the training set of a hash or random split. Test rows are never read."""
    metric = metric_name(metric)
    train_df = select_cv_train_rows(
        split_df, folds, get_required_columns(candidates, features, label)
    )
    with (
        cached(train_df)
        if CrossValidation.reads_rows_again(candidates, [metric])
        else nullcontext()
    ):
        cv = CrossValidation(train_df, folds, features, label, parallelism)
        scores = [
            mean_score(fold_metrics, metric)
            for fold_metrics in cv.fold_metrics(candidates, [metric])
        ]
        best_index = best_position(scores, metric, precision)
        if best_index is None:
            best_candidate, model = None, None
            log.warning(
                "No candidate has a %s on every fold of the %d train rows.",
                metric,
                cv.n_rows,
            )
        else:
            best_candidate, model = candidates[best_index], cv.refit(
                candidates[best_index]
            )
            log.info(
                "%s wins with a mean %s of %g.",
                best_candidate.name,
                metric,
                scores[best_index],
            )
    ranks = places(scores, metric, precision)
    return SearchResult(
        metric, candidates, scores, ranks, cv.n_rows, best_candidate, model
    )


def get_required_columns(
    candidates: Sequence[Candidate],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> list[str]:
    """Return the label and every column used by any candidate, without duplicates."""
    columns = [label]
    for candidate in candidates:
        candidate_cols = (
            parse_formula(candidate.formula, features).columns
            if candidate.formula
            else [label, *features]
        )
        if candidate_cols[0] != label:
            raise ValueError(
                f"All candidates of a search must explain {label!r}, but {candidate.formula!r} does not."
            )
        columns += candidate_cols
    return list(dict.fromkeys(columns))
