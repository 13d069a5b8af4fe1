"""Run k-fold cross-validation for candidates from any model family.

Computation is shared between candidates where this does not affect the results:

* any number of least-squares candidates, with or without formulas, are evaluated from per-fold moments;
* trees that differ only in minimum gain and maximum depth are pruned from a single tree per fold;
* all other candidates are fitted in parallel with MLlib.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, LABEL, MODEL_COLUMNS
from nightrate.models.candidates import GLM, LINEAR, TREE, Candidate
from nightrate.models.formula import fit_formula_model, parse_formula
from nightrate.models.formula_moments import FormulaMoments
from nightrate.models.linear import (
    LinearModel,
    cross_validate_moments,
    solve,
    with_keyed_predictions,
)
from nightrate.models.mllib import fit_regressor
from nightrate.models.moments import Moments, collect_moments, merge_moments
from nightrate.models.scoring import Metrics, Model, best_position, evaluate, mean_score
from nightrate.models.tree import MAX_NODE_TABLE_DEPTH, TreeModel
from nightrate.operators.evaluation import compute_grouped_metrics
from nightrate.operators.splitting import filter_train_rows, with_folds

# Metrics keyed by (candidate index, validation fold).
_FoldScores = dict[tuple[int, int], Metrics]


def select_cv_train_rows(
    split_df: DataFrame, folds: int, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Filter to training rows, assign folds and select the columns that `CrossValidation` needs."""
    return with_folds(filter_train_rows(split_df), folds).select("fold", *columns)


def _get_regularization_params(candidate: Candidate) -> tuple[float, float] | None:
    """Return (penalty, L1 ratio) for a least-squares candidate without a formula, otherwise None."""
    params = candidate.settings
    penalty = params.pop("regParam", 0.0)
    l1_ratio = params.pop("elasticNetParam", 0.0)
    if (
        params
        or candidate.formula
        or candidate.family.regressor not in (LINEAR.regressor, GLM.regressor)
    ):
        return None
    if not (0 <= penalty < math.inf and 0 <= l1_ratio <= 1):
        raise ValueError(
            f"{candidate.name} needs a finite penalty of at least 0 and an l1_share from 0 to 1."
        )
    return penalty, l1_ratio


def _get_tree_params(candidate: Candidate) -> tuple[float, int] | None:
    """Return (minimum gain, maximum depth) for a shallow decision tree without a formula, otherwise None."""
    if candidate.formula or candidate.family.regressor is not TREE.regressor:
        return None
    min_gain = candidate.settings.get("minInfoGain", 0.0)
    max_depth = candidate.settings.get("maxDepth", 5)
    return (
        (min_gain, int(max_depth))
        if max_depth in range(MAX_NODE_TABLE_DEPTH + 1)
        else None
    )


def work_key(candidate: Candidate) -> str:
    """Return a grouping key. Candidates with the same key share one fit per fold or the same moments."""
    if _get_regularization_params(candidate):
        return "least squares"
    if _get_tree_params(candidate):
        return repr(
            sorted(
                (candidate.settings | {"minInfoGain": "any", "maxDepth": "any"}).items()
            )
        )
    return repr(candidate)


class CrossValidation:
    """Fits and evaluates candidates on training data with finite values and a `fold` column.

    The constructor scans the data once. Cache the DataFrame first if `reads_rows_again` returns True.
    """

    def __init__(
        self,
        train_df: DataFrame,
        folds: int,
        features: Sequence[str] = FEATURES,
        label: str = LABEL,
        parallelism: int = 4,
    ):
        self.train = train_df
        self.folds = range(folds)
        self.features = features
        self.label = label
        self.parallelism = parallelism
        # Some feature columns may be absent if every candidate uses a formula.
        available_features = [name for name in features if name in train_df.columns]
        self.moments: dict[int, Moments] = collect_moments(
            train_df, "fold", [label, *available_features]
        )

    @staticmethod
    def reads_rows_again(
        candidates: Sequence[Candidate], metrics: Sequence[str]
    ) -> bool:
        """Return whether evaluation needs further scans after the per-fold moments are collected."""
        return "mae" in metrics or not all(map(_get_regularization_params, candidates))

    @property
    def fold_sizes(self) -> list[int]:
        """The number of rows in each fold."""
        return [
            self.moments[fold].n if fold in self.moments else 0 for fold in self.folds
        ]

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.fold_sizes)

    def outside(self, held_out_fold: int) -> Moments | None:
        """Merge the moments of all folds except the held-out fold."""
        return merge_moments(
            self.moments.get(fold) for fold in self.folds if fold != held_out_fold
        )

    def linear_metrics(
        self,
        penalty: float = 0.0,
        l1_ratio: float = 0.0,
        features: Sequence[str] | None = None,
    ) -> list[Metrics]:
        """Return per-fold metrics (except mae) for a least-squares model without triggering a Spark job."""
        feature_indices = (
            None
            if features is None
            else [self.features.index(name) for name in features]
        )
        return cross_validate_moments(
            [self.moments.get(fold) for fold in self.folds],
            penalty,
            l1_ratio,
            feature_indices,
        )

    def forward_selection(
        self, min_improvement: float
    ) -> Iterator[tuple[str | None, float]]:
        """Yield (None, baseline mean r2), then (feature, new mean r2) for each greedily selected feature."""
        selected, remaining = [], list(self.features)
        current_score = mean_score(self.linear_metrics(features=selected), "r2")
        if current_score is None:
            return
        yield None, current_score
        while remaining:
            scores = [
                mean_score(self.linear_metrics(features=[*selected, name]), "r2")
                for name in remaining
            ]
            best_index = best_position(scores, "r2")
            if (
                best_index is None
                or scores[best_index] - current_score <= min_improvement
            ):
                return
            current_score = scores[best_index]
            selected.append(remaining.pop(best_index))
            yield selected[-1], current_score

    def fold_metrics(
        self, candidates: Sequence[Candidate], metrics: Sequence[str]
    ) -> list[list[Metrics]]:
        """Return at least the requested metrics per candidate and fold, or {} if a fold is empty or has every row."""
        linear_params = {
            i: reg_params
            for i, candidate in enumerate(candidates)
            if (reg_params := _get_regularization_params(candidate))
        }
        results = {}
        if len(self.moments) > 1:
            results = self._score_linear(linear_params, "mae" in metrics)
            if "mae" not in metrics:
                results |= self._score_linear_formulas(candidates)
            scored_indices = {i for i, _ in results}
            results |= self._score_others(
                {
                    i: candidate
                    for i, candidate in enumerate(candidates)
                    if i not in scored_indices
                }
            )
        return [
            [results.get((i, fold), {}) for fold in self.folds]
            for i in range(len(candidates))
        ]

    def refit(self, candidate: Candidate) -> Model:
        """Fit a candidate on the full training set, which must not be empty."""
        if reg_params := _get_regularization_params(candidate):
            return LinearModel(
                self.features,
                solve(merge_moments(map(self.moments.get, self.folds)), *reg_params),
            )
        return self._fit([candidate], self.train)[0]

    def _score_linear(
        self, reg_params: dict[int, tuple], with_mae: bool
    ) -> _FoldScores:
        if not (reg_params and with_mae):
            metrics_by_candidate = {
                i: self.linear_metrics(*params) for i, params in reg_params.items()
            }
            return {
                (i, fold): metrics_by_candidate[i][fold]
                for i in reg_params
                for fold in self.moments
            }
        weights = {
            fold: [solve(self.outside(fold), *params) for params in reg_params.values()]
            for fold in self.moments
        }
        scored_df = with_keyed_predictions(self.train, "fold", weights, self.features)
        rows = compute_grouped_metrics(
            scored_df.withColumn("label", F.col(self.label)), ["model_no", "fold"]
        ).collect()
        candidate_indices = list(reg_params)
        return {
            (candidate_indices[row.model_no], row.fold): row.asDict() for row in rows
        }

    def _score_linear_formulas(self, candidates: Sequence[Candidate]) -> _FoldScores:
        formulas, reg_params = {}, {}
        for i, candidate in enumerate(candidates):
            if candidate.formula and (
                params := _get_regularization_params(replace(candidate, formula=None))
            ):
                formula = parse_formula(candidate.formula, self.features)
                if FormulaMoments.can_serve(self.train, formula):
                    formulas[i], reg_params[i] = formula, params
        if not (
            formulas
            and (
                moments := FormulaMoments.of(self.train, self.label, formulas.values())
            )
        ):
            return {}
        return {
            (i, fold): moments.metrics(formulas[i], fold, *reg_params[i])
            for i in formulas
            for fold in self.moments
        }

    def _score_others(self, candidates: dict[int, Candidate]) -> _FoldScores:
        def fit_and_score(group: list[int], fold: int) -> _FoldScores:
            models = self._fit(
                [candidates[i] for i in group], self.train.filter(f"fold <> {fold}")
            )
            metrics = (
                evaluate(models, self.train.filter(f"fold = {fold}"), self.label)
                if all(models)
                else []
            )
            return {(i, fold): values for i, values in zip(group, metrics)}

        spark = self.train.sparkSession
        groups = defaultdict(list)
        for i, candidate in candidates.items():
            groups[work_key(candidate)].append(i)
        with ThreadPoolExecutor(self.parallelism) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(fit_and_score), group, fold
                )
                for group in groups.values()
                for fold in self.moments
            ]
        return {
            key: metrics
            for future in futures
            for key, metrics in future.result().items()
        }

    def _fit(
        self, candidates: Sequence[Candidate], df: DataFrame
    ) -> list[Model | None]:
        first = candidates[0]
        if first.formula:
            return [
                fit_formula_model(df, first.formula, first.estimator(), self.features)
            ] * len(candidates)
        if not _get_tree_params(first):
            return [
                fit_regressor(df, first.estimator(), self.features, self.label)
            ] * len(candidates)
        gains, depths = zip(*map(_get_tree_params, candidates))
        unpruned_estimator = first.estimator(
            minInfoGain=min(gains), maxDepth=max(depths)
        )
        tree = TreeModel.from_mllib(
            fit_regressor(df, unpruned_estimator, self.features, self.label)
        )
        return [tree.pruned(gain, depth) for gain, depth in zip(gains, depths)]
