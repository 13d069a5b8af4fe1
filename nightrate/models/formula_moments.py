"""Cross-validate least-squares models for multiple formulas using per-fold moments computed in a single scan."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.missing import all_finite
from nightrate.models.formula import (
    ParsedFormula,
    Term,
    collect_ranked_levels,
    get_text_columns,
)
from nightrate.models.linear import solve, squared_error_metrics
from nightrate.models.moments import Moments, collect_moments, merge_moments
from nightrate.models.scoring import Metrics

# Moments are dense. Above this many indicators, MLlib's sparse vectors produce the same fit at lower cost.
_MAX_INDICATORS = 250


class FormulaMoments:
    """Per-fold moments of the label and all terms in a set of formulas, with one indicator per categorical level."""

    def __init__(
        self, columns: Sequence[tuple[Term, str | None]], by_fold: dict[int, Moments]
    ):
        self.columns = columns
        self.by_fold = by_fold

    @staticmethod
    def can_serve(train_df: DataFrame, formula: ParsedFormula) -> bool:
        """Return whether the formula has an intercept and no string columns in interaction terms."""
        interaction_cols = [
            name for term in formula.terms if len(term) > 1 for name in term
        ]
        return formula.has_intercept and not get_text_columns(
            train_df, interaction_cols
        )

    @classmethod
    def of(
        cls, train_df: DataFrame, label_col: str, formulas: Iterable[ParsedFormula]
    ) -> "FormulaMoments | None":
        """Compute moments per `fold`, skipping rows with non-finite values. Return None for too many levels."""
        terms = list(
            dict.fromkeys(term for formula in formulas for term in formula.terms)
        )
        string_cols = get_text_columns(train_df, [term[0] for term in terms])
        levels = collect_ranked_levels(train_df, string_cols)
        if len(levels) > _MAX_INDICATORS:
            return None
        numeric_terms = [term for term in terms if term[0] not in string_cols]
        columns = {
            (term, None): reduce(mul, [F.col(name).cast("double") for name in term])
            for term in numeric_terms
        }
        columns |= {
            ((name,), level): F.coalesce(name, F.lit("")) == level
            for name, level, _ in levels
        }
        exprs = [
            expr.cast("double").alias(f"value_{i}")
            for i, expr in enumerate([F.col(label_col), *columns.values()])
        ]
        expanded_df = train_df.filter(
            all_finite(label_col, *{name for term in numeric_terms for name in term})
        ).select("fold", *exprs)
        return cls(
            list(columns), collect_moments(expanded_df, "fold", expanded_df.columns[1:])
        )

    def metrics(
        self, formula: ParsedFormula, fold: int, penalty: float, l1_ratio: float
    ) -> Metrics:
        """Fit on the other folds and return all metrics except MAE on `fold`, or {} if either split is empty."""
        train_moments = merge_moments(
            self.by_fold[other] for other in sorted(self.by_fold) if other != fold
        )
        if not train_moments or fold not in self.by_fold:
            return {}
        feature_indices = [
            index
            for term in formula.terms
            for index in self._positions(term, train_moments)
        ]
        return squared_error_metrics(
            solve(train_moments, penalty, l1_ratio, feature_indices), self.by_fold[fold]
        )

    def _positions(self, term: Term, train_moments: Moments) -> list[int]:
        """Return a term's feature indices, dropping the least frequent training level as the reference level."""
        level_indices = {
            level: index
            for index, (column_term, level) in enumerate(self.columns)
            if column_term == term
        }
        if None in level_indices:
            return [level_indices[None]]
        counts = {
            level: round(train_moments.mean[index + 1] * train_moments.n)
            for level, index in level_indices.items()
        }
        seen_levels = sorted(
            (level for level in level_indices if counts[level]),
            key=lambda level: (-counts[level], level),
        )
        return [level_indices[level] for level in seen_levels[:-1]]
