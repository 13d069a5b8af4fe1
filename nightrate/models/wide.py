"""Ridge regression on numeric features and one-hot encoded categorical columns, with no level dropped.

Rows are first aggregated by combination of levels. Each row has exactly one level of the highest-cardinality (wide)
column, so that column's coefficients have a closed form given all the others. Eliminating them leaves a reduced
system, which is solved by conjugate gradient with one pass over the aggregates per iteration. The wide column's
coefficients are then recovered on the executors, so its cardinality is not limited.

The preconditioner is exact for the core block (numeric columns and the most frequent levels) and diagonal for rarer
levels. A fit therefore takes two passes, or a few dozen if there are many rare levels.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, LABEL
from nightrate.models.formula import collect_ranked_levels
from nightrate.models.linear import INTERCEPT, ConvergenceError
from nightrate.models.moments import Moments, to_matrix, total_moments
from nightrate.models.sums import ENTRIES_SCHEMA, to_sparse_entries, sum_entries
from nightrate.session import cached, checkpoint_dataframe, create_small_dataframe

COEFFICIENTS_SCHEMA = "term string, level_text string, coefficient double"

_CELLS_PER_SLICE = 5_000
_CORE_COLUMNS = 1_000
_MOST_PASSES = 2_000

# Stop when the preconditioner's estimate of the remaining improvement is at most this fraction of the label variance.
_CONVERGENCE_TOLERANCE = 1e-17


def fit_wide_ridge(
    df: DataFrame,
    narrow_cols: Sequence[str],
    wide_col: str,
    penalty: float,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Return `term`, `level_text`, `coefficient` and `objective` for every feature, level and the intercept.

    Uses the same objective as `models.linear`, treating each indicator as a feature. `narrow_cols` have the same
    cardinality limit as categorical columns in a formula, while `wide_col` has no limit.
    """
    if penalty <= 0:
        raise ValueError(
            "With an indicator for every level, only a positive penalty determines the coefficients."
        )
    categorical_cols = [*narrow_cols, wide_col]
    numeric_cols = [label, *features]
    with cached(
        df.select(*categorical_cols, *numeric_cols).fillna("", categorical_cols)
    ) as train_df:
        moments = total_moments(train_df, numeric_cols)
        if not moments:
            return create_small_dataframe(
                df.sparkSession, [], f"{COEFFICIENTS_SCHEMA}, objective double"
            )
        scaling_params = zip(
            numeric_cols, moments.mean.tolist(), moments.units.tolist()
        )
        scaled_sums = [
            F.sum((F.col(name) - mean) / scale).alias(name)
            for name, mean, scale in scaling_params
        ]
        agg_df = checkpoint_dataframe(
            train_df.groupBy(*categorical_cols).agg(
                F.count("*").alias("n"), *scaled_sums
            )
        )
    levels = collect_ranked_levels(agg_df, narrow_cols, F.col("n"))
    system = _NormalEquations(
        moments,
        narrow_cols,
        wide_col,
        numeric_cols,
        len(numeric_cols) + 1 + len(levels),
        penalty / moments.units[0],
    )
    agg_df = _index_and_slice_levels(agg_df, levels, system)
    residual_weights, objective = system.solve(
        agg_df, np.array([level.n_rows for level in levels]) / moments.n
    )

    k = len(numeric_cols)
    slopes = residual_weights[:k] / moments.units
    terms = [
        (INTERCEPT, ""),
        *((name, "") for name in features),
        *(level[:2] for level in levels),
    ]
    weights = np.concatenate(
        [
            [slopes @ moments.mean - residual_weights[k]],
            0.0 - slopes[1:],
            0.0 - residual_weights[k + 1 :],
        ]
    )
    other_terms_df = create_small_dataframe(
        df.sparkSession,
        [(*term, w) for term, w in zip(terms, weights.tolist())],
        COEFFICIENTS_SCHEMA,
    )
    wide_terms_df = system.over_slices(
        agg_df,
        lambda data_slice: data_slice.wide_terms(residual_weights),
        COEFFICIENTS_SCHEMA,
    )
    return other_terms_df.unionByName(wide_terms_df).withColumn(
        "objective", F.lit(objective)
    )


@dataclass(frozen=True)
class _NormalEquations:
    """Normal equations over `width` columns: the standardised label and features, intercept and narrow indicators."""

    moments: Moments
    narrow: Sequence[str]
    wide: str
    numbers: Sequence[str]
    width: int
    ridge: float

    def over_slices(
        self, agg_df: DataFrame, func: Callable[["_Slice"], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each slice of the aggregated rows."""
        return agg_df.groupBy("slice").applyInArrow(
            lambda table: func(_Slice(self, table)), schema
        )

    def solve(
        self, agg_df: DataFrame, level_freqs: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Run conjugate gradient and return each column's weight in the residual (in label units) and the objective."""
        k = len(self.numbers)
        penalties = self.ridge * np.concatenate(
            [[0], self.moments.std[1:] > 0, [0], level_freqs * (1 - level_freqs)]
        )

        def matvec(weights: np.ndarray) -> np.ndarray:
            product = (
                self._mean(agg_df, lambda data_slice: data_slice.times(weights))
                + penalties * weights
            )
            product[:k] += self.moments.correlations @ weights[:k]
            return product

        residual_weights, compute_step = self._precondition(agg_df, penalties)
        gradient = matvec(residual_weights)
        direction = np.zeros(self.width)
        prev_gain = np.inf
        for _ in range(_MOST_PASSES):
            step = compute_step(gradient)
            gain = -gradient @ step
            if gain <= _CONVERGENCE_TOLERANCE:
                return (
                    residual_weights * self.moments.units[0],
                    float(residual_weights @ gradient * self.moments.units[0] ** 2) / 2,
                )
            direction = step + gain / prev_gain * direction
            prev_gain = gain
            curvature = matvec(direction)
            step_size = gain / (direction @ curvature)
            residual_weights = residual_weights + step_size * direction
            gradient = gradient + step_size * curvature
        raise ConvergenceError(
            f"The ridge fit was still improving after {_MOST_PASSES} passes."
        )

    def _precondition(
        self, agg_df: DataFrame, penalties: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return the optimal weights for the core block and a function mapping a gradient to a preconditioned step."""
        k = len(self.numbers)
        n_core = min(self.width, len(self.numbers) + _CORE_COLUMNS)
        gram_entries = self._mean(
            agg_df,
            lambda data_slice: np.append(
                data_slice.core_products(n_core), data_slice.squares()
            ),
        )
        core = gram_entries[: n_core**2].reshape(n_core, n_core) + np.diag(
            penalties[:n_core]
        )
        core[:k, :k] += self.moments.correlations
        diagonal = (gram_entries[n_core**2 :] + penalties)[n_core:]
        free_indices = np.append(np.flatnonzero(penalties[:n_core]), k)
        scale = np.sqrt(np.diag(core)[free_indices])
        scaled_core = core[np.ix_(free_indices, free_indices)] / np.outer(scale, scale)

        def compute_step(gradient: np.ndarray) -> np.ndarray:
            step = np.append(np.zeros(n_core), -gradient[n_core:] / diagonal)
            step[free_indices] = (
                np.linalg.solve(scaled_core, -gradient[free_indices] / scale) / scale
            )
            return step

        initial_weights = compute_step(np.pad(core[0], (0, self.width - n_core)))
        initial_weights[0] = 1
        return initial_weights, compute_step

    def _mean(
        self, agg_df: DataFrame, func: Callable[["_Slice"], np.ndarray]
    ) -> np.ndarray:
        entries_df = self.over_slices(
            agg_df,
            lambda data_slice: pa.table(to_sparse_entries(func(data_slice))),
            ENTRIES_SCHEMA,
        )
        return sum_entries(entries_df) / self.moments.n


class _Slice:
    """All aggregates for a subset of wide levels, and their Gram matrix contribution after eliminating those levels.

    Raw cross-products between numeric columns are excluded because the moments already provide them.
    """

    def __init__(self, system: _NormalEquations, table: pa.Table):
        self.system, self.k = system, len(system.numbers)
        self.counts = table["n"].to_numpy()
        self.sums = to_matrix([table[name] for name in system.numbers])
        # Active one-hot indices per aggregated row: one for the intercept and one for each narrow column.
        self.ones = np.array(
            [
                np.full(len(table), self.k),
                *(table[name].to_numpy() for name in system.narrow),
            ]
        )
        self.texts = table[system.wide].combine_chunks().dictionary_encode()
        self.level = self.texts.indices.to_numpy().astype(np.int64)
        # A wide level's coefficient is its residual sum / (row count + indicator penalty).
        n = np.bincount(self.level, self.counts)
        total = system.moments.n
        self.shrinkage = (n < total) / (n * (1 + system.ridge * (1 - n / total)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this slice's Gram matrix contribution by a vector without materialising the matrix."""
        offsets = (
            weights[self.ones].sum(axis=0)
            - self._wide_coefficients(weights)[self.level]
        )
        residuals = self.sums @ weights[: self.k] + self.counts * offsets
        product = np.bincount(
            self.ones.ravel(), np.tile(residuals, len(self.ones)), self.system.width
        )
        product[: self.k] = offsets @ self.sums
        return product

    def core_products(self, n_core: int) -> np.ndarray:
        """Return the Gram block for the first `n_core` columns. Later columns map to a discarded overflow index."""
        active_indices = np.minimum(self.ones, n_core)
        gram = np.zeros((n_core + 1, n_core + 1))
        level_sums = np.zeros((len(self.shrinkage), n_core + 1))
        np.add.at(level_sums[:, : self.k], self.level, self.sums)
        for indices in active_indices:
            np.add.at(level_sums, (self.level, indices), self.counts)
            np.add.at(gram[:, : self.k], indices, self.sums)
            for other_indices in active_indices:
                np.add.at(gram, (indices, other_indices), self.counts)
        gram[: self.k] = gram[:, : self.k].T
        return (gram - (level_sums.T * self.shrinkage) @ level_sums)[:n_core, :n_core]

    def squares(self) -> np.ndarray:
        """Return the Gram matrix diagonal for the indicator columns."""
        width = self.system.width
        pairs, pair_indices = np.unique(
            (self.level * width + self.ones).ravel(), return_inverse=True
        )
        pair_counts = np.bincount(pair_indices, np.tile(self.counts, len(self.ones)))
        return np.bincount(
            pairs % width,
            pair_counts * (1 - pair_counts * self.shrinkage[pairs // width]),
            width,
        )

    def wide_terms(self, weights: np.ndarray) -> pa.Table:
        """Return the coefficients of this slice's wide levels as `COEFFICIENTS_SCHEMA` rows."""
        levels = self.texts.dictionary
        term = pa.repeat(self.system.wide, len(levels))
        return pa.table(
            {
                "term": term,
                "level_text": levels,
                "coefficient": self._wide_coefficients(weights),
            }
        )

    def _wide_coefficients(self, weights: np.ndarray) -> np.ndarray:
        residuals = self.sums @ weights[: self.k] + self.counts * weights[
            self.ones
        ].sum(axis=0)
        return np.bincount(self.level, residuals) * self.shrinkage


def _index_and_slice_levels(
    agg_df: DataFrame, levels: Sequence[tuple[str, str, int]], system: _NormalEquations
) -> DataFrame:
    """Replace narrow levels with their one-hot indices and hash-partition rows into slices by the wide column."""
    for name in system.narrow:
        indexed_levels = enumerate(levels, start=len(system.numbers) + 1)
        lookup_rows = [
            (level, index) for index, (term, level, _) in indexed_levels if term == name
        ]
        lookup_df = create_small_dataframe(
            agg_df.sparkSession, lookup_rows, f"{name} string, position int"
        )
        agg_df = (
            agg_df.join(F.broadcast(lookup_df), name)
            .drop(name)
            .withColumnRenamed("position", name)
        )
    agg_df = checkpoint_dataframe(agg_df)
    return agg_df.withColumn(
        "slice", F.pmod(F.hash(system.wide), 1 + agg_df.count() // _CELLS_PER_SLICE)
    )
