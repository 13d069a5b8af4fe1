"""First and second moments of numeric columns: the sufficient statistics for a least-squares fit.

Moments of disjoint row sets can be merged, so a single scan aggregated by fold, market or snapshot supports
fitting on any union of those groups, with any penalty and any feature subset.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from nightrate.session import cap_partitions

# A task flushes its partial aggregates to the shuffle once it holds this many groups.
_GROUPS_PER_TASK = 10_000

# Moments of the model columns take 2 kB per group. This limit allows a century of daily groups.
MOST_COLLECTED_GROUPS = 40_000


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics for `n` rows: column means, population standard deviations and the correlation matrix.

    Values are rescaled before squaring to stay numerically stable with large offsets or outliers such as 1e300.
    A constant column's standard deviation and correlations are exactly zero.
    """

    n: int
    mean: np.ndarray
    std: np.ndarray
    correlations: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with at least one row."""
        scaled = values - values[0]
        scale = _safe_divisor(np.abs(scaled).max(axis=0))
        scaled /= scale
        centre = scaled.mean(axis=0)
        scaled -= centre
        covariances = scaled.T @ scaled / len(values)
        std = np.sqrt(np.diag(covariances))
        return cls(
            len(values),
            values[0] + centre * scale,
            std * scale,
            covariances / _safe_divisor(np.outer(std, std)),
        )

    @classmethod
    def unpack(cls, packed: Sequence[float]) -> "Moments":
        """Deserialise an array produced by `pack`."""
        flat = np.asarray(packed, dtype=float)
        stats = flat[1:].reshape(-1, isqrt(len(flat)) - 1)
        return cls(int(flat[0]), stats[0], stats[1], stats[2:])

    def pack(self) -> np.ndarray:
        """Serialise to a flat array for the `moments` column."""
        return np.concatenate(
            [[self.n], self.mean, self.std, self.correlations.ravel()]
        )

    def joined(self, other: "Moments") -> "Moments":
        """Merge with the moments of a disjoint row set, combining within-group and between-group variance."""
        n = self.n + other.n
        mean_diff = other.mean - self.mean
        weights = np.array([self.n / n, other.n / n, self.n * other.n / n**2])
        std_components = np.sqrt(weights)[:, None] * [self.std, other.std, mean_diff]
        std = np.hypot.reduce(std_components)
        within_self, within_other, between = (
            np.outer(ratio, ratio) for ratio in std_components / _safe_divisor(std)
        )
        correlations = (
            within_self * self.correlations
            + within_other * other.correlations
            + between
        )
        return Moments(n, self.mean + mean_diff * weights[1], std, correlations)

    @property
    def units(self) -> np.ndarray:
        """The per-column divisors for standardisation: `std`, or 1 for a constant column."""
        return _safe_divisor(self.std)

    def std_of_sum(self, weights: np.ndarray) -> float:
        """Return the standard deviation of a weighted sum of the columns."""
        weighted_std = weights * self.std
        scale = np.abs(weighted_std).max() or 1.0
        return float(
            scale
            * np.sqrt(
                max(
                    (weighted_std / scale) @ self.correlations @ (weighted_std / scale),
                    0.0,
                )
            )
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        return (
            float(np.clip(self.correlations[i, j], -1, 1))
            if self.std[i] and self.std[j]
            else None
        )


def _safe_divisor(scales: np.ndarray) -> np.ndarray:
    return np.where(scales > 0, scales, 1.0)


def merge_moments(partials: Iterable[Moments | None]) -> Moments | None:
    """Merge the moments of disjoint row sets. None represents an empty set."""
    non_empty = list(filter(None, partials))
    return reduce(Moments.joined, non_empty) if non_empty else None


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow arrays of doubles as the columns of a NumPy matrix."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def moments_by(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group with `group_cols` and the packed `moments` of `value_cols`, which must be finite.

    Rows are aggregated map-side, so only one small row per task and group is shuffled, regardless of
    group size.
    """
    schema = StructType([df.schema[name] for name in group_cols]).add(
        "moments", ArrayType(DoubleType())
    )
    values_df = cap_partitions(df.select(*group_cols, *value_cols))
    partials_df = values_df.mapInArrow(
        partial(_summarise_partition, list(group_cols)), schema
    )
    return partials_df.groupBy(*group_cols).applyInArrow(_merge_group_moments, schema)


def collect_moments(df: DataFrame, group_col: str, value_cols: Sequence[str]) -> dict:
    """Collect the `Moments` for each value of a low-cardinality column, such as a fold or a date."""
    rows = moments_by(df, [group_col], value_cols).take(MOST_COLLECTED_GROUPS + 1)
    if len(rows) > MOST_COLLECTED_GROUPS:
        raise ValueError(
            f"{group_col!r} has too many values to collect; keep them on the cluster with `moments_by`."
        )
    return {row[group_col]: Moments.unpack(row.moments) for row in rows}


def total_moments(df: DataFrame, value_cols: Sequence[str]) -> Moments | None:
    """Return the `Moments` of all rows, or None if the input is empty."""
    return collect_moments(
        df.withColumn("everything", F.lit(True)), "everything", value_cols
    ).get(True)


def merge_all_moments(moments_df: DataFrame) -> Moments | None:
    """Merge all groups from `moments_by` into one `Moments`, first within each partition and then on the driver."""
    partials_df = cap_partitions(moments_df.select("moments"))
    return merge_moments(
        Moments.unpack(row.moments)
        for row in partials_df.mapInArrow(
            _merge_group_moments, partials_df.schema
        ).collect()
    )


def _summarise_partition(
    group_cols: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments_by_key = {}
    for batch in batches:
        key_table = pa.table(batch.select(group_cols))
        values = to_matrix(batch.columns[len(group_cols) :])
        indexed_keys = key_table.append_column("row", pa.array(np.arange(len(values))))
        grouped_indices = indexed_keys.group_by(
            group_cols, use_threads=False
        ).aggregate([("row", "list")])
        for key_row, indices in zip(
            grouped_indices.select(group_cols).to_pylist(), grouped_indices["row_list"]
        ):
            key = tuple(key_row.values())
            moments_by_key[key] = merge_moments(
                [moments_by_key.get(key), Moments.of(values[indices.values.to_numpy()])]
            )
        if len(moments_by_key) >= _GROUPS_PER_TASK:
            yield _to_record_batch(moments_by_key, key_table.schema)
            moments_by_key = {}
    if moments_by_key:
        yield _to_record_batch(moments_by_key, key_table.schema)


def _to_record_batch(
    moments_by_key: dict[tuple, Moments], key_schema: pa.Schema
) -> pa.RecordBatch:
    key_batch = pa.record_batch(
        [list(column) for column in zip(*moments_by_key)], schema=key_schema
    )
    return key_batch.append_column(
        "moments", pa.array([moments.pack() for moments in moments_by_key.values()])
    )


def _merge_group_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a group's partial `moments` into a single row."""
    merged = None
    for batch in batches:
        partials = batch["moments"].flatten().to_numpy().reshape(len(batch), -1)
        merged = merge_moments([merged, *map(Moments.unpack, partials)])
    if merged:
        yield batch.slice(0, 1).set_column(
            batch.num_columns - 1, "moments", pa.array([merged.pack()])
        )
