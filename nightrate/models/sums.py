"""Distributed summation of fixed-length vectors."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.models.moments import to_matrix
from nightrate.session import cap_partitions

ENTRIES_SCHEMA = "position bigint, value double"


def to_sparse_entries(vector: np.ndarray) -> pa.RecordBatch:
    """Encode a vector as sparse `ENTRIES_SCHEMA` rows. The last element is kept even if zero to preserve the length."""
    indices = np.append(np.flatnonzero(vector[:-1]), len(vector) - 1)
    return pa.record_batch({"position": indices, "value": vector[indices]})


def sum_entries(entries_df: DataFrame) -> np.ndarray:
    """Sum `ENTRIES_SCHEMA` rows by position and return a dense vector."""
    totals = entries_df.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(totals["position"].to_numpy(), totals["value"].to_numpy())


def sum_over_rows(
    df: DataFrame, kernel: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Pass each batch to `kernel` as a matrix and sum the resulting vectors. All columns must be doubles."""
    return sum_entries(
        cap_partitions(df).mapInArrow(partial(_sum_partition, kernel), ENTRIES_SCHEMA)
    )


def _sum_partition(
    kernel: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(kernel(to_matrix(batch.columns)) for batch in batches)
    if isinstance(total, np.ndarray):
        yield to_sparse_entries(total)
