"""Compare tables regardless of row order."""

from collections.abc import Iterable, Sequence
from math import isclose, isnan

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

Rows = DataFrame | pa.Table | pd.DataFrame | Iterable[Sequence]


def _to_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    if isinstance(rows, pd.DataFrame):
        return list(rows.itertuples(index=False, name=None))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot misalign the rows being compared."""
    exact_values = [
        f"{value is None} {value}" for value in row if not isinstance(value, float)
    ]
    return exact_values, [
        (isnan(value), 0.0 if isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (isnan(actual) and isnan(expected)) or isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-8) -> None:
    actual = sorted(_to_tuples(actual), key=_sort_key)
    expected = sorted(_to_tuples(expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
    for left, right in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"found {left}, expected {right}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the schemas (column names and types) and the rows match."""
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    assert_same_rows(actual, expected)


def assert_near_quantile(value: float, values: pd.Series, percentile: int) -> None:
    """Assert that `value` occurs in `values` with a rank error of at most 0.1% of the rows, plus one row."""
    quantile, n = percentile / 100, len(values)
    assert (values == value).any(), f"{value} does not occur"
    assert (values < value).sum() <= (
        quantile + 0.001
    ) * n + 1, f"{value} is too high for point {percentile}"
    assert (values <= value).sum() >= (
        quantile - 0.001
    ) * n - 1, f"{value} is too low for point {percentile}"
