"""Detect and classify missing values."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightrate.functions.names import quoted


class CellState(IntEnum):
    """Outcome of parsing a string value as a double."""

    NULL = 0
    EMPTY = 1
    UNREADABLE = 2
    NAN = 3
    INFINITE = 4
    FINITE = 5


def is_finite(value: Column) -> Column:
    """Check whether a double is finite, propagating nulls. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def all_finite(*columns: str) -> Column:
    """Check that all the given numeric or boolean columns are finite.

    Use the result directly as a filter. Wrapping it in another expression stops Catalyst from splitting it into
    per-column predicates, and constraint propagation time then doubles with each aliased column.
    """
    return F.expr(
        " AND ".join(
            f"abs(double({quoted(name)})) < double('Infinity')" for name in columns
        )
        or "true"
    )


def is_empty_text(cell: Column) -> Column:
    """Check whether a string is null, '' or 'NaN'. The 'NaN' match ignores ASCII case and surrounding whitespace."""
    # A regex decodes the entire string regardless of length, so short-circuit on the first byte where possible.
    may_be_nan = (cell < "!") | cell.startswith("N") | cell.startswith("n")
    return (
        cell.isNull() | (cell == "") | (may_be_nan & cell.rlike(r"(?i)\A\s*+nan\s*+\z"))
    )


def classify_cell(cell: Column, parsed: Column) -> Column:
    """Return the `CellState` for a raw string and the double parsed from it."""
    return (
        F.when(is_finite(parsed), CellState.FINITE.value)
        .when(cell.isNull(), CellState.NULL.value)
        .when(cell == "", CellState.EMPTY.value)
        .when(parsed.isNull(), CellState.UNREADABLE.value)
        .when(F.isnan(parsed), CellState.NAN.value)
        .otherwise(CellState.INFINITE.value)
    )
