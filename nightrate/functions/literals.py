"""Build array literals in a single JVM call; `lit` needs several calls per element."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without losing precision. Supports NaN and infinity."""
    return f"double('{value}')"


def double_array(values: Iterable[float]) -> Column:
    """Return an array literal of doubles."""
    return F.expr(f"array({', '.join(map(double_sql, values))})")


def string_array(texts: Iterable[str]) -> Column:
    """Return an array literal of strings."""
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'") for text in texts)
    return F.expr("array(" + ", ".join(f"'{text}'" for text in escaped) + ")")
