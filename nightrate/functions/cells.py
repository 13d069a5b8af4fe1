"""Parse numbers from string columns. Unparseable values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns whose first capture group is a number: ASCII digits with at most one decimal point.
LEADING_NUMBER_PATTERN = r"\A\$?(\d*\.?\d*)"
AMOUNT_PATTERN = r"\A\$?([\d,]*\.?\d*)"
PERCENT_PATTERN = r"(?<!\d)(\d*+\.?\d*+)%"
NUMBER_BEFORE_SPACE_PATTERN = r"(?<!\d)(\d*+\.?\d*+) "

# Patterns that match an entire numeric string, allowing surrounding ASCII whitespace.
DECIMAL_PATTERN = r"(?i)\A\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)|nan)\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"


def _parse_double(numeric_text: Column) -> Column:
    # A failed cast incurs a JVM exception, so convert empty strings, the common failure, to null first.
    return F.nullif(numeric_text, F.lit("")).try_cast("double")


def extract_number(cell: Column, pattern: str) -> Column:
    """Extract the first capture group of the pattern's first match as a double."""
    return _parse_double(F.regexp_extract(cell, pattern, 1))


def amount(cell: Column) -> Column:
    """Parse a leading currency amount: '$1,250.00 per night' returns 1250."""
    return _parse_double(
        F.replace(F.regexp_extract(cell, AMOUNT_PATTERN, 1), F.lit(","))
    )


def first_number(cell: Column) -> Column:
    """Parse a leading amount up to its first thousands separator: '$1,250.00' returns 1."""
    return extract_number(cell, LEADING_NUMBER_PATTERN)


def percentage(cell: Column) -> Column:
    """Parse the number before the first percent sign, without scaling: '95%' returns 95."""
    return extract_number(cell, PERCENT_PATTERN)


def baths(cell: Column) -> Column:
    """Parse the number before the first space: '1.5 shared baths' returns 1.5 and 'Half-bath' returns null."""
    return extract_number(cell, NUMBER_BEFORE_SPACE_PATTERN)


def baths_with_half(cell: Column) -> Column:
    """Parse like `baths`, but treat a half-bath with no number as 0.5."""
    return F.coalesce(baths(cell), F.when(cell.rlike("(?i)half-bath"), 0.5))


def number(cell: Column) -> Column:
    """Parse a double, allowing surrounding whitespace, a sign, scientific notation, infinity and NaN."""
    # Fast path: nearly all values start with a digit and have no trailing whitespace, so byte checks skip the regex.
    use_fast_path = (cell >= "0") & (cell < ":") & (cell.substr(-1, 1) > " ")
    return F.when(
        use_fast_path | ((cell != "") & cell.rlike(DECIMAL_PATTERN)),
        cell.try_cast("double"),
    )


def identifier(cell: Column) -> Column:
    """Parse a 64-bit integer exactly; a double would lose precision above 2^53."""
    return F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast("bigint"))


def flag(cell: Column) -> Column:
    """Parse 't' as true and 'f' as false."""
    return F.when(cell == "t", True).when(cell == "f", False)
