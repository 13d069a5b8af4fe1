"""Parse raw listing columns and filter rows using the price models' validation rules."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.columns import MODEL_COLUMNS
from nightrate.functions import cells
from nightrate.functions.missing import all_finite
from nightrate.functions.names import quoted

PRICE_PARSERS = {"amount": cells.amount, "first_number": cells.first_number}

# Prices at or above this threshold are placeholders, not real prices.
PRICE_CEILING = 900_000_000

# The JVM only JIT-compiles methods of up to 8000 bytes, enough to parse this many columns and run downstream steps.
_COLUMNS_PER_STEP = 6


@dataclass(frozen=True)
class ParseOptions:
    """Options for parsing numeric columns. `price` and `bathrooms_text` each support more than one parser."""

    price: str = "amount"
    count_half_baths: bool = False

    def __post_init__(self):
        if self.price not in PRICE_PARSERS:
            raise ValueError(
                f"Unknown price reading {self.price!r}; choose from {list(PRICE_PARSERS)}."
            )

    def reader(self, name: str) -> Callable[[Column], Column]:
        """Return the parser for the given column."""
        parsers = {
            "price": PRICE_PARSERS[self.price],
            "host_response_rate": cells.percentage,
            "host_acceptance_rate": cells.percentage,
            "bathrooms_text": (
                cells.baths_with_half if self.count_half_baths else cells.baths
            ),
            "host_id": cells.identifier,
            "has_availability": cells.flag,
            "instant_bookable": cells.flag,
        }
        return parsers.get(name, cells.number)


def _value_column_name(name: str) -> str:
    return f"{name}_value"


@cache
def _build_parsed_row(columns: tuple[str, ...], readings: ParseOptions) -> Column:
    """Build a single-row generator of parsed values. Cached because building it takes hundreds of JVM calls."""
    return F.inline(
        F.array(
            F.struct(
                *[
                    readings.reader(name)(F.col(name)).alias(_value_column_name(name))
                    for name in columns
                ]
            )
        )
    )


def _with_parsed_values(
    raw_df: DataFrame, columns: Sequence[str], readings: ParseOptions
) -> DataFrame:
    """Add a parsed `<name>_value` column for each of the given raw columns.

    Values pass through single-row generators to block predicate pushdown. Catalyst would otherwise push downstream
    filters below the parsing and repeat it for every reference to a value, which takes four times as long.
    """
    for column_batch in batched(columns, _COLUMNS_PER_STEP):
        raw_df = raw_df.select("*", _build_parsed_row(column_batch, readings))
    return raw_df


def parse_columns(
    raw_df: DataFrame,
    columns: Sequence[str] = MODEL_COLUMNS,
    readings: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Replace the given string columns with their parsed values, leaving other columns unchanged."""
    select_exprs = [
        f"{_value_column_name(name)} AS {name}" if name in columns else quoted(name)
        for name in raw_df.columns
    ]
    return _with_parsed_values(raw_df, columns, readings).selectExpr(*select_exprs)


def _validation_rule_sql(name: str, value_col: str) -> str:
    """Return a SQL predicate checking that a model column's value is not null, not NaN and within any valid range."""
    range_checks = {
        "price": f"{value_col} > 0 AND {value_col} < {PRICE_CEILING}",
        "bedrooms": f"{value_col} > 0",
    }
    return f"{value_col} IS NOT NULL AND NOT isnan({value_col}) AND {range_checks.get(name, 'true')}"


def passes_rules(columns: Sequence[str] = MODEL_COLUMNS) -> Column:
    """Return a predicate checking that parsed columns (default: price and all features) are present and in range."""
    return F.expr(
        " AND ".join(_validation_rule_sql(name, name) for name in columns) or "true"
    )


def prepare(raw_df: DataFrame, readings: ParseOptions = ParseOptions()) -> DataFrame:
    """Parse the price and feature columns and keep valid rows. Infinite feature values are not filtered out."""
    return parse_columns(raw_df, MODEL_COLUMNS, readings).filter(passes_rules())


def filter_finite_rows(prepared_df: DataFrame) -> DataFrame:
    """Drop prepared rows with an infinite value in any model column, since they cannot be used for training."""
    return prepared_df.filter(all_finite(*MODEL_COLUMNS))


def _rule_violation_sql(name: str) -> str:
    """Return SQL for a struct describing the column's rule violation. It evaluates to null for valid values."""
    reason = f"if(nanvl({_value_column_name(name)}, NULL) IS NULL, 'missing', 'out_of_range')"
    violation = (
        f"struct('{name}' AS column_name, {reason} AS reason, {name} AS cell_text)"
    )
    return (
        f"if({_validation_rule_sql(name, _value_column_name(name))}, NULL, {violation})"
    )


def get_rejected_rows(
    raw_df: DataFrame, readings: ParseOptions = ParseOptions()
) -> DataFrame:
    """Return the raw rows that `prepare` drops, each with its first rule violation and its violation count."""
    is_valid = F.expr(
        " AND ".join(
            _validation_rule_sql(name, _value_column_name(name))
            for name in MODEL_COLUMNS
        )
    )
    violations = F.expr(
        f"array_compact(array({', '.join(map(_rule_violation_sql, MODEL_COLUMNS))}))"
    )
    return (
        _with_parsed_values(raw_df, MODEL_COLUMNS, readings)
        .filter(~is_valid)
        .withColumn("breaches", violations)
        .withColumn("first_breach", F.col("breaches")[0])
        .selectExpr(
            *map(quoted, raw_df.columns), "first_breach.*", "size(breaches) AS n_bad"
        )
    )
