"""Profile tables for missing values, parse failures and value distributions.

Each profile is a single scan with partial aggregation before the shuffle. Most unpivot the columns first, because
a short loop over all cells runs faster than separate code for each of forty columns.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.literals import string_array
from nightrate.functions.missing import (
    CellState,
    classify_cell,
    is_empty_text,
    is_finite,
)
from nightrate.functions.names import quoted
from nightrate.functions.quantiles import approx_percentile_map
from nightrate.operators.cleaning import ParseOptions
from nightrate.session import cap_partitions, create_small_dataframe

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of about 0.8%.
_SKETCH_BITS = 14

_FLOAT_TYPES = ("float", "double")

# Scale very large values down so that squaring them cannot overflow. The factor is a power of two, so scaling is exact.
_LARGE_VALUE_THRESHOLD = 1e100
_LARGE_VALUE_SCALE = 2.0**600


def _unpivot(
    df: DataFrame, keys: Sequence[str], expressions: Iterable[str]
) -> DataFrame:
    """Return one row per input row and SQL expression: `keys`, the expression's `position` and its `value`."""
    return df.selectExpr(
        *map(quoted, keys),
        f"posexplode(array({', '.join(expressions)})) AS (position, value)",
    )


def _restore_column_names(unpivoted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `position` with `column_name`. Apply this last, since grouping by position is cheaper."""
    named_df = unpivoted_df.withColumn(
        "position", string_array(columns)[F.col("position")]
    )
    return named_df.withColumnRenamed("position", "column_name")


def _parse_unpivoted_value(
    columns: Sequence[str], parse_options: ParseOptions
) -> Column:
    """Parse each unpivoted value as a double, using the parser for its source column."""
    positions_by_parser: dict[Callable, list[int]] = defaultdict(list)
    for position, name in enumerate(columns):
        positions_by_parser[parse_options.reader(name)].append(position)
    value = F.lit(None)
    for parser, positions in positions_by_parser.items():
        value = F.when(
            F.col("position").isin(positions), parser(F.col("value")).cast("double")
        ).otherwise(value)
    return value


def _pivot_counts(unpivoted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per position and pivot the counts into a single row with the original column names."""
    counts = unpivoted_df.groupBy("position").count()
    map_df = counts.selectExpr(
        "map_from_entries(collect_list(struct(position, count))) AS counts"
    )
    return map_df.selectExpr(
        *[
            f"zeroifnull(counts[{i}]) AS {quoted(name)}"
            for i, name in enumerate(columns)
        ]
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.selectExpr(
        *[f"count(*) - count({name}) AS {name}" for name in map(quoted, df.columns)]
    )


def count_nans(df: DataFrame) -> DataFrame:
    """Return a single row with the NaN count of each floating-point column."""
    float_columns = [quoted(name) for name, dtype in df.dtypes if dtype in _FLOAT_TYPES]
    return df.selectExpr(
        *[f"count_if(isnan({name})) AS {name}" for name in float_columns]
    )


def count_empties(df: DataFrame) -> DataFrame:
    """Return a single row with each column's count of values that are null, '' or NaN (numeric or string)."""
    strings_df = _unpivot(df, [], [f"string({quoted(name)})" for name in df.columns])
    return _pivot_counts(strings_df.filter(is_empty_text(F.col("value"))), df.columns)


def count_matching_values(
    raw_df: DataFrame,
    columns: Sequence[str],
    predicate: Callable[[Column], Column],
    parse_options: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Parse string columns as doubles and return a single row of match counts for `predicate`, e.g. `isnan`."""
    return _pivot_counts(
        _unpivot(raw_df, [], map(quoted, columns)).filter(
            predicate(_parse_unpivoted_value(columns, parse_options))
        ),
        columns,
    )


def count_missing_per_column(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null, NaN and empty string counts."""

    def counts_sql(position: int, name: str, dtype: str) -> str:
        n_nan = f"count_if(isnan({name}))" if dtype in _FLOAT_TYPES else "0L"
        n_empty = f"count_if({name} = '')" if dtype == "string" else "0L"
        return (
            f"struct({position} AS position, count(*) AS n_rows, count(*) - count({name}) AS n_null, "
            f"{n_nan} AS n_nan, {n_empty} AS n_empty)"
        )

    profiles = ", ".join(
        counts_sql(position, quoted(name), dtype)
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    return _restore_column_names(
        df.selectExpr(f"array({profiles}) AS profiles").select(F.inline("profiles")),
        df.columns,
    )


def text_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Count rows per distinct value, so that downstream steps parse each string only once."""
    return df.groupBy(column).agg(F.count("*").alias("n_rows"))


def count_unparseable_texts(
    raw_df: DataFrame,
    columns: Sequence[str],
    parse_options: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Count occurrences of each non-empty string that parses to null, per column."""
    counts = (
        _unpivot(raw_df, [], map(quoted, columns))
        .filter(
            (F.col("value") != "")
            & _parse_unpivoted_value(columns, parse_options).isNull()
        )
        .groupBy("position", F.col("value").alias("cell_text"))
        .agg(F.count("*").alias("n_rows"))
    )
    return _restore_column_names(counts, columns)


def count_cell_states(
    raw_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    parse_options: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Count raw cells per group and column, in total and by `CellState`. Supports streaming DataFrames."""
    counts = (
        _unpivot(raw_df, keys, map(quoted, columns))
        .withColumn("number", _parse_unpivoted_value(columns, parse_options))
        .withColumn("state", classify_cell(F.col("value"), F.col("number")))
        .groupBy(*keys, "position")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(F.col("state") == state.value).alias(
                    f"n_{state.name.lower()}"
                )
                for state in CellState
            ],
        )
    )
    return _restore_column_names(counts, columns)


def count_missing_patterns(
    typed_df: DataFrame, columns: Sequence[str], entity_col: str
) -> DataFrame:
    """Count rows and distinct entities per combination of null or NaN columns. Supports up to 63 columns.

    Each combination is encoded as a bitmask for the shuffles and decoded to column names afterwards.
    """
    bitmask = " | ".join(
        f"if(nanvl({quoted(name)}, NULL) IS NULL, {1 << i}L, 0L)"
        for i, name in enumerate(columns)
    )
    missing = F.filter(
        string_array(columns), lambda _, position: F.getbit("bits", position) == 1
    )
    return (
        typed_df.groupBy(F.expr(bitmask).alias("bits"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(entity_col).alias("n_entities"),
        )
        .select(
            F.array_join(missing, ",").alias("missing_columns"), "n_rows", "n_entities"
        )
    )


def _pad_positions(unpivoted_df: DataFrame, n_positions: int) -> DataFrame:
    """Append a null value for each position, so that columns with no values still appear in aggregates."""
    padding_df = create_small_dataframe(
        unpivoted_df.sparkSession,
        [(position,) for position in range(n_positions)],
        "position int",
    )
    return unpivoted_df.unionByName(padding_df.coalesce(1), allowMissingColumns=True)


def _unpivot_finite_values(
    typed_df: DataFrame, columns: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    finite_df = _unpivot(typed_df, flags, map(quoted, columns)).filter(
        is_finite(F.col("value"))
    )
    return _pad_positions(finite_df, len(columns))


def summarise_stages(
    typed_df: DataFrame, columns: Sequence[str], stages: Mapping[str, Column]
) -> DataFrame:
    """Compute summary statistics of finite values per column and stage. Each stage is a named row filter."""
    flags = {f"in_{stage}": condition for stage, condition in stages.items()}

    def summarise_stage(stage: str) -> Column:
        value = F.when(F.col(f"in_{stage}"), F.col("value"))

        def overflow_safe_agg(agg_func: Callable[[Column], Column]) -> Column:
            needs_scaling = (
                F.greatest(F.max(value), -F.min(value)) > _LARGE_VALUE_THRESHOLD
            )
            return F.when(
                needs_scaling, agg_func(value / _LARGE_VALUE_SCALE) * _LARGE_VALUE_SCALE
            ).otherwise(agg_func(value))

        return F.struct(
            F.lit(stage).alias("stage"),
            "position",
            F.count(value).alias("n_values"),
            overflow_safe_agg(F.avg).alias("mean_value"),
            overflow_safe_agg(F.stddev_pop).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summaries = (
        _unpivot_finite_values(typed_df.withColumns(flags), columns, list(flags))
        .groupBy("position")
        .agg(F.array(*map(summarise_stage, stages)).alias("summaries"))
        .select(F.inline("summaries"))
    )
    return _restore_column_names(summaries, columns)


def column_quantiles(
    typed_df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of each column's finite values."""
    quantiles = (
        _unpivot_finite_values(cap_partitions(typed_df), columns)
        .groupBy("position")
        .agg(approx_percentile_map(F.col("value"), percentiles).alias("quantiles"))
        .select(
            "position", F.explode("quantiles").alias("percent_point", "quantile_value")
        )
    )
    return _restore_column_names(quantiles, columns)


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the approximate distinct count and exact non-null count of each column."""
    # Hash first so that all columns share a type and '' is counted like any other value.
    hash_exprs = [
        f"nvl2({name}, xxhash64({name}), NULL) AS {name}"
        for name in map(quoted, df.columns)
    ]
    unpivoted_df = _unpivot(
        cap_partitions(df.selectExpr(*hash_exprs)), [], map(quoted, df.columns)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("value", _SKETCH_BITS))
    estimates = (
        _pad_positions(unpivoted_df, len(df.columns))
        .groupBy("position")
        .agg(estimate.alias("n_distinct"), F.count("value").alias("n_filled"))
    )
    return _restore_column_names(estimates, df.columns)
