"""DuckDB reference queries for the exact (non-approximate) jobs in `profiles`."""

from nightrate.columns import (
    DOUBLE_COLUMNS,
    LISTING_KEY,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from nightrate.plans.preparation_sql import (
    MODEL_ROWS,
    TYPED_LISTINGS,
    render_per_column,
    parse_columns_sql,
    parse_number_sql,
)


def cell_state_counts_sql(source: str, group_keys: str) -> str:
    """Build a query that counts each model column's values by state (null, empty, etc.) for each group in `source`."""
    cell_structs = render_per_column(
        "struct_pack(column_name := '{name}', text := {name}, number := {value})"
    )
    return f"""
        SELECT {group_keys}, column_name, count(*) AS n_rows,
               count(*) FILTER (text IS NULL) AS n_null,
               count(*) FILTER (text = '') AS n_empty,
               count(*) FILTER (text <> '' AND number IS NULL) AS n_unreadable,
               count(*) FILTER (isnan(number)) AS n_nan,
               count(*) FILTER (isinf(number)) AS n_infinite,
               count(*) FILTER (isfinite(number)) AS n_finite
        FROM (SELECT {group_keys}, unnest([{cell_structs}], recursive := true) FROM {source})
        GROUP BY ALL
    """


def _summary_sql(stage: str, name: str) -> str:
    return f"""
        SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS n_values, avg({name}) AS mean_value,
               stddev_pop({name}) AS std_value, min({name}) AS min_value, max({name}) AS max_value
        FROM {stage} WHERE isfinite({name})
    """


def _missing_counts_sql(name: str) -> str:
    return f"""
        SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(*) FILTER ({f"isnan({name})" if name in DOUBLE_COLUMNS else "false"}) AS n_nan,
               count(*) FILTER ({name}::varchar = '') AS n_empty
        FROM typed
    """


def _correlation_sql(a: str, b: str) -> str:
    both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
    return f"{{'column_a': '{a}', 'column_b': '{b}', 'correlation': CASE WHEN {both_vary} THEN corr({a}, {b}) END}}"


PARSED_PRICES = rf"""
    SELECT price AS price_text, count(*) AS n_rows,
           try_cast(regexp_extract(price, '^\$?(\d*\.?\d*)', 1) AS double) AS first_number,
           {parse_number_sql("price")} AS amount,
           first_number IS DISTINCT FROM amount AS differs
    FROM listings GROUP BY price
"""

PARSED_BATHROOMS = f"""
    SELECT bathrooms_text, count(*) AS n_rows, {parse_number_sql("bathrooms_text")} AS baths,
           coalesce(baths, CASE WHEN bathrooms_text ILIKE '%half-bath%' THEN 0.5 END) AS baths_with_half
    FROM listings GROUP BY bathrooms_text
"""

UNPARSEABLE_CELLS = render_per_column(
    """
    SELECT '{name}' AS column_name, {name} AS cell_text, count(*) AS n_rows
    FROM listings WHERE {name} <> '' AND {value} IS NULL GROUP BY {name}
    """,
    NUMERIC_COLUMNS,
    "UNION ALL",
)

NULL_COUNTS = f"SELECT {render_per_column('count(*) - count({name}) AS {name}', NUMERIC_COLUMNS)} FROM ({TYPED_LISTINGS})"

NAN_COUNTS = f"SELECT {render_per_column('count(*) FILTER (isnan({name})) AS {name}', DOUBLE_COLUMNS)} FROM ({TYPED_LISTINGS})"

_COUNT_EMPTY = r"count(*) FILTER (regexp_full_match(coalesce({name}, ''), '(?i)|[\s\v]*nan[\s\v]*')) AS {name}"
EMPTY_COUNTS = f"SELECT {render_per_column(_COUNT_EMPTY, TEXT_COLUMNS + NUMERIC_COLUMNS)} FROM listings"

MISSING_PER_COLUMN = f"""
    WITH typed AS MATERIALIZED (SELECT * REPLACE ({render_per_column("{value} AS {name}", NUMERIC_COLUMNS)}) FROM listings)
    {"UNION ALL".join(map(_missing_counts_sql, LISTING_KEY + TEXT_COLUMNS + NUMERIC_COLUMNS))}
"""

MISSING_BY_SNAPSHOT = cell_state_counts_sql("listings", "market, snapshot_date")

MISSING_PATTERNS = f"""
    SELECT concat_ws(',', {render_per_column("CASE WHEN {name} IS NULL OR isnan({name}) THEN '{name}' END")}) AS missing_columns,
           count(*) AS n_rows, count(DISTINCT listing_id) AS n_listings,
           count(*) / (SELECT count(*) FROM listings) AS row_share
    FROM ({parse_columns_sql("listings")}) GROUP BY missing_columns
"""

FEATURE_SUMMARY = f"""
    WITH typed AS MATERIALIZED ({parse_columns_sql("listings")}), model AS MATERIALIZED ({MODEL_ROWS})
    {"UNION ALL".join(_summary_sql(stage, name) for stage in ("typed", "model") for name in MODEL_COLUMNS)}
"""

_PAIRWISE_CORRELATIONS = ", ".join(
    _correlation_sql(a, b)
    for i, a in enumerate(MODEL_COLUMNS)
    for b in MODEL_COLUMNS[i + 1 :]
)
FEATURE_CORRELATIONS = (
    f"SELECT unnest([{_PAIRWISE_CORRELATIONS}], recursive := true) FROM ({MODEL_ROWS})"
)
