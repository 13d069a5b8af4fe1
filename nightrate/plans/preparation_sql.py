"""DuckDB reference queries for the jobs in `preparation`."""

from collections.abc import Iterable

from nightrate.columns import MODEL_COLUMNS, NUMERIC_COLUMNS

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_DECIMAL_PATTERN = r"(?i:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)|nan)"


def parse_number_sql(column: str) -> str:
    """Return the SQL expression that parses a numeric column from its raw string."""
    match column:
        case "price":
            return rf"try_cast(replace(regexp_extract({column}, '^\$?([\d,]*\.?\d*)', 1), ',', '') AS double)"
        case "host_response_rate" | "host_acceptance_rate":
            return number_before_marker_sql(column, "%")
        case "bathrooms_text":
            return number_before_marker_sql(column, " ")
        case "has_availability" | "instant_bookable":
            return f"CASE {column} WHEN 't' THEN true WHEN 'f' THEN false END"
        case "host_id":
            return rf"try_cast(regexp_extract({column}, '^{_WHITESPACE_PATTERN}([+-]?\d+){_WHITESPACE_PATTERN}$', 1) AS bigint)"
        case _:
            return f"try_cast(regexp_extract({column}, '^{_WHITESPACE_PATTERN}({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}$', 1) AS double)"


def number_before_marker_sql(column: str, marker: str) -> str:
    """Return the SQL expression that extracts the number immediately before the first `marker` in `column`."""
    return rf"try_cast(regexp_extract(regexp_extract({column}, '^([^{marker}]*){marker}', 1), '\d*\.?\d*$') AS double)"


def render_per_column(
    template: str, columns: Iterable[str] = MODEL_COLUMNS, separator: str = ", "
) -> str:
    """Render and join a SQL template for each column. `{name}` is the column name and `{value}` its parsed value."""
    return separator.join(
        template.format(name=column, value=parse_number_sql(column))
        for column in columns
    )


def parse_columns_sql(source: str) -> str:
    """Return a query that parses the price and feature columns of `source` and leaves the others unchanged."""
    return f"SELECT * REPLACE ({render_per_column('{value} AS {name}')}) FROM {source}"


PASSES_RULES = f"price > 0 AND price < 900000000 AND bedrooms > 0 AND {render_per_column('NOT isnan({name})', separator=' AND ')}"
ALL_FINITE = render_per_column("isfinite({name})", separator=" AND ")


def hash_split_sql(source: str) -> str:
    """Return a query that adds the hash `bucket` and train/test `side` to the rows of `source`."""
    return f"""
        SELECT *,
               ('0x' || left(md5(listing_id::varchar), 7))::integer % 100 AS bucket,
               CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS side
        FROM ({source})
    """


def model_rows(source: str) -> str:
    """Return the `hash_split_sql` query filtered to rows that pass the cleaning rules and have finite model columns."""
    return f"{hash_split_sql(source)} WHERE {PASSES_RULES} AND {ALL_FINITE}"


MODEL_ROWS = model_rows(parse_columns_sql("listings"))

TYPED_LISTINGS = f"SELECT listing_id, snapshot_date, {render_per_column('{value} AS {name}', NUMERIC_COLUMNS)} FROM listings"

PREPARED_LISTINGS = f"""
    SELECT listing_id, snapshot_date, {render_per_column("{name}")} FROM ({parse_columns_sql("listings")}) WHERE {PASSES_RULES}
"""

REJECTED_LISTINGS = f"""
    WITH judged AS (
        SELECT listing_id, snapshot_date, list_filter(
            [{render_per_column("struct_pack(name := '{name}', text := {name}, number := {value})")}],
            lambda cell: cell.number IS NULL OR isnan(cell.number)
                OR (cell.name IN ('price', 'bedrooms') AND cell.number <= 0)
                OR (cell.name = 'price' AND cell.number >= 900000000)
        ) AS bad
        FROM listings
    )
    SELECT listing_id, snapshot_date, bad[1].name AS column_name,
           CASE WHEN NOT isnan(bad[1].number) THEN 'out_of_range' ELSE 'missing' END AS reason,
           bad[1].text AS cell_text, len(bad)::integer AS n_bad
    FROM judged WHERE len(bad) > 0
"""

LISTING_SPLIT = f"""
    SELECT listing_id, snapshot_date, bucket, side, CASE side WHEN 'train' THEN bucket % 2 END AS fold
    FROM ({MODEL_ROWS})
"""
