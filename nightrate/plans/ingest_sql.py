"""DuckDB reference queries for the jobs in `ingest`. They parse the CSV text with regexes instead of reading files."""

from collections.abc import Sequence

from nightrate.columns import MODEL_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from nightrate.plans.preparation_sql import (
    PASSES_RULES,
    render_per_column,
    parse_columns_sql,
)

_REQUIRED_COLUMNS = ["listing_id", *MODEL_COLUMNS]
_STAGED_COLUMNS = [name for name in TEXT_COLUMNS + NUMERIC_COLUMNS if name != "market"]
_CELL_BY_NAME_TEMPLATE = "coalesce(cells[list_position(keys, '{name}')], '') AS {name}"


def _parse_files_sql(table: str, required_columns: Sequence[str]) -> str:
    return rf"""
    WITH texts AS (
        SELECT *, regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', '') AS text FROM {table}
    ), cut AS (
        SELECT *, list_transform(
            regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+'),
            lambda line: list_transform(
                regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
                lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            )
        ) AS lines
        FROM texts WHERE len(regexp_extract_all(text, '"')) % 2 = 0
    ), sound AS (
        SELECT file_id, market, snapshot_date, lines[1] AS header, lines[2:] AS records, list_transform(
            lines[1],
            lambda raw: regexp_replace(replace(translate(raw, ' -/', '___'), '&', 'and'), '[^\pL\p{{Nd}}_]', '', 'g')
        ) AS names
        FROM cut WHERE list_max(list_transform(lines, lambda line: len(line))) = len(lines[1])
    ), keyed AS (
        SELECT *, list_transform(
            names, lambda name: translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ) AS keys
        FROM sound
    ), files AS (
        SELECT *, CASE
            WHEN NOT list_has_all(keys, {list(required_columns)}) THEN 'missing_column'
            WHEN len(list_filter(keys, lambda key: key IN {list(required_columns)})) > {len(required_columns)} THEN 'ambiguous_column'
            ELSE 'ok'
        END AS status
        FROM keyed
    ), usable AS (
        SELECT file_id, market, snapshot_date, keys, unnest(records) AS cells,
               generate_subscripts(records, 1) AS record_no
        FROM files WHERE status = 'ok'
    )
    """


def numbered_records_sql(table: str, required_columns: Sequence[str]) -> str:
    """Return a query for the record number and `required_columns` of each record in the valid files of `table`."""
    return f"{_parse_files_sql(table, required_columns)} SELECT file_id, record_no, {render_per_column(_CELL_BY_NAME_TEMPLATE, required_columns)} FROM usable"


_PARSED_FILES_CTE = _parse_files_sql("listing_files", _REQUIRED_COLUMNS)

FILE_RECORDS = f"""{_PARSED_FILES_CTE}
    SELECT file_id, list_resize(unnest(records), len(header), '') AS cells FROM files
"""

FILE_CHECKS = f"""{_PARSED_FILES_CTE}
    SELECT file_id, coalesce(status, 'malformed') AS status, len(records) AS n_records,
           len(header)::integer AS n_columns,
           CASE WHEN keys IS NOT NULL THEN
               concat_ws(',', {render_per_column("CASE WHEN NOT list_contains(keys, '{name}') THEN '{name}' END", _REQUIRED_COLUMNS)})
           END AS missing_columns
    FROM listing_files LEFT JOIN files USING (file_id)
"""

HEADER_NAMES = f"""{_PARSED_FILES_CTE}
    SELECT * EXCLUDE (key), count(*) OVER (PARTITION BY file_id, key) > 1 AS clash
    FROM (
        SELECT file_id, generate_subscripts(header, 1)::integer AS column_no,
               unnest(header) AS raw_name, unnest(names) AS clean_name, unnest(keys) AS key
        FROM files
    )
"""

PREPARED_RECORDS = f"""{_PARSED_FILES_CTE}, named AS (SELECT file_id, {render_per_column(_CELL_BY_NAME_TEMPLATE, _REQUIRED_COLUMNS)} FROM usable)
    SELECT * FROM ({parse_columns_sql("named")}) WHERE {PASSES_RULES}
"""

STAGED_RECORDS = rf"""{_PARSED_FILES_CTE}, named AS (
        SELECT file_id, {render_per_column(_CELL_BY_NAME_TEMPLATE, ["listing_id"])}, snapshot_date, market, {render_per_column(_CELL_BY_NAME_TEMPLATE, _STAGED_COLUMNS)}
        FROM usable
    )
    SELECT * REPLACE (try_cast(listing_id AS bigint) AS listing_id) FROM named
    WHERE regexp_full_match(listing_id, '\s*[+-]?\d+\s*') AND try_cast(listing_id AS bigint) IS NOT NULL
"""
