"""Validate downloaded listing files and load the valid ones as prepared rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.columns import MODEL_COLUMNS
from nightrate.functions.literals import string_array
from nightrate.functions.names import name_key
from nightrate.operators.cleaning import ParseOptions, prepare
from nightrate.sources.csv_checks import inspect_files
from nightrate.sources.csv_files import read_records
from nightrate.sources.outputs import OutputTable

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("listing_id", *MODEL_COLUMNS)

_INVALID_STATUSES = ("malformed", "missing_column", "ambiguous_column")


def validate_files(
    files: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    id_column: str = "listing_id",
) -> DataFrame:
    """Inspect files and add `status` and `missing_columns`. In headers, `id_column` is an alias for `listing_id`.

    The status is 'malformed', 'missing_column', 'ambiguous_column' or 'ok', in that order of precedence.
    """

    def apply_id_alias(name: Column) -> Column:
        return F.when(
            name["key"] == name_key(id_column),
            name.withField("key", F.lit("listing_id")),
        ).otherwise(name)

    header_keys = F.col("header.key")
    required_keys = string_array(required)
    missing_keys = F.array_except(required_keys, header_keys)
    n_matches = F.size(
        F.filter(header_keys, lambda key: F.array_contains(required_keys, key))
    )
    status = (
        F.when(F.col("header").isNull(), "malformed")
        .when(F.size(missing_keys) > 0, "missing_column")
        .when(n_matches > len(required), "ambiguous_column")
        .otherwise("ok")
    )
    inspected_df = inspect_files(files).withColumn(
        "header", F.transform("header", apply_id_alias)
    )
    return inspected_df.withColumns(
        {"status": status, "missing_columns": F.array_join(missing_keys, ",")}
    )


def build_file_report(validated_df: DataFrame) -> DataFrame:
    """Return one row per validated file, with its status, record and column counts, and any validation errors."""
    n_columns = F.array_size("header").alias("n_columns")
    return validated_df.select(
        "file_id",
        "status",
        "n_records",
        n_columns,
        "missing_columns",
        "path",
        "problem",
    )


def read_valid_records(
    validated_df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS, **options
) -> DataFrame:
    """Read the files with status 'ok' using `read_records`.

    Gzip files are not splittable, so each is read into a single partition. Records are rebalanced before processing.
    """
    return read_records(validated_df.filter("status = 'ok'"), columns, **options).hint(
        "rebalance"
    )


def header_names(inspected_df: DataFrame) -> DataFrame:
    """Return the raw and cleaned name of each header field, flagging name collisions within a file."""
    header_fields = inspected_df.select(
        "file_id", F.posexplode("header").alias("position", "name")
    )
    n_occurrences = F.count("*").over(Window.partitionBy("file_id", "name.key"))
    return header_fields.select(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        "name.raw_name",
        "name.clean_name",
        (n_occurrences > 1).alias("clash"),
    )


def quarantine_files(
    validated_df: DataFrame,
    output_dir: str,
    statuses: Sequence[str] = _INVALID_STATUSES,
) -> None:
    """Write a report of files with the given statuses to the `quarantine` table, and log file and record counts."""
    table = OutputTable(validated_df.sparkSession, f"{output_dir}/quarantine")
    table.replace(
        build_file_report(validated_df.filter(F.col("status").isin(*statuses)))
    )
    counts = (
        validated_df.groupBy("status")
        .agg(F.count("*"), F.zeroifnull(F.sum("n_records")))
        .collect()
    )
    log.info(
        "Read %d raw records from %d files.",
        sum(row[2] for row in counts),
        sum(row[1] for row in counts),
    )
    for status, n_files, _ in counts:
        if status in statuses:
            log.warning(
                "Skipped %d file(s) with status %r; they are listed in %s.",
                n_files,
                status,
                table.path,
            )


def validate_and_quarantine_files(
    files: DataFrame,
    output_dir: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    id_column: str = "listing_id",
) -> DataFrame:
    """Return the result of `validate_files` after quarantining invalid files and logging file and record counts."""
    validated_df = validate_files(files, required, id_column)
    quarantine_files(validated_df, output_dir)
    return validated_df


def load_prepared(
    files: DataFrame,
    output_dir: str,
    parse_options: ParseOptions = ParseOptions(),
    id_column: str = "listing_id",
) -> DataFrame:
    """Ingest files, write the `prepared` and `quarantine` tables, and return the prepared rows."""
    records = read_valid_records(
        validate_and_quarantine_files(files, output_dir, id_column=id_column)
    )
    return OutputTable(files.sparkSession, f"{output_dir}/prepared").replace(
        prepare(records, parse_options)
    )
