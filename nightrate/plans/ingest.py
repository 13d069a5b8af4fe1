"""Ingestion jobs for downloaded CSV files.

Each job lands the CSV text in `listing_files` as gzip files and reads those. If `paths` is given (a directory, a glob
pattern or a list of them), it reads the matching files instead.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import NUMERIC_COLUMNS, TEXT_COLUMNS
from nightrate.functions.cells import identifier
from nightrate.functions.times import utc_day
from nightrate.operators.cleaning import ParseOptions
from nightrate.operators.listing_files import (
    validate_and_quarantine_files,
    validate_files,
    build_file_report,
    header_names,
    load_prepared,
    quarantine_files,
    read_valid_records,
)
from nightrate.plans.inputs import resolve_input_files
from nightrate.session import cached, resolve_work_folder
from nightrate.sources.csv_checks import inspect_files
from nightrate.sources.csv_files import Paths, read_records
from nightrate.sources.outputs import OutputTable

log = logging.getLogger(__name__)


def read_listing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Paths = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Return the raw records of all well-formed files: `file_id` and the string array `cells`, in header order.

    A file that is empty, has an unterminated quote or has a record with more fields than its header is skipped and
    recorded in the `quarantine` table.
    """
    validated_files = validate_files(resolve_input_files(spark, data_dir, paths))
    quarantine_files(
        validated_files, resolve_work_folder(spark, output_dir), ["malformed"]
    )
    return read_records(validated_files)


def check_listing_files(
    spark: SparkSession, data_dir: str, *, paths: Paths = ()
) -> DataFrame:
    """Validate the downloaded files and return a report with one row per file.

    `status` is 'ok', 'malformed', 'missing_column' or 'ambiguous_column'. The last two mean that the id, price or a
    feature column is missing or duplicated. Counts are null for malformed files.
    """
    return build_file_report(
        validate_files(resolve_input_files(spark, data_dir, paths))
    ).drop("path", "problem")


def clean_header_names(
    spark: SparkSession, data_dir: str, *, paths: Paths = ()
) -> DataFrame:
    """Map each header field to its normalized column name and flag name collisions within the same header.

    Returns one row per well-formed file and 1-based `column_no`.
    """
    return header_names(inspect_files(resolve_input_files(spark, data_dir, paths)))


def prepare_listing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Paths = (),
    output_dir: str | None = None,
    readings: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Load price and features from valid files into the `prepared` table, and record invalid files in `quarantine`."""
    return load_prepared(
        resolve_input_files(spark, data_dir, paths),
        resolve_work_folder(spark, output_dir),
        readings,
    )


def stage_listing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Paths = (),
    output_dir: str | None = None,
    id_column: str = "listing_id",
    market: str | None = None,
    snapshot_date: str | None = None,
) -> DataFrame:
    """Stage the records of all valid files as the `listings` table, so that `output_dir` can be used as a `data_dir`.

    The output has `file_id` and the `listings` schema, regardless of the input headers. A missing optional column is
    filled with '', and a duplicated one uses its first occurrence. Records whose `id_column` is not a 64-bit integer
    go to the `unreadable_ids` table, and invalid files to `quarantine`.

    Market and snapshot date come from the download metadata. Files at `paths` use the `market` and `snapshot_date`
    arguments instead. `snapshot_date` (e.g. '2025-01-09') defaults to each file's last-modified date in UTC.
    """
    work_dir = resolve_work_folder(spark, output_dir)
    files = resolve_input_files(spark, data_dir, paths)
    if paths:
        date_col = (
            F.lit(snapshot_date).cast("date")
            if snapshot_date
            else utc_day(F.col("modified_at"))
        )
        files = files.withColumns(
            {"market": F.lit(market).cast("string"), "snapshot_date": date_col}
        )
    columns = (
        "listing_id",
        *(name for name in TEXT_COLUMNS if name != "market"),
        *NUMERIC_COLUMNS,
    )
    validated_files = validate_and_quarantine_files(
        files, work_dir, id_column=id_column
    )
    listing_id = identifier(F.col("listing_id"))
    with cached(
        read_valid_records(
            validated_files, columns, of_file=("file_id", "snapshot_date", "market")
        )
    ) as records:
        invalid_ids_table = OutputTable(spark, f"{work_dir}/unreadable_ids")
        if n_invalid := invalid_ids_table.replace(
            records.filter(listing_id.isNull())
        ).count():
            log.warning(
                "Skipped %d record(s) without a readable id; they are in %s.",
                n_invalid,
                invalid_ids_table.path,
            )
        staged_df = records.filter(listing_id.isNotNull()).select(
            "file_id",
            listing_id.alias("listing_id"),
            "snapshot_date",
            *TEXT_COLUMNS,
            *NUMERIC_COLUMNS,
        )
        return OutputTable(spark, f"{work_dir}/listings.parquet").replace(staged_df)
