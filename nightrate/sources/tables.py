"""Schemas and readers for the input tables: Parquet files or directories named `<table>.parquet` in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from nightrate.columns import MODEL_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from nightrate.sources.outputs import OutputTable
from nightrate.sources.storage import UNLIMITED_FILE_AGE, is_folder


def _string_fields_ddl(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


_DOWNLOADS_SCHEMA = "file_id bigint, market string, snapshot_date date, fetched_at timestamp, csv_text string"

SCHEMAS = {
    "listings": f"listing_id bigint, snapshot_date date, {_string_fields_ddl(TEXT_COLUMNS + NUMERIC_COLUMNS)}",
    "listing_files": _DOWNLOADS_SCHEMA,
    "listing_exports": _DOWNLOADS_SCHEMA,
    "listing_feed": (
        "event_id bigint, listing_id bigint, scraped_at timestamp, sent_at timestamp, "
        f"market string, room_type string, {_string_fields_ddl(MODEL_COLUMNS)}"
    ),
    "prediction_log": (
        "log_id bigint, listing_id bigint, model_name string, market string, scored_at timestamp, "
        "label double, prediction double"
    ),
    "sample_points": "point_id bigint, run_id bigint, batch_no int, x double, y double",
    "tuning_grids": (
        "entry_id bigint, grid_name string, model_family string, param_name string, param_values array<double>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. The input may also be another job's `OutputTable`."""
    table = OutputTable(spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name])
    return (
        table.read()
        if is_folder(spark, table.path) and table.exists()
        else table.read_folders([table.path])
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, bytes_per_batch: int = 1 << 38
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog `bytes_per_batch` at a time."""
    path = f"{data_dir}/{table_name}.parquet"
    if not is_folder(spark, path):
        # File streams accept only directories and glob patterns, so match a single file with a glob.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(path)
