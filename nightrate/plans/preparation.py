"""Jobs that parse the string columns of staged listings and split the rows into training and test sets."""

import logging

from pyspark.sql import DataFrame, SparkSession

from nightrate.columns import LABEL, LISTING_KEY, MODEL_COLUMNS, NUMERIC_COLUMNS
from nightrate.operators.cleaning import (
    ParseOptions,
    prepare,
    get_rejected_rows,
    parse_columns,
)
from nightrate.operators.splitting import (
    SEED,
    limit_rows_per_split,
    random_split,
    with_folds,
)
from nightrate.plans.inputs import model_rows
from nightrate.session import resolve_work_folder
from nightrate.sources.outputs import OutputTable
from nightrate.sources.tables import read_table

log = logging.getLogger(__name__)

_TYPICAL_FILE_COUNT = 30


def type_listing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all 40 numeric listing columns: currency, percentages, bathrooms, flags, the host id and plain numbers.

    No rows are dropped; unparseable values become null.
    """
    return parse_columns(
        read_table(spark, data_dir, "listings").select(*LISTING_KEY, *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
    )


def prepare_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    readings: ParseOptions = ParseOptions(),
    n_files: int | None = None,
) -> DataFrame:
    """Write the price and features of listings that pass the cleaning rules to the `prepared` table.

    Rows are repartitioned evenly into `n_files` files (default 30). Each is written by a single task, so allow one
    file per 20 million rows.
    """
    raw_df = read_table(spark, data_dir, "listings")
    n_rows = raw_df.count()
    log.info("Read %d raw rows of %d columns.", n_rows, len(raw_df.columns))
    prepared_df = prepare(
        raw_df.select(*LISTING_KEY, *MODEL_COLUMNS), readings
    ).repartition(n_files or _TYPICAL_FILE_COUNT)
    return OutputTable(
        spark, f"{resolve_work_folder(spark, output_dir)}/prepared"
    ).replace(prepared_df)


def rejected_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    readings: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Report the rows dropped by `prepare_listings`, and write them with all raw values to the `rejected` table.

    Each row has its first invalid column, that column's raw value, the `reason` ('missing' or 'out_of_range') and
    the number of invalid values.
    """
    table = OutputTable(spark, f"{resolve_work_folder(spark, output_dir)}/rejected")
    rejected_df = table.replace(
        get_rejected_rows(read_table(spark, data_dir, "listings"), readings)
    )
    return rejected_df.select(
        *LISTING_KEY, "column_name", "reason", "cell_text", "n_bad"
    )


def split_by_listing(
    spark: SparkSession, data_dir: str, *, folds: int = 2
) -> DataFrame:
    """Assign each model input row a `side` and `fold` by listing id, so that no listing leaks across splits.

    Listings hash to a `bucket` from 0 to 99. Buckets below 70 form the training set, and only those rows have a fold.
    """
    return with_folds(model_rows(spark, data_dir), folds).select(
        *LISTING_KEY, "bucket", "side", "fold"
    )


def split_random(
    spark: SparkSession, data_dir: str, *, train_share: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Assign each prepared row a seeded random `side`. Unlike `split_by_listing`, a listing may be in both splits."""
    prepared_df = prepare(read_table(spark, data_dir, "listings")).select(
        *LISTING_KEY, LABEL
    )
    return random_split(prepared_df, train_share, seed).drop("bucket")


def limit_train_test(
    spark: SparkSession, data_dir: str, *, limit: int = 300
) -> DataFrame:
    """Return up to `limit` arbitrary model input rows per split, for smoke testing a job before a full run."""
    return limit_rows_per_split(
        model_rows(spark, data_dir).select("side", *LISTING_KEY, *MODEL_COLUMNS), limit
    )
