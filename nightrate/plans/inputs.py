"""Shared helpers for loading job input rows and files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from nightrate.columns import MODEL_COLUMNS, NUMERIC_COLUMNS
from nightrate.functions.missing import all_finite
from nightrate.operators.cleaning import passes_rules, parse_columns
from nightrate.operators.splitting import hash_split
from nightrate.session import resolve_work_folder
from nightrate.sources.csv_files import Paths, list_files
from nightrate.sources.landing import land_files
from nightrate.sources.tables import read_table


def model_rows(
    spark: SparkSession, data_dir: str, columns: Collection[str] = MODEL_COLUMNS
) -> DataFrame:
    """Return the listings that are valid input for a model using `columns`, with their `bucket` and `side`.

    Numeric columns in `columns` are parsed, and must be finite and pass the cleaning rules. Other columns are neither
    parsed nor filtered on, and are pruned from the scan unless a job selects them.
    """
    rule_columns = [name for name in MODEL_COLUMNS if name in columns]
    numeric_columns = rule_columns + [
        name for name in NUMERIC_COLUMNS if name in columns and name not in rule_columns
    ]
    parsed_df = parse_columns(
        hash_split(read_table(spark, data_dir, "listings")), numeric_columns
    )
    return parsed_df.filter(passes_rules(rule_columns)).filter(
        all_finite(*numeric_columns)
    )


def resolve_input_files(
    spark: SparkSession, data_dir: str, paths: Paths = (), table: str = "listing_files"
) -> DataFrame:
    """List the files at `paths`. If none are given, land the downloads in `table` in a new directory and list those."""
    if paths:
        return list_files(spark, paths)
    return land_files(
        read_table(spark, data_dir, table).drop("fetched_at"),
        f"{resolve_work_folder(spark)}/landing",
    )
