"""Data profiling jobs for the staged listings, before and after cleaning."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import (
    DOUBLE_COLUMNS,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from nightrate.functions import cells
from nightrate.functions.missing import all_finite
from nightrate.models.moments import total_moments
from nightrate.operators import profiling
from nightrate.operators.cleaning import passes_rules, parse_columns
from nightrate.plans.inputs import model_rows
from nightrate.session import create_small_dataframe
from nightrate.sources.tables import read_table


def price_text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which prices would be misparsed by stopping at the thousands separator, with their row counts.

    Returns one row per distinct price string, with the naively parsed `first_number`, the full `amount`, and whether
    they differ.
    """
    counts = profiling.text_frequencies(
        read_table(spark, data_dir, "listings"), "price"
    )
    return (
        counts.withColumns(
            {
                "first_number": cells.first_number(counts.price),
                "amount": cells.amount(counts.price),
            }
        )
        .withColumn("differs", ~F.equal_null("first_number", "amount"))
        .withColumnRenamed("price", "price_text")
    )


def bathrooms_text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare parsing with and without half-baths for each distinct `bathrooms_text` value, with its row count."""
    counts = profiling.text_frequencies(
        read_table(spark, data_dir, "listings"), "bathrooms_text"
    )
    text_col = counts.bathrooms_text
    return counts.withColumns(
        {
            "baths": cells.baths(text_col),
            "baths_with_half": cells.baths_with_half(text_col),
        }
    )


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each non-empty string that parses to null in a numeric column."""
    return profiling.count_unparseable_texts(
        read_table(spark, data_dir, "listings"), NUMERIC_COLUMNS
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of null counts for the parsed numeric columns, covering null, empty and unparseable input."""
    return profiling.count_matching_values(
        read_table(spark, data_dir, "listings"), NUMERIC_COLUMNS, F.isnull
    )


def nan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of NaN counts for the columns parsed as doubles."""
    return profiling.count_matching_values(
        read_table(spark, data_dir, "listings"), DOUBLE_COLUMNS, F.isnan
    )


def empty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting null, '' or 'NaN' values per raw column. Whitespace-only values and 'NA' do not count."""
    return profiling.count_empties(
        read_table(spark, data_dir, "listings").select(*TEXT_COLUMNS, *NUMERIC_COLUMNS)
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, NaN and empty string counts for the parsed listings, one row per column."""
    return profiling.count_missing_per_column(
        parse_columns(read_table(spark, data_dir, "listings"), NUMERIC_COLUMNS)
    )


def missing_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values by snapshot, since source failures tend to affect one market and date at a time.

    Returns one row per market, snapshot and model column, with counts of null, empty, unparseable, NaN, infinite and
    finite values.
    """
    listings = read_table(spark, data_dir, "listings")
    return profiling.count_cell_states(
        listings, ["market", "snapshot_date"], MODEL_COLUMNS
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listing rows by their missing model columns, to show which columns cause the most dropped rows.

    Returns one row per pattern ('' for complete rows), with its row count, distinct listing count and share of rows.
    """
    listings = read_table(spark, data_dir, "listings")
    patterns = profiling.count_missing_patterns(
        parse_columns(listings), MODEL_COLUMNS, "listing_id"
    )
    row_share = F.col("n_rows") / listings.agg(F.count("*")).scalar()
    return patterns.withColumnRenamed("n_entities", "n_listings").withColumn(
        "row_share", row_share
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics to check that cleaning does not distort price or any feature.

    Returns one row per model column and `stage`: 'typed' covers all finite values, and 'model' only those in the model
    rows.
    """
    stages = {
        "typed": F.lit(True),
        "model": passes_rules() & all_finite(*MODEL_COLUMNS),
    }
    return profiling.summarise_stages(
        parse_columns(read_table(spark, data_dir, "listings")), MODEL_COLUMNS, stages
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features correlate with price and which are collinear.

    Returns one row per pair of model columns, with their Pearson correlation on the model rows, or null if either
    column is constant.
    """
    moments = total_moments(model_rows(spark, data_dir), MODEL_COLUMNS)
    pairs = combinations(enumerate(MODEL_COLUMNS), 2)
    rows = [
        (col_a, col_b, moments.correlation(i, j) if moments else None)
        for (i, col_a), (j, col_b) in pairs
    ]
    return create_small_dataframe(
        spark, rows, "column_a string, column_b string, correlation double"
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price and each feature before any rows are dropped.

    Returns one row per model column and `percent_point`. Each quantile is an actual value from the column, with a
    relative rank error of at most 0.001.
    """
    parsed_df = parse_columns(read_table(spark, data_dir, "listings"))
    return profiling.column_quantiles(
        parsed_df, MODEL_COLUMNS, (1, 5, 25, 50, 75, 95, 99)
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's estimated cardinality and non-null count, to tell categorical data from free text."""
    return profiling.estimate_distinct_counts(read_table(spark, data_dir, "listings"))
