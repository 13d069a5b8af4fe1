"""Tests for preparing and splitting the staged listings."""

import logging
from collections import Counter

import pytest

from nightrate.columns import LISTING_KEY
from nightrate.operators.cleaning import ParseOptions
from nightrate.operators.splitting import with_folds
from nightrate.plans import preparation
from nightrate.plans.preparation_sql import PREPARED_LISTINGS
from nightrate.sources.outputs import OutputTable
from tests.support.compare import assert_same_rows
from tests.support.made_up import listing
from tests.support.tables import Tables


@pytest.mark.parametrize(("chosen", "n_files"), [(None, 30), (4, 4)])
def test_prepared_rows_are_evenly_distributed_across_files(
    spark, made_up, caplog, chosen, n_files
):
    caplog.set_level(logging.INFO, "nightrate")
    prepared_df = preparation.prepare_listings(spark, made_up.folder, n_files=chosen)
    row_counts = [
        row["count"]
        for row in prepared_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert len(row_counts) == n_files
    assert max(row_counts) - min(row_counts) <= 1
    assert (
        f"Read {len(made_up.arrow('FROM listings'))} raw rows of 48 columns"
        in caplog.text
    )


def test_price_and_bathroom_parse_options(spark, tmp_path):
    rows = [
        listing(1, price="$1,250.00", bathrooms_text="2 baths"),
        listing(2, price="$9", bathrooms_text="Half-bath"),
    ]
    folder = Tables.create(tmp_path, listings=rows).folder

    def prepare_with_options(options):
        return preparation.prepare_listings(spark, folder, readings=options).select(
            "price", "bathrooms_text"
        )

    assert_same_rows(
        prepare_with_options(ParseOptions(price="first_number")), [(1.0, 2.0)]
    )
    assert_same_rows(
        prepare_with_options(ParseOptions(count_half_baths=True)),
        [(1250.0, 2.0), (9.0, 0.5)],
    )
    with pytest.raises(ValueError, match="Unknown price reading"):
        ParseOptions(price="last_number")


def test_quarantine_preserves_raw_values(spark, tmp_path):
    rows = [listing(1), listing(2, title="Attic", price="$5", bedrooms="0", beds="two")]
    preparation.rejected_listings(
        spark,
        Tables.create(tmp_path, listings=rows).folder,
        output_dir=f"{tmp_path}/out",
    )
    rejected_df = OutputTable(spark, f"{tmp_path}/out/rejected").read()
    actual = rejected_df.select(
        "title", "price", "beds", "column_name", "reason", "n_bad"
    )
    assert_same_rows(actual, [("Attic", "$5", "two", "bedrooms", "out_of_range", 2)])


def test_random_split_is_complete_deterministic_and_near_target_ratio(spark, tables):
    split = preparation.split_random(spark, tables.folder).toPandas()
    prepared = tables.frame(PREPARED_LISTINGS)
    assert_same_rows(split.drop(columns="side"), prepared[[*LISTING_KEY, "price"]])
    assert_same_rows(preparation.split_random(spark, tables.folder), split)
    for rows in [split, *(rows for _, rows in split.groupby("snapshot_date"))]:
        assert (
            abs((rows.side == "train").sum() - 0.7 * len(rows))
            <= 5 * (0.21 * len(rows)) ** 0.5
        )


@pytest.mark.parametrize("limit", [300, 10**6])
def test_row_limit_applies_to_each_split(spark, made_up, limit):
    limited_rows = preparation.limit_train_test(
        spark, made_up.folder, limit=limit
    ).toPandas()
    assert Counter(limited_rows.side) == {
        split: min(n, limit) for split, n in Counter(made_up.model_rows.side).items()
    }
    source_rows = made_up.model_rows[limited_rows.columns]
    assert Counter(limited_rows.itertuples(index=False)) <= Counter(
        source_rows.itertuples(index=False)
    )


def test_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="number of folds"):
        with_folds(spark.range(1), 1)
