"""Tests for approximate profiling error bounds and missing-value counts on arbitrary schemas."""

from math import inf, nan
from statistics import mean, pstdev

import numpy as np

from nightrate.operators import profiling
from nightrate.plans import profiles
from nightrate.plans.preparation_sql import TYPED_LISTINGS
from nightrate.session import create_small_dataframe
from tests.support.compare import assert_near_quantile, assert_same_rows
from tests.support.made_up import listing
from tests.support.tables import Tables


def test_quantiles_are_within_rank_error_bound(spark, tables):
    typed_listings = tables.frame(TYPED_LISTINGS)
    quantiles = profiles.feature_quantiles_approx(spark, tables.folder).collect()
    assert (
        len({(name, percentile) for name, percentile, _ in quantiles})
        == len(quantiles)
        == 16 * 7
    )
    for name, percentile, value in quantiles:
        assert_near_quantile(
            value, typed_listings[name][np.isfinite(typed_listings[name])], percentile
        )


def test_quantiles_are_within_rank_error_bound_beyond_sketch_capacity(spark):
    n = 3_000_000
    permuted_df = spark.range(0, n, 1, 12).selectExpr(
        f"double(id * 1000003 % {n}) AS rank"
    )
    for _, percentile, rank in profiling.column_quantiles(
        permuted_df, ["rank"], range(1, 100)
    ).collect():
        assert abs(rank / n - percentile / 100) <= 0.001


def test_empty_columns_have_null_quantiles(spark, empty):
    quantiles = profiles.feature_quantiles_approx(spark, empty.folder)
    assert_same_rows(quantiles.select("quantile_value"), [(None,)] * 16 * 7)


def test_approx_distinct_counts_are_within_tolerance(spark, any_tables):
    listings = any_tables.frame("FROM listings")
    estimates = profiles.distinct_counts_approx(spark, any_tables.folder).collect()
    assert sorted(row.column_name for row in estimates) == sorted(listings.columns)
    for name, n_distinct, n_non_null in estimates:
        assert n_non_null == listings[name].count()
        assert abs(n_distinct - listings[name].nunique()) <= max(
            2, 0.05 * listings[name].nunique()
        )


def test_missing_value_counts_support_any_column_name_and_type(spark):
    rows = [(nan, "", None), (None, " NaN", 1), (inf, None, 2), (1.0, " ", 3)]
    df = create_small_dataframe(spark, rows, "`a.b` double, `it's` string, value int")
    assert profiling.count_nulls(df).first().asDict() == {
        "a.b": 1,
        "it's": 1,
        "value": 1,
    }
    assert profiling.count_nans(df).first().asDict() == {"a.b": 1}
    assert profiling.count_empties(df).first().asDict() == {
        "a.b": 2,
        "it's": 3,
        "value": 1,
    }
    expected = [("a.b", 4, 1, 1, 0), ("it's", 4, 1, 0, 1), ("value", 4, 1, 0, 0)]
    assert_same_rows(profiling.count_missing_per_column(df), expected)


def test_feature_summary_does_not_overflow_on_extreme_values(spark, tmp_path):
    column_values = {
        "beds": [1e200, 1.0, 2.0],
        "bedrooms": [1e300, 1e200, 5.0],
        "maximum_nights": [1.7e308, 1.7e308, -1e308],
    }
    listings = [
        listing(i, **{name: str(values[i]) for name, values in column_values.items()})
        for i in range(3)
    ]
    summary = profiles.feature_summary(
        spark, Tables.create(tmp_path, listings=listings).folder
    )
    actual = summary.filter(summary.column_name.isin(*column_values)).select(
        "column_name", "mean_value", "std_value"
    )
    assert_same_rows(
        actual,
        2
        * [
            (name, mean(values), pstdev(values))
            for name, values in column_values.items()
        ],
        1e-12,
    )
