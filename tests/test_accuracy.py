"""Tests for sampling, approximate quantiles and metrics of logged predictions."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from nightrate.models.scoring import metric_name
from nightrate.operators.evaluation import compute_grouped_metrics, filter_finite_pairs
from nightrate.plans import accuracy
from nightrate.sources.tables import read_table
from tests.support.compare import assert_near_quantile, assert_same_rows

FINITE_PAIRS_SQL = "FROM prediction_log WHERE isfinite(label) AND isfinite(prediction)"
NULL_PLACEHOLDERS = {"model_name": "(null)", "market": "(null)"}


def test_scatter_sample_preserves_distribution_per_model(spark, tables):
    pairs = tables.frame(FINITE_PAIRS_SQL).fillna(NULL_PLACEHOLDERS)
    sample = (
        accuracy.scatter_sample(spark, tables.folder)
        .toPandas()
        .fillna(NULL_PLACEHOLDERS)
    )
    assert_same_rows(sample, pairs[pairs.log_id.isin(sample.log_id)][sample.columns])
    for model, group in pairs.groupby("model_name"):
        sampled = sample[sample.model_name == model]
        assert len(sampled) == min(len(group), 1000)
        for column in ("log_id", "label", "prediction"):
            cdfs = [
                np.searchsorted(np.sort(df[column]), group[column], "right") / len(df)
                for df in (sampled, group)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.1


def test_error_quantiles_are_within_rank_tolerance(spark, tables):
    groups = (
        tables.frame(FINITE_PAIRS_SQL)
        .fillna(NULL_PLACEHOLDERS)
        .groupby(["model_name", "market"])
    )
    quantiles = (
        accuracy.error_quantiles_approx(spark, tables.folder)
        .fillna(NULL_PLACEHOLDERS)
        .collect()
    )
    assert sorted(row[:3] for row in quantiles) == [
        (*key, percentile) for key, _ in groups for percentile in (50, 90, 99)
    ]
    for model, market, percentile, n_pairs, error in quantiles:
        group = groups.get_group((model, market))
        assert n_pairs == len(group)
        assert_near_quantile(error, (group.label - group.prediction).abs(), percentile)


def test_metrics_match_mllib(spark, made_up):
    pairs = filter_finite_pairs(read_table(spark, made_up.folder, "prediction_log"))
    actual = compute_grouped_metrics(pairs).first()
    for name in ("rmse", "mse", "mae", "r2", "var"):
        assert actual[metric_name(name)] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(pairs)
        )
