"""Tests that moments are independent of how the rows are partitioned."""

import subprocess
import sys
from functools import partial

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from nightrate.models.moments import (
    Moments,
    collect_moments,
    moments_by,
    merge_all_moments,
    merge_moments,
)

VALUES = np.random.default_rng(0).normal([0, 1e9, 0.1], [1, 1, 0], (50, 3))


@given(st.sets(st.integers(1, len(VALUES) - 1)))
def test_merged_partition_moments_match_full_dataset(split_indices):
    total = merge_moments(map(Moments.of, np.split(VALUES, sorted(split_indices))))
    assert total.n == len(VALUES)
    assert total.mean == pytest.approx(VALUES.mean(axis=0))
    assert total.correlations * np.outer(total.std, total.std) == pytest.approx(
        np.cov(VALUES.T, bias=True), abs=1e-6
    )
    assert total.std[2] == 0
    assert total.correlation(0, 2) is None


@pytest.mark.parametrize("factor", [1e-290, 1e290])
def test_handles_values_whose_squares_overflow_or_underflow(factor):
    baseline, scaled = (
        merge_moments(map(Moments.of, np.split(values, [1, 20])))
        for values in (VALUES, VALUES * factor)
    )
    assert scaled.std / factor == pytest.approx(baseline.std)
    assert scaled.correlations == pytest.approx(baseline.correlations, abs=1e-6)


def test_aggregates_groups_across_partitions(spark):
    df = spark.range(0, 90_000, 1, 5).selectExpr(
        "nullif(id % 3, 0) AS key", "double(id) AS x"
    )
    groups = collect_moments(df, "key", ["x"])
    for key, start in ((None, 0), (1, 1), (2, 2)):
        values = np.arange(start, 90_000, 3)
        assert (groups[key].n, *groups[key].mean, *groups[key].std) == pytest.approx(
            (len(values), values.mean(), values.std())
        )


def test_high_cardinality_groups_remain_distributed(spark):
    df = spark.range(0, 24_000, 1, 2).selectExpr("id % 12000 AS key", "double(id) AS x")
    groups = moments_by(df, ["key"], ["x"]).checkpoint()
    assert (
        groups.filter("moments[0] = 2 AND moments[1] = key + 6000").count()
        == groups.count()
        == 12_000
    )
    assert merge_all_moments(groups).std[0] == pytest.approx(np.arange(24_000).std())


def test_collect_moments_raises_above_group_limit(spark, monkeypatch):
    monkeypatch.setattr("nightrate.models.moments.MOST_COLLECTED_GROUPS", 5)
    with pytest.raises(ValueError, match="too many values"):
        collect_moments(
            spark.range(6).selectExpr("id AS key", "double(id) AS x"), "key", ["x"]
        )


def test_pickled_task_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['nightrate'] = None; print(pickle.load(sys.stdin.buffer)().n)"
    pickled_task = cloudpickle.dumps(partial(Moments.of, VALUES))
    assert int(
        subprocess.check_output([sys.executable, "-c", script], input=pickled_task)
    ) == len(VALUES)
