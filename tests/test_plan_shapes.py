"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from nightrate.columns import LISTING_KEY, MODEL_COLUMNS
from nightrate.operators.cleaning import get_rejected_rows
from nightrate.operators.monte_carlo import estimate_pi, random_points
from nightrate.plans import (
    accuracy,
    fits,
    preparation,
    profiles,
    scoring,
    simulation,
    validation,
)
from nightrate.sources.tables import read_table

MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(autouse=True)
def final_plans(spark):
    """Disable adaptive query execution so that physical plans are final before they run."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def explain_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def rejected_rows(spark, folder):
    return get_rejected_rows(read_table(spark, folder, "listings"))


@pytest.mark.parametrize(
    "job",
    [preparation.split_by_listing, preparation.split_random, scoring.score_test_rows],
)
def test_narrow_jobs_use_single_pruned_scan_and_parse_values_once(spark, made_up, job):
    plan = explain_plan(job(spark, made_up.folder))
    assert not re.search("Exchange|Python|Arrow", plan)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {*LISTING_KEY, *MODEL_COLUMNS}
    assert plan.count("regexp_extract(price") == 1


def test_pi_estimation_runs_entirely_in_jvm(spark):
    assert not re.search(
        "Python|Arrow", explain_plan(estimate_pi(random_points(spark, 100)))
    )


@pytest.mark.parametrize(
    ("job", "reduction"),
    [
        (accuracy.scatter_sample, "WindowGroupLimit"),
        (accuracy.worst_predictions, "WindowGroupLimit"),
        (fits.fit_per_market, "MapInArrow"),
        (profiles.missing_by_snapshot, "HashAggregate"),
        (scoring.errors_by_host, "HashAggregate"),
        (simulation.pi_convergence, "HashAggregate"),
    ],
)
def test_map_side_reduction_precedes_shuffle(spark, made_up, job, reduction):
    operators = re.findall(
        r"^\(\d+\) (\w+)", explain_plan(job(spark, made_up.folder)), re.MULTILINE
    )
    assert operators.index(reduction) < operators.index("Exchange")


@pytest.mark.parametrize(
    "job",
    [
        rejected_rows,
        preparation.type_listing_columns,
        profiles.feature_summary,
        scoring.score_feed_by_market,
        validation.cv_out_of_fold_predictions,
    ],
)
def test_codegen_method_size_is_within_jit_limit(spark, made_up, job):
    stages = job(spark, made_up.folder)._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        <= MAX_JIT_METHOD_BYTES
    )
