"""Jobs that analyse stored Monte Carlo sample points."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.monte_carlo import estimate_pi, running_estimates
from nightrate.sources.tables import read_table


def circle_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pi for each run as four times the fraction of its points inside the unit circle.

    Returns one row per run, with the standard error. Points outside the unit square are skipped and counted separately.
    """
    return estimate_pi(read_table(spark, data_dir, "sample_points"), ["run_id"])


def pi_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's cumulative pi estimate and standard error after every batch, to track convergence."""
    return running_estimates(
        read_table(spark, data_dir, "sample_points"), ["run_id"], "batch_no"
    )
