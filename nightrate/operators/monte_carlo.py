"""Estimate pi from the fraction of random points in the unit square that fall inside the unit circle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.operators.ranking import running_totals

# Batch numbers are 32-bit, so there are at most 65,536 batches per block and 65,536 blocks per run.
_BLOCK_BITS = 16


def random_points(
    spark: SparkSession, n: int, n_partitions: int | None = None, seed: int = 0
) -> DataFrame:
    """Generate `n` uniformly distributed points. Output is deterministic for a given seed and partition count."""
    # Spark adds the partition index to the seed, so the x and y seeds must be far apart.
    x_seed = (2 * seed) << 32
    y_seed = (2 * seed + 1) << 32
    return spark.range(0, n, 1, n_partitions).select(
        F.rand(x_seed).alias("x"), F.rand(y_seed).alias("y")
    )


def count_hits(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count valid points (in the unit square), skipped points and hits (strictly inside the circle) per group."""
    x, y = F.col("x"), F.col("y")
    in_unit_square = (x >= 0) & (x < 1) & (y >= 0) & (y < 1)
    return points.groupBy(*keys).agg(
        F.count_if(in_unit_square).alias("n_points"),
        (F.count("*") - F.count_if(in_unit_square)).alias("n_skipped"),
        F.count_if(in_unit_square & (x * x + y * y < 1)).alias("hits"),
    )


def _with_estimate(counts: DataFrame) -> DataFrame:
    hit_rate = F.try_divide("hits", "n_points")
    std_error = F.sqrt(F.try_divide(hit_rate * (1 - hit_rate), "n_points"))
    return counts.withColumns({"pi_estimate": 4 * hit_rate, "std_error": 4 * std_error})


def estimate_pi(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return counts per group with the pi estimate and its standard error, both null if no points are valid."""
    return _with_estimate(count_hits(points, keys))


def running_estimates(
    points: DataFrame, keys: Sequence[str], batch_col: str
) -> DataFrame:
    """Return the cumulative pi estimate per group after each batch, accumulated in batch number order."""
    batch_counts = count_hits(points, [*keys, batch_col]).withColumn(
        "block", F.shiftright(batch_col, _BLOCK_BITS)
    )
    totals = running_totals(batch_counts, keys, batch_col, ["n_points", "hits"])
    return _with_estimate(totals.select(*keys, batch_col, "n_points", "hits"))
