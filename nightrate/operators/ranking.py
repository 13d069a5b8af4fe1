"""Skew-resistant ranking and cumulative operations that avoid sending an entire group to a single task."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.session import checkpoint_dataframe, cap_partitions, get_parallelism

_NUM_SLICES = 1_024
_BLOCKS_PER_SLOT = 32
_MAX_BLOCKS = 10_000
_BLOCKS_PER_LOG_UNIT = 256


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by` (nulls sort first). Uses map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with their 1-based rank in `place`.

    A local top-k runs on each input slice first, so the final ranking sees at most `k` rows per group and slice.
    For `k` up to 1000, Spark also applies the limit within each task before the shuffle.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(F.col("place") <= k)

    sliced_df = df.withColumn("slice", F.spark_partition_id() % _NUM_SLICES)
    return take_top_k(take_top_k(sliced_df, *keys, "slice").drop("slice"), *keys)


def with_quantile_blocks(df: DataFrame, column: str) -> DataFrame:
    """Bucketize a column of finite values by approximate quantiles, adding the ascending bucket index as `block`."""
    n_blocks = min(_BLOCKS_PER_SLOT * get_parallelism(df.sparkSession), _MAX_BLOCKS)
    quantiles = cap_partitions(df).approxQuantile(
        column, [i / n_blocks for i in range(1, n_blocks)], 0.5 / n_blocks
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    # Add zero to normalise -0.0 to 0.0, since Bucketizer's binary search treats them as different values.
    df = df.withColumn(column, F.col(column) + 0.0)
    return Bucketizer(splits=splits, inputCol=column, outputCol="block").transform(df)


def sum_preceding_rows(column: str, keys: Sequence[str], order_by: str) -> Column:
    """Sum a column over a group's preceding rows. Each group runs in a single task, so its size must be bounded."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(column).over(window))


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, count_cols: Sequence[str]
) -> DataFrame:
    """Replace each of `count_cols` with its inclusive cumulative sum per group, ordered by `order_by`.

    Rows must be unique on `keys` and `order_by`, with a `block` column that is non-decreasing in `order_by`. Each block
    is summed independently and offset by the preceding blocks' total, which spreads a large group over many tasks.
    """
    block_key = [*keys, "block"]
    offsets = (
        df.groupBy(*block_key)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumns(
            {name: sum_preceding_rows(name, keys, "block") for name in count_cols}
        )
    )
    # Union each offset in as the first row of its block. This avoids a join and any special handling of null keys.
    window = (
        Window.partitionBy(*block_key)
        .orderBy(F.desc("is_offset"), order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("is_offset", F.lit(False))
        .unionByName(
            offsets.withColumn("is_offset", F.lit(True)), allowMissingColumns=True
        )
        .withColumns({name: F.sum(name).over(window) for name in count_cols})
        .filter("NOT is_offset")
        .drop("is_offset")
    )


def lower_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact lower `median` of each group's finite `value`s, weighted by `count`.

    Keys must not be null. Only distinct values are sorted, in blocks partitioned by magnitude.
    """
    value_counts = checkpoint_dataframe(
        counts.groupBy(*keys, "value").agg(F.sum("count").alias("count"))
    )
    block = F.floor(F.signum("value") * F.log1p(F.abs("value")) * _BLOCKS_PER_LOG_UNIT)
    cumulative_counts = running_totals(
        value_counts.withColumn("block", block), keys, "value", ["count"]
    )
    totals = value_counts.groupBy(*keys).agg(F.sum("count").alias("total"))
    upper_half = cumulative_counts.join(totals, list(keys)).filter(
        2 * F.col("count") >= F.col("total")
    )
    return upper_half.groupBy(*keys).agg(F.min("value").alias("median"))
