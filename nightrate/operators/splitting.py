"""Assign rows to train/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 100
TRAIN_BUCKETS = 70
SEED = 24


def hash_bucket(key: Column) -> Column:
    """Map a key to one of 100 buckets using the MD5 hash of its string value, which is reproducible outside Spark."""
    hex_prefix = F.substring(F.md5(key.cast("string")), 1, 7)
    return F.conv(hex_prefix, 16, 10).cast("int") % NUM_BUCKETS


def hash_split(
    df: DataFrame, key: str = "listing_id", train_buckets: int = TRAIN_BUCKETS
) -> DataFrame:
    """Assign a deterministic train/test split by hashing the key, adding `bucket` and `side`.

    Rows with the same key always share a split, regardless of file layout or other rows. No shuffle is needed,
    and filters on `side` are pushed down ahead of parsing the other columns.
    """
    split = F.when(F.col("bucket") < train_buckets, "train").otherwise("test")
    return df.withColumn("bucket", hash_bucket(F.col(key))).withColumn("side", split)


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return df.filter("side = 'train'")


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return df.filter("side = 'test'")


def with_folds(df: DataFrame, folds: int) -> DataFrame:
    """Add a 0-based `fold` to the output of `hash_split` or `random_split`. It is null for test rows."""
    if not 2 <= folds <= TRAIN_BUCKETS:
        raise ValueError(
            f"The number of folds must lie between 2 and {TRAIN_BUCKETS}, not {folds}."
        )
    return df.withColumn(
        "fold", F.when(F.col("side") == "train", F.col("bucket") % folds)
    )


def random_split(
    df: DataFrame,
    train_ratio: float = 0.7,
    seed: int = SEED,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Add a random `side`, and a random `bucket` for `with_folds`, sampled independently for each row.

    The result depends on row order within partitions, so apply this before any shuffle to keep reruns and task
    retries deterministic. Alternatively, pass a unique `row_key` to derive the values from its hash instead.
    """

    def sample_uniform(seed_index: int) -> Column:
        # Spark adds the partition index to the seed, so the seeds of different random columns must be far apart.
        derived_seed = seed + (seed_index << 32)
        if not row_key:
            return F.rand(derived_seed)
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(derived_seed), *row_key), 11)
            * 2.0**-53
        )

    split = F.when(sample_uniform(0) < train_ratio, "train").otherwise("test")
    return df.withColumns(
        {"bucket": (sample_uniform(1) * 2**31).cast("int"), "side": split}
    )


def limit_rows_per_split(df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` arbitrary rows from each split. Tasks stop reading once they reach the limit.

    The selection is non-deterministic, so checkpoint the result before reusing it.
    """
    return (
        filter_train_rows(df)
        .limit(limit)
        .unionByName(filter_test_rows(df).limit(limit))
    )
