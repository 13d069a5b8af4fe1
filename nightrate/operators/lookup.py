"""Join a lookup table with unique keys to a large table whose join key may be skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.session import checkpoint_dataframe

BROADCAST_THRESHOLD_BYTES = 64 << 20
_NUM_SALT_BUCKETS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left- or inner-join `lookup_df` on `key`. Null keys never match.

    The lookup table is checkpointed, then broadcast if its size as JSON is at most `broadcast_bytes`. Otherwise a
    salted join is used: the lookup table is replicated per salt value, and `df` is salted by input partition ID.
    """
    lookup_df = checkpoint_dataframe(lookup_df)
    n_bytes = lookup_df.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()[0]
    if n_bytes <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), key, how)
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    salted_df = df.withColumn("salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"], how).drop("salt")
