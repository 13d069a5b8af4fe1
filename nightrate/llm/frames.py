"""DataFrame helpers shared by the operators."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightrate.session import checkpoint_dataframe, resolve_work_folder

BROADCAST_SETTING = "spark.nightrate.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20

# The bitmap filter is split into this many pages, each a 4 kB Spark bitmap, for at most 16 MB.
_SIEVE_PAGES = 1 << 12
_PAGE_BITS = 1 << 15


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by ''."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Build a key that identifies a document even with null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    used_names = {column.lower() for column in df.columns}
    while name in used_names:
        name += "_"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so Spark cannot inline its expression into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Flatten a struct column into top-level columns, overwriting any with the same names."""
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared work directory and read it back, for use in iterative algorithms.

    A checkpoint would inherit its plan's size estimate, which every join multiplies until it has millions of digits.
    """
    work_dir = resolve_work_folder(df.sparkSession)
    df.write.parquet(work_dir)
    return df.sparkSession.read.schema(df.schema).parquet(work_dir)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized lookup DataFrame based on its size as JSON.

    Up to `spark.nightrate.llm.broadcastBytes` (default 16 MB), it is broadcast to avoid shuffling the large side.
    Above that, a sort-merge join reshuffles both sides, which lets adaptive query execution split skewed partitions.
    """
    return materialized_df.hint(
        "broadcast" if _fits_broadcast(materialized_df) else "merge"
    )


def _fits_broadcast(materialized_df: DataFrame) -> bool:
    max_bytes = int(
        materialized_df.sparkSession.conf.get(
            BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return (
        materialized_df.selectExpr(
            "zeroifnull(sum(octet_length(to_json(struct(*)))))"
        ).first()[0]
        <= max_bytes
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and add a join hint based on its size."""
    return broadcast_if_small(checkpoint_dataframe(df))


def join_texts(
    docs: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join documents to a lookup table while shuffling as little text as possible.

    The join key must have the same name and type on both sides. A small table is broadcast. For a larger one, its keys
    are hashed into a fixed-size bitmap filter, and only documents that pass the filter are shuffled; the rest cannot
    match. If there are more keys than bits in the filter, all documents are shuffled. `how` is 'inner', 'left', 'semi'
    or 'anti'. All three strategies return the same rows.
    """
    materialized_df = checkpoint_dataframe(lookup_df)
    if _fits_broadcast(materialized_df):
        return docs.join(F.broadcast(materialized_df), on, how)
    if materialized_df.count() > _SIEVE_PAGES * _PAGE_BITS:
        return docs.join(materialized_df.hint("merge"), on, how)
    candidates, unmatched = _split_by_key_bitmap(docs, materialized_df, on)
    return candidates.join(materialized_df.hint("merge"), on, how).union(
        unmatched.join(materialized_df.limit(0), on, how)
    )


def _split_by_key_bitmap(
    docs: DataFrame, lookup_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split documents into candidate matches and definite non-matches using a bitmap of the lookup's join keys."""
    page_col = unique_column_name(docs, "page_no")
    bitmap_col = unique_column_name(docs, "bitmap")
    page = F.pmod(F.shiftright(F.xxhash64(on), 32), _SIEVE_PAGES)
    bit = F.pmod(F.xxhash64(on), _PAGE_BITS).cast("int")
    bitmap_pages = lookup_df.groupBy(page.alias(page_col)).agg(
        F.bitmap_construct_agg(bit).alias(bitmap_col)
    )
    joined = docs.join(
        F.broadcast(checkpoint_dataframe(bitmap_pages)), page == F.col(page_col), "left"
    )
    byte = F.conv(
        F.hex(F.substring(bitmap_col, F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, bit % 8).eqNullSafe(1)
    return joined.filter(is_set).drop(page_col, bitmap_col), joined.filter(
        ~is_set
    ).drop(page_col, bitmap_col)


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep ('semi') or remove ('anti') the documents whose `row_key` is in the `key` column of `keys`."""
    key_col = unique_column_name(docs, "key")
    return join_texts(
        docs.withColumn(key_col, row_key()),
        keys.select(F.col("key").alias(key_col)),
        key_col,
        how,
    ).drop(key_col)


def json_literal(value: object, schema: str) -> Column:
    """Build a nested literal, such as model weights, passing it to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples of configuration values, using only SQL functions."""
    field_names = StructType.fromDDL(schema).names
    records = [dict(zip(field_names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(json_literal(records, f"array<struct<{schema}>>"))
    )
