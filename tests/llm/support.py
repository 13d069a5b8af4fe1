"""Helpers for building small test corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from nightrate.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "\x00 nul\x00byte",
    "ÄÖ İ ß 😀 \xa0 \u2028 \ufeff x",
]


def generate_words(rng: Random, n_words: int, vocab_size: int = 5_000) -> list[str]:
    """Sample random words from a synthetic vocabulary."""
    digit_to_letter = str.maketrans("0123456789", "aeiounrstl")
    return [
        str(rng.randrange(vocab_size)).translate(digit_to_letter)
        for _ in range(n_words)
    ]


def make_documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame, assigning sequential IDs from 0 unless `ids` is provided."""
    return create_small_dataframe(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by the first column, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0))
