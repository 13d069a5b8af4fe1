"""Tokenize a corpus once and compute document length statistics from an exact histogram.

The histogram has one row per distinct length. Its suffix sums give the totals, any quantile, and the tokens retained
after truncation at any context limit, without rereading the texts.
"""

from base64 import b64decode
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.llm.frames import json_literal
from nightrate.llm.words import apply_text_udf
from nightrate.operators.ranking import running_totals
from nightrate.session import checkpoint_dataframe, create_small_dataframe

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A million consecutive spaces overflow tiktoken's regex engine, so longer texts are pre-split with the same pattern.
_MAX_SAFE_TEXT_LENGTH = 500_000

_LENGTHS_PER_BLOCK = 64


def token_count(ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> Column:
    """Count the tokens in the `text` column using a tiktoken rank file, which is only needed on the caller's machine.

    Null and empty texts have 0 tokens, and special tokens are encoded as ordinary text.
    """
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    encoding, piece_encoding = (
        tiktoken.Encoding(
            Path(ranks_path).name,
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        for pattern in (split_pattern, "(?s).+")
    )

    def count_tokens(text: str) -> int:
        if len(text) <= _MAX_SAFE_TEXT_LENGTH:
            return len(encoding.encode_ordinary(text))
        piece_counts = Counter(
            match[0] for match in regex.finditer(split_pattern, text)
        )
        return sum(
            count * len(piece_encoding.encode_ordinary(piece))
            for piece, count in piece_counts.items()
        )

    return apply_text_udf(
        lambda texts: pa.array(map(count_tokens, texts.to_pylist()), pa.int64()),
        "bigint",
    )


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct `n_tokens`, the value of the `length` expression (e.g. `token_count`).

    - `n_docs`: the number of documents of this length. `docs_at_least`, `tokens_at_least`: inclusive suffix sums.
    - `share_at_most`: the fraction of documents of at most this length, i.e. the quantile level of `n_tokens`.
    - `truncated_tokens`: the tokens remaining if every document is truncated to `n_tokens`.
    - `total_docs`, `total_tokens`: corpus totals.

    Every row is counted regardless of its id or length, including duplicates. A null length counts as 0. Empty input
    returns an empty histogram. Other input columns are dropped.
    """
    lengths = docs.select(F.coalesce(length, F.lit(0)).cast("bigint").alias("n_tokens"))
    counts = checkpoint_dataframe(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )
    total_docs, total_tokens = counts.selectExpr(
        "nvl(sum(n_docs), 0)", "nvl(sum(n_docs * n_tokens), 0)"
    ).first()
    with_sort_keys = counts.selectExpr(
        "*",
        "-n_tokens AS place",
        f"-n_tokens div {_LENGTHS_PER_BLOCK} AS block",
        "n_docs AS docs_at_least",
        "n_docs * n_tokens AS tokens_at_least",
    )
    return running_totals(
        with_sort_keys, [], "place", ["docs_at_least", "tokens_at_least"]
    ).selectExpr(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        f"try_divide({total_docs}L - docs_at_least + n_docs, {total_docs}L) AS share_at_most",
        f"{total_tokens}L - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        f"{total_docs}L AS total_docs",
        f"{total_tokens}L AS total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile `n_tokens` for each probability (`share`), or null if there are no documents."""
    total_docs = histogram.agg(F.max("total_docs")).first()[0] or 0
    cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    ranks = [
        ceil(Fraction(str(probability)) * total_docs) for probability in probabilities
    ]
    quantile_exprs = [
        F.min(F.when(cumulative_docs >= rank, F.col("n_tokens"))) for rank in ranks
    ]
    lengths = histogram.agg(F.array(*quantile_exprs)).first()[0]
    return create_small_dataframe(
        histogram.sparkSession,
        zip(map(float, probabilities), lengths),
        "share double, n_tokens bigint",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_lost` for truncation at each `context_limit`."""
    limit = F.explode(json_literal(sorted(set(limits)), "array<bigint>")).alias(
        "context_limit"
    )
    by_limit = histogram.select("*", limit).groupBy("context_limit", "total_tokens")
    totals = by_limit.agg(
        F.expr("max(if(n_tokens > context_limit, docs_at_least, 0))").alias("docs_cut"),
        F.expr("max(if(n_tokens > context_limit, tokens_at_least, 0))").alias(
            "tokens_in_cut_docs"
        ),
    )
    tokens_lost = F.col("tokens_in_cut_docs") - F.col("context_limit") * F.col(
        "docs_cut"
    )
    return totals.select(
        "context_limit",
        "docs_cut",
        (F.col("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
