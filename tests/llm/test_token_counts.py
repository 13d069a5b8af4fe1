"""Test that histogram statistics match those computed from per-document token counts."""

from math import ceil

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightrate.llm import corpus
from nightrate.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_count,
    truncated_totals,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents


def test_histogram_statistics_match_reference_tokenizer(spark, sample_texts):
    texts = (
        sample_texts[:300]
        + 2 * EDGE_CASE_TEXTS
        + ["<|endoftext|>", "word " * 200_000, "x" * 200_000]
    )
    texts.append("\n" * 1_500_000 + " \x1c\x85 ".join(EDGE_CASE_TEXTS[1:]))
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    lengths = np.sort(
        [len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts]
    )
    docs_df = make_documents(spark, texts, len(texts) * [None]).selectExpr(
        "*", "-1 AS n_tokens"
    )
    histogram_df = length_histogram(
        docs_df, token_count(corpus.get_tokenizer_path(corpus.BYTE_RANKS))
    )

    assert [tuple(row) for row in collect_sorted_by_id(histogram_df)] == [
        (
            n,
            (lengths == n).sum(),
            (lengths >= n).sum(),
            lengths[lengths >= n].sum(),
            (lengths <= n).mean(),
            np.minimum(lengths, n).sum(),
            len(lengths),
            lengths.sum(),
        )
        for n in np.unique(lengths)
    ]
    max_lengths = [0, 1, 512, 2_048, 10**9]
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert [
        tuple(row)
        for row in collect_sorted_by_id(truncated_totals(histogram_df, max_lengths))
    ] == [
        (
            n,
            (lengths > n).sum(),
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
        )
        for n in max_lengths
    ]
    assert [
        tuple(row)
        for row in collect_sorted_by_id(length_quantiles(histogram_df, quantiles))
    ] == [
        (quantile, lengths[max(ceil(quantile * len(lengths)) - 1, 0)])
        for quantile in quantiles
    ]


def test_empty_corpus_produces_empty_histogram(spark):
    histogram_df = length_histogram(make_documents(spark, []), F.length("text"))
    assert histogram_df.isEmpty()
    assert truncated_totals(histogram_df, [8]).isEmpty()
    assert tuple(length_quantiles(histogram_df, [0.5]).first()) == (0.5, None)
