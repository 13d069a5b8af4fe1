"""Test that base metrics match a reference implementation and the n-gram log ratio rejects low-quality text."""

import re
from collections import Counter
from random import Random

from nightrate.llm import jobs
from nightrate.llm.quality_rules import (
    QualityThresholds,
    evaluate_quality,
    compute_ngram_log_ratios,
    remove_low_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
)


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def extract_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_metrics_match_reference_on_edge_cases_and_long_texts(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\n \n \na b\r\na b\n<#>",
        "x" * 500_000,
    ]
    texts += [
        " ".join(generate_words(rng, n, vocab_size))
        for n in (49, 50, 300)
        for vocab_size in (2, 7, 5_000)
    ]
    texts.append(" ".join(2 * generate_words(rng, 100_000)))
    assert [
        extract_metrics(row)
        for row in collect_sorted_by_id(
            evaluate_quality(make_documents(spark, texts), [0.0])
        )
    ] == [reference_metrics(text) for text in texts]


def test_rejects_only_low_quality_documents_in_sample_corpus(
    spark, sample, sample_texts, sample_quality
):
    rows = collect_sorted_by_id(jobs.quality_verdicts(spark, sample.folder))
    assert [extract_metrics(row) for row in rows] == [
        reference_metrics(text) for text in sample_texts
    ]
    labeled_rows = [
        row for row in rows if row.doc_id in sample_quality and not row.base_failed
    ]
    assert [row.kept for row in labeled_rows] == [
        sample_quality[row.doc_id] == 1 for row in labeled_rows
    ]
    assert not all(row.kept for row in labeled_rows)
    assert not any(row.kept for row in rows if row.base_failed)


def test_log_ratios_are_zero_without_trusted_text(spark):
    docs_df = make_documents(spark, ["a b | c", None])
    unmatched_df = make_documents(spark, ["", "", ""], [None, 9, 9])
    assert (
        set(compute_ngram_log_ratios(docs_df, unmatched_df))
        == set(compute_ngram_log_ratios(docs_df.limit(0), docs_df))
        == {0.0}
    )


def test_trusted_ids_are_deduplicated(spark, without_broadcasts):
    docs_df = make_documents(spark, ["a b c", "| | |"])
    unique_df = make_documents(spark, [""], [0])
    duplicated_df = make_documents(spark, ["", ""], [0, 0])
    assert compute_ngram_log_ratios(docs_df, unique_df) == compute_ngram_log_ratios(
        docs_df, duplicated_df
    )


def test_int_trusted_ids_match_bigint_doc_ids(spark, without_broadcasts):
    docs_df = make_documents(spark, ["a b c", "| | |"])
    trusted_df = make_documents(spark, [""], [0])
    log_ratios = compute_ngram_log_ratios(
        docs_df, trusted_df.selectExpr("int(doc_id) AS doc_id")
    )
    assert any(log_ratios) and log_ratios == compute_ngram_log_ratios(
        docs_df, trusted_df
    )


def test_thresholds_are_inclusive_and_extra_columns_are_preserved(spark):
    docs_df = make_documents(
        spark, ["a b c", "a b c", "a b"], [None, None, 1]
    ).selectExpr("*", "7 AS measures", "8 AS kept")
    filtered_df = remove_low_quality(docs_df, [-0.25], QualityThresholds(min_words=3))
    assert [tuple(row) for row in filtered_df.collect()] == 2 * [(None, "a b c", 7, 8)]
    evaluated_rows = collect_sorted_by_id(
        evaluate_quality(docs_df, [-0.26], QualityThresholds(min_words=3))
    )
    assert [(row.measures, row.kept) for row in evaluated_rows] == 3 * [(7, False)]
