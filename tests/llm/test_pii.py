"""Test that base spans match the reference regexes and the tree model finds what they miss. All PII is synthetic."""

import re
from hashlib import sha256
from math import inf
from random import Random

from pyspark.sql import functions as F

from nightrate.llm import spans
from nightrate.llm.pii import (
    calibrate_threshold,
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from nightrate.llm.pii_examples import generate_synthetic_examples
from nightrate.llm.pii_patterns import BASE_PATTERNS, CANDIDATE_GENERATORS, candidates
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
]


def reference_report(text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, regex, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    )
    counts = [sum(span[1] == rule_index for span in matches) for rule_index in range(4)]
    return *counts, sha256(",".join(span[2] for span in matches).encode()).hexdigest()


def redact_texts(spark, model, texts):
    return [
        row.text
        for row in collect_sorted_by_id(
            redact_personal_data(make_documents(spark, texts), model)
        )
    ]


def test_base_spans_match_reference_on_sample_and_random_fragments(
    spark, span_model, sample_texts
):
    rng = Random(1)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        "x.y",
        "1.2",
        ".255",
        ".256",
        ".00000000000000000001",
        "+1 ",
        "(555)",
    ]
    fragments += [
        "-",
        " ",
        "4111 1111 1111 1111",
        "0000000",
        "555-0100",
        "😀",
        "é",
        "\n",
        "٣",
    ]
    texts = (
        sample_texts
        + EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    )
    pii_df = find_personal_data(make_documents(spark, texts), span_model)
    rows = collect_sorted_by_id(
        pii_df.select("doc_id", *spans.report_columns(F.col("spans"), BASE_PATTERNS))
    )
    assert [tuple(row)[1:6] for row in rows] == [
        reference_report(text) for text in texts
    ]
    assert not any(row.spans for row in rows[: len(sample_texts)] if not any(row[1:5]))


def test_held_out_precision_and_recall(spark, span_model):
    rows = find_personal_data(
        generate_synthetic_examples(spark, 1_500, seed=99), span_model, "found"
    ).collect()
    rows = [row for row in rows if not any(span.base for span in row.found)]
    n_true_positives = sum(bool(row.found and row.spans) for row in rows)
    assert n_true_positives >= 0.95 * sum(bool(row.found) for row in rows)
    assert n_true_positives >= 0.9 * sum(bool(row.spans) for row in rows)


def test_classifies_ambiguous_numbers_by_context(spark, span_model):
    cases = {
        "please call 2025550143 today": "please call [PHONE] today",
        "your order 2025550143 has shipped": "your order 2025550143 has shipped",
        "I was born on 12/03/1984.": "I was born on [BIRTH_DATE].",
        "The meeting of 12/03/1984.": "The meeting of 12/03/1984.",
        "ask pat [at] example [dot] org": "ask [EMAIL]",
        "docs are available at example.org": "docs are available at example.org",
        "so +1 (202) 555-0143 4111111111111111 ends": "so [PHONE] [CARD] ends",
    }
    assert redact_texts(spark, span_model, list(cases)) == list(cases.values())


def test_every_generator_match_yields_a_candidate(spark):
    texts = ["write to kim at example.com", "login from dead:beef::cafe"]
    texts += [
        row.text for row in generate_synthetic_examples(spark, 600, seed=7).collect()
    ]
    match_counts = [
        F.regexp_count("text", F.lit(generator.regex)).alias(generator.kind)
        for generator in CANDIDATE_GENERATORS
    ]
    kinds = candidates(F.col("text"))["span"]["kind"].alias("kinds")
    rows = collect_sorted_by_id(
        make_documents(spark, texts).select("doc_id", kinds, *match_counts)
    )
    assert [row.kinds for row in rows[:2]] == [["email"], ["ip"]]
    for row in rows:
        assert row.kinds == [
            generator.kind
            for generator in CANDIDATE_GENERATORS
            for _ in range(row[generator.kind])
        ]


def test_redacts_obfuscated_email_regardless_of_trailing_text(spark, span_model):
    suffixes = ["", " and meet @ noon", " on the dot today"]
    texts = [f"write to kim at example.com{suffix}" for suffix in suffixes]
    assert redact_texts(spark, span_model, texts) == [
        f"write to [EMAIL]{suffix}" for suffix in suffixes
    ]


def test_redaction_preserves_text_outside_spans(spark, span_model):
    cases = {
        "😀 a@example.org\ufeff é 10.0.0.1": "😀 [EMAIL]\ufeff é [IP]",
        "me@10.0.0.1!": "[EMAIL]!",
        "+1 202 555 0143@example.org": "[PHONE][EMAIL]",
    } | dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS))
    assert redact_texts(spark, span_model, list(cases)) == list(cases.values())


def test_handles_long_repetitive_texts_and_many_spans(spark, span_model):
    repetitive_texts = ["7" * 300_000, "1 " * 150_000, "a" * 300_000 + " @"]
    texts = [
        *repetitive_texts,
        "x@" + "a." * 100_000 + "b",
        "é a@example.org " * 30_000,
    ]
    assert redact_texts(spark, span_model, texts) == [
        *repetitive_texts,
        "[EMAIL]",
        "é [EMAIL] " * 30_000,
    ]


def test_preserves_duplicate_rows_and_extra_columns(spark, span_model):
    docs_df = make_documents(spark, 2 * ["a@example.org"], [None, None]).selectExpr(
        "*", "1 AS spans", "2 AS candidate"
    )
    assert [
        tuple(row) for row in redact_personal_data(docs_df, span_model).collect()
    ] == 2 * [(None, "[EMAIL]", 1, 2)]


def test_model_without_training_examples_redacts_only_base_spans(spark):
    model = fit_span_model(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, model, ["call 2025550143 or a@example.org"]) == [
        "call 2025550143 or [EMAIL]"
    ]


def test_calibrated_threshold_meets_precision_without_splitting_ties():
    scored_labels = [(3.0, True), (2.0, True), (2.0, True), (2.0, False), (-1.0, False)]
    assert calibrate_threshold(scored_labels, 0.9) == 2.5
    assert calibrate_threshold(scored_labels, 0.7) == 0.5
    assert (
        calibrate_threshold([(1.0, False)], 0.7) == calibrate_threshold([], 0.7) == inf
    )
