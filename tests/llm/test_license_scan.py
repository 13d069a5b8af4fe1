"""Test that MinHash LSH retrieves every template found by an exhaustive sliding-window comparison."""

import re
from random import Random

import pytest

from nightrate.llm import jobs
from nightrate.llm.license_scan import ROWS_PER_BAND, compute_num_bands, scan_licenses
from nightrate.llm.license_templates import TEMPLATES, Template
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
)


def max_containment(text, template):
    text_bigrams, template_bigrams = (
        list(zip(words, words[1:])) for words in (text.split(), template.split())
    )
    stride = 1 << (len(template_bigrams) * 5 // 4).bit_length()
    windows = [
        set(text_bigrams[start : start + 2 * stride])
        for start in range(0, len(text_bigrams), stride)
    ]
    return max(
        len(window & set(template_bigrams)) / len(set(template_bigrams))
        for window in windows
    )


def test_detects_edited_templates_at_any_offset(spark):
    rng = Random(1)
    templates = [
        Template(f"L{n}", " ".join(generate_words(rng, n)))
        for n in (3, 8, 14, 27, 50, 130)
    ]
    texts = []
    for _ in range(200):
        notice = rng.choice(templates).text.split()
        for _ in range(rng.randrange(len(notice) // 6 + 2)):
            notice[rng.randrange(len(notice))] = "edited"
        texts.append(
            " ".join(
                generate_words(rng, rng.randrange(300))
                + notice
                + generate_words(rng, rng.choice([0, 40]))
            )
        )
    expected = [
        {
            name: containment
            for name, template_text in templates
            if (containment := max_containment(text, template_text)) >= 0.85
        }
        for text in texts
    ]
    actual = collect_sorted_by_id(
        scan_licenses(make_documents(spark, texts), templates)
    )
    assert [
        {match.license: match.containment for match in row.matches} for row in actual
    ] == expected
    assert 50 < sum(map(bool, expected)) < 190


def test_each_template_matches_only_its_own_license(spark, without_broadcasts):
    texts = [
        f"/* Some header.\n * {template.text.upper()}.\n */" for template in TEMPLATES
    ]
    assert [
        row.licenses
        for row in collect_sorted_by_id(scan_licenses(make_documents(spark, texts)))
    ] == [[name] for name, _ in TEMPLATES]


def test_detects_licenses_in_sample_corpus(spark, sample, sample_texts):
    has_license = [
        row.n_licenses > 0
        for row in collect_sorted_by_id(jobs.license_matches(spark, sample.folder))
    ]
    assert has_license == [
        bool(re.search("[Ll]icense|rights reserved", text)) for text in sample_texts
    ]
    assert any(has_license)


def test_handles_edge_case_rows_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "of the " * 200_000 + "the MIT license",
        "All rights reserved. " * 3_000,
        "CC0 1.0",
        "CC0 1.0",
    ]
    docs_df = make_documents(
        spark, texts, len(EDGE_CASE_TEXTS) * [0] + [1, None, None, None]
    ).selectExpr("*", "1 AS band")
    assert [tuple(row)[:2] for row in collect_sorted_by_id(scan_licenses(docs_df))] == [
        (0, []),
        (1, ["MIT"]),
        (None, ["CC0-1.0", "Proprietary"]),
    ]


@pytest.mark.parametrize("jaccard", [0.1, 0.25, 0.5])
def test_band_count_is_minimal_for_target_false_negative_rate(jaccard):
    n_bands = compute_num_bands(jaccard, 1e-4)
    band_miss_prob = 1 - jaccard**ROWS_PER_BAND
    assert band_miss_prob**n_bands <= 1e-4 < band_miss_prob ** (n_bands - 1)


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents(spark, []), [Template("MIT", "MIT")])
