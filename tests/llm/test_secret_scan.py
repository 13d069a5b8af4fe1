"""Test that base spans match the reference regexes and findings are classified by ownership. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from nightrate.llm import jobs, spans
from nightrate.llm.secret_scan import BASE_PATTERNS, scan_secrets
from nightrate.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_report(text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, regex, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in matches) for rule_index in range(3)]
    return *counts, sha256(",".join(span[2] for span in matches).encode()).hexdigest()


def test_base_spans_match_reference_on_sample_corpus(spark, sample, sample_texts):
    rows = collect_sorted_by_id(jobs.secret_findings(spark, sample.folder))
    assert [tuple(row)[1:5] for row in rows] == [
        reference_report(text) for text in sample_texts
    ]
    assert any(row.n_live for row in rows)


def test_base_spans_match_reference_on_random_fragments_and_long_texts(spark):
    rng = Random(1)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        " : ",
        '"',
        "abc",
        "AKIA",
        "QRST5678",
        "0f1e2d3c4b5a",
        " ",
        "😀",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(500)
    ]
    texts += [
        "token=token = abcdefg",
        "a" * 400_000,
        "eyJ" * 100_000,
        "é secret=q7w8e9r0 " * 20_000,
    ]
    findings_df = scan_secrets(make_documents(spark, texts), "doc_id", "doc_id")
    rows = collect_sorted_by_id(
        findings_df.select(
            "doc_id", *spans.report_columns(F.col("spans"), BASE_PATTERNS)
        )
    )
    assert [tuple(row)[1:5] for row in rows] == [
        reference_report(text) for text in texts
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(
    spark, without_broadcasts
):
    example_url = "db://demo:Zq81kfPw@example.org"
    live_url = "db://ops:Hx72mdLr@example.org"
    rows = [(i, example_url, f"owner {i}", "site") for i in range(3)]
    rows += [
        (3, live_url, "team", "api"),
        (3, live_url, "team", "api"),
        (4, live_url, "team", "web"),
    ]
    rows += [
        (5, "password=changeme", None, None),
        (None, "passwd: Vb63ncTe", None, None),
    ]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, owner string, repository string"
    )
    actual = collect_sorted_by_id(
        scan_secrets(docs_df.selectExpr("*", "1 AS candidates", "2 AS row_no"))
    )
    assert [
        (*row.findings[0][1:], [span.kind for span in row.spans]) for row in actual
    ] == [
        *3 * [("example", 3, 3, [])],
        *3 * [("live", 1, 2, ["login"])],
        ("placeholder", 1, 1, ["assign"]),
        ("live", 1, 1, ["assign"]),
    ]
