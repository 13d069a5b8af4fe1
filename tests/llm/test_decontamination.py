"""Test that winnowing finds the same n-gram matches as an exhaustive search."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest

from nightrate.llm import jobs
from nightrate.llm.decontamination import compute_benchmark_overlap, remove_contaminated
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
)


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlaps(texts, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        matches = [
            (i, words[i : i + n])
            for n in lengths
            for i in range(len(words))
            if words[i : i + n] in item_ids_by_ngram
        ]
        n_hit = len({start + k for start, ngram in matches for k in range(len(ngram))})
        ids = sorted(
            {item_id for _, ngram in matches for item_id in item_ids_by_ngram[ngram]}
        )
        yield len(words), n_hit, ids, n_hit > 0 and 20 * n_hit >= len(words)


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("vocabulary", "window"), [(2, 13), (5_000, 13), (3, 8), (50, 1)]
)
def test_overlap_matches_reference_on_random_passages(spark, vocabulary, window):
    rng = Random(vocabulary)
    items = [
        generate_words(rng, n, vocabulary)
        for n in (5, 6, 9, 12, 13, 14, 20, 40, 40, 60, 70, 80)
    ] + [["a"] * 30]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(150):
        words = generate_words(rng, rng.choice([0, 3, 200]), vocabulary)
        for item in rng.sample(items, 2):
            start = rng.choice([0, rng.randrange(len(item))])
            words += item[start : start + rng.randint(10, 18)] + generate_words(
                rng, rng.choice([0, 5]), vocabulary
            )
        texts.append(rng.choice([" ", ", ", "_\n"]).join(words).title())
    items = [" ".join(item) for item in items] + EDGE_CASE_TEXTS
    actual = collect_sorted_by_id(
        compute_benchmark_overlap(
            make_documents(spark, texts), make_benchmark(spark, items), window
        )
    )
    assert [tuple(row)[1:] for row in actual] == list(
        reference_overlaps(texts, enumerate(items), window)
    )


def test_common_phrase_does_not_cause_join_explosion(spark):
    phrase = "which of the following statements about the passage above is most likely"
    n_rows = 20_000
    benchmark_df = make_benchmark(
        spark, [f"question{i} {phrase} answer{i}" for i in range(n_rows)]
    )
    suffixes = [f"answer{i}" if i % 100 == 0 else "unknown" for i in range(n_rows)]
    overlap_df = compute_benchmark_overlap(
        make_documents(spark, [f"so {phrase} {suffix}" for suffix in suffixes]),
        benchmark_df,
    )
    expected = [(i, 14, 13, [str(i)], True) for i in range(0, n_rows, 100)]
    assert (
        list(map(tuple, collect_sorted_by_id(overlap_df.filter("n_hit > 0"))))
        == expected
    )


def test_overlap_matches_reference_on_sample_corpus(spark, sample, sample_texts):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(sample.path / "benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for n_words, n_hit, ids, contaminated in reference_overlaps(sample_texts, items)
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(
            jobs.benchmark_contamination(spark, sample.folder)
        )
    ] == expected
    assert any(row[-1] for row in expected)


def test_handles_null_and_duplicate_ids_exact_threshold_and_long_text(
    spark, without_broadcasts
):
    texts = [
        "hit " + "b " * 19,
        "hit " + "b " * 20,
        "hit",
        "hit",
        "clean",
        "b " * 400_000 + "hit",
    ]
    docs_df = make_documents(spark, texts, [1, 1, None, None, None, 2]).selectExpr(
        "*", "'own' AS key"
    )
    benchmark_df = make_benchmark(spark, ["hit", "HIT!", "hit"], [None, 4, 4])
    actual = sorted(
        tuple(row)[1:]
        for row in compute_benchmark_overlap(docs_df, benchmark_df).collect()
    )
    assert actual == sorted(reference_overlaps(texts, [(4, "hit")]))
    clean_rows = collect_sorted_by_id(remove_contaminated(docs_df, benchmark_df))
    assert [tuple(row) for row in clean_rows] == [
        (1, texts[1], "own"),
        (2, texts[5], "own"),
        (None, "clean", "own"),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    assert tuple(
        compute_benchmark_overlap(
            make_documents(spark, ["a b"]), make_benchmark(spark, [])
        ).first()
    ) == (0, 2, 0, [], False)
