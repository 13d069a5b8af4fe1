"""Test that the pairwise ranker is accurate on held-out labels and filters at the requested quantile."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from nightrate.llm import jobs
from nightrate.llm.quality_ranker import (
    fit_weights,
    build_preference_pairs,
    rank_by_labels,
    rank_by_preferences,
)
from nightrate.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
)


def test_held_out_accuracy(spark, sample, sample_quality):
    rows = collect_sorted_by_id(jobs.quality_scores(spark, sample.folder))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [
        row for row in rows if row.held_out and row.doc_id in sample_quality
    ]
    assert (
        np.mean([row.predicted == sample_quality[row.doc_id] for row in held_out_rows])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(sample.path / "documents.parquet")
    labels_df = spark.read.parquet(f"{sample.folder}/labels.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    flipped_df.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_by_id(
        jobs.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_by_id(jobs.quality_scores(spark, sample.folder))


def test_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 2))
    pairs = rng.integers(0, 500, (20_000, 2))
    swap_mask = rng.logistic(size=len(pairs)) > (
        features[pairs[:, 0]] - features[pairs[:, 1]]
    ) @ [2.0, -1.0]
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    features_df = create_small_dataframe(
        spark, enumerate(features.tolist()), "doc_id bigint, features array<double>"
    )
    weights = fit_weights(
        features_df,
        create_small_dataframe(spark, pairs.tolist(), "winner bigint, loser bigint"),
        15_000,
    )
    assert weights == pytest.approx([2.0, -1.0], abs=0.1)


def test_rejects_lowest_scoring_fraction(spark, without_broadcasts):
    words = generate_words(Random(1), 40)
    docs_df = make_documents(spark, [" ".join(words) + "#" * 20 * i for i in range(20)])
    pairs_df = create_small_dataframe(
        spark,
        [(i, i + 3) for i in range(17)] + [(None, 1), (77, 2)],
        "winner bigint, loser bigint",
    )
    assert [
        row.kept
        for row in collect_sorted_by_id(rank_by_preferences(docs_df, pairs_df, 0.25))
    ] == 15 * [True] + 5 * [False]


def test_pairs_are_capped_and_list_positive_example_first(spark):
    pairs = build_preference_pairs(
        spark.range(5_000).selectExpr("id AS doc_id", "id % 3 = 0 AS good"), 200
    ).collect()
    assert 150 <= len(pairs) <= 200
    assert all(winner % 3 == 0 and loser % 3 for winner, loser in pairs)


def test_keeps_all_rows_with_zero_strength_when_no_pairs_exist(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    docs_df = make_documents(spark, texts, [None, None, 1, 1, 2, 3, 4, 5]).selectExpr(
        "*", "0 AS features", "0 AS good"
    )
    label_rows = [(1, True), (1, True), (2, None), (None, False), (9, False)]
    labels_df = create_small_dataframe(spark, label_rows, "doc_id bigint, good boolean")
    assert [
        (row.strength, row.kept) for row in rank_by_labels(docs_df, labels_df).collect()
    ] == len(texts) * [(0.0, True)]
