"""Test that join_texts returns the same rows for broadcast, bitmap-filtered and shuffle joins."""

import pytest

from nightrate.llm import frames
from nightrate.session import create_small_dataframe
from tests.llm.support import make_documents


def collect_columns_and_rows(df):
    return df.columns, sorted(map(str, df.collect()))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("n_pages", "page_bits"), [(1 << 12, 1 << 15), (2, 128), (1, 8)]
)
def test_matches_plain_join_with_sparse_dense_and_saturated_bitmaps(
    spark, without_broadcasts, monkeypatch, how, n_pages, page_bits
):
    monkeypatch.setattr(frames, "_SIEVE_PAGES", n_pages)
    monkeypatch.setattr(frames, "_PAGE_BITS", page_bits)
    ids = [*range(-300, 300), None, None, 3, 4]
    docs_df = make_documents(spark, list(map(str, ids)), ids).selectExpr(
        "7 AS bitmap", "*", "8 AS PAGE_NO"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(key, "found") for key in [*range(-99, 400, 3), None, 3]],
        "doc_id bigint, mark string",
    )
    assert collect_columns_and_rows(
        frames.join_texts(docs_df, lookup_df, "doc_id", how)
    ) == collect_columns_and_rows(docs_df.join(lookup_df, "doc_id", how))


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(1_000_000)
    lookup_df = spark.range(0, 1_000_000, 10)
    candidates_df, unmatched_df = frames._split_by_key_bitmap(docs_df, lookup_df, "id")
    assert unmatched_df.filter("id % 10 = 0").count() == 0
    assert 100_000 <= candidates_df.count() < 102_000


@pytest.mark.parametrize(
    ("how", "n_scans"), [("inner", 1), ("semi", 1), ("left", 2), ("anti", 2)]
)
def test_bitmap_filter_is_applied_before_shuffle(
    spark, sample, without_broadcasts, how, n_scans
):
    docs_df = spark.read.parquet(f"{sample.folder}/documents.parquet")
    joined_df = frames.join_texts(
        docs_df, spark.range(50).toDF("doc_id"), "doc_id", how
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        n_scans,
        2,
    )
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("getbit")
        < plan.index("FileScan")
    )
