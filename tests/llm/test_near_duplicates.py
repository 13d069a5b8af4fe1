"""Test that the metric join finds the same links and connected components as an all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightrate.llm import jobs
from nightrate.llm.components import connected_components
from nightrate.llm.metric_join import MetricJoin
from nightrate.llm.near_duplicates import (
    find_near_duplicate_components,
    remove_near_duplicates,
)
from nightrate.llm.neighbourhoods import find_neighbourhoods
from nightrate.llm.shingles import Shingling
from nightrate.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
)


def make_shingles(text, size):
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(sets, threshold_pct):
    """Return each set's size, component ID and link count by comparing all pairs."""
    components = np.arange(len(sets))
    n_links = [0] * len(sets)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared):
                n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
                components[components == components[[i, j]].max()] = components[
                    [i, j]
                ].min()
    return list(zip(map(len, sets), components.tolist(), n_links))


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return words


@pytest.mark.parametrize(
    ("size", "join"),
    [
        (3, MetricJoin(90, leaf_sets=8, block_sets=16)),
        (5, MetricJoin(80, max_pivots=3)),
    ],
)
def test_matches_brute_force_on_clusters_chains_and_shared_templates(spark, size, join):
    rng = Random(size)
    texts = []
    for n_words, n_copies in [(11, 20), (30, 20), (120, 150), (235, 30), (900, 10)]:
        original = generate_words(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4))
            for _ in range(n_copies)
        ]
    stream = generate_words(rng, 1_500)
    template = generate_words(rng, 150)
    texts += [stream[start : start + 150] for start in rng.sample(range(1_350), 350)]
    texts += [template + generate_words(rng, rng.randint(0, 60)) for _ in range(150)]
    texts = [" ".join(words) for words in texts] + 2 * EDGE_CASE_TEXTS + ["TWO\nWORDS"]
    rng.shuffle(texts)
    actual = collect_sorted_by_id(
        find_near_duplicate_components(make_documents(spark, texts), size, join)
    )
    assert [tuple(row)[1:] for row in actual] == brute_force_components(
        [make_shingles(text, size) for text in texts], join.percent
    )


def test_recursive_pivot_partitioning_counts_each_link_once(spark, monkeypatch):
    levels, original_cut = [], MetricJoin._cut
    monkeypatch.setattr(
        MetricJoin,
        "_cut",
        lambda self, df, level: levels.append(level) or original_cut(self, df, level),
    )
    sets = [
        list(range(start, start + 200)) for start in Random(1).sample(range(900), 400)
    ]
    rows = [(0, set_id, 1, shingles) for set_id, shingles in enumerate(sets)]
    sets_df = create_small_dataframe(
        spark,
        rows,
        "region int, set_id bigint, n_copies bigint, shingles array<bigint>",
    )
    n_links = dict(
        MetricJoin(95, leaf_sets=16)
        .links(sets_df)
        .groupBy("set_id")
        .sum("n_links")
        .collect()
    )
    assert [n_links.get(set_id, 0) for set_id in range(400)] == [
        n for *_, n in brute_force_components(list(map(set, sets)), 95)
    ]
    assert len(levels) > 1


def test_sets_differing_only_in_unique_shingles_are_collapsed_before_join(
    spark, monkeypatch
):
    join_input_counts = []
    original_join = MetricJoin._join_tiles
    monkeypatch.setattr(
        MetricJoin,
        "_join_tiles",
        lambda self, df: join_input_counts.append(df.count())
        or original_join(self, df),
    )
    base_text, other_text = (
        " ".join(generate_words(Random(seed), 102)) for seed in (1, 2)
    )
    # The base text has 100 shingles. Variants with one extra shingle match each other, variants with
    # ten extra match only those and the base text, and variants with 30 extra match nothing.
    variants = [
        (base_text, 1, 20_000),
        (base_text, 10, 500),
        (other_text, 10, 500),
        (base_text, 30, 500),
        (base_text, 0, 1),
    ]
    texts = [
        text + "".join(f" {n}-{i}-{k}" for k in range(n))
        for text, n, n_copies in variants
        for i in range(n_copies)
    ]
    texts[20_500:21_000] = [text.replace("-", "+") for text in texts[20_500:21_000]]
    actual = collect_sorted_by_id(
        find_near_duplicate_components(make_documents(spark, texts), 3, MetricJoin(90))
    )
    singletons = [(doc_id, 0) for doc_id in range(20_500, 21_500)]
    assert [row[2:] for row in actual] == 20_000 * [(0, 20_500)] + 500 * [
        (0, 20_001)
    ] + singletons + [(0, 20_500)]
    assert join_input_counts[0] <= 4


@pytest.fixture
def rim_sizes(monkeypatch):
    """Record the (non-core, core) set counts passed to each tile join."""
    sizes, original_join = [], MetricJoin._join_tiles

    def join_tiles_spy(self, df):
        sizes.append(
            tuple(
                df.selectExpr(
                    "count_if(in_core IS NOT TRUE)", "count_if(in_core)"
                ).first()
            )
        )
        return original_join(self, df)

    monkeypatch.setattr(MetricJoin, "_join_tiles", join_tiles_spy)
    return sizes


def test_lightly_edited_copies_are_linked_without_pairwise_comparison(spark, rim_sizes):
    rng = Random(1)
    original = generate_words(rng, 500)
    texts = [" ".join(apply_random_edits(rng, original, 3)) for _ in range(5_000)]
    components_df = find_near_duplicate_components(make_documents(spark, texts))
    assert {tuple(row)[2:] for row in components_df.collect()} == {(0, 4_999)}
    [(n_non_core, n_core)] = rim_sizes
    assert n_non_core == 0 and n_core > 4_000


def test_finds_all_links_in_cluster_wider_than_threshold(
    spark, rim_sizes, without_broadcasts
):
    rng = Random(2)
    original = generate_words(rng, 300)
    copies = [apply_random_edits(rng, original, rng.randint(0, 18)) for _ in range(500)]
    texts = [
        " ".join(words)
        for words in copies
        + [apply_random_edits(rng, words, 4) for words in copies[:150]]
    ]
    expected = brute_force_components([make_shingles(text, 5) for text in texts], 80)
    docs_df = make_documents(spark, texts)
    join = MetricJoin(80, block_sets=40)
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(
            find_near_duplicate_components(docs_df, 5, join)
        )
    ] == expected
    assert [
        row.doc_id
        for row in collect_sorted_by_id(remove_near_duplicates(docs_df, 5, join))
    ] == sorted({row[1] for row in expected})
    (n_non_core_counting, n_core_counting), (n_non_core_dedup, n_core_dedup) = rim_sizes
    assert (
        0 < n_non_core_dedup < n_non_core_counting
        and 0 < n_core_counting < n_core_dedup
    )


def test_empty_blocks_do_not_affect_link_counts(spark):
    rows = [(0, set_id, 1, [*range(100), -set_id - 1]) for set_id in range(12)]
    sets_df = create_small_dataframe(
        spark,
        rows,
        "region int, set_id bigint, n_copies bigint, shingles array<bigint>",
    )
    link_counts_df = (
        MetricJoin(90, block_sets=1).links(sets_df).groupBy("set_id").sum("n_links")
    )
    assert dict(link_counts_df.collect()) == dict.fromkeys(range(12), 11)


def test_shared_boilerplate_does_not_merge_unrelated_neighbourhoods(spark):
    rng = Random(1)
    boilerplate = generate_words(rng, 25)
    originals = [boilerplate + generate_words(rng, 150) for _ in range(1_000)]
    docs_df = make_documents(
        spark,
        [
            " ".join(words)
            for original in originals
            for words in (original, original[:-1])
        ],
    )
    signatures_df = docs_df.select(
        docs_df.doc_id.alias("node"),
        Shingling(5, 80).sketch()["signatures"].alias("signatures"),
    )
    assert dict(find_neighbourhoods(signatures_df).collect()) == {
        node: node - node % 2 for node in range(2_000)
    }


def test_matches_brute_force_on_sample_corpus(spark, sample, sample_texts):
    actual = collect_sorted_by_id(jobs.jaccard_components(spark, sample.folder))
    assert [tuple(row)[1:] for row in actual] == brute_force_components(
        [make_shingles(text, 3) for text in sample_texts], 90
    )


@given(
    st.integers(1, 3_000),
    st.sampled_from([50, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_required_number_of_signatures(
    n_shared, threshold_pct, split, seed
):
    n_different = n_shared * (100 - threshold_pct) // threshold_pct
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_different, np.uint64
    )
    n_left_only = round(split * n_different)
    sets = np.sort(hashes[: n_left_only + n_shared]), np.sort(hashes[n_left_only:])
    left, right = map(Shingling(3, threshold_pct).signatures, sets)
    shared_by_n_parts = Counter(
        2 ** (int(signature) % 32) for signature in set(left) & set(right)
    )
    assert any(
        n_shared > n_parts // 8 for n_parts, n_shared in shared_by_n_parts.items()
    )


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(
    spark, without_broadcasts
):
    long_text = " ".join(generate_words(Random(1), 200_000))
    texts = [
        long_text,
        long_text + " more",
        "a b",
        "a b",
        "A B",
        "c d",
        "e f",
        "e f",
        None,
        None,
    ]
    docs_df = make_documents(
        spark, texts, [3, 2, 5, 5, None, 5, None, None, 6, 6]
    ).selectExpr("*", "'own' AS key")
    actual = remove_near_duplicates(docs_df).collect()
    expected = [
        (2, texts[1]),
        (5, "a b"),
        (5, "c d"),
        (None, "e f"),
        (6, None),
        (6, None),
    ]
    assert sorted(map(str, map(tuple, actual))) == sorted(
        str((*row, "own")) for row in expected
    )


def test_connected_components_of_long_shuffled_path_star_and_self_loop(spark):
    path = Random(1).sample(range(1_000, 101_000), 100_000)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(path, 1_000) | dict.fromkeys(
        [500, *range(100, 200)], 100
    ) | {1: 1, 2: 1}
