"""Detect license notices with MinHash LSH over sliding windows, then verify them exactly. Uses only SQL functions.

Shingles are lowercased word bigrams. Templates are grouped by length, and each group uses windows two strides long
that start one stride apart, so any passage of up to one stride fits entirely in a window. Each window is filtered to
its group's template shingles, since other shingles do not affect containment. This leaves most windows too small to
match, and gives the rest a lower bound on Jaccard similarity with their template, which sets the number of LSH bands.

The texts are read once and never shuffled. Only verified matches leave the task that found them.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.arrays import let
from nightrate.llm.frames import create_literal_df, prepare_lookup, text_or_empty
from nightrate.llm.license_templates import TEMPLATES, Template

ROWS_PER_BAND = 2

_WORD_PATTERN = r"[\p{L}0-9]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_percent: int = 85,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return the sorted `licenses` and their supporting `matches` for each `doc_id`.

    A template matches if one window contains at least `min_percent` of its shingles; LSH misses such a window with a
    probability below `miss_rate`. Each match has a `license`, `template_no`, `containment` and the `word_no` where its
    best window starts (the earliest on ties). A match is dropped if a higher-scoring match covers all its shared
    shingles, so one version of a license is not also reported as another.

    Null, empty and one-word texts match nothing, and long texts are not truncated. Rows with the same id, including
    null, are treated as parts of one document. Empty input returns no rows, and other input columns are dropped.
    """
    groups = _group_templates(docs.sparkSession, templates, min_percent, miss_rate)
    shared_shingles = F.array_intersect("template_shingles", "shingles")
    verified = (
        _explode_bands(_find_candidate_windows(docs, groups))
        .join(
            prepare_lookup(_build_band_index(docs.sparkSession, templates, groups)),
            "band",
        )
        .filter(
            100 * F.size(shared_shingles) >= min_percent * F.size("template_shingles")
        )
        .withColumns(
            {
                "shared": shared_shingles,
                "containment": F.size(shared_shingles) / F.size("template_shingles"),
            }
        )
    )
    match = F.struct("license", "template_no", "containment", "word_no", "shared")
    best_match = F.max_by(match, F.struct("containment", -F.col("word_no"))).alias(
        "match"
    )
    by_template = (
        verified.groupBy("doc_id", "template_no").agg(best_match).drop("template_no")
    )
    all_docs = by_template.unionByName(docs.select("doc_id"), allowMissingColumns=True)
    by_doc = all_docs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("match")).alias("found")
    )
    matches = by_doc.select(
        "doc_id", _drop_redundant_matches(F.col("found")).alias("matches")
    )
    return matches.select(
        "doc_id", F.array_distinct("matches.license").alias("licenses"), "matches"
    )


def compute_num_bands(jaccard: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most `miss_rate` at this similarity."""
    return ceil(log(miss_rate) / log(1 - jaccard**ROWS_PER_BAND))


@dataclass(frozen=True)
class _TemplateGroup:
    """Shingles of similar-length templates, keyed by template number, with their window and LSH parameters."""

    stride: int
    shingles: dict[int, list[int]]
    fewest_shared: int
    n_bands: int

    @property
    def vocabulary(self) -> set[int]:
        return set().union(*self.shingles.values())


def _positional_shingles() -> Column:
    """Hash each word bigram in the `text` column. The array index is the position of the bigram's first word."""

    def hash_bigrams(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)),
            lambda next_word, i: F.xxhash64(words[i], next_word),
        )

    return let(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0),
        hash_bigrams,
    )


def _group_templates(
    spark: SparkSession,
    templates: Sequence[Template],
    min_percent: int,
    miss_rate: float,
) -> list[_TemplateGroup]:
    texts = create_literal_df(
        spark,
        enumerate(template.text for template in templates),
        "template_no int, text string",
    )
    rows = texts.select("template_no", _positional_shingles()).collect()
    if not rows or not all(shingles for _, shingles in rows):
        raise ValueError("A license scan needs templates, each of two words or more.")
    by_stride = defaultdict(dict)
    for template_no, shingles in rows:
        # Use the next power of two as the stride, allowing 25% extra words, such as a copyright holder's name.
        by_stride[1 << (len(shingles) * 5 // 4).bit_length()][template_no] = sorted(
            set(shingles)
        )

    groups = []
    for stride, members in sorted(by_stride.items()):
        min_overlap_by_size = {
            len(shingles): ceil(len(shingles) * min_percent / 100)
            for shingles in members.values()
        }
        min_jaccard = min(
            overlap / (2 * stride + size - overlap)
            for size, overlap in min_overlap_by_size.items()
        )
        groups.append(
            _TemplateGroup(
                stride,
                members,
                min(min_overlap_by_size.values()),
                compute_num_bands(min_jaccard, miss_rate),
            )
        )
    return groups


def _build_band_index(
    spark: SparkSession, templates: Sequence[Template], groups: Sequence[_TemplateGroup]
) -> DataFrame:
    rows = [
        (
            template_no,
            templates[template_no].license,
            group.stride,
            group.n_bands,
            shingles,
        )
        for group in groups
        for template_no, shingles in group.shingles.items()
    ]
    schema = "template_no int, license string, stride int, n_bands int, shingles array<bigint>"
    return _explode_bands(create_literal_df(spark, rows, schema)).withColumnRenamed(
        "shingles", "template_shingles"
    )


def _explode_bands(shingle_sets: DataFrame) -> DataFrame:
    """Explode each set of `shingles` into one row per LSH `band` of its MinHash signature."""

    def compute_minhash(seed: Column) -> Column:
        return F.array_min(
            F.transform("shingles", lambda shingle: F.xxhash64(seed, shingle))
        )

    def hash_band(band_no: Column) -> Column:
        return F.xxhash64(
            "stride",
            *[
                compute_minhash(band_no * ROWS_PER_BAND + row)
                for row in range(ROWS_PER_BAND)
            ]
        )

    bands = F.transform(F.sequence(F.lit(1), "n_bands"), hash_band)
    return shingle_sets.withColumn("band", F.explode(bands)).drop("stride", "n_bands")


def _find_candidate_windows(
    docs: DataFrame, groups: Sequence[_TemplateGroup]
) -> DataFrame:
    """Return the windows with enough template shingles to match, each represented by its set of template shingles."""
    vocabulary = sorted(set().union(*(group.vocabulary for group in groups)))

    def match_vocabulary(shingle: Column, position: Column) -> Column:
        return F.when(
            shingle.isin(vocabulary),
            F.struct(position.alias("place"), shingle.alias("shingle")),
        )

    def build_all_windows(hits: Column) -> Column:
        return F.concat(*[_build_group_windows(hits, group) for group in groups])

    vocabulary_hits = F.filter(
        F.transform(_positional_shingles(), match_vocabulary),
        lambda hit: hit.isNotNull(),
    )
    return docs.select("doc_id", F.inline(let(vocabulary_hits, build_all_windows)))


def _build_group_windows(vocabulary_hits: Column, group: _TemplateGroup) -> Column:
    """Build a group's candidate windows by iterating over vocabulary hits instead of the full text.

    A window with no hits in its first half is skipped, since the next window contains all of its hits.
    """

    def build_windows(hits: Column) -> Column:
        def get_window_start(i: Column) -> Column:
            return F.get(hits, i)["place"].bitwiseAND(-group.stride)

        def is_in_window(i: Column, j: Column) -> Column:
            return F.get(hits, j)["place"] < get_window_start(i) + 2 * group.stride

        def starts_candidate_window(i: Column) -> Column:
            return is_in_window(i, i + group.fewest_shared - 1) & ~get_window_start(
                i
            ).eqNullSafe(get_window_start(i - 1))

        def build_window(i: Column) -> Column:
            hit_indices = F.filter(
                F.sequence(i, i + 2 * group.stride - 1), lambda j: is_in_window(i, j)
            )
            return F.struct(
                get_window_start(i).alias("word_no"),
                F.lit(group.stride).alias("stride"),
                F.lit(group.n_bands).alias("n_bands"),
                F.array_distinct(
                    F.transform(hit_indices, lambda j: hits[j]["shingle"])
                ).alias("shingles"),
            )

        windows = F.transform(
            F.filter(F.transform(hits, lambda _, i: i), starts_candidate_window),
            build_window,
        )
        return F.filter(
            windows, lambda window: F.size(window["shingles"]) >= group.fewest_shared
        )

    return let(
        F.filter(
            vocabulary_hits, lambda hit: hit["shingle"].isin(sorted(group.vocabulary))
        ),
        build_windows,
    )


def _drop_redundant_matches(matches: Column) -> Column:
    def subsumes(other: Column, match: Column) -> Column:
        is_superset = F.size(F.array_except(match["shared"], other["shared"])) == 0
        return (other["containment"] > match["containment"]) & is_superset

    non_redundant = F.filter(
        matches, lambda match: ~F.exists(matches, lambda other: subsumes(other, match))
    )
    return F.transform(non_redundant, lambda match: match.dropFields("shared"))
