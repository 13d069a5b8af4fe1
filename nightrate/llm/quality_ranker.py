"""Score document quality with a Bradley-Terry model trained on pairwise preferences.

A document's strength is linear in its text features, and its probability of being preferred over another is the
logistic function of their strength difference. Pairs only determine differences, so the quality threshold is a
quantile of all strengths. The texts are scanned once; all later steps use their features.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.literals import double_array
from nightrate.llm.arrays import array_sum
from nightrate.llm.frames import prepare_lookup
from nightrate.llm.words import (
    distinct,
    hash_ngrams,
    hash_words,
    apply_text_udf,
    drop_consecutive_duplicates,
    build_byte_table,
)
from nightrate.session import checkpoint_dataframe

# The fraction of a text's bytes in each class is a feature.
_BYTE_CLASSES = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[ \t]",
    rb"[\r\n]",
    rb"[.,;:]",
    rb"[!?]",
    rb"[#*$%&^~]",
    rb"[|<>{}\[\]\\]",
    rb"[\"'()+/=@_-]",
    rb"[\x00-\x08\x0E-\x1F\x7F]",
)
_BYTE_CLASS_MASKS = np.array(
    [list(build_byte_table(pattern)) for pattern in _BYTE_CLASSES], float
)
_N_FEATURES = len(_BYTE_CLASSES) + 6

_PAIRS_PER_LABEL = 8
_BINS_PER_UNIT = 256
_MAX_STRENGTH = 128
_MAX_NEWTON_STEPS = 200


def rank_by_labels(
    docs: DataFrame, labels: DataFrame, max_pairs: int = 100_000
) -> DataFrame:
    """Rank documents as `rank_by_preferences` does, given labels (`doc_id`, boolean `good`) for some of them.

    The model is fitted to at most `max_pairs` pairs of a positive and a negative document. The threshold is the corpus
    quantile that misclassifies the fewest labelled documents. Null labels and labels of unknown documents are ignored.
    """
    features_df = compute_text_features(docs)
    labels = prepare_lookup(
        labels.select("doc_id", "good")
        .dropna()
        .distinct()
        .join(features_df, "doc_id", "semi")
    )
    scored_df = _with_strength(
        features_df,
        fit_weights(features_df, build_preference_pairs(labels, max_pairs), max_pairs),
    )
    histogram = _collect_histogram(scored_df)
    return _with_verdict(
        scored_df,
        _quantile_threshold(
            histogram,
            _find_best_drop_share(histogram, scored_df.join(labels, "doc_id")),
        ),
    )


def rank_by_preferences(
    docs: DataFrame, pairs: DataFrame, drop_share: float, max_pairs: int = 100_000
) -> DataFrame:
    """Train on at most `max_pairs` (`winner`, `loser`) id pairs and reject the lowest-scoring `drop_share` of rows.

    Returns `doc_id`, `strength`, `margin` (the log odds of being preferred over a document at the threshold) and `kept`
    for each row. A row is scored only on its full text, so ids may be null or duplicated; null text scores as empty.
    Strengths within 1/256 may tie, and ties at the threshold are kept. Without usable pairs, all rows tie. An empty
    input returns no rows, and other input columns are dropped.
    """
    features_df = compute_text_features(docs)
    scored_df = _with_strength(features_df, fit_weights(features_df, pairs, max_pairs))
    return _with_verdict(
        scored_df, _quantile_threshold(_collect_histogram(scored_df), drop_share)
    )


def compute_text_features(docs: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame of `doc_id` and `features`: byte class, length and repetition metrics."""
    return checkpoint_dataframe(
        docs.select(
            "doc_id",
            apply_text_udf(_extract_batch_features, "array<double>").alias("features"),
        )
    )


def build_preference_pairs(labels: DataFrame, max_pairs: int) -> DataFrame:
    """Pair positive with negative documents. Each is hashed into several buckets, which keep one document per label."""
    n_buckets = max(1, min(max_pairs, _PAIRS_PER_LABEL * labels.count() // 4))
    replicated_df = labels.withColumn(
        "turn", F.explode(F.sequence(F.lit(1), F.lit(_PAIRS_PER_LABEL)))
    )
    sample_hash = F.xxhash64("doc_id", "turn")
    buckets_df = replicated_df.groupBy(F.pmod(sample_hash, n_buckets)).agg(
        F.min_by("doc_id", F.when(F.col("good"), sample_hash)).alias("winner"),
        F.min_by("doc_id", F.when(~F.col("good"), sample_hash)).alias("loser"),
    )
    return buckets_df.select("winner", "loser").dropna()


def fit_weights(
    features_df: DataFrame, pairs: DataFrame, max_pairs: int, l2_penalty: float = 1e-4
) -> list[float]:
    """Minimise the L2-regularised logistic loss of feature differences on a hash-based sample of pairs."""
    sample_df = checkpoint_dataframe(
        pairs.select("winner", "loser")
        .orderBy(F.xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    ids_df = prepare_lookup(
        sample_df.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    )
    sample_features_df = checkpoint_dataframe(
        features_df.join(ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    pair_features_df = sample_df.join(
        sample_features_df.toDF("winner", "better"), "winner"
    ).join(sample_features_df.toDF("loser", "worse"), "loser")
    table = pair_features_df.select(
        "winner",
        "loser",
        F.zip_with("better", "worse", lambda a, b: a - b).alias("gap"),
    ).toArrow()
    if not len(table):
        return [0.0] * _N_FEATURES
    sorted_table = table.sort_by([("winner", "ascending"), ("loser", "ascending")])
    differences = (
        pc.list_flatten(sorted_table["gap"]).to_numpy().reshape(len(table), -1)
    )
    return _solve_newton(differences, l2_penalty).tolist()


def _solve_newton(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_prob @ differences / n_pairs
        hessian = (
            l2_penalty * np.eye(n_features)
            + (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-14:
            return weights
        # Damping by the largest margin change guarantees that every step reduces the logistic loss.
        max_margin_change = np.abs(differences @ step).max()
        weights -= step * np.log1p(max_margin_change) / max_margin_change
    raise RuntimeError(
        f"The ranking model did not converge in {_MAX_NEWTON_STEPS} steps."
    )


def _extract_batch_features(texts: pa.Array) -> pa.ListArray:
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    rows = [
        _extract_features(text_bytes, word_hashes)
        for text_bytes, word_hashes in zip(encoded_texts, hash_words(texts).by_text())
    ]
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * _N_FEATURES, np.concatenate(rows)
    )


def _extract_features(text_bytes: bytes, word_hashes: np.ndarray) -> np.ndarray:
    """Return one text's features at roughly unit scale, so that a single L2 penalty suits them all."""

    def duplicate_ratio(n_distinct: int, n_total: int) -> float:
        return (n_total - n_distinct) / max(n_total, 1)

    byte_class_ratios = (
        _BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text_bytes, np.uint8), minlength=256)
        / max(len(text_bytes), 1)
    )
    trigrams = hash_ngrams(word_hashes, 3)
    lines = [line for line in text_bytes.split(b"\n") if line]
    metrics = [
        np.log1p(len(word_hashes)) / 10,
        np.log1p(len(text_bytes) / max(len(word_hashes), 1)) / 3,
        duplicate_ratio(len(distinct(word_hashes)), len(word_hashes)),
        duplicate_ratio(
            len(drop_consecutive_duplicates(word_hashes)), len(word_hashes)
        ),
        duplicate_ratio(len(distinct(trigrams)), len(trigrams)),
        duplicate_ratio(len(set(lines)), len(lines)),
    ]
    return np.concatenate([np.sqrt(byte_class_ratios), metrics])


def _with_strength(features_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    strength = array_sum(
        F.zip_with(
            "features", double_array(weights), lambda value, weight: value * weight
        )
    )
    clipped = F.greatest(F.least(strength, F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH))
    return features_df.select(
        "doc_id",
        clipped.alias("strength"),
        F.floor(clipped * _BINS_PER_UNIT).alias("bin"),
    )


def _with_verdict(scored_df: DataFrame, threshold: float) -> DataFrame:
    margin = F.col("strength") - threshold
    return scored_df.select(
        "doc_id", "strength", margin.alias("margin"), (margin >= 0).alias("kept")
    )


def _collect_histogram(scored_df: DataFrame) -> dict[int, int]:
    """Count documents per bin, in ascending bin order. Strengths are clipped, so there are at most 65,537 bins."""
    return dict(sorted(scored_df.groupBy("bin").count().collect()))


def _find_best_drop_share(histogram: dict[int, int], labelled_df: DataFrame) -> float:
    """Return the share of all documents below the midpoint of the gap that best separates the two label classes."""
    gains = sorted(
        labelled_df.groupBy("bin")
        .agg(F.count_if(~F.col("good")) - F.count_if("good"))
        .collect()
    )
    if len(gains) < 2:
        return 0.0
    best_split = int(np.cumsum([gain for _, gain in gains[:-1]]).argmax())
    midpoint = (gains[best_split][0] + gains[best_split + 1][0]) / 2
    return sum(
        n_docs for bin_id, n_docs in histogram.items() if bin_id < midpoint
    ) / sum(histogram.values())


def _quantile_threshold(histogram: dict[int, int], drop_share: float) -> float:
    """Return a strength threshold that drops as many whole bins as possible without exceeding `drop_share`."""
    if not histogram:
        return 0.0
    cumulative_counts = np.cumsum(list(histogram.values()))
    n_dropped_bins = np.searchsorted(
        cumulative_counts / cumulative_counts[-1], drop_share, "right"
    )
    bins = [
        min(histogram) - _BINS_PER_UNIT,
        *histogram,
        max(histogram) + _BINS_PER_UNIT,
    ]
    return (bins[n_dropped_bins] + 1 + bins[n_dropped_bins + 1]) / 2 / _BINS_PER_UNIT
