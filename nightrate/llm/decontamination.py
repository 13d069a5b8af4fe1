"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each word window is selected as a fingerprint. Identical windows select the same
k-gram, so every shared window is guaranteed to produce a fingerprint on both sides. After joining on fingerprints,
each match is expanded to all full windows containing it, and a window is kept if it also occurs in a benchmark item.
Windows are matched by hash, so a common phrase yields the same few rows per document however many items contain it.

A fixed-size bitmap filters out nearly all corpus fingerprints before the join. Texts are scanned once and never
shuffled. The benchmark can be any size: a denser bitmap only passes more false positives to the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.llm.frames import prepare_lookup, filter_by_keys, row_key
from nightrate.llm.words import (
    WordHashes,
    hash_ngrams,
    hash_words,
    apply_text_udf,
    drop_consecutive_duplicates,
    build_byte_table,
)
from nightrate.session import checkpoint_dataframe

# Word bytes after lowercasing A-Z: ASCII letters, digits and all non-ASCII bytes.
_ALPHABET = build_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_BITMAP_BITS = 1 << 26
_WINNOWED_SCHEMA = (
    "n_words bigint, fingerprints array<struct<"
    "fingerprint bigint, window int, start int, end int, before array<bigint>, after array<bigint>>>"
)


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Compute each document's overlap with the `text` of the benchmark items.

    A window is `window` consecutive words of an item, or the entire item if it is shorter; ASCII case and punctuation
    are ignored. Returns `doc_id`, `n_words`, `n_hit` (words covered by any matching window), `item_ids` (distinct ids
    of the matched items, as sorted strings) and `contaminated` (`n_hit` is nonzero and at least `min_percent` percent
    of `n_words`).

    Returns one row per input row, even with null or duplicate ids. Null and empty texts have no words and are not
    contaminated, long texts are not truncated, and empty input returns no rows. Items without words match nothing.
    Items with a null `item_id` count towards `n_hit` but are omitted from `item_ids`. Other input columns are dropped.
    """
    return _compute_overlap(docs, benchmark, window, min_percent).drop("key")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents that `compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    return filter_by_keys(
        docs,
        _compute_overlap(docs, benchmark, window, min_percent).filter("contaminated"),
        "anti",
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    items = _fingerprint_items(benchmark, window)
    window_sizes = sorted(
        row.window for row in items.select("window").distinct().collect()
    )
    winnower = _Winnower(window_sizes, window, _build_bitmap(items))
    doc_fingerprints = docs.select(
        row_key().alias("key"),
        apply_text_udf(winnower, _WINNOWED_SCHEMA).alias("found"),
    )
    doc_fingerprints = checkpoint_dataframe(doc_fingerprints.select("key", "found.*"))

    benchmark_keys = prepare_lookup(items.select("fingerprint", "window").distinct())
    candidates = doc_fingerprints.select("key", F.inline("fingerprints")).join(
        benchmark_keys, ["fingerprint", "window"]
    )
    passages = (
        _expand_to_windows(items)
        .groupBy("passage")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hit_positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda hit: F.sequence(hit["start"], hit["end"] - 1),
    )
    hits = (
        _expand_to_windows(candidates)
        .join(prepare_lookup(passages), "passage")
        .groupBy("key")
        .agg(
            F.size(F.array_distinct(F.flatten(hit_positions))).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return doc_fingerprints.join(prepare_lookup(hits), "key", "left").select(
        "key",
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _fingerprint_items(benchmark: DataFrame, window: int) -> DataFrame:
    winnowed = apply_text_udf(_Winnower(range(1, window + 1), window), _WINNOWED_SCHEMA)
    items = benchmark.select(F.col("item_id").cast("string"), winnowed.alias("found"))
    return checkpoint_dataframe(items.select("item_id", F.inline("found.fingerprints")))


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each k-gram into one row per enclosing window, with the window's `start`, `end` and `passage` hash."""
    n_context = F.col("window") - (F.col("end") - F.col("start"))
    n_before = F.col("n_before")
    before = F.slice("before", 1, n_before)
    after = F.slice("after", 1, n_context - n_before)
    return fingerprints.withColumn(
        "n_before", F.explode(F.sequence(F.lit(0), n_context))
    ).withColumns(
        {
            "start": F.col("start") - n_before,
            "end": F.col("end") + n_context - n_before,
            "passage": F.xxhash64("window", n_before, before, "fingerprint", after),
        }
    )


def _build_bitmap(items: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set per fingerprint. It is aggregated in Spark, so at most its 8 MB are collected."""
    bits = items.selectExpr(f"fingerprint & {_BITMAP_BITS - 1} AS bit")
    merged = (
        bits.groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[merged[0].to_numpy()] = merged[1].to_numpy()
    return bitmap


@dataclass(frozen=True)
class _Winnower:
    """Fingerprint benchmark items at the window size that fits each one or, given a bitmap, documents at every size."""

    windows: Sequence[int]
    full_window: int
    bitmap: np.ndarray | None = None

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = hash_words(texts, _ALPHABET)
        winnowed = np.hstack(
            [
                np.empty((5, 0), np.int64),
                *(self._winnow(words, window) for window in self.windows),
            ]
        )
        text_idx, fingerprint, window, start, end = winnowed[
            :, np.argsort(winnowed[0], kind="stable")
        ]
        text_start = words.offsets[text_idx]
        text_end = words.offsets[text_idx + 1]
        context_offsets = np.arange(self.full_window // 2)

        def get_context_hashes(indices: np.ndarray) -> pa.ListArray:
            # Items and documents use different padding values, so a match cannot extend past either text's bounds.
            in_bounds = (indices >= text_start[:, None]) & (indices < text_end[:, None])
            hashes = np.where(
                in_bounds,
                words.hashes.view(np.int64)[indices * in_bounds],
                int(self.bitmap is None),
            )
            return pa.ListArray.from_arrays(
                np.arange(len(indices) + 1) * len(context_offsets), hashes.ravel()
            )

        positions = [
            values.astype(np.int32)
            for values in (window, start - text_start, end - text_start)
        ]
        fingerprints = pa.StructArray.from_arrays(
            [
                fingerprint,
                *positions,
                get_context_hashes(start[:, None] - 1 - context_offsets),
                get_context_hashes(end[:, None] + context_offsets),
            ],
            ["fingerprint", "window", "start", "end", "before", "after"],
        )
        by_text = pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), fingerprints
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.offsets), by_text], ["n_words", "fingerprints"]
        )

    def _winnow(self, words: WordHashes, window: int) -> np.ndarray:
        """Return a (5, n) array with the text index, hash, window size, start and end of each selected k-gram."""
        n_words = np.diff(words.offsets)
        n_windows = n_words - window + 1
        if self.bitmap is None:
            n_windows[np.minimum(n_words, self.full_window) != window] = 0
        starts = np.flatnonzero(
            np.arange(len(words.hashes))
            < np.repeat(words.offsets[:-1] + n_windows, n_words)
        )
        if not len(starts):
            return np.empty((5, 0), np.int64)

        k = (window + 1) // 2
        kgram_hashes = hash_ngrams(words.hashes, k).view(np.int64)
        selected = drop_consecutive_duplicates(
            starts
            + sliding_window_view(kgram_hashes, window - k + 1).argmin(axis=1)[starts]
        )
        if self.bitmap is not None:
            bits = kgram_hashes[selected] & (_BITMAP_BITS - 1)
            selected = selected[(self.bitmap[bits >> 6] >> (bits & 63)) & 1 == 1]
        text_idx = np.searchsorted(words.offsets, selected, "right") - 1
        return np.stack(
            [
                text_idx,
                kgram_hashes[selected],
                np.full(len(selected), window),
                selected,
                selected + k,
            ]
        )
