"""Vectorized word hashing with NumPy for batches of texts inside a Spark task."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.frames import text_or_empty

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_byte_table(pattern: bytes) -> bytes:
    """Convert a regex character class to a lookup table that flags which bytes are word characters."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = build_byte_table(rb"[^\x20\x09-\x0D]")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int = 1 << 20
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in slices of about `slice_bytes` to limit memory use.

    Also sets the session's Arrow batch size limit if none is configured, because Spark's default 64 MB batches would
    be copied several times across the JVM and Python.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, "4m"))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lengths = pc.binary_length(texts).to_numpy()
            n_bytes = max(lengths.sum(), 1)
            slice_ids = (
                lengths_to_offsets(lengths)[:-1]
                * max(round(n_bytes / slice_bytes), 1)
                // n_bytes
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
            ):
                yield func(texts[start:end])
        # Workers are reused across tasks and would otherwise hold on to their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(text_or_empty())


class WordHashes(NamedTuple):
    """64-bit word hashes for a batch of texts. The hashes of text i are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def by_text(self) -> Iterator[np.ndarray]:
        """Yield the word hashes of each text."""
        return (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def hash_words(texts: pa.Array, byte_table: bytes = NOT_SPACE) -> WordHashes:
    """Lowercase ASCII letters and hash each word (a run of bytes flagged in `byte_table`) in eight-byte chunks."""
    content, text_offsets = concat_text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    content = content.lower()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(content.translate(byte_table), bool), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]

    n_chunks = (ends - starts + 7) >> 3
    first_chunks = lengths_to_offsets(n_chunks)[:-1]
    chunk_starts = np.repeat(starts - 8 * first_chunks, n_chunks) + 8 * np.arange(
        n_chunks.sum()
    )
    bytes_left = np.repeat(ends, n_chunks) - chunk_starts
    uint64_windows = np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))
    chunks = uint64_windows[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    hashes = np.add.reduceat(
        mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64), first_chunks
    )
    return WordHashes(hashes, np.searchsorted(starts, text_offsets))


def hash_ngrams(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash every n-gram of `k` consecutive words."""
    ngram_count = max(len(word_hashes) - k + 1, 0)
    ngram_hashes = np.full(ngram_count, k, np.uint64)
    for shift in range(k):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += word_hashes[shift : shift + ngram_count]
    return mix64(ngram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    """Drop each value that equals the previous value."""
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    return drop_consecutive_duplicates(np.sort(values))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    values = texts.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def pack_hash_arrays(rows: list[np.ndarray]) -> pa.ListArray:
    """Pack one or more arrays of hashes as Spark's `array<bigint>`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]),
        np.concatenate(rows).view(np.int64),
    )
