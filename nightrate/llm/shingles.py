"""Build word shingle sets, and signatures that any two similar sets are guaranteed to share."""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from nightrate.llm.words import (
    GOLDEN_RATIO_64,
    distinct,
    hash_ngrams,
    pack_hash_arrays,
    hash_words,
    apply_text_udf,
)

_PARTS_PER_SPARE = 8
_LOW_BITS = 5


@dataclass(frozen=True)
class Shingling:
    """Builds sets of `n_words`-word shingles. Two sets are similar if their Jaccard index is at least `percent`%."""

    n_words: int
    percent: int

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be between 1 and 100 percent."
            )

    def shingles(self) -> Column:
        """Return the distinct shingles of the `text` column as 64-bit hashes."""
        return apply_text_udf(
            lambda texts: pack_hash_arrays(self._sets(texts)), "array<bigint>"
        )

    def sketch(self) -> Column:
        """Return the shingle set's size, 128-bit digest and signatures (about one per six shingles at 90%)."""
        return apply_text_udf(
            self._sketches, "n_shingles bigint, digest binary, signatures array<bigint>"
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            distinct(hash_ngrams(words, max(1, min(self.n_words, len(words)))))
            for words in hash_words(texts).by_text()
        ]

    def _sketches(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self._sets(texts)
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        digests = pa.array(
            [blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets]
        )
        signatures = pack_hash_arrays(
            [self.signatures(shingles) for shingles in shingle_sets]
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, signatures], ["n_shingles", "digest", "signatures"]
        )

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Partition a sorted shingle set by hash range, and hash each of the largest parts into a signature.

        Similar sets differ in at most d shingles, and therefore in at most d parts. If both sort their parts the same
        way, largest first, their first d + 1 + s parts have s + 1 in common, where s is `spare_signature_count`. A part
        contains shingles from across the text, so a shared line or passage rarely makes up a whole part. The smaller
        set of a pair determines the number of parts, which is encoded in the signature's low bits.
        """
        if not len(shingles):
            return shingles
        max_diff = self._most_differences(len(shingles))
        smallest_match_max_diff = self._most_differences(
            -(-len(shingles) * self.percent // 100)
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        signature_arrays = []
        for bits in range(
            _part_bits(smallest_match_max_diff), _part_bits(max_diff) + 1
        ):
            n_parts = 1 << bits
            part_ids = np.arange(n_parts, dtype=np.uint64)
            bounds = np.append(
                np.searchsorted(shingles, part_ids << (64 - bits)), len(shingles)
            )
            n_selected = (
                min(max_diff, n_parts * 4 // 5) + 1 + n_parts // _PARTS_PER_SPARE
            )
            selected = np.argsort(bounds[:-1] - bounds[1:], kind="stable")[:n_selected]
            part_hashes = (
                prefix_sums[bounds[selected + 1]]
                - prefix_sums[bounds[selected]]
                + part_ids[selected] * GOLDEN_RATIO_64
            )
            signature_arrays.append(part_hashes << _LOW_BITS | bits)
        return np.concatenate(signature_arrays)

    def _most_differences(self, size: int) -> int:
        """Return an upper bound on the symmetric difference between a set of this size and any similar set."""
        return size * (100 - self.percent) // self.percent


def signature_part_count(signature: Column) -> Column:
    """Decode the number of parts from a signature's low bits."""
    return F.call_function(
        "shiftleft", F.lit(1), signature.bitwiseAND((1 << _LOW_BITS) - 1).cast("int")
    )


def spare_signature_count(n_parts: Column) -> Column:
    """Return the number of signatures beyond the first that two similar sets share when split into `n_parts` parts."""
    return F.floor(n_parts / _PARTS_PER_SPARE)


def _part_bits(max_diff: int) -> int:
    """Return log2 of the part count, with 25% headroom to allow spare signatures and skip the smallest parts."""
    return (max_diff + max_diff // 4 + 1).bit_length()
