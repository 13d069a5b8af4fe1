"""Encode batches of words as SentencePiece pieces with a vectorized Viterbi search in NumPy.

Words of equal length are stacked into a byte matrix and processed together. At each byte position, rolling hashes of
the substrings ending there are looked up in the sorted piece keys, and a row-wise argmax selects the backpointer.

For a unigram model, the best path has the highest total score. A BPE model's scores are merge priorities instead.
Its encoding is the unique path on which no merge would cross the boundary between two adjacent pieces, so the same
search finds it once all other transitions are masked out.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from nightrate.llm.words import GOLDEN_RATIO_64

# SentencePiece's penalty for an unknown character, subtracted from the minimum score of a unigram model.
_UNKNOWN_PENALTY = 10.0
_TABLE_BITS = 20


class PieceLattice:
    """Lookup tables for the Viterbi search over one vocabulary.

    `pieces` maps the text of each normal piece to its id and score. `byte_ids` holds the 256 byte-fallback ids used
    when no piece matches.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        is_bpe: bool,
    ):
        ranks = {text: -score for text, (_, score) in pieces.items()}
        histories = (
            {text: _trace_merges(text, ranks) for text in pieces} if is_bpe else {}
        )
        unknown_score = -1.0 if is_bpe else -max(ranks.values()) - _UNKNOWN_PENALTY
        # Apply the unknown penalty only to the first byte of a UTF-8 character.
        entries = {
            bytes([byte]): (
                byte_ids[byte],
                0.0 if 0x80 <= byte < 0xC0 else unknown_score,
            )
            for byte in range(256)
        }
        for text, (piece_id, score) in pieces.items():
            if not is_bpe or histories[text]:
                entries[text.encode()] = (piece_id, 0.0 if is_bpe else score)

        sorted_pieces = sorted(entries, key=_hash_key)
        self.is_bpe = is_bpe
        self.keys = np.array([_hash_key(piece) for piece in sorted_pieces], np.uint64)
        self.ids = np.array([entries[piece][0] for piece in sorted_pieces], np.int32)
        self.scores = np.array([entries[piece][1] for piece in sorted_pieces])
        self.lengths = np.array([len(piece) for piece in sorted_pieces])
        self.has_key = np.zeros(1 << _TABLE_BITS, bool)
        self.has_key[_hash_slots(self.keys)] = True
        self.side_by_side = np.zeros(1 << 16, bool)
        self.side_by_side[
            [a << 8 | b for piece in sorted_pieces for a, b in pairwise(piece)]
        ] = True
        if is_bpe:
            self._tabulate_merges(sorted_pieces, ranks, histories)

    def word_starts(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of word starts: byte boundaries that no piece can span, so every path splits there."""
        starts = np.ones(len(text_bytes), bool)
        starts[1:] = ~self.side_by_side[
            text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
        ]
        return starts

    def best_paths(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each row of a byte matrix and return the concatenated piece ids and the piece count per row."""
        n_words, n_bytes = words.shape
        rows = np.arange(n_words)
        best_scores = np.zeros((n_words, n_bytes + 1))
        backpointers = np.zeros((n_words, n_bytes + 1), np.int64)
        # Column k holds the hash of the last k bytes.
        hashes = np.zeros((n_words, min(n_bytes, self.lengths.max()) + 1), np.uint64)
        for end in range(1, n_bytes + 1):
            width = min(end, hashes.shape[1] - 1)
            hashes[:, 1 : width + 1] = (
                hashes[:, :width] + words[:, end - 1, None] + 1
            ) * GOLDEN_RATIO_64
            matches = self._probe(hashes[:, 1 : width + 1])
            row, column = np.nonzero(matches >= 0)
            piece = matches[row, column]
            start = end - 1 - column
            scores = best_scores[row, start] + self.scores[piece]
            if self.is_bpe:
                non_initial = np.flatnonzero(start)
                scores[
                    non_initial[
                        self._would_merge(
                            backpointers[row[non_initial], start[non_initial]],
                            piece[non_initial],
                        )
                    ]
                ] = -np.inf
            path_scores = np.full(matches.shape, -np.inf)
            path_scores[row, column] = scores
            best_columns = path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[rows, best_columns],
                matches[rows, best_columns],
            )

        on_path = np.zeros(backpointers.shape, bool)
        ends = np.full(n_words, n_bytes)
        while len(rows):
            on_path[rows, ends] = True
            ends = ends - self.lengths[backpointers[rows, ends]]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return self.ids[backpointers[on_path]], on_path.sum(axis=1)

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index in `keys`, or -1. A prefilter on the top bits avoids most binary searches."""
        indices = np.full(hashes.shape, -1)
        candidate_mask = self.has_key[_hash_slots(hashes)]
        candidate_hashes = hashes[candidate_mask]
        positions = np.searchsorted(self.keys[:-1], candidate_hashes)
        indices[candidate_mask] = np.where(
            self.keys[positions] == candidate_hashes, positions, -1
        )
        return indices

    def _tabulate_merges(
        self,
        sorted_pieces: list[bytes],
        ranks: dict[str, float],
        histories: dict[str, list],
    ) -> None:
        """Flatten the merge histories of all pieces into arrays. Index -1 (no matching piece) has infinite rank."""
        piece_index = {piece: index for index, piece in enumerate(sorted_pieces)}
        self.ranks = np.full(len(sorted_pieces) + 1, np.inf)
        steps = [[(np.inf, index, index)] for index in range(len(sorted_pieces))]
        for text, history in histories.items():
            if history:
                self.ranks[piece_index[text.encode()]] = ranks[text]
                steps[piece_index[text.encode()]] = [
                    (rank, piece_index[first.encode()], piece_index[last.encode()])
                    for rank, first, last in history
                ]
        self.first_step = np.cumsum([0, *map(len, steps[:-1])])
        self.step_rank, self.left_end, self.right_end = map(
            np.array, zip(*(step for piece_steps in steps for step in piece_steps))
        )
        self.shifts = GOLDEN_RATIO_64 ** self.lengths.astype(np.uint64)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Hash-indexed cache of recent piece pairs, each with its `_would_merge` result in the lowest bit."""
        return np.full(1 << _TABLE_BITS, -1)

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of pieces, whether BPE on their concatenated text would merge across the boundary."""
        pair_keys = left * len(self.keys) + right
        slots = _hash_slots(pair_keys.view(np.uint64) * GOLDEN_RATIO_64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = self._memo[slots[misses]] = pair_keys[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order, leftmost first, and check whether the boundary symbols merge."""
        merged = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        i = self.first_step[left]
        j = self.first_step[right]
        while len(pending):
            left_symbol = self.right_end[i]
            right_symbol = self.left_end[j]
            boundary_rank = self.ranks[
                self._probe(
                    self.keys[left_symbol] * self.shifts[right_symbol]
                    + self.keys[right_symbol]
                )
            ]
            left_rank = self.step_rank[i]
            right_rank = self.step_rank[j]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            merged[pending[crosses_boundary]] = True
            active = ~crosses_boundary & np.isfinite(np.minimum(left_rank, right_rank))
            left_first = left_rank <= right_rank
            pending = pending[active]
            i = (i + left_first)[active]
            j = (j + ~left_first)[active]
        return merged


def _hash_key(piece: bytes) -> int:
    key = 0
    for byte in piece:
        key = (key + byte + 1) * int(GOLDEN_RATIO_64) % 2**64
    return key


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _TABLE_BITS)).view(np.int64)


def _trace_merges(
    piece: str, ranks: Mapping[str, float]
) -> list[tuple[float, str, str]]:
    """Return the rank of each merge that builds a piece, with the first and last symbol before that merge.

    The list ends with the complete piece at infinite rank. It is empty for a piece that BPE never produces.
    """
    symbols, history = list(piece), []
    if not all(symbol in ranks for symbol in symbols):
        return []
    while len(symbols) > 1:
        rank, index = min(
            (ranks.get(a + b, np.inf), index)
            for index, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == np.inf:
            return []
        history.append((rank, symbols[0], symbols[-1]))
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return [*history, (np.inf, piece, piece)]
