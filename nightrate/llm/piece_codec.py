"""Encode documents as SentencePiece token ids, and decode token ids back to text.

Both run in a single pass without a shuffle. Each task splits a few megabytes of text into words, searches the lattice
once per distinct word, and reuses the ids for every occurrence. The `sentencepiece` package is only used to load the
model and normalise the text. Unigram and BPE models are supported; user-defined symbols get no special handling.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nightrate.llm.frames import flatten_struct, unique_column_name
from nightrate.llm.piece_lattice import PieceLattice
from nightrate.llm.words import concat_text_bytes, lengths_to_offsets, apply_text_udf

# The SentencePiece whitespace marker.
_SPACE = "\u2581"
_SLICE_BYTES = 2 << 20


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to exactly the original text).

    The ids match SentencePiece's output without BOS or EOS tokens, so a text fails to round-trip only if the model is
    lossy, for example by reading U+2581 as a space. Null and empty texts have no tokens. BPE ties resolve to the
    leftmost merge, and unigram ties to the path with the shorter last piece.

    Each row is encoded independently and without truncation, regardless of its id. Empty input returns no rows.
    Existing columns with the three output names are replaced. The model file is only needed on the caller's machine.
    """
    encoded_col = unique_column_name(docs, "encoded")
    schema = "token_ids array<int>, n_tokens bigint, round_trips boolean"
    return flatten_struct(
        docs.withColumn(
            encoded_col,
            apply_text_udf(_Encoder(_load_processor(model_path)), schema, _SLICE_BYTES),
        ),
        encoded_col,
    )


def decode_pieces(
    df: DataFrame, model_path: str, output_col: str = "text"
) -> DataFrame:
    """Decode `token_ids` into `output_col`, replacing the column if it exists.

    A null list decodes to null. Control ids produce no text, null and out-of-vocabulary ids decode to the model's
    unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    decoder = _Decoder(_load_processor(model_path))

    def decode(token_ids: pa.Array) -> pa.Array:
        return decoder(token_ids)

    return df.withColumn(output_col, F.arrow_udf(decode, "string")("token_ids"))


def _load_processor(model_path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=Path(model_path).read_bytes())


class _Decoder:
    def __init__(self, model: SentencePieceProcessor):
        def get_piece_bytes(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes([int(model.id_to_piece(piece_id).strip("<>"), 16)])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return model.id_to_piece(piece_id).replace(_SPACE, " ").encode()

        self.contents = pa.array(map(get_piece_bytes, range(len(model))), pa.binary())
        self.unknown_id = model.unk_id()
        self.prefix = " " if model.normalize("a").startswith(_SPACE) else ""

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        pieces = self.contents.take(
            np.where((ids >= 0) & (ids < len(self.contents)), ids, self.unknown_id)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), b""
        ).to_pylist()
        texts = [
            text_bytes.decode(errors="replace").removeprefix(self.prefix)
            for text_bytes in joined
        ]
        return pc.if_else(token_ids.is_valid(), pa.array(texts, pa.string()), None)


class _Encoder:
    def __init__(self, model: SentencePieceProcessor):
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            model.id_to_piece(i).replace(_SPACE, " "): (i, model.get_score(i))
            for i in normal_ids
        }
        # Models without byte fallback return the unknown token id here.
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        # BPE scores are negated ranks, while unigram scores are log probabilities.
        self.lattice = PieceLattice(
            pieces,
            byte_ids,
            is_bpe=all(score.is_integer() for _, score in pieces.values()),
        )
        self.has_bytes = model.unk_id() not in byte_ids
        self.model = model
        self.decoder = _Decoder(model)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        normalised = [
            self.model.normalize(text).replace(_SPACE, " ")
            for text in texts.to_pylist()
        ]
        text_bytes, text_offsets = concat_text_bytes(pa.array(normalised, pa.string()))
        is_boundary = np.append(
            self.lattice.word_starts(np.frombuffer(text_bytes, np.uint8)), True
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if not self.has_bytes:
            ids, offsets = self._without_repeated_unknowns(ids, offsets)
        token_ids = pa.ListArray.from_arrays(offsets, ids)
        return pa.StructArray.from_arrays(
            [
                token_ids,
                np.diff(offsets).astype(np.int64),
                pc.equal(self.decoder(token_ids), texts),
            ],
            ["token_ids", "n_tokens", "round_trips"],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_bytes, offsets = concat_text_bytes(words)
        word_bytes = np.frombuffer(word_bytes, np.uint8)
        lengths = np.diff(offsets)
        paths = [(np.empty(0, np.int32), np.empty(0, np.int64))]
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            paths.append(
                self.lattice.best_paths(word_bytes[starts[:, None] + np.arange(length)])
            )
        ids, counts = map(np.concatenate, zip(*paths))
        rank_by_length = np.argsort(np.argsort(lengths, kind="stable"))
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids).take(
            rank_by_length
        )

    def _without_repeated_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each text into a single token."""
        is_unknown = ids == self.model.unk_id()
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[offsets] = False
        keep_mask = ~(is_unknown & follows_unknown[:-1])
        return ids[keep_mask], lengths_to_offsets(keep_mask)[offsets]
