"""Test that Viterbi encoding produces the same token IDs as SentencePiece for BPE and unigram models."""

import struct
from itertools import product
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from nightrate.llm import corpus
from nightrate.llm.piece_codec import decode_pieces, encode_pieces
from nightrate.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents


@pytest.fixture(scope="module")
def bpe_path():
    return corpus.get_tokenizer_path(corpus.PIECE_MODEL)


def assert_encoding_matches_sentencepiece(spark, model_path, texts):
    processor = SentencePieceProcessor(model_file=model_path)
    rows = collect_sorted_by_id(
        decode_pieces(
            encode_pieces(make_documents(spark, texts), model_path),
            model_path,
            "decoded",
        )
    )
    for row, text in zip(rows, texts, strict=True):
        ids = processor.encode(text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            processor.decode(ids),
        ), repr(text)[:200]
        assert row.round_trips == (row.decoded == (text or ""))
    return rows


def test_sample_and_edge_case_texts_round_trip(spark, bpe_path, sample_texts):
    texts = (
        sample_texts
        + EDGE_CASE_TEXTS
        + [" " * n + "x" + " " * n for n in range(40)]
        + ["a" * 20_000, "so on " * 200_000]
    )
    assert all(
        row.round_trips
        for row in assert_encoding_matches_sentencepiece(spark, bpe_path, texts)
    )


def test_random_piece_sequences_match_sentencepiece(spark, bpe_path):
    rng = Random(1)
    processor = SentencePieceProcessor(model_file=bpe_path)
    pieces = [processor.id_to_piece(piece_id) for piece_id in range(len(processor))]
    texts = [
        "".join(rng.choices(pieces[: rng.choice([600, 3_000, None])], k=30))
        for _ in range(2_000)
    ]
    texts += [text.replace("▁", "") for text in texts] + [
        "".join(rng.choices("=-*. \r①", k=300))
    ]
    assert_encoding_matches_sentencepiece(spark, bpe_path, texts)


def make_unigram_model(scores):
    """Serialize a synthetic vocabulary as a SentencePiece model protobuf, without byte fallback pieces."""

    def serialize_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + serialize_field(3, serialize_field(1, b"identity"))


def test_unigram_encoding_matches_sentencepiece(spark, tmp_path):
    rng = Random(1)
    multi_char_pieces = [
        "".join(chars) for n in (2, 3, 4) for chars in product("▁abé", repeat=n)
    ]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        make_unigram_model(
            {
                text: -rng.uniform(2, 9)
                for text in [*"▁abé", *rng.sample(multi_char_pieces, 60)]
            }
        )
    )
    processor = SentencePieceProcessor(model_file=str(model_path))
    texts = [
        "".join(rng.choices("aabbéé  ?😀", k=rng.randrange(25))) for _ in range(500)
    ]
    for row in encode_pieces(make_documents(spark, texts), str(model_path)).collect():
        # Ignore order: permutations of the same pieces score equally, and floating-point rounding breaks the tie.
        assert sorted(row.token_ids) == sorted(processor.encode(row.text))
        assert processor.decode(row.token_ids) == processor.decode(
            processor.encode(row.text)
        )


def test_decodes_null_empty_special_and_invalid_ids(spark, bpe_path):
    rows = [
        (0, None),
        (1, []),
        (2, [1, 272, 2]),
        (3, [272, -5, None, 10**6]),
        (4, [200]),
    ]
    decoded_df = decode_pieces(
        create_small_dataframe(spark, rows, "doc_id int, token_ids array<int>"),
        bpe_path,
    )
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        None,
        "",
        "the",
        "the" + 3 * " ⁇ ",
        "�",
    ]


def test_preserves_duplicate_rows_and_extra_columns(spark, bpe_path):
    docs_df = make_documents(spark, ["the", "the"], [None, None]).selectExpr(
        "*", "'own' AS encoded", "'old' AS n_tokens"
    )
    assert [tuple(row) for row in encode_pieces(docs_df, bpe_path).collect()] == 2 * [
        (None, "the", "own", 1, [272], True)
    ]
