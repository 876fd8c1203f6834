"""Tests for SentencePiece encoding and decoding: library parity and round trips."""

import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer

from panelstats.llm import queries
from panelstats.llm.piece_model import BPE, UNIGRAM, PieceType
from panelstats.llm.pieces import (
    SentencePieceCodec,
    check_parity,
    decode_pieces,
    encode_pieces,
)
from panelstats.sources.tables import create_small_df
from tests.llm.corpora import documents, make_edge_case_rows, sample_rows
from tests.support import collect_sorted, sample_dir

TEXT_FRAGMENTS = [
    *"abc eé\n\t▁東🦜ﬁ",
    "  ",
    " " * 15,
    "the",
    "<s>",
    "<0x41>",
    "<sep>",
    "ing",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=20
)


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec.load()


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_synthetic_model(
    algorithm: int, byte_fallback: bool, normalised: bool
) -> bytes:
    """Build a serialized SentencePiece model with a small vocabulary and arbitrary scores."""
    rng = random.Random(5)
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("<sep>", PieceType.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    normal_pieces = "▁ a b c e f g h i n t ab bc abc ▁a th he the ▁the in ng ing fi"
    pieces += [(text, PieceType.NORMAL) for text in normal_pieces.split()]
    piece_protos = [
        encode_field(1, text.encode())
        + encode_field(2, -rng.uniform(2, 9) * (piece_type == 1))
        + encode_field(3, piece_type)
        for text, piece_type in pieces
    ]
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc" if normalised else "identity",
        add_dummy_prefix=normalised,
        escape_whitespaces=True,
        remove_extra_whitespaces=normalised,
    )
    trainer_spec = encode_field(
        2, encode_field(3, algorithm) + encode_field(35, int(byte_fallback))
    )
    return (
        b"".join(encode_field(1, proto) for proto in piece_protos)
        + normalizer.serialized_model_proto()
        + trainer_spec
    )


@settings(max_examples=60, deadline=None)
@given(TEXTS | st.lists(st.text(), min_size=1, max_size=20))
def test_public_model_parity(codec, texts):
    assert all(codec.agrees(pa.array(texts)))


def test_parity_on_consecutive_spaces(codec):
    assert all(
        codec.agrees(
            pa.array([f"a{' ' * n}{suffix}" for n in range(70) for suffix in ("", "b")])
        )
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("normalised", [True, False])
def test_synthetic_model_parity(algorithm, byte_fallback, normalised):
    synthetic_codec = SentencePieceCodec(
        make_synthetic_model(algorithm, byte_fallback, normalised)
    )
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(2000)
    ]
    assert [
        text
        for text, has_parity in zip(texts, synthetic_codec.agrees(pa.array(texts)))
        if not has_parity
    ] == []
    assert synthetic_codec.encode(pa.array(texts))[1].all()


def test_flags_texts_with_backend_tokenization_mismatch():
    faulty_codec = SentencePieceCodec(make_synthetic_model(BPE, True, True))
    faulty_codec._tokenizer.add_tokens(["bc"])
    assert faulty_codec.encode(pa.array(["the a", "the abc", None]))[1].tolist() == [
        True,
        False,
        True,
    ]


def test_edge_case_rows_round_trip(spark, codec):
    docs_df = documents(spark, make_edge_case_rows())
    encoded_df = encode_pieces(docs_df, codec)
    assert Counter(collect_sorted(decode_pieces(encoded_df, codec))) == Counter(
        make_edge_case_rows()
    )
    rows_by_id = {row.doc_id: row[1:] for row in encoded_df.collect()}
    assert (rows_by_id[9000], rows_by_id[9001]) == (
        (None, 0, True, True),
        ([], 0, True, True),
    )
    assert all(row.agrees for row in check_parity(docs_df, codec).collect())


def test_literal_whitespace_marker_is_flagged_as_lossy(spark, codec):
    assert not encode_pieces(documents(spark, [(1, "a▁b")]), codec).first().round_trips


def test_decode_skips_control_and_null_ids(spark, codec):
    token_ids = codec.encode(pa.array(["two words"]))[0][0].as_py()
    rows = [(1, [1, None, *token_ids, 2]), (2, [2])]
    encoded_df = create_small_df(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_sorted(decode_pieces(encoded_df, codec)) == [
        (1, "two words"),
        (2, ""),
    ]


def test_query_round_trips_sample_data(spark, codec):
    rows = sample_rows("documents", "doc_id", "text")
    encoded_df = queries.sentencepiece_tokens(spark, sample_dir("sf0.001"))
    assert collect_sorted(
        decode_pieces(encoded_df.filter("parity AND round_trips"), codec)
    ) == sorted(rows)
    assert all(codec.agrees(pa.array([text for _, text in rows])))


def test_empty_input_and_invalid_model(spark, codec):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), codec), codec).collect() == []
    )
    with pytest.raises(ValueError):
        SentencePieceCodec(b"not a model")
