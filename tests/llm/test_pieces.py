"""Tests for the transducer: parity with the SentencePiece library and encode/decode round trips."""

import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from examlake.llm import queries
from examlake.llm.piece_model import parse_model
from examlake.llm.pieces import decode_documents, encode_documents
from examlake.llm.transducer import Encoder
from tests.llm.support import read_snapshot_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_records


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model():
    """Build a serialized unigram model for which greedy longest match is not always optimal."""
    words = ["▁", "a", "b", "ab", "▁a", "ba", "aba", "▁the", "he", "t", "==", "="]
    entries = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    entries += [
        (word, -((3 + 7 * index) ** 0.5), 1) for index, word in enumerate(words)
    ]
    pieces = (
        field(
            1,
            field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for piece, score, piece_type in entries
    )
    return b"".join(pieces) + field(2, b"\x18\x01\x98\x02\x01") + field(3, b"\x20\x00")


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_bytes()


# Protobuf merges concatenated messages, so appended fields override the model file's settings.
@pytest.fixture(
    scope="module",
    params=[b"", field(3, b"\x18\x00"), field(3, b"\x20\x01")],
    ids=["as published", "no prefix", "spaces squeezed"],
)
def encoders(request, model_file):
    model_proto = model_file + request.param
    return Encoder(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


def unpack_ids(packed_ids):
    return [token_id for (token_id,) in struct.iter_unpack("<i", packed_ids)]


TEXT_FRAGMENTS = [
    " ",
    " " * 7,
    "a",
    "b",
    "the",
    "ing",
    "=",
    "-",
    ".",
    "\n",
    "\r",
    "\t",
    "1",
    "é",
    "漢",
    "🫠",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@settings(max_examples=500, deadline=None)
@given(TEXTS | st.text(st.characters(codec="utf-8", exclude_characters="▁")))
def test_encoding_matches_sentencepiece(encoders, text):
    encoder, reference = encoders
    assert unpack_ids(encoder.encode(text)) == reference.encode(text)


@settings(deadline=None)
@given(TEXTS)
def test_unigram_segmentation_score_matches_sentencepiece(text):
    model_proto = make_unigram_model()
    reference = SentencePieceProcessor(model_proto=model_proto)
    token_ids = unpack_ids(Encoder(parse_model(model_proto)).encode(text))
    assert reference.decode(token_ids) == text
    best_score = sum(map(reference.get_score, reference.encode(text)))
    assert sum(map(reference.get_score, token_ids)) == pytest.approx(
        best_score, abs=1e-3
    )


def test_document_encodings_match_sentencepiece_and_round_trip(
    spark, corpus_dir, model_file
):
    reference = SentencePieceProcessor(model_proto=model_file)
    texts = {row["doc_id"]: row["text"] or "" for row in read_snapshot_rows(corpus_dir)}
    token_ids = {doc_id: reference.encode(text) for doc_id, text in texts.items()}
    result = queries.piece_encodings(spark, corpus_dir)
    assert_same_rows(
        result,
        [
            (doc_id, token_ids[doc_id], len(token_ids[doc_id]), True)
            for doc_id in token_ids
        ],
    )
    assert_same_rows(decode_documents(result, queries.load_tokenizer()), texts.items())


def test_flags_texts_that_do_not_round_trip(spark):
    # The last text is deliberately invalid UTF-8.
    rows = [(None, b"fine"), (1, "a▁b".encode()), (1, "a▁b".encode()), (2, b"cut \xe3")]
    docs = spark.createDataFrame(rows, "doc_id long, text binary")
    docs = with_conflicting_columns(
        docs.withColumn("text", F.col("text").cast("string"))
    )
    result = encode_documents(docs, queries.load_tokenizer()).select(
        "doc_id", "round_trip"
    )
    assert_same_rows(result, [(None, True), (1, False), (1, False), (2, False)])


def test_decode_handles_null_special_and_invalid_token_ids(spark, model_file):
    word_ids = SentencePieceProcessor(model_proto=model_file).encode("Hello")
    rows = [None, [], [1, *word_ids, 2], [0], [None, -1, 10**6], [3 + 0xE3]]
    encoded = spark.createDataFrame(
        enumerate(rows), "doc_id long, token_ids array<int>"
    )
    decoded = collect_records(
        decode_documents(encoded, queries.load_tokenizer()).orderBy("doc_id")
    )
    assert [row["text"] for row in decoded] == ["", "", "Hello", " ⁇ ", " ⁇ " * 3, "�"]


def test_rejects_model_with_unsupported_character_map(model_file):
    with pytest.raises(ValueError, match="character map"):
        parse_model(model_file + field(3, field(2, b"map")))
