"""Tests that chunked encoding matches SentencePiece's full-text encoding and round-trips."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from gavelworks.llm.piece_lattice import PieceModel, boundary_states
from gavelworks.llm.sentence_pieces import (
    MODEL_FILE,
    SentencePieceTokenizer,
    document_token_ids,
)
from tests.llm.support import frame, generate_prose, with_clashing_columns
from tests.support import read_input_records, rows

# Appending these bytes to a serialised model sets its type to unigram, keeping pieces and scores.
UNIGRAM_MODEL_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def whole(content):
    return SentencePieceProcessor(model_proto=content)


def encode_in_chunks(model, text, chunk_size):
    chunks = model.chunks(text, chunk_size)
    states = boundary_states([model.transfer(chunk) for chunk in chunks])
    return [
        token_id for ids in model.backtrace(chunks, states) for token_id in ids.tolist()
    ]


@pytest.mark.parametrize("size", [1, 3, 17, 64])
def test_chunked_encoding_matches_full_text_encoding(content, whole, size):
    model, rng = PieceModel(content), Random(size)
    for _ in range(40):
        runs = [char * rng.randint(1, 40) for char in "a -"]
        parts = [
            *runs,
            "the",
            "ing",
            "tion",
            "\n",
            "\r",
            "é",
            "😀",
            "中文",
            "<s>",
            "▁",
            "\0",
        ]
        text = "".join(rng.choices(parts, k=rng.randint(0, 15)))
        assert encode_in_chunks(model, text, size) == whole.encode(text)


def test_transfer_product_resolves_ambiguous_boundary_in_repeated_characters(
    content, whole
):
    model, text = PieceModel(content), "=" * 203
    assert (
        len(
            {
                entry_state
                for entry_state, *_ in model.transfer(model.chunks(text, 50)[2])
            }
        )
        > 1
    )
    assert encode_in_chunks(model, text, 50) == whole.encode(text)


def test_unigram_model_segments_by_piece_scores(content):
    unigram = SentencePieceProcessor(model_proto=content + UNIGRAM_MODEL_SPEC)
    model = PieceModel(content + UNIGRAM_MODEL_SPEC)
    text = "theinternationalisationofstringprocessing"
    assert unigram.encode(text) != SentencePieceProcessor(model_proto=content).encode(
        text
    )
    assert all(
        encode_in_chunks(model, text, size) == unigram.encode(text)
        for size in (2, 7, 20)
    )


def test_edge_case_rows_round_trip_without_truncation(spark, whole):
    long_text = generate_prose(1, 30_000)
    unspaced_text = generate_prose(2, 300).replace(" ", "")
    edge_cases = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "  </s>\t😀 "),
        (4, long_text),
        (4, long_text),
        (5, unspaced_text),
    ]
    tokenizer = SentencePieceTokenizer()
    docs_df = with_clashing_columns(frame(spark, "documents", edge_cases))
    encoded_df = tokenizer.encode(docs_df, chunk_chars=700).withColumn(
        "back", tokenizer.decode("token_ids")
    )
    assert rows(encoded_df, "doc_id", "token_ids", "back", "digest") == [
        (doc_id, whole.encode(text or ""), text or "", "extra")
        for doc_id, text in edge_cases
    ]
    assert tokenizer.encode(docs_df.limit(0)).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark, whole):
    utf8_lead_byte_id = whole.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [1, *whole.encode("hi"), 2],
        [utf8_lead_byte_id],
        [None, -1, 10**6],
    ]
    ids_df = frame(spark, "row int, ids array<int>", enumerate(id_lists))
    decoded_rows = rows(ids_df.select("row", SentencePieceTokenizer().decode("ids")))
    assert [text for _, text in decoded_rows] == ["", "hi", "�", "⁇  ⁇  ⁇ "]


def test_sample_document_token_ids_match_sentencepiece(spark, sample, whole):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_input_records(sample, "documents")
    )
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, text in docs
        for ids in [whole.encode(text)]
    ]
    assert rows(document_token_ids(spark, sample)) == expected
