"""Test subword encoding, decoding and token counts against SentencePiece and Hugging Face Tokenizers."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from peerlift.llm import queries
from peerlift.llm.piece_codec import Decoder, Encoder, decode, encode
from peerlift.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    WordCache,
    parse_model,
)
from peerlift.llm.token_counts import ViterbiCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import data_dir

FRAGMENTS = [
    *"ab .=-\n\r\t\x00é😀𝔘",
    SPACE_MARK,
    "  ",
    " " * 7,
    "the",
    "ing",
    "日本",
    "<s>",
    "1990",
]


def generate_random_texts(fragments, count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


@pytest.fixture(scope="module")
def model_file():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def model(model_file):
    return parse_model(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


def make_tied_model_file(seed, is_unigram):
    """Build a serialized model over a three-character alphabet with mostly tied scores unrelated to merge order."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(seed)
    subwords = {
        rng.choice(["", SPACE_MARK]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(50)
    }
    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        encode_piece("<s>", 0, CONTROL),
        encode_piece("</s>", 0, CONTROL),
    ]
    pieces += [encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
    pieces += [
        encode_piece(text, -rng.randint(1, 3), NORMAL)
        for text in sorted(subwords | {"a", "b", SPACE_MARK})
    ]
    type_and_byte_fallback = bytes([0x18, 1 if is_unigram else 2, 0x98, 0x02, 1])
    return (
        b"".join(pieces)
        + encode_field(2, type_and_byte_fallback)
        + encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    )


def test_encoding_matches_sentencepiece(model, library):
    texts = [
        *generate_random_texts(FRAGMENTS, 3000),
        *EDGE_CASE_TEXTS[1:],
        "=" * 20_000,
        " " * 999,
        "thanea" * 20_000,
    ]
    assert Encoder(model)(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


@pytest.mark.parametrize("seed", range(6))
def test_encoding_matches_sentencepiece_with_tied_merges_and_unreachable_pieces(seed):
    model_proto = make_tied_model_file(seed, is_unigram=False)
    texts = generate_random_texts("aabbc d", 400, seed)
    expected = SentencePieceProcessor(model_proto=model_proto).encode(
        texts, add_eos=True
    )
    assert Encoder(parse_model(model_proto))(pa.array(texts)).to_pylist() == expected


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        *(3 + byte for byte in "é▁😀 A".encode()),
        3 + 0xED,
        3 + 0xA0,
        3 + 0xFF,
    ]
    sequences = [rng.choices(edge_case_ids, k=rng.randrange(8)) for _ in range(5000)]
    assert Decoder(model)(pa.array(sequences, pa.list_(pa.int32()))) == [
        library.decode(ids) for ids in sequences
    ]


def test_edge_case_rows_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    rows = collect_sorted_by_id(
        decode(
            encode(
                add_conflicting_columns(corpus(spark, texts), "TOKEN_IDS", "decoded"),
                model,
            ),
            model,
        )
    )
    assert [row["decoded"] for row in rows] == [
        (text or "").replace(SPACE_MARK, " ") for text in texts
    ]
    assert rows[0] == {
        "doc_id": 0,
        "text": None,
        "a.b c": "a.b c",
        "token_ids": [2],
        "decoded": "",
    }


def test_decodes_null_and_unknown_ids(spark, model):
    df = spark.createDataFrame(
        [(0, None), (1, [None]), (2, [99_999, -1])], "doc_id long, token_ids array<int>"
    )
    assert [row["decoded"] for row in collect_sorted_by_id(decode(df, model))] == [
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
    ]


def test_sample_corpus_round_trip(spark, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"] or "", add_eos=True)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        )
        return [doc["doc_id"], len(ids), *digests]

    actual = collect_sorted_by_id(queries.piece_round_trip(spark, data_dir("sf0.001")))
    assert [list(row.values()) for row in actual] == [
        build_expected_row(doc) for doc in read_sample_rows("documents")
    ]


@pytest.mark.parametrize("seed", range(6))
def test_token_counts_match_sentencepiece_with_tied_viterbi_paths(seed):
    model_proto = make_tied_model_file(seed, is_unigram=True)
    texts = generate_random_texts("aabbc é", 400, seed)
    expected = map(len, SentencePieceProcessor(model_proto=model_proto).encode(texts))
    assert ViterbiCounter(parse_model(model_proto))(pa.array(texts)).tolist() == list(
        expected
    )


def test_token_counts_match_unigram_tokenizer_with_same_vocabulary(spark, model):
    vocabulary = [
        (piece.replace(" ", SPACE_MARK), score)
        for piece, score in zip(model.pieces, model.scores, strict=True)
    ]
    unigram = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))

    def get_expected_count(text):
        return len(unigram.encode(f" {text}".replace(" ", SPACE_MARK))) if text else 0

    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(
            [fragment for fragment in FRAGMENTS if fragment != "<s>"], 500
        ),
    ]
    rows = collect_sorted_by_id(
        count_tokens(add_conflicting_columns(corpus(spark, texts), "n_tokens"), model)
    )
    assert [row["n_tokens"] for row in rows] == [
        get_expected_count(text) for text in texts
    ]
    rows = collect_sorted_by_id(
        queries.unigram_token_counts(spark, data_dir("sf0.001"))
    )
    assert [row["n_tokens"] for row in rows] == [
        get_expected_count(doc["text"]) for doc in read_sample_rows("documents")
    ]


def test_token_counts_match_sentencepiece_on_full_vocabulary(model_file):
    # The model scores whitespace at -1e9, which makes SentencePiece's float32 sums round away all other scores.
    rescored_proto = model_file.replace(
        b"\x15" + struct.pack("<f", -1e9), b"\x15" + struct.pack("<f", -40_000)
    )
    unigram_proto = rescored_proto + b"\x12\x02\x18\x01"
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_random_texts(FRAGMENTS, 2000),
        *(doc["text"] or "" for doc in read_sample_rows("documents")),
    ]
    expected = map(len, SentencePieceProcessor(model_proto=unigram_proto).encode(texts))
    assert ViterbiCounter(parse_model(unigram_proto))(pa.array(texts)).tolist() == list(
        expected
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        count_tokens(decode(encode(corpus(spark, []), model), model), model).collect()
        == []
    )


def test_rejects_model_that_normalizes_text(model_file):
    collapse_whitespace_spec = b"\x1a\x02\x20\x01"
    with pytest.raises(ValueError, match="spaces kept"):
        parse_model(model_file + collapse_whitespace_spec)


def test_word_cache_is_bounded_and_retains_earliest_entries():
    cache = WordCache(len, max_bytes=10_000)
    assert [cache["x" * size] for size in range(500)] == list(range(500))
    assert sum(map(len, cache)) < 3000 and "x" in cache
