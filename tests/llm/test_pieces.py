"""Test backtracking encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from goalpost.llm import tokenizing
from goalpost.llm.pieces import (
    BacktrackingEncoder,
    SentencePieceTokenizer,
    decode_pieces,
    encode_pieces,
)
from goalpost.llm.queries import PIECE_MODEL, piece_round_trip
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, load_texts
from tests.support import assert_same_rows, get_data_dir, create_df


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceTokenizer(PIECE_MODEL)


def test_backtracks_when_longest_match_conflicts_with_bpe_merges():
    encoder = BacktrackingEncoder(
        {"a": 0, "b": 0, "c": 0, "d": 0, "cd": -1, "ab": -2, "abc": -3}
    )
    assert encoder.split("abc") == ["abc"]
    assert encoder.split("abcd") == ["ab", "cd"]
    assert encoder.split("ab?cd") == ["ab", "?", "cd"]
    assert encoder.split("") == []


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_bpe_for_random_vocabularies_with_tied_scores(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("ab", k=rng.randint(1, 5))) for _ in range(25)}
    encoder = BacktrackingEncoder(
        {piece: rng.randint(0, 6) for piece in sorted(pieces)}
    )
    for _ in range(50):
        text = "".join(rng.choices("aaabbbc", k=40))
        assert encoder.split(text) == encoder._merge(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\r\n.-=_the😀é"), max_size=4))
def test_encode_matches_sentencepiece(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert ids == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_when_cache_overflows(library, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 1000)
    rng = random.Random(0)
    tokenizer = SentencePieceTokenizer(PIECE_MODEL)
    for _ in range(3):
        texts = [
            library.decode(rng.choices(range(259, 32000), k=12)) for _ in range(500)
        ]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


# Unknown, control and space tokens, plus byte-fallback tokens for a space, "é" and the space marker.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 28705, 259, 264, *(byte + 3 for byte in " é▁".encode())]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TOKEN_IDS) | st.integers(0, 31999), max_size=8)
)
def test_decode_matches_sentencepiece(tokenizer, library, ids):
    assert tokenizer.decode(pa.array([ids], tokenizing.TOKEN_IDS_TYPE)).to_pylist() == [
        library.decode(ids)
    ]


def test_control_token_interrupts_multibyte_character(tokenizer, library):
    ids = [264, 264, 0xC3 + 3, 2, 0xA9 + 3]
    assert tokenizer.decode(pa.array([ids], tokenizing.TOKEN_IDS_TYPE)).to_pylist() == [
        library.decode(ids)
    ]


def test_edge_case_texts_round_trip_on_spark(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, 0)]
    docs = documents(spark, texts).selectExpr("*", "'old' AS ids", "7 AS decoded")
    result = decode_pieces(encode_pieces(docs, tokenizer), tokenizer)
    ids = [[*library.encode(text or ""), 2] for text in texts]
    assert_same_rows(result, zip(range(len(texts)), texts, ids, library.decode(ids)))
    assert encode_pieces(docs.limit(0), tokenizer).isEmpty()


def test_null_arrays_and_null_ids_decode_to_empty_strings(spark, tokenizer):
    encoded = create_df(spark, "ids array<int>", [(None,), ([],), ([None, 264],)])
    assert_same_rows(
        decode_pieces(encoded, tokenizer).select("decoded"), [("",), ("",), ("a",)]
    )


def test_query_hashes_match_sentencepiece_output(spark, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: [*library.encode(text), 2]
        for doc_id, text in load_texts("sf0.001").items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(piece_round_trip(spark, get_data_dir("sf0.001")), expected)
