"""Tests for byte-level BPE: encoding parity with tiktoken and round-trip decoding."""

import sys

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from erstwhile.llm import bpe
from erstwhile.llm.splitting import RegexSplitter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    edge_case_documents,
    random_text,
)

EDGE_CASE_TEXTS = [
    "It's  they'll   WE'VE\n\n\tdon't 1234567 3.14 <|endoftext|> ",
    "a\x1c\x1d b\x85 c　　d é ½ ",
    "=" * 5000 + "ab" * 3000,
    "   ",
]


@given(word=st.text(min_size=1) | st.text("aehnt ", min_size=1, max_size=80))
def test_encode_word_matches_tiktoken(vocabulary, tokenize_word, word):
    assert vocabulary.encode_word(word.encode()) == tokenize_word(word)


@pytest.mark.parametrize("shards", [bpe.MAX_SHARDS, 2])
def test_round_trip_across_multiple_blocks(
    spark, vocabulary, tokenize, monkeypatch, shards
):
    monkeypatch.setattr(bpe, "MAX_SHARDS", shards)
    texts = EDGE_CASE_TEXTS + [random_text(seed, 60) for seed in range(40)]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary, block_words=3000)
    expected = [(n, tokenize(t), t.encode()) for n, t in enumerate(texts)]
    assert as_multiset(bpe.decode(encoded_df, vocabulary)) == as_multiset(expected)


def test_round_trip_handles_edge_case_rows(spark, vocabulary, tokenize):
    decoded_df = bpe.round_trip(edge_case_documents(spark), vocabulary)
    rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert as_multiset(decoded_df) == as_multiset(
        (n, tokenize(t), t.encode()) for n, t in rows
    )


def test_handles_empty_input_and_empty_texts(spark, vocabulary):
    assert (
        as_multiset(
            bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )
    assert as_multiset(bpe.encode(documents(spark, [None, ""]), vocabulary)) == [
        (0, []),
        (1, []),
    ]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [None], [-1], [10**6], [], [vocabulary.ranks[b"\xff"]]]
    df = spark.createDataFrame(
        [(ids, 0) for ids in id_lists], "token_ids array<int>, decoded int"
    )
    decoded = [row.decoded for row in bpe.decode(df, vocabulary).collect()]
    assert decoded == [None, None, None, None, b"", b"\xff"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_splitter_matches_tiktoken_for_every_code_point(vocabulary):
    """Check each character's class by whether a following letter, digit or ``!`` joins its word."""
    split = RegexSplitter.of(vocabulary.pattern).compiled()
    pairs = [bytes([byte, suffix]) for byte in range(256) for suffix in b"a1!"]
    ranks = {
        token: n for n, token in enumerate([*(bytes([n]) for n in range(256)), *pairs])
    }
    reference_encoding, presplit_encoding = (
        tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (vocabulary.pattern, r"[^\x00]+")
    )
    characters = [
        chr(n) for n in range(1, sys.maxunicode + 1) if not 0xD800 <= n < 0xE000
    ]
    for suffix in "a1!":
        text = suffix.join(characters)
        assert presplit_encoding.encode(
            "\0".join(split(text))
        ) == reference_encoding.encode(text)
