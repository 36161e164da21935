import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallymill.llm.bpe import (
    DEFAULT_RANKS_FILE,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from tallymill.llm.pieces import SPLIT_PATTERN
from tests.llm.support import EDGE_CASE_ROWS, generate_prose, make_texts_df
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

EDGE_CASE_FRAGMENTS = ["re", "ll", *"'stS  \n　\x85\x1c1½!é"]


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return make_tiktoken_encoding(ranks).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()).map("".join),
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected, batch):
    encoded = vocabulary.encode(pa.array(batch, pa.string()))
    assert encoded.to_pylist() == list(map(expected, batch))
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in batch]


def test_character_classes_match_tiktoken(vocabulary, expected):
    code_points = (
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 101),
    )
    batch = [f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    assert vocabulary.encode(pa.array(batch)).to_pylist() == list(map(expected, batch))


def test_short_and_very_long_pieces_match_tiktoken(vocabulary, expected):
    letters = generate_prose(1, 9000).replace(" ", "").replace(".", "")
    batch = [letters[:length] for length in (*range(70), 511, 512, 513, len(letters))]
    batch += ["a" * 20_001, " " * 700 + "x", "漢字" * 400, "<|endoftext|>"]
    assert vocabulary.encode(pa.array(batch)).to_pylist() == list(map(expected, batch))


def test_tied_pairs_merge_leftmost_first_and_whole_tokens_skip_merging():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    batch = ["aaa", "xyz", "xyzx", "a" * 1001]
    reference_encode = make_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens)}
    ).encode_ordinary
    assert Vocabulary(tokens).encode(pa.array(batch)).to_pylist() == list(
        map(reference_encode, batch)
    )


def test_edge_case_rows_round_trip(spark, vocabulary, expected):
    docs_df = make_texts_df(spark, EDGE_CASE_ROWS).withColumns(
        {"token_ids": lit("x"), "decoded": lit(1)}
    )
    result_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert_same_rows(
        result_df.select("doc_id", "token_ids", "decoded"),
        [
            (doc_id, expected(text or ""), (text or "").encode())
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert encode_texts(make_texts_df(spark, []), vocabulary).collect() == []


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary, expected):
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert encode_texts(docs_df, vocabulary).first().token_ids == expected("a\ufffdb")


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64], [64, None], [-1], [len(vocabulary)]]
    tokens_df = create_df(
        spark, enumerate(token_id_lists), "n int, token_ids array<int>"
    )
    decoded_df = decode_tokens(tokens_df, vocabulary).select("n", "decoded")
    assert_same_rows(decoded_df, enumerate([b"", b"", b"a", None, None, None]))
