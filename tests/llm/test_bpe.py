"""Test that BPE token IDs match tiktoken and decode back to the original bytes."""

from contextlib import closing

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.frames import create_literal_df
from daytally.llm import bpe_queries
from daytally.llm.bpe import decode_documents, encode_documents
from daytally.llm.bpe_queries import PartitionCodec, VocabularyTables
from daytally.llm.bpe_vocabulary import Vocabulary
from daytally.llm.bpe_words import SPLIT_PATTERN, split_words
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_colliding_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.text("''  \n\tstrevmldS1½.é ́\x1c\x85🛒", max_size=14)
BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def expected_ids(vocabulary, texts):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=dict(vocabulary.ranks),
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_split_words_matches_split_pattern(texts):
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert split_words(texts).to_pylist() == expected


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    lengths = (127, 128, 129, 5000)
    texts = [
        "<|endoftext|> we'll've",
        *("a" * n for n in lengths),
        *("\n" * n for n in lengths),
    ]
    rows = [
        *enumerate([*texts, "".join(filter(str.isalpha, prose(1, 900, "ru")))]),
        *make_edge_case_rows(),
    ]
    docs = with_colliding_columns(
        make_documents(spark, rows), "token_ids", "n_tokens", "decoded"
    )
    decoded_df = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    actual = decoded_df.collect()
    assert len(actual) == len(rows) and "Exchange" not in get_executed_plan(decoded_df)
    assert [row.token_ids for row in actual] == expected_ids(
        vocabulary, [r.text for r in actual]
    )
    assert all(row.n_tokens == len(row.token_ids) for row in actual)
    assert all(row.decoded == (row.text or "").encode() for row in actual)
    assert_colliding_columns_preserved(actual)
    assert (
        encode_documents(
            make_documents(spark, []), vocabulary, round_trip=True
        ).collect()
        == []
    )


def test_encoding_matches_tiktoken_across_unicode(vocabulary):
    code_points = [code for code in range(0, 0x32400, 7) if not 0xD800 <= code < 0xE000]
    texts = ["".join(f"{chr(code)}'s" for code in [*range(0x3100), *code_points])]
    with closing(PartitionCodec(VocabularyTables(vocabulary))) as codec:
        assert codec.encode(texts).to_pylist() == expected_ids(vocabulary, texts)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, min_size=4),
    st.lists(st.text("ab", min_size=1, max_size=20), min_size=5),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, words):
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {token.encode(): 256 + n for n, token in enumerate(tokens)}
    )
    texts = [*tokens, *words, "".join(words) * 30]
    with closing(PartitionCodec(VocabularyTables(vocabulary))) as codec:
        assert codec.encode(texts).to_pylist() == expected_ids(vocabulary, texts)


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe_queries, "_REMEMBERED_TOKENS", 300)
    monkeypatch.setattr(bpe_queries, "_QUERY_BYTES", 400)
    texts = [*map(prose, range(4)), "", "the"]
    with closing(PartitionCodec(VocabularyTables(vocabulary))) as codec:
        actual = [codec.encode([text])[0].as_py() for text in texts]
    assert actual == expected_ids(vocabulary, texts)


def test_decodes_unknown_ids_to_null_and_partial_utf8_to_raw_bytes(spark):
    id_lists = [None, [], [104, 105], [104, 999], [None], [-1], [2**40], [0xC3]]
    decoded_df = decode_documents(
        create_literal_df(spark, zip(id_lists), "token_ids ARRAY<BIGINT>"),
        Vocabulary(BYTE_VOCABULARY),
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"",
        b"hi",
        *[None] * 4,
        b"\xc3",
    ]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        Vocabulary({b"a": 0})
