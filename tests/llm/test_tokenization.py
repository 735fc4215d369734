"""Tests for the streaming byte-pair encoder and decoder against the ``tokenizers`` library."""

import hashlib
import os
import random
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldbrief.llm import queries
from fieldbrief.llm.merges import BYTE_TO_UNICODE, MergeList, compute_lookahead_bytes
from fieldbrief.llm.tokenization import decode, decode_block, encode, encode_block
from fieldbrief.llm.transducer import BytePairTokenizer, StreamEncoder
from tests.llm.inputs import collect_by_id, documents, with_conflicting_columns

FRAGMENTS = [
    *"a b e s t r l I Σ ß İ 1 ² . ! ' 's 'll 'RE 字 😀 the".split(),
    *"<| |> <|endoftext|> <|startoftext|>".split(),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "\x00",
        "aaaaaaaa",
        "!!!!!!",
        "      ",
    ),
    *map(
        chr,
        (0x301, 0x323, 0x1100, 0x1161, 0x11A8, 0x2028, 0x200B, 0x212B, 0x9C7, 0x9BE),
    ),
]

get_cached_decoder = cache(BytePairTokenizer.decoder)


@cache
def load(name: str) -> tuple[BytePairTokenizer, Tokenizer]:
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    return BytePairTokenizer(definition), Tokenizer.from_str(definition)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def either(request):
    return load(request.param)


@pytest.fixture(scope="module")
def word_level():
    return load("word_bpe_49k.json")


def assert_matches_reference_tokenizer(
    tokenizer_pair, texts: list[str], chunk_size: int
) -> None:
    tokenizer, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encode_block(pa.array(texts), tokenizer, chunk_size)
    assert ids.to_pylist() == expected
    decoded = decode_block(ids, get_cached_decoder(tokenizer), chunk_size).to_pylist()
    assert decoded == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_corpus_digests_match_reference(spark, corpus, word_level):
    reference = word_level[1]
    results = collect_by_id(queries.token_digests(spark, corpus.folder))
    for doc in corpus.documents.collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs]
        assert list(results[doc.doc_id]) == [doc.doc_id, len(ids), *digests]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(0, len(FRAGMENTS) - 1), max_size=60), st.integers(1, 40))
def test_matches_reference_for_any_text_and_chunk_size(
    either, fragment_indices, chunk_size
):
    assert_matches_reference_tokenizer(
        either, ["".join(FRAGMENTS[i] for i in fragment_indices)], chunk_size
    )


def test_matches_reference_across_unicode_range(either):
    code_points = [*range(0x3000), *range(0xE000, sys.maxunicode, 997)]
    assert_matches_reference_tokenizer(
        either, [f"a{chr(cp)}B {chr(cp)}1.{chr(cp)}" for cp in code_points], 1 << 16
    )


@pytest.mark.parametrize("alphabet", ["a", "ab", "etaoinshr", "!.-", "é字😀", " \n"])
def test_very_long_word_is_encoded_with_bounded_state(either, alphabet):
    tokenizer = either[0]
    word = "".join(
        random.Random(1).choices(alphabet, k=200 * tokenizer.merges.lookahead)
    )
    assert_matches_reference_tokenizer(either, [f"so {word}'s end"], 1_000)
    encoder = StreamEncoder(tokenizer)
    for start in range(0, len(word), 1_000):
        list(encoder.feed(word[start : start + 1_000]))
        assert encoder.held_back <= 2 * tokenizer.merges.lookahead + 40


def test_lookahead_covers_chained_merges():
    letters = "abcdefghij"
    merges = [(left, right) for left, right in zip(letters, letters[1:])][::-1]
    tokens = [*BYTE_TO_UNICODE, *map("".join, merges)]
    merge_list = MergeList(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, ""
    )

    def get_first_token(word: str) -> str:
        data = np.frombuffer(word.encode(), np.uint8)
        return tokens[merge_list.encode_words(data, np.array([0, len(data)]))[0][0]]

    assert (get_first_token(letters[:-1]), get_first_token(letters)) == ("a", "ab")
    assert merge_list.lookahead == len(letters)
    assert len(merge_list.encode_stable(letters[:-1].encode())[0]) == 0
    assert compute_lookahead_bytes(merges[::-1]) == 2
    with pytest.raises(ValueError, match="before a merge"):
        compute_lookahead_bytes([("ab", "c"), ("a", "b")])


def test_edge_case_rows_round_trip(spark):
    tokenizer = load("byte_bpe_50k.json")[0]
    texts = [
        None,
        "",
        " ",
        "Grüße 😀<|endoftext|>",
        "twice",
        "twice",
        "long text " * 50_000,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    results = collect_by_id(decode(encode(docs_df, tokenizer), tokenizer))
    assert [results[i].decoded for i in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert results[0].token_ids == [] and results[0].label == "mine"
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).collect() == []


def test_natural_decoding_handles_null_and_invalid_ids(spark, word_level):
    tokenizer, reference = word_level
    ids = reference.encode("Grüße,  World").ids
    rows = [
        (0, ids),
        (1, None),
        (2, [None, -1, 10**6, ids[-1]]),
        (3, [reference.token_to_id("Ã")]),
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    results = collect_by_id(decode(tokens_df, tokenizer, natural=True))
    expected = ["grüße , world ", "", "world ", "\N{REPLACEMENT CHARACTER}"]
    assert [results[i].decoded for i in range(4)] == expected
