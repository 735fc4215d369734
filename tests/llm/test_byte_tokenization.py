"""Test byte-level BPE against the native libraries and a naive merge loop."""

import base64
import hashlib
import random
import struct
import sys
import tracemalloc
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldbrief.llm import byte_tokenization, queries, rank_queue
from fieldbrief.llm.byte_code import (
    SPLIT_PATTERN,
    build_tokenizer_from_ranks,
    parse_rank_file,
    parse_tokenizer_json,
    recent_characters,
)
from fieldbrief.llm.corpus import (
    BYTE_RANK_FILE,
    BYTE_TOKENIZER_FILE,
    TOKENIZER_FILE,
    get_tokenizer_path,
)
from fieldbrief.llm.rank_queue import NO_RANK, RankQueue
from tests.llm.inputs import (
    collect_by_id,
    documents,
    get_physical_plan,
    make_documents_df,
    with_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's  we'll 'RE\n\n\n  x \t\r\n",
    "a<|endoftext|>b",
    "\x00\x1c\x85\xa0\u2028\ufeff",
    "naïve 東京 🙂🙃 ١٢٣ ½",
    "=" * 1_001,
]


def read_tokenizer_file(file_name: str) -> bytes:
    return Path(get_tokenizer_path(file_name)).read_bytes()


def load_tiktoken_encoding(
    file_name: str = BYTE_RANK_FILE, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, read_tokenizer_file(file_name).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(3)
    code_points = [*range(0xD800), *range(0xE000, 0x33500), sys.maxunicode]
    fragments = [
        "the",
        " and",
        "ing",
        " ",
        "  ",
        "\n",
        "'s",
        "12",
        "...",
        *recent_characters()[:40],
    ]
    return [
        "".join(
            (
                rng.choice(fragments)
                if rng.random() < 0.7
                else chr(rng.choice(code_points))
            )
            for _ in range(rng.randrange(30))
        )
        for _ in range(count)
    ]


def naive_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    if piece in ranks:
        return [ranks[piece]]
    parts = [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.fixture(scope="module")
def code():
    return parse_rank_file(read_tokenizer_file(BYTE_RANK_FILE))


@pytest.mark.parametrize("n_ranks", [1, 64, 65, 4_096, 300_000])
def test_rank_queue_pops_lowest_rank_bucket_first(n_ranks):
    rng = np.random.default_rng(n_ranks)
    queue = RankQueue(n_ranks)
    pending = {}
    for _ in range(200):
        ranks = np.append(rng.integers(n_ranks, size=3), [n_ranks - 1, NO_RANK])
        positions = rng.integers(9, size=5)
        queue.push(ranks, positions)
        for rank, position in zip(ranks[:-1].tolist(), positions.tolist()):
            pending.setdefault(rank, set()).add(position)
        for _ in range(min(rng.integers(6), len(pending))):
            rank, bucket = queue.pop()
            assert rank == min(pending) and bucket.tolist() == sorted(pending.pop(rank))
        assert bool(queue) == bool(pending)


@pytest.mark.parametrize("at_once", [1, 3, rank_queue.ENTRIES_AT_ONCE])
@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), max_size=25, unique=True),
    st.lists(st.text("abc", max_size=40), min_size=1, max_size=6),
)
def test_encoding_matches_naive_bpe_for_any_rank_order(at_once, tokens, texts):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 300 + i for i, token in enumerate(tokens)
    }
    with patch.object(rank_queue, "ENTRIES_AT_ONCE", at_once):
        encoded = build_tokenizer_from_ranks(ranks, r"(?s).+").encode(pa.array(texts))
    assert encoded.to_pylist() == [
        naive_bpe_encode(text.encode(), ranks) for text in texts
    ]


@pytest.mark.parametrize("file_name", [BYTE_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_rank_file_ids_match_tiktoken(file_name):
    tokenizer = parse_rank_file(read_tokenizer_file(file_name))
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(3_000)
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == load_tiktoken_encoding(file_name).encode_ordinary_batch(
        texts
    )
    assert tokenizer.spellings.join(ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_tokenizer_json_ids_match_huggingface_tokenizers():
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(3_000)
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_FILE))
    hf_tokenizer.encode_special_tokens = True
    ids = parse_tokenizer_json(read_tokenizer_file(BYTE_TOKENIZER_FILE)).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == [hf_tokenizer.encode(text).ids for text in texts]


def test_split_pattern_supports_capture_groups_and_unmatched_text():
    pattern = r"(\p{L}+)|(\p{N}{1,3})"
    texts = ["pH 6.45, 31200 plants"]
    ids = parse_rank_file(read_tokenizer_file(BYTE_RANK_FILE), pattern).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == load_tiktoken_encoding(
        pattern=pattern
    ).encode_ordinary_batch(texts)


def test_encodes_very_long_pre_tokens_and_texts(code):
    letters = "".join(random.Random(1).choices("etaoinshr", k=400_000))
    texts = [letters, "a" * 300_001, "ab" * 100_000, "go on " * 200_000]
    assert code.encode(
        pa.array(texts)
    ).to_pylist() == load_tiktoken_encoding().encode_ordinary_batch(texts)


def test_long_pre_token_has_bounded_peak_memory_per_byte(code):
    size = 1 << 22
    texts = pa.array(["a" * size])
    tracemalloc.start()
    try:
        ids = code.encode(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 48 * size and code.spellings.join(ids) == texts.cast(pa.binary())


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="no token for the byte"):
        build_tokenizer_from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="does more than"):
        parse_tokenizer_json(read_tokenizer_file(TOKENIZER_FILE))


def test_round_trip_handles_edge_case_rows_and_conflicting_columns(spark, code):
    rows = [
        (None, "no id"),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "token_ids", "decoded"
    )
    two_step_df = byte_tokenization.decode(
        byte_tokenization.encode(docs_df, code), code
    )
    one_step_df = byte_tokenization.encode_and_decode(docs_df, code)
    assert (
        two_step_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(one_step_df)
    )
    assert two_step_df.collect() == one_step_df.collect()
    assert [row.decoded for row in one_step_df.collect()] == [
        (text or "").encode() for _, text in rows
    ]
    assert (
        byte_tokenization.encode_and_decode(documents(spark, []), code).collect() == []
    )


def test_decode_skips_invalid_ids_and_allows_partial_characters(spark, code):
    partial_char_ids = load_tiktoken_encoding().encode_ordinary("東")[:1]
    rows = [(0, None), (1, [None, -1, 31373, 50256, 2**40]), (2, partial_char_ids)]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<long>")
    decoded = [
        row.decoded for row in byte_tokenization.decode(tokens_df, code).collect()
    ]
    assert decoded == [
        b"",
        b"hello",
        load_tiktoken_encoding().decode_bytes(partial_char_ids),
    ]


def test_corpus_digests_match_tiktoken(spark, corpus):
    digests = collect_by_id(queries.byte_token_digests(spark, corpus.folder))
    encoding = load_tiktoken_encoding()
    docs = corpus.documents.collect()
    assert len(digests) == len(docs)
    for doc in docs:
        ids = encoding.encode_ordinary(doc.text or "")
        assert tuple(digests[doc.doc_id])[1:] == (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(encoding.decode_bytes(ids)).hexdigest(),
        )
