"""Test tokenizer alignment against a reference built on the tokenizers' native libraries."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldbrief.functions.text import WHITESPACE_CHARS
from fieldbrief.llm import alignment, queries
from fieldbrief.llm.alignment import (
    ALIGNMENT_FIELDS,
    align_tokens,
    count_links,
    score_links,
)
from fieldbrief.llm.byte_tokenization import load_tokenizer_json
from fieldbrief.llm.corpus import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from fieldbrief.llm.merges import BYTE_TO_UNICODE
from fieldbrief.llm.word_cache import WordCache
from tests.llm.inputs import (
    collect_by_id,
    documents,
    get_physical_plan,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

UNENCODABLE_TEXT = "a▁b"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    UNENCODABLE_TEXT,
    "  two\n\n\tlines \r\n",
    "<s>x</s><unk><|endoftext|><0x41>",
    "naïve 東京 🙂🙃 \x00 1234567",
]


@pytest.fixture(scope="module")
def sides(spark):
    byte_tokenizer = load_tokenizer_json(spark, get_tokenizer_path(BYTE_TOKENIZER_FILE))
    sp_tokenizer = alignment.load_sentencepiece_model(
        spark, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return alignment.PrefixSpaceTokenizer(byte_tokenizer), sp_tokenizer


@pytest.fixture(scope="module")
def align_plainly():
    a_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_FILE))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )

    def piece_to_bytes(piece: str) -> bytes:
        is_byte = re.fullmatch("<0x[0-9A-F]{2}>", piece)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def join_ids(ids: list[int]) -> str:
        return ",".join(map(str, ids))

    def align(text: str | None) -> dict:
        encoded, b_ids = a_tokenizer.encode(f" {text}"), b_tokenizer.encode(text or "")
        a_ids, a = encoded.ids, [
            bytes(map(BYTE_TO_UNICODE.index, token)) for token in encoded.tokens
        ]
        b = [piece_to_bytes(b_tokenizer.id_to_piece(token_id)) for token_id in b_ids]
        if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
            a_ids = b_ids = a = b = []

        token_index_by_byte = (
            [idx for idx, token in enumerate(tokens) for _ in token]
            for tokens in (a, b)
        )
        b_ends = {end: idx for idx, end in enumerate(accumulate(map(len, b)))}
        ends = [
            (i, b_ends[end])
            for i, end in enumerate(accumulate(map(len, a)))
            if end in b_ends
        ]
        groups = (
            f"{join_ids(a_ids[i + 1 : k + 1])}|{join_ids(b_ids[j + 1 : m + 1])}"
            for (i, j), (k, m) in zip([(-1, -1), *ends], ends)
        )
        overlaps = sorted(set(zip(*token_index_by_byte)))
        return {
            "n_a": len(a),
            "n_b": len(b),
            "n_overlaps": len(overlaps),
            "n_groups": len(ends),
            "a_ids": a_ids,
            "b_ids": b_ids,
            "overlaps": overlaps,
            "group_ends": ends,
            "groups": ";".join(groups),
            "links": Counter(a_ids[i] << 32 | b_ids[j] for i, j in ends),
        }

    return align


def test_all_fields_match_reference_alignment(spark, sides, align_plainly):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        *(generate_text(rng, count) for count in range(60)),
    ]
    aligned_df = align_tokens(documents(spark, texts).coalesce(1), *sides)
    assert "Exchange" not in get_physical_plan(aligned_df)
    rows = collect_by_id(aligned_df)
    for doc_id, text in enumerate(texts):
        actual = {name: rows[doc_id][name] for name in ALIGNMENT_FIELDS} | {
            "links": dict(rows[doc_id].links)
        }
        assert actual == align_plainly(text)


@pytest.mark.parametrize("max_bytes", [0, 3_000, 1 << 20])
def test_word_cache_matches_uncached_encoding(sides, max_bytes):
    rng = random.Random(6)
    cache = WordCache(sides, max_bytes)
    fragments = [
        *WHITESPACE_CHARS,
        *" " * 25,
        *"aé東🙂.1À\x1c",
        "'s",
        "the",
        "ing",
        "Þ",
    ] + ["ba", "de"] * 9
    for count in (1, 400, 400, 400):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)
        ]
        texts = pa.array([*texts, *EDGE_CASE_TEXTS[1:]])
        assert cache.encode(texts) == [tokenizer.encode(texts) for tokenizer in sides]
    assert all(tokenizer.restarts_at_words for tokenizer in sides)


def test_handles_batch_without_tokens(spark, sides):
    aligned_df = align_tokens(documents(spark, [None, "", UNENCODABLE_TEXT]), *sides)
    scored_df = score_links(aligned_df, count_links(aligned_df))
    assert (
        scored_df.select("n_a", "groups", "n_best", "count_sum").collect()
        == [(0, "", 0, 0)] * 3
    )


def test_empty_input_returns_no_rows(spark, sides):
    aligned_df = align_tokens(documents(spark, []), *sides)
    assert score_links(aligned_df, count_links(aligned_df)).collect() == []


def test_counts_duplicate_rows_and_preserves_other_columns(spark, sides):
    docs_df = make_documents_df(spark, [(None, "the"), (1, "the"), (1, "the")])
    docs_df = with_conflicting_columns(docs_df, "links", "link", "n_best")
    aligned_df = align_tokens(docs_df, *sides, fields=["links"])
    scored_df = score_links(aligned_df, count_links(aligned_df))
    assert scored_df.columns == [*docs_df.columns, "n_links", "count_sum"]
    assert (
        scored_df.select("link", "n_best", "count_sum").collect()
        == [("mine", 1, 3)] * 3
    )
    with pytest.raises(ValueError, match="Choose fields"):
        align_tokens(docs_df, *sides, fields=["link"])


def test_tied_links_are_all_best_and_unseen_pairs_score_zero(spark, monkeypatch):
    def make_links_df(*pair_lists):
        rows = [
            (pairs and [(a << 32 | b, 1) for a, b in pairs],) for pairs in pair_lists
        ]
        return spark.createDataFrame(rows, f"links {ALIGNMENT_FIELDS['links']}")

    counts_df = count_links(
        make_links_df([(1, 9), (2, 9), (3, 9)], [(1, 9), (2, 9), (3, 8)], None)
    )
    assert sorted(counts_df.collect()) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 8, 1, True),
        (3, 9, 1, False),
    ]
    scored_df = score_links(
        make_links_df([(2, 9), (3, 9), (7, 7)], None, []), counts_df
    )
    assert scored_df.drop("links").collect() == [(3, 1, 3), (0, 0, 0), (0, 0, 0)]

    monkeypatch.setattr(alignment, "MAX_ID_PAIRS", 3)
    with pytest.raises(ValueError, match="more than 3 pairs"):
        score_links(make_links_df([]), counts_df)


def test_corpus_tokenizer_agreement_matches_reference_counts(
    spark, corpus, align_plainly
):
    expected_by_id = {
        doc.doc_id: align_plainly(doc.text) for doc in corpus.documents.collect()
    }
    for expected in expected_by_id.values():
        expected["links"] = list(expected["links"].elements())
    counts = Counter(
        link for expected in expected_by_id.values() for link in expected["links"]
    )
    max_counts = Counter()
    for link, count in counts.items():
        max_counts[link % 2**32] = max(max_counts[link % 2**32], count)

    rows = collect_by_id(queries.tokenizer_agreement(spark, corpus.folder))
    assert rows.keys() == expected_by_id.keys()
    for doc_id, expected in expected_by_id.items():
        assert tuple(rows[doc_id])[1:] == (
            expected["n_a"],
            expected["n_b"],
            expected["n_groups"],
            len(expected["links"]),
            sum(counts[link] == max_counts[link % 2**32] for link in expected["links"]),
            sum(counts[link] for link in expected["links"]),
            expected["groups"]
            and hashlib.sha256(expected["groups"].encode()).hexdigest(),
            expected["n_overlaps"],
        )
