"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fieldbrief.llm import queries
from fieldbrief.llm.decontamination import (
    BenchmarkIndex,
    OverlapConfig,
    ShingleBloomFilter,
    drop_contaminated,
    find_contamination,
)
from fieldbrief.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.inputs import (
    collect_by_id,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def test_window_fingerprints_match_per_window_simhash():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 30_000, np.uint64)
    weights = rng.integers(1, 4, 30_000)
    votes = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ).T * weights
    sizes = [1, 20, 4_096]
    for size, fingerprints in zip(
        sizes, compute_window_fingerprints(hashes, weights, sizes)
    ):
        assert len(fingerprints) == len(hashes) - size + 1
        for start in (0, 17, len(fingerprints) - 1):
            vote_sums = votes[:, start : start + size].sum(axis=1)
            assert fingerprints[start] == np.packbits(vote_sums > 0).view(np.uint64)[0]


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    bit_flips = rng.random((4_000, 64)) < rng.random((4_000, 1)) / 4
    probes = np.tile(fingerprints, 20) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(probes)[:2])) == set(
        zip(*expected)
    )


def test_detects_benchmark_leaks_in_corpus(spark, corpus):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    items = {item_id: normalize(text) for item_id, text in corpus.benchmark.collect()}
    leaks_df = queries.benchmark_leaks(spark, corpus.folder)
    results = collect_by_id(leaks_df)
    verbatim_count = 0
    for doc in corpus.documents.collect():
        text, matches = normalize(doc.text), results[doc.doc_id].matches
        expected = {item_id for item_id, passage in items.items() if passage in text}
        assert {match.item_id for match in matches if match.similarity == 1} == expected
        verbatim_count += bool(expected)
    assert (
        10
        < verbatim_count
        <= sum(row.contaminated for row in results.values())
        <= verbatim_count + 2
    )
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_flags_edited_passages_but_not_reordered_ones(spark):
    rng, config = random.Random(2), OverlapConfig()
    items = [generate_text(rng, rng.randint(14, 120)) for _ in range(60)]
    passages = [
        replace_random_words(rng, item, 1 + len(item.split()) // 30)
        for item in items * 3
    ]
    passages += [" ".join(reversed(item.split())) for item in items]
    texts = [
        f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}"
        for passage in passages
    ]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    results = collect_by_id(find_contamination(documents(spark, texts), benchmark_df))

    def max_similarity(doc_id: int) -> float:
        item_words = items[doc_id % 60].encode().split()
        doc_words = texts[doc_id].encode().split()
        return max(
            config.similarity(item_words, doc_words[i : i + len(item_words)])
            for i in range(30, 50)
        )

    expected = {
        doc_id for doc_id in results if max_similarity(doc_id) >= config.threshold
    }
    flagged = {doc_id for doc_id, row in results.items() if row.contaminated}
    assert flagged <= expected and len(flagged) >= 0.97 * len(expected) > 160


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(15, 2, 0.4), OverlapConfig(7, 5, 1.0)]
)
def test_bloom_filter_has_no_false_negatives(monkeypatch, overlap):
    rng = random.Random(5)
    items = [generate_text(rng, count) for count in [2, 3, 4, *range(5, 120, 2)]]
    passages = [
        replace_random_words(rng, item, edits)
        for item in items
        for edits in (0, 1, 3, 6, 10)
    ]
    texts = [
        f"{generate_text(rng, i % 9)} {passage[i % 20 :]}"
        for i, passage in enumerate(passages)
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), overlap
    )
    filtered_matches = index.search(pa.array(texts + items))
    original_holds = ShingleBloomFilter.holds
    monkeypatch.setattr(
        ShingleBloomFilter, "holds", lambda *args: original_holds(*args) | True
    )
    assert filtered_matches == index.search(pa.array(texts + items)) and sum(
        map(len, filtered_matches)
    ) > len(items)


@pytest.mark.parametrize("max_index_bytes", [150, 1 << 20])
def test_handles_edge_case_rows_and_sharded_benchmark(spark, max_index_bytes):
    rng = random.Random(3)
    item = generate_text(rng, 20) + " straße"
    cjk_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, " ? "),
        (5, cjk_item),
        (None, "q r s"),
    ]
    halves = [" ".join(item.split()[:10]), " ".join(item.split()[10:])]
    reformatted_item = "“" + item.upper().replace(" ", ",\n") + "”"
    texts = [
        None,
        "",
        *halves,
        f"{reformatted_item} {item}",
        f"{generate_text(rng, 70_000)} {item}",
    ]
    texts += [f"文曰{cjk_item}也", "p q r s"]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "matches", "contaminated"
    )
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    results = collect_by_id(
        find_contamination(docs_df, benchmark_df, max_index_bytes=max_index_bytes)
    )
    assert [
        list(map(tuple, results[doc_id].matches)) for doc_id in range(len(texts))
    ] == [
        *[[]] * 4,
        [(1, 1.0, 0, 21), (2, 1.0, 0, 21)],
        [(1, 1.0, 70_000, 21), (2, 1.0, 70_000, 21)],
        [(5, 1.0, 2, 16)],
        [(None, 1.0, 1, 3)],
    ]


def test_drop_contaminated_preserves_columns_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a b c d", "a b", None]), "contaminated"
    )
    clean_df = drop_contaminated(
        docs_df.union(docs_df), spark.createDataFrame([(1, "B, C, D")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 1, 2, 2]
    assert (
        drop_contaminated(docs_df, spark.createDataFrame([], ITEM_SCHEMA)).count() == 3
    )
    assert (
        drop_contaminated(
            docs_df.limit(0), spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
