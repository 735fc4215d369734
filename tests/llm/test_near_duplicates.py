"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fieldbrief.llm import frames, queries
from fieldbrief.llm.components import connected_components
from fieldbrief.llm.minhash import Banding, hash_shingle_sets, compute_signatures
from fieldbrief.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.inputs import (
    documents,
    replace_random_words,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    words,
)


def shingle_set(text: str | None, width: int) -> set:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(
    texts: dict, width: int, threshold_percent: int
) -> set:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return {
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    }


def test_corpus_groups_match_brute_force(spark, corpus):
    texts = dict(corpus.documents.select("doc_id", "text").collect())
    actual = set(
        map(tuple, queries.near_duplicate_components(spark, corpus.folder).collect())
    )
    assert actual == brute_force_duplicate_groups(texts, 3, 85)
    assert sum(not is_kept for *_, is_kept in actual) > len(texts) - len(
        set(texts.values())
    )


def test_groups_match_brute_force_for_skewed_buckets_chains_and_edge_cases(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 90)
    word_sequence = words(rng, 400)
    long_text = generate_text(rng, 60_000)
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(120)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}"
            for _ in range(80)
        ),
        *(
            f"{replace_random_words(rng, base_text, 1)} {' '.join(word_sequence[:size])}"
            for size in [18, 45] * 20
        ),
        *(" ".join(word_sequence[start : start + 100]) for start in range(0, 300, 7)),
        *["the same again"] * 30,
        *(None, None, "", "", " \n", "one", "ONE", "one\ttwo", "one two", "É", "é"),
        *("a\xa0b", "a b", long_text, replace_random_words(rng, long_text, 200)),
    ]
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(
        documents(spark, texts), "kept", "digest", "component_id"
    )
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(3, 0.85), tile_shingles=1_500
    )
    assert set(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 3, 85
    )


def test_groups_match_brute_force_for_template_variants(spark):
    rng = random.Random(7)

    def generate_variant() -> str:
        replaced_positions = {rng.randrange(150) for _ in range(4)}
        return " ".join(
            f"other{i}" if i in replaced_positions else f"word{i}" for i in range(150)
        )

    texts = [generate_variant() for _ in range(400)]
    docs_df = documents(spark, texts)
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(3, 0.85), tile_shingles=9_000
    )
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 3, 85)
    assert set(map(tuple, groups_df.collect())) == expected
    assert 10 < sum(is_kept for *_, is_kept in expected) < 390


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(200)]
    token_lists = [tokens[:24], tokens[:20], tokens[100:124], tokens[100:119]]
    results = find_near_duplicate_groups(
        documents(spark, map(" ".join, token_lists))
    ).collect()
    assert {row.doc_id: row.component_id for row in results} == {0: 0, 1: 0, 2: 2, 3: 3}


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", broadcast_ids)
    text = generate_text(random.Random(2), 80)
    rows = [
        (3, text),
        (3, text),
        (5, text + " more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 3, 7, 8]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [12, 60, 3_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    estimates = []
    for trial in range(40):
        tokens = [f"{trial}w{i}" for i in range(size)]
        texts = pa.array([" ".join(tokens), " ".join(tokens[: size * 3 // 4])])
        signature_a, signature_b = compute_signatures(hash_shingle_sets(texts, 1), 256)
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.02)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_bounds_false_negative_rate(similarity):
    banding = Banding.sharpest(similarity, 1e-5, 320)
    assert (
        banding.minima <= 320 and banding.collision_probability(similarity) >= 1 - 1e-5
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = list(range(60))
    random.Random(3).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }
