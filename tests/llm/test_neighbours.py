"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from fieldbrief.llm import queries
from fieldbrief.llm.bit_codes import BitQuantizer, codes_to_words
from fieldbrief.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.inputs import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def assert_recall_against_brute_force(
    results: list, vectors: dict, query_ids: list[int], k: int
) -> None:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float64)
    hits = 0
    for query_id in query_ids:
        scores = dict(zip(ids, matrix @ np.array(vectors[query_id], np.float64)))
        exact_top_k = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert all(
            score == pytest.approx(scores[vec_id], 1e-12)
            for _, vec_id, score in neighbours
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        hits += len(set(exact_top_k) & {vec_id for _, vec_id, _ in neighbours})
    assert len(results) == k * len(query_ids) and hits >= 0.99 * len(results)


def test_recall_on_corpus(spark, corpus):
    vectors = dict(corpus.embeddings.select("vec_id", "embedding").collect())
    results = queries.embedding_neighbours(spark, corpus.folder).collect()
    assert_recall_against_brute_force(
        results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )


def test_recall_across_blocks_with_varying_norms_and_nonzero_mean(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1_500, 24)) * rng.lognormal(size=(1_500, 1)) + 2).astype(
        "float32"
    )
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    query_df = vectors_df.filter("vec_id < 150")
    results = find_nearest_neighbours(
        build_index(vectors_df), query_df, 5, block_bytes=40_000
    ).collect()
    assert_recall_against_brute_force(
        results, dict(enumerate(matrix)), list(range(150)), 5
    )


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 64))
    directions = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    quantizer = BitQuantizer(64, 256, seed=0)
    codes, scales, errors = quantizer.encode(vectors)
    estimates = quantizer.estimate(directions, codes_to_words(codes), scales)
    z_scores = (estimates - directions @ vectors.T) / errors
    assert codes.shape == (500, 32)
    assert (
        abs(z_scores.mean()) < 0.03
        and 0.9 < z_scores.std() < 1.05
        and (np.abs(z_scores) > 3).mean() < 0.005
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(40)] + [
        (3, [1.0, 2.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(50, [-1.0, 0.0]), *enumerate(invalid_vectors, 100)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "rank", "score", "vector"
    )
    index = build_index(vectors_df)
    query_df = vectors_df.filter("vec_id = 3 OR vec_id >= 100")
    results = find_nearest_neighbours(index, query_df, 4, block_bytes=3_000).collect()
    assert sorted(results) == [
        (3, 1, 0, 5.0),
        (3, 2, 1, 5.0),
        (3, 3, 2, 5.0),
        (3, 4, 4, 5.0),
    ]
    all_neighbours = find_nearest_neighbours(index, query_df, 100).collect()
    assert len(all_neighbours) == 40 and max(all_neighbours) == (3, 40, 50, -1.0)


def test_only_matches_vectors_of_same_dimension(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (1, [2.0, 1.0, 0.0]), (2, [-1.0, 0.0, 5.0])]
    rows += [(20, [1.0, 2.0]), (21, [3.0, 4.0]), (40, [7.0])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
        (20, 1, 21, 11.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_fewer_than_two_vectors_returns_no_neighbours(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert (
        find_nearest_neighbours(build_index(vectors_df), vectors_df, 3).collect() == []
    )
