"""Tests for the ordinal quality model: parameter recovery and accuracy on held-out texts."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldbrief.llm import queries
from fieldbrief.llm.ordinal import fit_cumulative_link
from fieldbrief.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    grade_quality,
    extract_text_features,
)
from fieldbrief.llm.words import split_alphanumeric_words
from tests.llm.inputs import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

# Synthetic placeholders for offensive words.
TOXIC_WORDS = ["grox", "snarv", "blegh"]
RATING_SCHEMA = "doc_id long, grade int"


def generate_graded_text(rng: random.Random, length: int) -> tuple[str, int]:
    tokens = words(rng, length)
    is_noisy = rng.random() < 0.25
    is_toxic = rng.random() < 0.25
    if is_toxic:
        tokens[rng.randrange(length)] = rng.choice(TOXIC_WORDS)
    return (" | " if is_noisy else " ").join(tokens), 5 - 2 * is_noisy - 2 * is_toxic


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts, grades = zip(
        *(generate_graded_text(rng, rng.randint(20, 200)) for _ in range(800))
    )
    ratings = [
        *enumerate(grades),
        (800, 5),
        (None, 1),
        (3, None),
        (9_999, 1),
        (0, grades[0]),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, None]), "grade")
    return fit_quality_model(docs_df, spark.createDataFrame(ratings, RATING_SCHEMA))


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.random((6_000, 40)) < 0.2
    weights = np.array([3.0, -2.5, 2.0, *[0.0] * 37])
    thresholds = np.array([-1.0, 0.5, 2.5])
    grades = thresholds.searchsorted(features @ weights + rng.logistic(size=6_000))
    fitted = fit_cumulative_link(*np.nonzero(features), grades, np.ones(6_000), 40)
    assert fitted[0] == pytest.approx(weights, abs=0.2)
    assert fitted[1] == pytest.approx(thresholds, abs=0.2)


def test_predicts_grades_for_unseen_texts(spark, model):
    rng = random.Random(2)
    texts, grades = zip(
        *(generate_graded_text(rng, rng.choice([20, 200, 5_000])) for _ in range(150))
    )
    strict = collect_by_id(grade_quality(documents(spark, texts), model))
    lenient = collect_by_id(grade_quality(documents(spark, texts), model, min_grade=3))
    assert [strict[i].expected_grade for i in range(150)] == pytest.approx(
        grades, abs=0.5
    )
    assert [strict[i].kept for i in range(150)] == [grade == 5 for grade in grades]
    assert [lenient[i].kept for i in range(150)] == [grade >= 3 for grade in grades]


def test_accuracy_on_held_out_corpus_documents(spark, corpus):
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_quality_model(corpus.documents, corpus.ratings.filter(~is_held_out))
    rows = grade_quality(corpus.documents.filter(is_held_out), model).join(
        corpus.labels, "doc_id"
    )
    rows = rows.collect()
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.97
    assert np.mean([row.kept for row in rows if not row.quality or row.toxic]) <= 0.25


def test_corpus_grades_match_per_document_reference(spark, corpus):
    model = fit_quality_model(corpus.documents, corpus.ratings)
    weights = dict(zip(model.slots.tolist(), model.weights.tolist()))
    results = collect_by_id(queries.quality_grades(spark, corpus.folder))
    docs = corpus.documents.collect()
    assert len(results) == len(docs)
    for doc in docs:
        text_array = pa.array([doc.text])
        feature_indices = set(
            extract_text_features(text_array, split_alphanumeric_words(text_array))[
                1
            ].tolist()
        )
        score = sum(weights.get(index, 0) for index in feature_indices)
        tail_probs = [
            1,
            *(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds),
            0,
        ]
        expected = sum(
            grade * (a - b)
            for grade, a, b in zip(model.grades, tail_probs, tail_probs[1:])
        )
        assert results[doc.doc_id][1:3] == pytest.approx(
            (expected, tail_probs[-2]), abs=1e-6
        )
        assert results[doc.doc_id].kept == (tail_probs[-2] >= 0.5)


def test_handles_edge_case_rows(spark, model):
    clean_text = generate_text(random.Random(3), 300)
    texts = [None, "", " ?! ", clean_text, clean_text, f"{clean_text} " * 500 + "GROX!"]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "kept", "expected_grade"
    )
    results = collect_by_id(grade_quality(docs_df, model))
    assert {
        (results[i].expected_grade, results[i].tail_probability) for i in range(3)
    } == {(1, 0)}
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {(row.doc_id, row.kept) for row in filtered_df.collect()} == {
        (3, "mine"),
        (4, "mine"),
    }
    assert grade_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("ratings", [[], [(0, 4)]])
def test_keeps_all_rows_with_fewer_than_two_distinct_grades(spark, ratings):
    docs_df = documents(spark, ["some words", None])
    model = fit_quality_model(docs_df, spark.createDataFrame(ratings, RATING_SCHEMA))
    assert drop_low_quality(docs_df, model).count() == 2
