"""End-to-end and per-stage tests for the corpus pipeline. The email address below is synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.inputs import generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus.folder)
    rows = result_df.join(corpus.labels, "doc_id", "left").collect()
    original_texts = dict(corpus.documents.select("doc_id", "text").collect())
    output_text = "\n".join(row.text for row in rows)

    assert sum(row.quality == 0 for row in rows) <= 2
    assert (
        len({original_texts[row.doc_id] for row in rows})
        == len(rows)
        > 0.6 * len(original_texts)
    )
    assert not any(item.text in output_text for item in corpus.benchmark.collect())
    emails = {
        email
        for row in rows
        for email in re.findall(r"\S+@\S+", original_texts[row.doc_id])
    }
    assert emails and not any(email in output_text for email in emails)
    assert all(row.n_chars == len(row.text) for row in rows)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality", [0, 3, 3]),
        ("near_duplicates", [0, 1, 2, 3, 4]),
        ("decontamination", [0, 1, 2, 3, 3, 4]),
        ("pii", [0, 1, 2, 3, 3, 4]),
        ("bpe", [0, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, corpus, stage, kept):
    rated_df = corpus.documents.join(corpus.ratings.filter("grade = 2"), "doc_id")
    clean_text = (
        rated_df.filter(F.length("text").between(300, 600))
        .orderBy("doc_id")
        .first()
        .text
    )
    noisy_text = (
        generate_text(random.Random(1), 100_000).replace(" ", " ### ")
        + " kim@mail.invalid"
    )
    rows = [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (4, noisy_text),
    ]
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "kinds", "matches", "token_ids", "decoded"
    )

    result_df = STAGES[stage](spark, docs_df, corpus.folder)
    assert sorted(row.doc_id or 0 for row in result_df.collect()) == kept
    added_columns = (
        ["token_ids", "n_tokens", "decoded_sha256"] if stage == "bpe" else []
    )
    assert result_df.drop(*added_columns).dtypes == docs_df.drop(*added_columns).dtypes
    empty_df = docs_df.select("doc_id", "text").limit(0)
    assert STAGES[stage](spark, empty_df, corpus.folder).collect() == []
