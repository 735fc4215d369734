"""Test the accuracy and calibration of language identification on held-out texts."""

import random
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldbrief.llm import queries
from fieldbrief.llm.frames import stratified_sample, collect_texts
from fieldbrief.llm.language import fit_language_model, identify_language
from tests.llm.inputs import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages. The first two share most of their syllables.
LANGUAGES = {
    "aa": "ba de ki lo mu ran tes vol".split(),
    "ab": "ba de ki lo mu ran zin pra".split(),
    "cy": "жа ко ли му ран тес".split(),
}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 40, LANGUAGES[lang]), lang)
        for lang in list(LANGUAGES) * 100
    ]
    rows += [(None, "aa"), ("", "ab"), ("123", "digits"), ("ba de", None)]
    docs_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )
    return fit_language_model(with_conflicting_columns(docs_df))


def test_identifies_language_of_held_out_documents(spark, corpus):
    predictions_df = queries.document_languages(spark, corpus.folder).join(
        corpus.documents, "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    assert 300 < len(rows) < 370
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_scores_match_mean_embedding_reference(spark, model):
    def hash_to_bucket(subword: bytes) -> int:
        return 1 + (
            reduce(lambda acc, byte: (acc + byte) * 0x9E3779B1 % 2**32, subword, 0)
            >> 14
        )

    rng = random.Random(8)
    texts = [
        generate_text(rng, count, LANGUAGES[lang])
        for lang in LANGUAGES
        for count in (1, 3, 9_000)
    ]
    predictions = collect_by_id(identify_language(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        words = [f" {word} ".encode() for word in text.split()]
        buckets = [
            hash_to_bucket(word[start : start + size])
            for word in words
            for size in range(2, 6)
            for start in range(len(word) - size + 1)
        ]
        logits = model.evidence[buckets, :-2].mean(axis=0, dtype=float) @ model.output
        logits = (
            logits * model.sharpness * len(buckets) ** model.length_power
            + model.log_priors
        )
        assert predictions[doc_id].lang_pred == model.languages[logits.argmax()]
        assert predictions[doc_id].score == pytest.approx(
            1 / np.exp(logits - logits.max()).sum(), 1e-4
        )


def test_scores_are_calibrated_and_rejection_improves_precision(model):
    rng = random.Random(2)
    labels = np.array(rng.choices(["aa", "ab"], k=3_000))
    texts = [generate_text(rng, rng.randint(1, 6), LANGUAGES[lang]) for lang in labels]
    predictions = pa.Table.from_struct_array(model.predict(pa.array(texts))).to_pandas()
    is_correct = predictions.lang_pred == labels
    assert is_correct.mean() < 0.95 and predictions.score.mean() == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert (
        is_correct[~predictions.rejected].mean() > 0.98
        and predictions.rejected.mean() < 0.5
    )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    mixed_language_text = generate_text(rng, 20_000, LANGUAGES["aa"]) + generate_text(
        rng, 60_000, LANGUAGES["cy"]
    )
    texts = [
        None,
        "",
        "12 + 3 = !",
        "これは日本語の文です",
        mixed_language_text,
        "ЖАКО ЛИМУ",
        "ЖАКО ЛИМУ",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    predictions = collect_by_id(identify_language(docs_df, model))
    assert model.languages == list(LANGUAGES)
    assert {
        (predictions[i].lang_pred, predictions[i].score, predictions[i].rejected)
        for i in range(3)
    } == {("und", 0.0, True)}
    assert predictions[3].lang_pred in LANGUAGES and predictions[3].rejected
    assert [predictions[i].lang_pred for i in (4, 5, 6)] == ["cy"] * 3
    assert (
        predictions[5].score == predictions[6].score and predictions[5].label == "mine"
    )


def test_language_is_undetermined_without_training_labels(spark, model):
    assert fit_language_model(spark.createDataFrame([], SCHEMA)) is None
    assert (
        identify_language(documents(spark, ["words"]), None).first().lang_pred == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_fits_model_on_single_labelled_text(spark):
    model = fit_language_model(spark.createDataFrame([(1, "a", "xx")], SCHEMA))
    assert identify_language(documents(spark, ["b"]), model).first().lang_pred == "xx"


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = F.when(F.col("id") < 30, "rare").otherwise("common")
    df = spark.range(5_000).select(
        "id", label.alias("label"), F.lit("0123456789").alias("text")
    )
    sample = stratified_sample(df, 200).collect()
    assert len(sample) <= 200 and sum(row.label == "rare" for row in sample) == 30
    assert set(sample) == set(stratified_sample(df.repartition(7), 200).collect())
    assert collect_texts(stratified_sample(df, 200), max_bytes=505).num_rows == 50
