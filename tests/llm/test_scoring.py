"""Tests for language-model scoring against a symbol-by-symbol reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldbrief.llm import queries
from fieldbrief.llm.ppm import ALPHABET_SIZE, BOUNDARY_SYMBOL, fit_ppm_model
from fieldbrief.llm.scoring import score_texts
from fieldbrief.llm.unigram import fit_unigram_model
from tests.llm.inputs import (
    collect_by_id,
    documents,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


class ReferencePpm:
    """Reference PPM with escape method D that backs off to shorter contexts and tracks exclusions."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in self.events(text):
                for context in contexts:
                    self.counts[context][symbol] += 1
                    if self.counts[context][symbol] > 1:
                        break

    def events(self, text):
        symbols = (
            *[BOUNDARY_SYMBOL] * self.order,
            *b" ".join(tokens(text)),
            BOUNDARY_SYMBOL,
        )
        for i in range(self.order, len(symbols)):
            yield (symbols[start:i] for start in range(i - self.order, i + 1)), symbols[
                i
            ]

    def probability(self, contexts, symbol) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(self.counts.get, contexts)):
            total = len(counts) + sum(
                2 * counts[candidate] - 1 for candidate in counts.keys() - excluded
            )
            if symbol in counts:
                return escape_prob * (2 * counts[symbol] - 1) / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (ALPHABET_SIZE - len(excluded))

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


@pytest.mark.parametrize("order, broadcast_items", [(1, 10**6), (3, 0), (5, 200)])
def test_scores_match_reference_ppm(spark, order, broadcast_items):
    rng = random.Random(order)
    train_texts = [
        *(generate_text(rng, 30) for _ in range(30)),
        None,
        "",
        "A",
        "twice",
        "twice",
    ]
    texts = [
        *train_texts[:5],
        generate_text(rng, 3_000),
        None,
        "",
        " \n",
        "BA\tde",
        "字 \x00 qqq",
        "x" * 300,
    ]
    model = fit_ppm_model(documents(spark, train_texts), order=order)
    results = collect_by_id(
        score_texts(documents(spark, texts), {"ppm": model}, "text", broadcast_items)
    )
    reference = ReferencePpm(train_texts, order)
    assert [results[i].ppm.log10 for i in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts]
    )


def test_conditional_probabilities_sum_to_one(spark):
    model = fit_ppm_model(
        documents(spark, [generate_text(random.Random(1), 500)]), order=2
    )
    context = (ord("b") << 9 | ord("a")) << 9
    items_df = spark.range(context, context + ALPHABET_SIZE).toDF("item")
    seen_df = model.seen.join(items_df, "item").select("item", "log10")
    log_probs_df = seen_df.union(
        model.unseen(items_df.join(model.seen, "item", "left_anti"))
    )
    assert log_probs_df.agg(F.sum(F.pow(10, "log10"))).first()[0] == pytest.approx(1.0)


def test_corpus_scores_match_expected_values(spark, corpus):
    texts = dict(corpus.documents.select("doc_id", "text").collect())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        word for doc_id in set(texts) - held_out_ids for word in tokens(texts[doc_id])
    )
    total = counts.total()
    results = collect_by_id(queries.language_model_scores(spark, corpus.folder))
    assert set(results) == set(texts)
    for doc_id, row in results.items():
        train_counts = [counts[word] for word in tokens(texts[doc_id])]
        assert row[1:5] == (
            doc_id in held_out_ids,
            len(train_counts),
            sum(map(bool, train_counts)),
            total,
        )
        expected_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        assert row.base_score == pytest.approx(expected_score)
    bits_per_byte = sorted(results[doc_id].bits_per_byte for doc_id in held_out_ids)
    assert 1 < bits_per_byte[len(bits_per_byte) // 2] < 3


def test_allows_null_and_duplicate_ids_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b new"), (1, "a b new"), (None, "a"), (2, None)]
    )
    model = fit_unigram_model(with_conflicting_columns(documents(spark, ["a a b"])))
    scored_df = score_texts(
        with_conflicting_columns(docs_df), {"words": model}, max_broadcast_items=1
    )
    rows = scored_df.collect()
    assert sorted(row.words[:2] for row in rows) == [(1, 1), (2, 2), (4, 3), (4, 3)]
    assert {(row["number"], row["a.b c"]) for row in rows} == {("mine", "mine")}


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    models = {"ppm": fit_ppm_model(empty_df), "words": fit_unigram_model(empty_df)}
    assert score_texts(empty_df, models).collect() == []
    row = score_texts(documents(spark, ["ab"]), models).first()
    assert row.ppm.log10 == pytest.approx(-4 * math.log10(ALPHABET_SIZE))
    assert row.words == (2, 0, 0.0)
