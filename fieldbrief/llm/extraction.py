"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of text blocks separated by tags. Logistic regression on labelled pages
estimates the probability ``p`` that a block's words are main text, and the probability ``q`` that
the preceding tags lie within the main text. Each word scores a power of ``p``, the tags score
``log q``, and a linear scan finds the best contiguous region. Trained weights are required to
distinguish the article from boilerplate.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fieldbrief.llm.block_features import extract_block_features
from fieldbrief.llm.blocks import BroadcastModel, map_texts, to_valid_utf8
from fieldbrief.llm.frames import deterministic_rand
from fieldbrief.llm.layouts import made_up_page
from fieldbrief.llm.markup import Block, Element, ParsedPage

MAX_PAGES = 500
NUM_SYNTHETIC_PAGES = 3_000

# Blocks in the selected region with a main-text probability below this are dropped as boilerplate.
_INSET_THRESHOLD = 0.3

# Exponent applied to word probabilities so that low-confidence words don't extend the region.
_UNCERTAINTY_MARGIN = 3

# Floor on a block's word count, so that even a one-word block can offset its tag penalty.
_MIN_WORDS = 4

_MIN_FEATURE_COUNT = 4
_L2_PENALTY = 0.1
_NUM_ITERATIONS = 250
_EXAMPLE_TYPE = pa.struct(
    {"features": pa.list_(pa.string()), "is_main": pa.bool_(), "is_spanned": pa.bool_()}
)


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature log-odds weights for a block's words and for its preceding tags."""

    of_words: Mapping[str, float] = field(default_factory=dict)
    of_tags: Mapping[str, float] = field(default_factory=dict)

    def scores(self, features: Sequence[str]) -> tuple[float, float]:
        """Return the log probability of a block's preceding tags and the probability of its words."""
        tag_prob, word_prob = (
            1
            / (
                1
                + math.exp(
                    -max(
                        min(sum(weights.get(feature, 0.0) for feature in features), 30),
                        -30,
                    )
                )
            )
            for weights in (self.of_tags, self.of_words)
        )
        return math.log(tag_prob), word_prob


def fit_token_weights(
    pages: DataFrame,
    html_col: str = "html",
    main_text_col: str | None = None,
    max_pages: int = MAX_PAGES,
    num_synthetic_pages: int = NUM_SYNTHETIC_PAGES,
) -> TokenWeights:
    """Fit weights on about ``max_pages`` labelled pages plus synthetic pages with varied layouts.

    Labels come from ``main_text_col``, falling back to the page's markup if it has exactly one
    ``<article>``. That tag is then hidden from the features to avoid label leakage. Pages are
    sampled by hash and deduplicated.
    """

    def generate_synthetic_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_training_examples(map(made_up_page, batch["id"].to_pylist()))

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_training_examples(
                zip(batch["html"].to_pylist(), batch["main_text"].to_pylist())
            )

    labelled = pages.select(
        to_valid_utf8(html_col).alias("html"),
        to_valid_utf8(main_text_col or F.lit("")).alias("main_text"),
    ).filter("main_text != '' OR contains(html, '<article')")
    sampled = labelled.filter(
        deterministic_rand("html") * labelled.count() < max_pages
    ).distinct()
    schema = from_arrow_type(_EXAMPLE_TYPE)
    synthetic = pages.sparkSession.range(num_synthetic_pages).mapInArrow(
        generate_synthetic_examples, schema
    )
    examples = sampled.mapInArrow(extract_examples, schema).union(synthetic)
    return _fit_logistic_regression(
        examples.groupBy(examples.columns).count().orderBy(examples.columns).toArrow()
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks of each page's best region, joined by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Boilerplate inside
    the region, such as an advert between two paragraphs, is dropped. Null or empty HTML and pages
    without an article produce an empty string. Ties go to the first region. Each row is processed
    independently and in full, empty input gives empty output, and an existing ``text`` column is
    overwritten.
    """
    broadcast_weights = BroadcastModel(pages.sparkSession, weights)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(html, broadcast_weights.value)
                for html in html_batch.to_pylist()
            ]
        )

    return pages.withColumn("text", map_texts(html_col, extract_batch, "string"))


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return the main text of a single page."""
    page = ParsedPage(html)
    block_scores = list(map(weights.scores, extract_block_features(page)))
    sequence = [
        score
        for block, (tag_score, word_prob) in zip(page.blocks, block_scores)
        for score in (
            tag_score,
            word_prob**_UNCERTAINTY_MARGIN * max(block.words, _MIN_WORDS),
        )
    ]
    block_indices = [i // 2 for i in find_max_sum_range(sequence)[::2]]
    return "\n\n".join(
        page.blocks[i].text
        for i in block_indices
        if block_scores[i][1] >= _INSET_THRESHOLD
    )


def find_max_sum_range(scores: Sequence[float]) -> range:
    """Return the first, shortest maximum-sum subarray as a range; empty if no sum is positive."""
    best_sum = 0.0
    best_range = range(0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_range = range(start, position + 1)
    return best_range


def _build_training_examples(
    labelled_pages: Iterable[tuple[str, str]],
) -> pa.RecordBatch:
    """Build one example per labelled block.

    The targets are whether the block is main text and whether the main text spans its preceding
    tags.
    """
    examples = []
    for html, main_text in labelled_pages:
        page = ParsedPage(html)
        labels = (
            _label_blocks_by_text(page, main_text)
            if main_text
            else _label_blocks_by_markup(page)
        )
        if main_indices := [i for i, label in enumerate(labels) if label]:
            examples += [
                (features, label, main_indices[0] < i <= main_indices[-1])
                for i, (features, label) in enumerate(
                    zip(extract_block_features(page), labels)
                )
                if label is not None
            ]
    return pa.RecordBatch.from_struct_array(pa.array(examples, _EXAMPLE_TYPE))


def _label_blocks_by_text(page: ParsedPage, main_text: str) -> list[bool]:
    main_blocks = {" ".join(block.split()) for block in main_text.split("\n\n")}
    return [block.text in main_blocks for block in page.blocks]


def _label_blocks_by_markup(page: ParsedPage) -> list[bool | None]:
    """Label the only article's headlines and paragraphs positive, and blocks outside it negative.

    Other blocks inside the article may be boilerplate and are left unlabelled. The article element
    is renamed to ``div`` in place.
    """
    articles = [element for element in page.elements if element.name == "article"]
    headlines = [block for block in page.blocks if block.holder.block.name == "h1"]
    if len(articles) != 1 or not any(
        articles[0].holds(block.place) for block in headlines
    ):
        return []
    (article,) = articles
    article.name = "div"
    return [
        article.holds(block.place)
        and (block in headlines or _is_article_paragraph(block, article) or None)
        for block in page.blocks
    ]


def _is_article_paragraph(block: Block, article: Element) -> bool:
    paragraph = block.holder.block
    is_plain = paragraph.name == "p" and not paragraph.naming and not block.linked
    return is_plain and paragraph.parent is article


def _fit_logistic_regression(examples: pa.Table) -> TokenWeights:
    """Fit a logistic regression for each target on distinct examples weighted by ``count``."""
    feature_lists = examples["features"].combine_chunks()
    counts = examples["count"].to_numpy()
    encoded = feature_lists.flatten().dictionary_encode()
    (
        rows,
        columns,
    ) = feature_lists.value_parent_indices().to_numpy(), encoded.indices.to_numpy().astype(
        int
    )
    is_frequent = np.bincount(columns, counts[rows])[columns] >= _MIN_FEATURE_COUNT
    rows, columns = rows[is_frequent], columns[is_frequent]

    def fit_weights(label_col: str) -> dict[str, float]:
        targets = examples[label_col].to_numpy()
        weights, squared_gradients = np.zeros((2, len(encoded.dictionary)))
        for _ in range(_NUM_ITERATIONS):
            logits = np.bincount(rows, weights[columns], len(counts))
            errors = counts * ((1 + np.tanh(logits / 2)) / 2 - targets)
            gradients = (
                np.bincount(columns, errors[rows], len(weights)) + _L2_PENALTY * weights
            )
            squared_gradients = 0.9 * squared_gradients + gradients**2
            weights -= 0.3 * gradients / np.sqrt(squared_gradients + 1)
        feature_weights = zip(encoded.dictionary.to_pylist(), weights.tolist())
        return {name: weight for name, weight in feature_weights if weight}

    return TokenWeights(fit_weights("is_main"), fit_weights("is_spanned"))
