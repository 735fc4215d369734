"""Grade documents with an ordinal regression on hashed text features.

A text's features are the words it contains, their stems, and marks of its style, such as "more than
one ``|`` in four words". All are hashed into one table of weights. Ordered thresholds turn the sum
of a text's weights into a probability for each grade.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbrief.llm.arrays import as_struct, distinct_values, mix, row_numbers, row_sums
from fieldbrief.llm.blocks import per_text, raw_bytes, readable, text_blocks
from fieldbrief.llm.frames import (
    DRAW_ORDER,
    balanced_draw,
    first_texts,
    packed,
    with_fields,
)
from fieldbrief.llm.ordinal import fit_cumulative_link, tail_probabilities
from fieldbrief.llm.words import Words, plain_words

_MODEL_SCHEMA = "grades array<double>, thresholds array<double>, slots array<long>, weights array<double>"
_SLOT_BITS = 24
_STEM_BYTES = (4, 6)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 24
_RATE_LEVELS = 2.0 ** np.arange(-4, 4.5, 0.5)
# Rates are taken over this many more words than there are, or short texts would look extreme.
_RATE_DAMPING = 4
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    "\n",
    "!#$%&*+<=>@\\^_`{|}~",
    *string.punctuation,
]


@dataclass(frozen=True)
class QualityModel:
    """The rising ``grades`` seen in training, the thresholds between them, and the used weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """For each text and grade, the probability of at least that grade.

        A text without a letter or digit has the lowest grade for certain.
        """
        words = plain_words(texts)
        rows, slots = text_features(texts, words)
        used = self._is_used[slots]
        rows, slots = _distinct_pairs(rows[used], slots[used])
        scores = np.bincount(
            rows, self.weights[self.slots.searchsorted(slots)], len(texts)
        )
        tails = tail_probabilities(scores, self.thresholds)
        tails[np.diff(words.bounds) == 0, 1:] = 0
        return tails

    @cached_property
    def _is_used(self) -> np.ndarray:
        is_used = np.zeros(1 << _SLOT_BITS, bool)
        is_used[self.slots] = True
        return is_used


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    *,
    max_rows: int = 9_000,
    max_bytes: int = 12 << 20,
) -> QualityModel:
    """Learn from ``ratings``, which give some documents a numeric grade; higher is better.

    At most ``max_rows`` whole texts of ``max_bytes`` in all are used, drawn evenly over the grades
    and weighted back to their true shares. Ratings without an id, a grade or a text are ignored,
    and copies of a text count once for each grade they have. Without ratings, or with a single
    grade, the model gives every text the same grade.
    """
    rated = ratings.select(id_col, F.col(grade_col).cast("double")).toDF("id", "label")
    texts = docs.filter(F.col(text_col).isNotNull())
    texts = texts.select(F.col(id_col).alias("id"), readable(text_col).alias("text"))
    drawn = texts.join(F.broadcast(balanced_draw(rated.dropna(), max_rows)), "id")
    distinct = drawn.groupBy("text", "label", "stands_for").agg(
        F.min("lot").alias("lot")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(batches):
            model = _fit(pa.Table.from_batches(parts).sort_by(DRAW_ORDER))
            yield pa.record_batch(
                {name: [values] for name, values in vars(model).items()}
            )

    # The draw is bounded, so one task fits it and only the weights leave the executors.
    fitted = (
        first_texts(distinct, max_bytes)
        .coalesce(1)
        .mapInArrow(fit, _MODEL_SCHEMA)
        .collect()
    )
    return _model_of(*fitted[0]) if fitted else _model_of([0.0])


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept``, judged on the whole text.

    ``tail_probability`` is the chance of ``min_grade`` or better, by default of the best grade, and
    a row is kept if that is at least ``min_probability``. Null, empty and wordless texts have the
    lowest grade. Each row is judged alone, no rows give no rows, and columns of those three names
    are replaced.
    """
    wanted = model.grades >= (model.grades[-1] if min_grade is None else min_grade)

    def grade(texts: pa.Array) -> pa.Array:
        tails = model.tails(texts)
        tail = tails[:, wanted].max(axis=1, initial=0.0)
        return as_struct(
            expected_grade=(tails * np.diff(model.grades, prepend=0)).sum(axis=1),
            tail_probability=tail,
            kept=tail >= min_probability,
        )

    fields = "expected_grade double, tail_probability double, kept boolean"
    return with_fields(docs, per_text(text_col, grade, fields))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """The rows that :func:`grade_quality` keeps, with their own columns unchanged."""
    graded = grade_quality(
        packed(docs, text_col), model, "text", min_grade, min_probability
    )
    return graded.filter("kept").select("row.*")


def text_features(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(row, slot)`` for every word and stem, and for every level that a style rate exceeds."""
    hashes = words.hashes()
    word_rows = row_numbers(words.bounds)
    exceeded = _style_rates(texts, words, hashes, word_rows)[:, :, None] > _RATE_LEVELS
    style_rows, marks = np.nonzero(exceeded.reshape(len(texts), -1))
    found = [(word_rows, hashes), (style_rows, mix(marks.astype(np.uint64) + 1))]
    found += [
        (word_rows[at], stems) for at, stems in map(words.stem_hashes, _STEM_BYTES)
    ]
    rows, features = map(np.concatenate, zip(*found))
    return rows, (features >> (64 - _SLOT_BITS)).view(np.int64)


def _fit(examples: pa.Table) -> QualityModel:
    grades, ranks = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return _model_of(grades)

    rows, slots, first_row = [], [], 0
    for block in text_blocks(examples["text"].combine_chunks()):
        block_rows, block_slots = _distinct_pairs(
            *text_features(block, plain_words(block))
        )
        rows.append((block_rows + first_row).astype(np.int32))
        slots.append(block_slots.astype(np.int32))
        first_row += len(block)
    numbered = pa.array(np.concatenate(slots)).dictionary_encode()
    known = numbered.dictionary.to_numpy()
    features = numbered.indices.to_numpy()
    shares = examples["stands_for"].to_numpy()
    weights, thresholds = fit_cumulative_link(
        np.concatenate(rows), features, ranks, shares / shares.mean(), len(known)
    )
    used = np.flatnonzero(weights)
    used = used[known[used].argsort()]
    return _model_of(grades, thresholds, known[used], weights[used])


def _model_of(grades, thresholds=(), slots=(), weights=()) -> QualityModel:
    return QualityModel(
        np.array(grades),
        np.array(thresholds),
        np.array(slots, np.int64),
        np.array(weights),
    )


def _style_rates(
    texts: pa.Array, words: Words, hashes: np.ndarray, word_rows: np.ndarray
) -> np.ndarray:
    """For each text, how often kinds of characters and words occur in relation to its words."""
    data, bounds = raw_bytes(texts)
    histograms = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(bounds)]
    )
    counts = [
        histograms[:, list(members.encode())].sum(axis=1)
        for members in _CHARACTER_CLASSES
    ]

    lengths = words.ends - words.starts
    stutters = np.zeros(len(hashes), bool)
    stutters[1:] = (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    counts += [
        row_sums(kind, words.bounds) for kind in (stutters, lengths > _LONG_WORD_BYTES)
    ]

    total = np.diff(words.bounds)
    short = row_sums(lengths <= _SHORT_WORD_BYTES, words.bounds)
    slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
    distinct = np.bincount(_distinct_pairs(word_rows, slots)[0], minlength=len(texts))
    odds = [(total - part) / (part + _RATE_DAMPING) for part in (short, distinct)]
    return np.column_stack(
        [*(count / (total + _RATE_DAMPING) for count in counts), *odds]
    )


def _distinct_pairs(
    rows: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct_values(rows << _SLOT_BITS | slots)
    return pairs >> _SLOT_BITS, pairs & ((1 << _SLOT_BITS) - 1)
