"""Language identification from averaged subword embeddings (Joulin et al., 2017).

A text is the mean of the embeddings of its hashed subwords, and a linear softmax names its
language. Part of the labelled texts is kept back to turn the softmax into honest probabilities and
to set the limits below which a prediction is rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.llm.arrays import as_struct, row_sums
from fieldbrief.llm.blocks import Shared, per_text, readable
from fieldbrief.llm.frames import balanced_draw, collect_texts, with_fields
from fieldbrief.llm.words import SPACE, plain_bytes

UNDETERMINED = "und"

_BUCKET_BITS = 18
_LONGEST_SUBWORD = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 15
_SPAN_BYTES = (4, 512)
_CALIBRATE_EVERY = 5
_CALIBRATION_SPANS = 4_000
_UNFAMILIAR_QUANTILE = 0.002


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier.

    ``evidence`` has a row for each hash bucket: its embedding, then 1 (for counting), then 1 if
    training saw the bucket. Bucket 0 stands for no subword and is all zeros. The ``output`` layer's
    logits for ``n`` subwords are scaled by ``sharpness * n ** length_power``.
    """

    languages: list[str]
    log_priors: np.ndarray
    evidence: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.0
    min_familiar: float = 0.0

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        """Each language's probability, from each text's sum of evidence rows."""
        subwords = np.maximum(sums[:, -2:-1], 1)
        scale = self.sharpness * subwords ** (self.length_power - 1)
        return _softmax(sums[:, :-2] @ self.output * scale + self.log_priors)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """The best language of each text, its probability, and whether it is rejected."""
        data, bounds = plain_bytes(texts)
        sums = np.zeros((len(texts), self.evidence.shape[1]))
        for start in range(0, len(data), _SLICE_BYTES):
            buckets = subword_buckets(
                data[start : start + _SLICE_BYTES + _LONGEST_SUBWORD]
            )
            rows = self.evidence.take(buckets[:, :_SLICE_BYTES], axis=0).sum(axis=0)
            sums += row_sums(rows, np.clip(bounds - start, 0, len(rows)))
        probabilities = self.probabilities(sums)
        score = probabilities.max(axis=1)
        return as_struct(
            lang_pred=pa.array(self.languages).take(probabilities.argmax(axis=1)),
            score=score,
            rejected=(score < self.min_score)
            | (_familiar_share(sums) < self.min_familiar),
        )


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    *,
    max_rows: int = 4_000,
    max_bytes: int = 32 << 20,
    dimensions: int = 16,
    steps_per_language: int = 3_000,
    precision: float = 0.995,
    seed: int = 0,
) -> LanguageModel | None:
    """Learn the languages of the rows that have a label and a letter; ``None`` if there are none.

    At most ``max_rows`` whole texts of ``max_bytes`` in all are used, drawn evenly over the
    languages. Each step of gradient descent sees a random span of one of them, so that short texts
    are learned as well. The score limit is set so that accepted predictions on kept-back spans are
    right with the given ``precision``.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"),
        F.col(label_col).cast("string").alias("label"),
        readable(text_col).alias("text"),
    ).filter(F.col("label").isNotNull())
    drawn = collect_texts(
        balanced_draw(labelled, max_rows).filter(_has_letter("text")), max_bytes
    )
    if not drawn.num_rows:
        return None

    languages, labels = np.unique(drawn["label"].to_pylist(), return_inverse=True)
    data, bounds = plain_bytes(drawn["text"].combine_chunks())
    texts = np.split(data, bounds[1:-1])
    learning, kept_back = [], []
    for label in range(len(languages)):
        own = [texts[row] for row in np.flatnonzero(labels == label)]
        spared = len(own) // _CALIBRATE_EVERY
        learning.append(own[spared:])
        kept_back.append(own[:spared] or own)

    random = np.random.default_rng(seed)
    priors = np.bincount(labels, drawn["stands_for"].to_numpy())
    priors /= priors.sum()
    evidence, output = _descend(
        learning, dimensions, steps_per_language * len(languages), random
    )
    model = LanguageModel(languages.tolist(), np.log(priors), evidence, output)
    truth = random.choice(len(languages), _CALIBRATION_SPANS, p=priors)
    sums = [
        evidence[buckets].sum(axis=0)
        for buckets in _random_spans(kept_back, truth, random)
    ]
    return _calibrated(model, np.array(sums, np.float64), truth, precision)


def identify_language(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``rejected``, judged on the whole text.

    A prediction is rejected if its score is too low or too few of its subwords occurred in
    training, as with an unknown script. A null text, a text without letters, and any text if there
    is no model give ``und``, 0 and rejected. Ties go to the language that sorts first. Each row is
    judged alone, no rows give no rows, and columns of those three names are replaced.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"),
        F.lit(0.0).alias("score"),
        F.lit(True).alias("rejected"),
    )
    if model is None:
        return with_fields(docs, undetermined)
    shared = Shared(docs.sparkSession, model)
    predicted = per_text(
        text_col,
        lambda texts: shared.value.predict(texts),
        "lang_pred string, score double, rejected boolean",
    )
    return with_fields(
        docs, F.when(_has_letter(text_col), predicted).otherwise(undetermined)
    )


def subword_buckets(data: np.ndarray) -> np.ndarray:
    """For each length from 2 bytes up, the bucket of the subword that starts at each byte, or 0.

    A subword lies within one word, but may include the space before and after it.
    """
    size = len(data)
    padded = np.concatenate([data, np.full(_LONGEST_SUBWORD, SPACE, np.uint8)])
    in_word = padded != SPACE
    valid = in_word[:size] | in_word[1 : size + 1]
    hashes = padded[:size] * _HASH_MULTIPLIER
    buckets = np.empty((_LONGEST_SUBWORD - 1, size), np.intp)
    for last in range(1, _LONGEST_SUBWORD):
        hashes = (hashes + padded[last : last + size]) * _HASH_MULTIPLIER
        buckets[last - 1] = ((hashes >> (32 - _BUCKET_BITS)) + 1) * valid
        valid &= in_word[last : last + size]
    return buckets


def _descend(
    texts: list[list[np.ndarray]],
    dimensions: int,
    steps: int,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """The evidence table and output layer, by stochastic gradient descent with a falling rate."""
    embeddings = np.zeros(((1 << _BUCKET_BITS) + 1, dimensions), np.float32)
    output = random.normal(0, dimensions**-0.5, (dimensions, len(texts))).astype(
        np.float32
    )
    seen = np.zeros(len(embeddings), np.float32)
    labels = random.integers(len(texts), size=steps)
    for step, buckets in enumerate(_random_spans(texts, labels, random)):
        rows = embeddings[buckets]
        hidden = rows.mean(axis=0)
        error = _softmax(hidden @ output)
        error[labels[step]] -= 1
        error *= 1 - step / steps
        # An embedding takes the whole step, not its share of the mean, or rare ones hardly move.
        embeddings[buckets] = rows - output @ error
        output -= 0.05 * np.outer(hidden, error)
        seen[buckets] = 1

    # With fewer languages than dimensions, the output layer sees only that many directions.
    directions, output = np.linalg.qr(output)
    counted = np.arange(len(embeddings)) > 0
    return np.column_stack([embeddings @ directions, counted, seen]), output


def _random_spans(
    texts: list[list[np.ndarray]], labels: np.ndarray, random: np.random.Generator
) -> Iterator[np.ndarray]:
    """For each label, the subword buckets of a random span of a random text with that label."""
    for label, log_length in zip(
        labels, random.uniform(*np.log(_SPAN_BYTES), len(labels))
    ):
        text = texts[label][random.integers(len(texts[label]))]
        length = min(int(np.exp(log_length)), len(text))
        start = random.integers(len(text) - length + 1)
        buckets = subword_buckets(text[start : start + length + _LONGEST_SUBWORD])[
            :, :length
        ]
        if not buckets.any():
            buckets = subword_buckets(text)
        yield buckets[buckets > 0]


def _calibrated(
    model: LanguageModel, sums: np.ndarray, truth: np.ndarray, precision: float
) -> LanguageModel:
    """Choose the scaling with the least log loss on kept-back spans, then the rejection limits."""

    def log_loss(scaled: LanguageModel) -> float:
        return -np.log(
            scaled.probabilities(sums)[np.arange(len(truth)), truth] + 1e-6
        ).mean()

    scalings = (
        replace(model, sharpness=sharpness, length_power=power)
        for sharpness in np.geomspace(0.02, 4, 24)
        for power in (0, 0.125, 0.25, 0.375, 0.5)
    )
    model = min(scalings, key=log_loss)
    probabilities = model.probabilities(sums)
    scores = probabilities.max(axis=1)
    surest_first = np.argsort(-scores)
    right = (probabilities.argmax(axis=1) == truth)[surest_first]
    precise = right.cumsum() >= precision * np.arange(1, len(right) + 1)
    doubtful = surest_first[np.flatnonzero(precise).max(initial=-1) + 1 :]
    return replace(
        model,
        min_score=scores[doubtful].max(initial=0.0),
        min_familiar=min(0.5, np.quantile(_familiar_share(sums), _UNFAMILIAR_QUANTILE)),
    )


def _familiar_share(sums: np.ndarray) -> np.ndarray:
    return sums[:, -1] / np.maximum(sums[:, -2], 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")
