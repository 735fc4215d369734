"""Classify the tone of a sentence with softmax regression trained on labelled examples.

The tones are neutral (``plain``), promotional (``sales``), claims that no trial can support
(``hype``), uncertain (``hedge``) and comparisons of the site with its peers (``standing``).
"""

from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.functions.columns import evaluate_once
from fieldbrief.functions.text import NUMBER_PATTERN, find_all, fold_ascii_case
from fieldbrief.operators.skew import join_lookup
from fieldbrief.sources.store import materialized

TONES = ("plain", "sales", "hype", "hedge", "standing")
MAX_EXAMPLES = 20_000

# Groups of words with a similar function. Each class is an extra feature, so the model generalizes
# from some of its words to the rest. Its weight for each tone is learned from the examples.
WORD_CLASSES = {
    "reader": "your?|yours|yourself|us",
    "urging": "buy|order|act|call|ask|contact|visit|try|book|reserve|invest|join|choose|discover",
    "urgency": "now|today|hurry|fast|offer|discount|deal|chance|opportunity",
    "money": r"profit\w*|savings?|save|money|dollars|pocket|value|returns|bottom line|customers?",
    "praise": "amazing|fantastic|incredible|spectacular|phenomenal|stunning|outstanding|exceptional"
    "|impressive|remarkable|superb|superior|compelling|exciting|powerful|winning|wonderful|smart",
    "absolute": r"guarantee[sd]?|always|never|forever|everywhere|certain|assured|promise"
    "|(?:every|any) (?:time|acre|farm|grower|soil|year)|(?:zero|no) risk|risk.free|foolproof"
    "|sure thing",
    "marvel": r"miracle|magic|revolutionary|breakthrough|game.chang\w+|unbeatable|unmatched"
    "|greatest",
    "doubt": "may|might|could|would|perhaps|possibl[ey]|probably|likely|seems?|appears?|suggests?"
    "|whether|unclear|uncertain|inconclusive|tentative|preliminary|premature|doubt|caution",
    "peers": r"region(?:al)?|state|peers?|cohort|benchmark|norm|(?:other|similar|comparable) \w+s",
    "rank": r"above|below|(?:better|worse|higher|lower) than|ahead|behind|exceed\w*|trail\w*"
    r"|rank\w*|out(?:perform|yield)\w*|beat|match\w*|in line|as well as|on par|short of",
}

# Words in the scope of a negation are marked, so "not guaranteed" doesn't count as "guaranteed".
_NEGATED_WORD_PATTERN = (
    r"(\b(?:not|no|never|nothing|cannot|\w+n't)\b|\G(?!^)) ([\p{L}'-]++)"
)
_STEM_PATTERN = r"(~?[\p{L}0]{1,6}|[!?])[\p{L}0]*+"
_BIAS_FEATURE = "^"

_L2_PENALTY = 0.3
_NUM_ITERATIONS = 400
_LEARNING_RATE = 0.5


def load_builtin_examples(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-written examples, with columns ``sentence`` and ``voice`` (the tone)."""
    sections = (
        files(__package__)
        .joinpath("voice_examples.txt")
        .read_text("utf-8")
        .split("\n# ")
    )
    section_lines = (section.strip().splitlines() for section in sections[1:])
    rows = [
        {"sentence": text, "voice": tone}
        for tone, *sentences in section_lines
        for text in sentences
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def extract_features(sentence_col: str) -> Column:
    """Extract stems, word classes and bigrams of each. All numbers are normalized to ``0``."""

    def add_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda x, i: F.concat(x, F.lit(" "), F.get(tokens, i + 1))
        )
        return F.array_union(tokens, F.array_compact(bigrams))

    def build_features(text: Column) -> Column:
        stems = F.array_prepend(find_all(text, _STEM_PATTERN, 1), _BIAS_FEATURE)
        class_tags = (
            F.when(text.rlike(rf"\b(?<!~)(?:{pattern})\b"), f"<{name}>")
            for name, pattern in WORD_CLASSES.items()
        )
        matched_classes = F.array_compact(F.array(*class_tags))
        return F.concat(
            evaluate_once(stems, add_bigrams),
            evaluate_once(matched_classes, add_bigrams),
        )

    normalized = F.regexp_replace(
        F.translate(fold_ascii_case(sentence_col), "’", "'"), NUMBER_PATTERN, "0"
    )
    return evaluate_once(
        F.regexp_replace(normalized, _NEGATED_WORD_PATTERN, "$1 ~$2"), build_features
    )


def fit_tone_classifier(
    examples_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Fit the classifier and return each ``feature``'s weight for each of the ``TONES``.

    Training uses at most ``max_examples`` distinct examples, sampled deterministically by hash.
    """
    labelled_df = examples_df.select("sentence", "voice").dropna().distinct()
    sample_df = labelled_df.orderBy(F.xxhash64("sentence", "voice")).limit(max_examples)
    table = sample_df.select(
        extract_features("sentence").alias("features"), "voice"
    ).toArrow()
    labels = pc.index_in(table["voice"], pa.array(TONES))
    if labels.null_count or not len(labels):
        raise ValueError(f"Give examples whose voice is one of {', '.join(TONES)}.")
    features = table["features"].combine_chunks()
    encoded = features.flatten().dictionary_encode()
    rows = features.value_parent_indices().to_numpy()
    columns = encoded.indices.to_numpy()
    weights = _fit_softmax_weights(
        rows, columns, np.eye(len(TONES))[labels.to_numpy()].T
    )
    weights_table = pa.table(
        {"feature": encoded.dictionary, **dict(zip(TONES, weights))}
    )
    return materialized(
        examples_df.sparkSession.createDataFrame(weights_table).coalesce(1)
    )


def predict_tones(sentences_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Add a probability column per tone to distinct rows with a ``trial_id`` and a ``sentence``."""
    features_df = sentences_df.withColumn(
        "feature", F.explode_outer(extract_features("sentence"))
    )
    logits_df = (
        join_lookup(features_df, weights_df, ["feature"], "left")
        .groupBy(sentences_df.columns)
        .agg(*(F.sum(tone).alias(tone) for tone in TONES))
    )
    exp_logits = {tone: F.exp(F.col(tone) - F.greatest(*TONES)) for tone in TONES}
    return logits_df.withColumns(
        {tone: exp_logits[tone] / sum(exp_logits.values()) for tone in TONES}
    )


def _fit_softmax_weights(
    rows: np.ndarray, columns: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Minimize L2-regularized log loss with AdaGrad; example ``rows[i]`` has feature ``columns[i]``."""
    weights = np.zeros((len(targets), columns.max() + 1))
    grad_sq_sum = np.full_like(weights, 1e-8)
    for _ in range(_NUM_ITERATIONS):
        logits = np.stack([np.bincount(rows, w[columns]) for w in weights])
        exp_logits = np.exp(logits - logits.max(axis=0))
        errors = exp_logits / exp_logits.sum(axis=0) - targets
        grad = (
            np.stack([np.bincount(columns, err[rows]) for err in errors])
            + _L2_PENALTY * weights
        )
        grad_sq_sum += grad**2
        weights -= _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return weights
