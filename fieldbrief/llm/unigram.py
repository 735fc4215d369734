"""A unigram model with add-one smoothing, used as the baseline for evaluating language models."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbrief.llm.arrays import concat_ranges
from fieldbrief.llm.scoring import CountModel, count_items
from fieldbrief.llm.words import split_on_whitespace

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_OF_TEXT = ""


def fit_unigram_model(docs_df: DataFrame, text_col: str = "text") -> CountModel:
    """Fit a unigram model on each text's ASCII-lowercased words plus an end-of-text token.

    A token seen ``c`` times has probability ``(c + 1) / (N + V + 1)``, where ``N`` is the total
    token count and ``V`` the vocabulary size. Null texts are treated as empty, and rows are not
    deduplicated.
    """
    counts_df = count_items(docs_df, text_col, _tokens, "string")
    num_tokens, vocab_size = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    unseen_log_prob = -math.log10(num_tokens + vocab_size + 1)
    return CountModel(
        cut=_tokens,
        seen=counts_df.withColumn(
            "log10", F.log10(F.col("count") + 1) + unseen_log_prob
        ),
        unseen=lambda items_df: items_df.withColumn("log10", F.lit(unseen_log_prob)),
        training_items=num_tokens,
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_on_whitespace(texts)
    offsets = words.bounds + np.arange(len(words.bounds))
    indices = np.full(offsets[-1], len(words.starts))
    indices[concat_ranges(offsets[:-1], np.diff(words.bounds))] = np.arange(
        len(words.starts)
    )
    return (
        pa.concat_arrays([words.strings(), pa.array([END_OF_TEXT])]).take(indices),
        offsets,
    )
