"""Exact set-similarity join using weighted Jaccard similarity.

A set is an array of distinct ``struct<frequency, term, weight>``. A given term must always have the
same frequency and weight, and weights must be non-negative.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.functions.columns import ColumnOrName, evaluate_once
from fieldbrief.functions.numeric import TOLERANCE


def sum_term_weights(terms: ColumnOrName) -> Column:
    """Return the total weight of a set."""
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term["weight"])


def is_similar(left: ColumnOrName, right: ColumnOrName, threshold: float) -> Column:
    """Return whether weighted Jaccard similarity meets ``threshold``. Zero-weight sets never match."""
    intersection = sum_term_weights(F.array_intersect(left, right))
    union = sum_term_weights(F.array_union(left, right))
    return (F.try_divide(intersection, union) >= threshold - TOLERANCE).eqNullSafe(True)


def find_similar_pairs(
    sets_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return each distinct pair of rows with equal ``keys`` and similar ``terms``.

    ``earlier`` and ``later`` hold the ``id`` and ``terms`` of the two rows, ordered by id.

    Uses prefix filtering. With terms sorted by ascending frequency, a set's *prefix* ends where the
    remaining terms weigh too little to reach the threshold on their own. The rarest term shared by
    two similar sets is therefore in both prefixes. Joining only on prefixes limits the candidate
    pairs generated by common terms without missing any match.
    """

    def get_prefix(terms: Column) -> Column:
        min_weight = (threshold - TOLERANCE) * sum_term_weights(terms)
        return F.filter(
            terms,
            lambda _, i: sum_term_weights(F.slice(terms, i + 1, F.size(terms)))
            >= min_weight,
        )

    prefix_term = F.explode(
        evaluate_once(F.sort_array("terms"), get_prefix)["term"]
    ).alias("term")
    earlier_df, later_df = (
        sets_df.select(*keys, prefix_term, F.struct("id", "terms").alias(side))
        for side in ("earlier", "later")
    )
    rarest_shared_term = F.array_min(F.array_intersect("earlier.terms", "later.terms"))[
        "term"
    ]
    return (
        earlier_df.join(later_df, [*keys, "term"])
        .filter(F.expr("earlier.id < later.id") & (F.col("term") == rarest_shared_term))
        .filter(is_similar("earlier.terms", "later.terms", threshold))
        .drop("term")
    )
