"""Deduplicate statements that paraphrase an earlier statement.

A false match loses a finding, so a later statement is dropped only if it makes exactly the same
claim as an earlier one (see :mod:`fieldbrief.functions.points`) and adds no degree terms. Their
framing words (frames) may differ, subject to a weighted Jaccard similarity threshold.

A frame's weight decreases with its frequency, the fraction of distinct claims it occurs with, since
filler phrases occur with any claim. A rare frame is treated as part of the claim and must match.
Frequencies are computed over all texts, using the same method regardless of table size.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fieldbrief.domain import FOLDER_KEYS
from fieldbrief.functions.columns import record
from fieldbrief.functions.points import parse_statement
from fieldbrief.operators.similarity import is_similar, find_similar_pairs
from fieldbrief.operators.skew import join_groups, join_lookup
from fieldbrief.operators.texts import (
    READING_ORDER,
    deduplicate_statements,
    number_statements,
)
from fieldbrief.session import checkpoint_df, get_parallelism
from fieldbrief.sources.store import materialized

MIN_SIMILARITY = 0.6

# A frame's weight equals the claim's at the rare frequency and is zero from the common frequency up.
RARE_FRAME_FREQUENCY = 0.01
COMMON_FRAME_FREQUENCY = 0.1
DEGREE_WEIGHT = 0.2

# Added to the frequency denominator so that a frame with only a few uses doesn't count as common.
SMOOTHING_CLAIMS = 100

_POINT_KEYS = [*FOLDER_KEYS, "point"]
_PARSED_STATEMENT_TYPE = pa.struct(
    {
        "claim": pa.string(),
        "frames": pa.list_(pa.string()),
        "degrees": pa.list_(pa.string()),
    }
)
_DEGREE_PREFIX = "+"
_FRAME_SALT_BUCKETS = 8
_STATEMENT_SALT_BUCKETS = 4


def merge_paraphrases(
    texts: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each folder's statements in reading order, keeping the first of each paraphrase cluster.

    ``merged`` counts the later statements merged into a row, and ``other_wording`` is one of those
    whose text differs.
    """
    variants = (
        _with_terms(_parse_statements(texts))
        .repartition(*_POINT_KEYS)
        .groupBy(*_POINT_KEYS, "terms")
        .agg(
            F.min("id").alias("id"),
            F.sum("occurrences").alias("occurrences"),
            F.min("id.statement").alias("lowest"),
            F.max("id.statement").alias("highest"),
        )
        .withColumn(
            "head", F.min(F.struct("id", "terms")).over(Window.partitionBy(_POINT_KEYS))
        )
    )
    clusters = (
        _with_cluster_leaders(variants, min_similarity)
        .groupBy(*FOLDER_KEYS, "leader")
        .agg(
            (F.sum("occurrences") - 1).alias("merged"),
            F.array(F.min("lowest"), F.max("highest")).alias("wordings"),
        )
    )
    other_wording = F.get(F.array_remove("wordings", F.col("leader.statement")), 0)
    deduplicated = clusters.select(
        *FOLDER_KEYS, "leader.*", "merged", other_wording.alias("other_wording")
    )
    return number_statements(deduplicated).select(
        *FOLDER_KEYS, "statement_no", "page", "statement", "merged", "other_wording"
    )


def compute_frame_weights(statements: DataFrame) -> DataFrame:
    """Compute the ``frequency`` across distinct claims and the ``weight`` of each frame (``term``)."""
    smoothed_claim_count = (
        statements.select("claim").distinct().count() + SMOOTHING_CLAIMS
    )
    claim_terms = statements.select(
        "claim", F.explode("frames").alias("term")
    ).distinct()
    frequencies = claim_terms.groupBy("term").agg(
        (F.count("*") / smoothed_claim_count).alias("frequency")
    )
    scaled_idf = F.log(COMMON_FRAME_FREQUENCY / F.col("frequency")) / math.log(
        COMMON_FRAME_FREQUENCY / RARE_FRAME_FREQUENCY
    )
    return frequencies.withColumn("weight", F.greatest(scaled_idf, F.lit(0.0)))


def _parse_statements(texts: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_PARSED_STATEMENT_TYPE))
    def parse_statement_udf(statements: pa.Array) -> pa.Array:
        encoded = statements.dictionary_encode()
        parsed_distinct = [
            tuple(parse_statement(statement))
            for statement in encoded.dictionary.to_pylist()
        ]
        return pa.array(parsed_distinct, _PARSED_STATEMENT_TYPE).take(encoded.indices)

    # Colocate identical statements to parse them once per batch. Salt to avoid skew on common phrases.
    salt = F.pmod(F.hash(*FOLDER_KEYS), F.lit(_STATEMENT_SALT_BUCKETS))
    statements = (
        deduplicate_statements(texts)
        .repartition(get_parallelism(texts.sparkSession), "statement", salt)
        .sortWithinPartitions(F.xxhash64("statement"))
    )
    statement_id = F.struct(*READING_ORDER, "statement").alias("id")
    parsed_fields = F.inline(F.array(parse_statement_udf("statement")))
    parsed = statements.select(*FOLDER_KEYS, statement_id, "occurrences", parsed_fields)
    return checkpoint_df(parsed.withColumn("claim", F.xxhash64("claim")))


def _with_terms(statements: DataFrame) -> DataFrame:
    """Add ``point``, a hash of the claim and its rare frames, and the weighted ``terms``."""
    frame_terms = (
        statements.select("frames")
        .distinct()
        .withColumn("term", F.explode_outer("frames"))
    )
    weighted_terms = join_groups(
        frame_terms,
        compute_frame_weights(statements),
        ["term"],
        "left",
        spread_by="frames",
        salts=_FRAME_SALT_BUCKETS,
    )
    is_rare = F.col("frequency") <= RARE_FRAME_FREQUENCY
    frame_lookup = weighted_terms.groupBy("frames").agg(
        F.sort_array(F.collect_list(F.when(is_rare, F.col("term")))).alias("rare"),
        F.collect_list(F.when(~is_rare, F.struct("frequency", "term", "weight"))).alias(
            "common"
        ),
    )

    def build_term(name: Column, frequency: float, weight: float) -> Column:
        return record(frequency=F.lit(frequency), term=name, weight=F.lit(weight))

    def build_degree_term(name: Column) -> Column:
        return build_term(F.concat(F.lit(_DEGREE_PREFIX), name), 0.0, DEGREE_WEIGHT)

    terms = F.concat(
        "common",
        F.transform("degrees", build_degree_term),
        F.array(build_term(F.lit(""), 1.0, 1.0)),
    )
    return join_lookup(statements, materialized(frame_lookup), ["frames"]).withColumns(
        {"point": F.xxhash64("claim", "rare"), "terms": F.sort_array(terms)}
    )


def _with_cluster_leaders(variants: DataFrame, min_similarity: float) -> DataFrame:
    """Add ``leader``: the ID of the first retained variant that a row paraphrases, or its own ID.

    Most variants match the first one for their point (``head``), so only the rest are self-joined.
    """
    term_cols = ("head.terms", "terms")
    matches_head = is_similar(*term_cols, min_similarity) & _has_no_new_degree_terms(
        *term_cols
    )
    variants = checkpoint_df(
        variants.withColumn("leader", F.when(matches_head, F.col("head.id")))
        .withColumn("terms", F.when(F.col("leader").isNull(), F.col("terms")))
        .drop("head")
    )
    unmatched = checkpoint_df(variants.where("leader IS NULL").drop("leader"))
    pairs = find_similar_pairs(unmatched, _POINT_KEYS, min_similarity)
    pairs = pairs.where(_has_no_new_degree_terms("earlier.terms", "later.terms"))
    pairs = checkpoint_df(
        pairs.selectExpr(*_POINT_KEYS, "earlier.id AS leader", "later.id AS id")
    )
    duplicate_ids = pairs.selectExpr(*_POINT_KEYS, "id AS leader")
    leaders = (
        pairs.join(duplicate_ids, duplicate_ids.columns, "anti")
        .groupBy(*_POINT_KEYS, "id")
        .agg(F.min("leader").alias("leader"))
    )
    assigned = unmatched.join(leaders, [*_POINT_KEYS, "id"], "left").withColumn(
        "leader", F.nvl("leader", "id")
    )
    return assigned.unionByName(variants.where("leader IS NOT NULL"))


def _has_no_new_degree_terms(earlier_col: str, later_col: str) -> Column:
    new_terms = F.array_except(later_col, earlier_col)
    return ~F.exists(new_terms, lambda term: term["term"].startswith(_DEGREE_PREFIX))
