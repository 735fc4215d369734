"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Exact duplicates are reduced to one representative.
2. MinHash LSH banding assigns the representatives to buckets.
3. Each member of a bucket is compared with the bucket's hub only, so ``n`` members cost ``n - 1``
   comparisons. A hub and the members of all its buckets form a star graph.
4. Members that do not match the hub may still match each other. Two exact bounds prune nearly all
   of these candidates. The rest are compared pairwise, in tiles of bounded size.

Every link is verified on the full shingle sets. The only possible false negatives are pairs of
documents that share no band.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    sorted_unique,
    concat_ranges,
)
from fieldbrief.llm.blocks import map_texts, to_valid_utf8
from fieldbrief.llm.components import connected_components
from fieldbrief.llm.frames import filter_by_ids, aggregate_for_skew_join, expand_struct
from fieldbrief.llm.minhash import Banding, compute_band_keys, hash_shingle_sets
from fieldbrief.llm.words import shingles, split_on_whitespace
from fieldbrief.sources.store import materialized

MAX_SIGNATURE_SIZE = 320
SHINGLES_PER_TILE = 200_000

# Number of bins for a member's Jaccard similarity to its hub. The ``ring`` column is the bin index.
_NUM_DISTANCE_BINS = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets reach a Jaccard similarity of ``threshold``.

    ``shingle_words`` is the number of words per shingle. ``miss_rate`` is the probability that a
    pair exactly at the threshold shares no band. It falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    def shingle_set(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the text's word shingles, lowercasing A to Z and splitting on ASCII whitespace."""
        return set(shingles(text.encode().lower().split(), self.shingle_words))

    def reached(self, intersection, union):
        """Check ``intersection / union >= threshold`` exactly, for scalars, arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that document.
    A text shorter than the shingle width has one shingle. A null or blank text has none and is never
    linked. Each id must identify one text, so duplicate rows get the same result. A row with a null
    id is never linked, has no component and is kept. Texts may have any length. Other columns are
    ignored, and an empty input gives an empty output.

    ``tile_shingles`` sets the task size of the pairwise comparison and does not affect the result.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), to_valid_utf8(text_col).alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    sketches = materialized(expand_struct(texts, _minhash_sketch(config)).drop("text"))

    is_linkable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    representatives = materialized(
        sketches.filter(is_linkable).groupBy("digest").agg(F.min("id").alias("id"))
    )
    hub_pairs = _assign_hubs(
        sketches.join(representatives, ["digest", "id"], "left_semi")
    )
    roots = _find_components(hub_pairs, texts, config, tile_shingles)

    components = representatives.join(roots, "id", "left").select(
        "digest", F.coalesce("root", "id").alias("component")
    )
    component = F.when(is_linkable, F.col("component")).otherwise(F.col("id"))
    return sketches.join(components, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as kept, with all columns.

    Rows that share an id are deduplicated. Rows with a null id are all kept.
    """
    groups = find_near_duplicate_groups(docs, config, id_col, text_col).groupBy(id_col)
    id_flags = groups.agg(
        F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("repeated")
    )
    duplicate_ids = materialized(id_flags.filter("repeated OR NOT kept"))
    unique_docs = filter_by_ids(docs, id_col, duplicate_ids.select(id_col), "anti")
    repeated_docs = filter_by_ids(
        docs, id_col, duplicate_ids.filter("kept").select(id_col)
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_col]))


def _minhash_sketch(config: SimilarityConfig) -> Column:
    banding = Banding.sharpest(config.threshold, config.miss_rate, MAX_SIGNATURE_SIZE)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hash_sets = hash_shingle_sets(texts, config.shingle_words)
        sizes = np.array([len(hashes) for hashes in hash_sets])
        band_keys = compute_band_keys(
            [hashes for hashes in hash_sets if len(hashes)], banding
        )
        buckets = to_list_array(
            band_keys.ravel(), lengths_to_offsets((sizes > 0) * banding.bands)
        )
        return to_struct_array(n_shingles=sizes, buckets=buckets)

    return map_texts("text", compute_sketches, "n_shingles long, buckets array<long>")


def _assign_hubs(sketches: DataFrame) -> DataFrame:
    """Return ``(id, hub)`` pairs matching each document with the hubs of its shared buckets.

    A bucket's hub is the member with the largest total bucket size. Among edited copies that is the
    one closest to their common source, and therefore the one that most of them are linked with.
    """
    entries = sketches.select(F.explode("buckets").alias("bucket"), "id")
    shared_buckets = aggregate_for_skew_join(
        entries, "bucket", F.count("*").alias("size")
    ).filter(F.col("size") > 1)
    total_bucket_size = F.sum("size").over(Window.partitionBy("id"))
    members = materialized(
        entries.join(shared_buckets, "bucket").withColumn("company", total_bucket_size)
    )
    hub = F.min(F.struct(-F.col("company"), "id"))["id"]
    hub_pairs = members.join(
        aggregate_for_skew_join(members, "bucket", hub.alias("hub")), "bucket"
    )
    return materialized(
        hub_pairs.filter(F.col("id") != F.col("hub")).select("id", "hub").distinct()
    )


def _find_components(
    hub_pairs: DataFrame, texts: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return the connected components of all links between documents of the same star."""
    candidate_ids = hub_pairs.select(
        F.explode(F.array("id", "hub")).alias("id")
    ).distinct()
    texts = materialized(filter_by_ids(texts, "id", candidate_ids).distinct())
    comparisons = materialized(_compare_with_hubs(hub_pairs, texts, config))
    roots = connected_components(comparisons.filter("linked").select("id", "hub"))
    unresolved = _filter_by_triangle_inequality(
        _attach_components(comparisons, roots), config
    )
    if unresolved.isEmpty():
        return roots
    candidates = _filter_by_triangle_inequality(
        _filter_by_shared_shingles(unresolved, texts, config), config
    )
    links = _find_links_by_tile(candidates, texts, config, tile_shingles)
    return connected_components(roots.union(links))


def _compare_with_hubs(
    hub_pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``n_shingles``, the similarity bin ``ring`` and ``linked`` for each member-hub pair."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_shingle_set = lru_cache(maxsize=1)(config.shingle_set)
        for batch in batches:
            sizes = np.empty((3, batch.num_rows), np.int64)
            for row, (text, hub_text) in enumerate(
                zip(batch["text"], batch["hub_text"])
            ):
                member_set = config.shingle_set(text.as_py())
                hub_set = cached_shingle_set(hub_text.as_py())
                sizes[:, row] = len(member_set), len(hub_set), len(member_set & hub_set)
            intersection = sizes[2]
            union = sizes[0] + sizes[1] - sizes[2]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "hub": batch["hub"],
                    "n_shingles": sizes[0],
                    "ring": _NUM_DISTANCE_BINS * intersection // union,
                    "linked": config.reached(intersection, union),
                }
            )

    hub_texts = texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text"))
    text_pairs = hub_pairs.join(texts.drop("digest"), "id").join(hub_texts, "hub")
    schema = "id long, hub long, n_shingles long, ring long, linked boolean"
    return text_pairs.mapInArrow(compare_batches, schema)


def _attach_components(comparisons: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each member's ``component``, and flag those outside their hub's component as ``stray``."""
    component = F.coalesce("root", "id")
    with_roots = comparisons.join(roots.toDF("hub", "hub_root"), "hub", "left").join(
        roots, "id", "left"
    )
    return with_roots.select(
        *comparisons.drop("linked").columns,
        component.alias("component"),
        (component != F.coalesce("hub_root", "hub")).alias("stray"),
    )


def _filter_by_triangle_inequality(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that have a candidate match in their star, adding the ``smallest`` one's size.

    Jaccard distance obeys the triangle inequality, so linked members lie about equally far from the
    hub. A candidate is a member of another component whose similarity bin is close enough to link.
    """
    max_bin_gap = math.ceil(_NUM_DISTANCE_BINS * (1 - config.threshold))
    component = F.col("component")

    def has_candidate(other_bin: Column) -> Column:
        has_other_component = (other_bin["lowest"] != component) | (
            other_bin["highest"] != component
        )
        return has_other_component & (
            F.abs(other_bin["ring"] - F.col("ring")) <= max_bin_gap
        )

    bin_stats = members.groupBy("hub", "ring").agg(
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        F.min("n_shingles").alias("smallest"),
    )
    bins_by_hub = aggregate_for_skew_join(
        bin_stats,
        "hub",
        F.collect_list(F.struct(*bin_stats.columns[1:])).alias("rings"),
    )
    min_candidate_size = F.array_min(F.filter("rings", has_candidate)["smallest"])
    with_min_size = (
        members.join(bins_by_hub, "hub")
        .withColumn("smallest", min_candidate_size)
        .drop("rings")
    )
    return materialized(with_min_size.filter(F.col("smallest").isNotNull()))


def _filter_by_shared_shingles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unique shingles to reach the threshold with any other member.

    This exact bound prunes the large stars formed by documents that share only a common passage.
    """

    def hash_shingles(batch: pa.Array) -> pa.Array:
        hash_sets = hash_shingle_sets(batch, config.shingle_words)
        return to_list_array(
            np.concatenate(hash_sets).view(np.int64),
            lengths_to_offsets(list(map(len, hash_sets))),
        )

    doc_shingles = texts.join(members.select("id"), "id", "left_semi").select(
        "id",
        F.xxhash64("digest").alias("version"),
        F.explode(map_texts("text", hash_shingles, "array<long>")).alias("shingle"),
    )
    doc_freqs = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("id").alias("id"),
        F.min("version").alias("version"),
    )
    has_single_version = F.min("version") == F.max("version")
    unique_counts = doc_freqs.filter(F.col("holders") == 1).groupBy("id")
    unique_counts = unique_counts.agg(
        F.when(has_single_version, F.count("*")).alias("own")
    )

    num_unique = F.coalesce("own", F.lit(0))
    max_intersection = F.col("n_shingles") - num_unique
    min_union = F.greatest("smallest", max_intersection) + num_unique
    candidates = members.join(unique_counts, "id", "left").filter(
        config.reached(max_intersection, min_union)
    )
    return candidates.drop("own", "smallest")


def _find_links_by_tile(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return links between different components within each star.

    Members outside the hub's component (``stray``) and those inside it are hash-partitioned
    separately into blocks of about ``tile_shingles`` shingles. A tile pairs a ``stray`` block with
    one other block.
    """

    def count_blocks(condition: Column) -> Column:
        return (
            F.floor(F.sum(F.col("n_shingles") * condition.cast("int")) / tile_shingles)
            + 1
        )

    is_stray = F.col("stray")
    stray_blocks = F.col("stray_blocks")
    hub_blocks = F.col("hub_blocks")
    block_counts = aggregate_for_skew_join(
        members,
        "hub",
        count_blocks(is_stray).alias("stray_blocks"),
        count_blocks(~is_stray).alias("hub_blocks"),
    )
    id_hash = F.xxhash64("id")
    block = F.when(is_stray, F.pmod(id_hash, stray_blocks))
    block = block.otherwise(stray_blocks + F.pmod(id_hash, hub_blocks))
    num_partner_blocks = F.when(is_stray, stray_blocks + hub_blocks).otherwise(
        stray_blocks
    )
    tile_rows = (
        members.join(block_counts, "hub")
        .join(texts, "id")
        .withColumn(
            "partner",
            F.explode(
                F.array_remove(F.sequence(F.lit(0), num_partner_blocks - 1), block)
            ),
        )
        .select(
            "hub",
            F.least(block, "partner").alias("low"),
            F.greatest(block, "partner").alias("high"),
            "component",
            "text",
        )
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _merge_tile_components(tile, config)

    return tile_rows.groupBy("hub", "low", "high").applyInArrow(
        link_tile, "id long, root long"
    )


def _merge_tile_components(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each member outside the tile's largest component with all others; return the merges.

    The members of a large star mostly follow one template. Each shingle set is therefore encoded as
    its diff from the tile's majority shingles, and only shared diff entries need to be counted.
    """
    rows, shingle_ids = _assign_shingle_ids(
        tile["text"].combine_chunks(), config.shingle_words
    )
    sizes = np.bincount(rows)
    is_majority = 2 * np.bincount(shingle_ids) > len(tile)
    is_missing = np.ones((len(tile), is_majority.sum()), bool)
    majority_mask = is_majority[shingle_ids]
    is_missing[
        rows[majority_mask], (is_majority.cumsum() - 1)[shingle_ids[majority_mask]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    rows = np.concatenate([rows[~majority_mask], missing_rows])
    shingle_ids = np.concatenate(
        [shingle_ids[~majority_mask], np.flatnonzero(is_majority)[missing_cols]]
    )

    diff_sizes = np.bincount(rows, minlength=len(tile))
    posting_sizes = np.bincount(shingle_ids)
    diffs_by_row = np.split(
        shingle_ids[rows.argsort(kind="stable")], diff_sizes.cumsum()
    )
    postings = rows[shingle_ids.argsort()]
    offsets = lengths_to_offsets(posting_sizes)

    component_ids, row_labels, counts = np.unique(
        tile["component"], return_inverse=True, return_counts=True
    )
    merged_labels = np.arange(len(component_ids))
    for pivot in np.flatnonzero(row_labels != counts.argmax()):
        if not merged_labels.any():
            break
        overlapping_rows = postings[
            concat_ranges(
                offsets[diffs_by_row[pivot]], posting_sizes[diffs_by_row[pivot]]
            )
        ]
        symmetric_diff = (
            diff_sizes
            + diff_sizes[pivot]
            - 2 * np.bincount(overlapping_rows, minlength=len(tile))
        )
        intersection = (sizes + sizes[pivot] - symmetric_diff) // 2
        linked_labels = merged_labels[
            row_labels[
                config.reached(intersection, sizes + sizes[pivot] - intersection)
            ]
        ]
        if len(linked_labels) > 1:
            merged_labels[np.isin(merged_labels, linked_labels)] = linked_labels.min()
    is_relabelled = merged_labels != np.arange(len(component_ids))
    return pa.table(
        {
            "id": component_ids[is_relabelled],
            "root": component_ids[merged_labels[is_relabelled]],
        }
    )


def _assign_shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(row, shingle_id)`` pairs. Shingle ids are collision-free."""
    words = split_on_whitespace(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    text_starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded_word_ids = np.zeros(words.bounds[-1] + width * len(texts), np.int64)
    padded_word_ids[concat_ranges(text_starts, word_counts)] = (
        words.strings().dictionary_encode().indices.to_numpy() + 1
    )
    shingle_starts = concat_ranges(text_starts, shingle_counts)
    shingle_ids = padded_word_ids[shingle_starts]
    for shift in range(1, width):
        shingle_ids = pd.factorize(
            shingle_ids << 32 | padded_word_ids[shingle_starts + shift]
        )[0]
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    return np.divmod(sorted_unique(rows << 32 | shingle_ids), 1 << 32)
