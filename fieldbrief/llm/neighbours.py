"""Nearest neighbours by inner product, from one-bit codes (see :mod:`fieldbrief.llm.bit_codes`).

Query blocks are compared with code blocks in two passes. The first selects each query's top
candidates, whose exact scores set its score threshold (the ``bar`` column). The second selects all
vectors whose upper error bound reaches that threshold. Only candidates are fetched and scored
exactly.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fieldbrief.llm.arrays import to_list_array, lengths_to_offsets
from fieldbrief.llm.bit_codes import BitQuantizer, codes_to_words, normalize_vectors
from fieldbrief.operators.skew import broadcast_if_small
from fieldbrief.session import get_parallelism
from fieldbrief.sources.store import materialized

BLOCK_BYTES = 1 << 23

# Number of vectors scored per requested neighbour to set a query's score threshold.
_CANDIDATES_PER_NEIGHBOUR = 4
_ESTIMATE_BATCH_SIZE = 1 << 16
_TILE_KEYS = ["length", "query_block", "index_block"]
_QUERY_COLUMNS = [*_TILE_KEYS, "id", "vector"]


@dataclass(frozen=True)
class QuantizedIndex:
    """A vector index whose ``entries`` hold ``id``, ``length``, ``vector``, ``digest`` and code."""

    entries: DataFrame
    centroids: DataFrame
    min_bits: int
    seed: int


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_bits: int = 256,
    seed: int = 0,
) -> QuantizedIndex:
    """Quantize each vector relative to the centroid for its length, and materialize the index.

    A code has one bit per dimension, but at least ``min_bits``; more bits tighten the bounds. Rows
    with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Other
    columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizer = None
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                if quantizer is None or quantizer.dimensions != length:
                    quantizer = BitQuantizer(length, min_bits, seed)
                rows = batch.filter(pa.array(lengths == length))
                residuals = _to_matrix(rows["vector"]) - _to_matrix(
                    rows["centroid"][:1]
                )
                codes, scales, errors = quantizer.encode(residuals)
                packed_codes = pa.array([code.tobytes() for code in codes], pa.binary())
                passthrough = rows.drop_columns("centroid")
                column_names = [*passthrough.schema.names, "code", "scale", "error"]
                yield pa.record_batch(
                    [*passthrough.columns, packed_codes, scales, errors], column_names
                )

    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    means = (
        valid_vectors.select("length", F.posexplode("vector"))
        .groupBy("length", "pos")
        .avg("col")
    )
    centroid = F.sort_array(F.collect_list(F.struct("pos", "avg(col)")))["avg(col)"]
    centroids = means.groupBy("length").agg(centroid.alias("centroid"))
    centroids = broadcast_if_small(materialized(centroids))
    entries = _deduplicate_by_id(valid_vectors).withColumn(
        "digest", F.xxhash64("vector")
    )
    entries = entries.join(centroids, "length")
    schema = f"{entries.drop('centroid').schema.toDDL()}, code binary, scale double, error double"
    return QuantizedIndex(
        materialized(entries.mapInArrow(encode_batches, schema)),
        centroids,
        min_bits,
        seed,
    )


def find_nearest_neighbours(
    index: QuantizedIndex,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    confidence: float = 3.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` largest inner products.

    A query is compared with vectors of the same length. Scores are exact, in double precision, and
    ties go to the smaller id. A query never matches its own id, and gets fewer than ``k`` rows if
    the index has too few vectors. Queries that :func:`build_index` would drop produce no rows. A
    neighbour is missed only if its estimate is off by more than ``confidence`` standard errors.

    Queries and index are hash-partitioned by id into blocks of about ``block_bytes`` of vectors.
    Only the first ``k + 1`` duplicates of a vector are searched, since no others can appear in the
    results.
    """
    valid_queries = materialized(
        _deduplicate_by_id(_filter_valid_vectors(queries, id_col, vector_col))
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("digest", "code", "scale").orderBy("id")
    )
    codes = index.entries.drop("vector").withColumn("copy_no", duplicate_rank)
    codes = materialized(
        codes.filter(F.col("copy_no") <= k + 1).drop("digest", "copy_no")
    )

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        row_bytes = 4 * F.col("length") + index.min_bits
        num_blocks = F.ceil(F.count("*") * row_bytes / block_bytes).cast("int")
        return df.groupBy("length").agg(num_blocks.alias(f"{side}_blocks"))

    grid = materialized(
        count_blocks(valid_queries, "query").join(
            count_blocks(codes, "index"), "length"
        )
    )
    search = _NeighbourSearch(
        index, valid_queries, codes, broadcast_if_small(grid), k, confidence
    )
    initial_candidates = materialized(search.promising())
    initial_top_k = materialized(search.best(search.rerank(initial_candidates)))
    thresholds = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    scored = search.rerank(materialized(search.contenders(thresholds)))
    return search.best(scored.unionByName(initial_top_k.drop("rank")).distinct())


@dataclass(frozen=True)
class _NeighbourSearch:
    """The stages of a nearest-neighbour search.

    In a candidates DataFrame, ``picked`` lists the ids selected for a query from one index block.
    ``fresh`` lists those that no earlier query in the tile selected, so that each vector is fetched
    once per tile.
    """

    index: QuantizedIndex
    queries: DataFrame
    codes: DataFrame
    grid: DataFrame
    k: int
    confidence: float

    def promising(self) -> DataFrame:
        """Return each query's top candidates by upper bound, split evenly across index blocks."""
        num_candidates = _CANDIDATES_PER_NEIGHBOUR * self.k + 1

        def select_top(upper_bounds: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
            per_block = math.ceil(num_candidates / batch["index_blocks"][0].as_py())
            mask = np.zeros(upper_bounds.shape, bool)
            count = min(per_block, upper_bounds.shape[1])
            np.put_along_axis(
                mask, np.argpartition(upper_bounds, -count)[:, -count:], True, axis=1
            )
            return mask

        return self._scan(self.queries, select_top)

    def contenders(self, thresholds: DataFrame) -> DataFrame:
        """Return candidates whose upper bound reaches the query's threshold, or all without one."""
        products = F.zip_with("vector", "centroid", lambda x, y: x * y)
        centroid_score = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        queries = self.queries.join(thresholds, "id", "left").join(
            self.index.centroids, "length"
        )
        residual_threshold = F.coalesce(F.col("bar") - centroid_score, F.lit(-math.inf))
        queries = queries.withColumn("bar", residual_threshold).drop("centroid")
        return self._scan(
            queries,
            lambda upper_bounds, batch: upper_bounds
            >= batch["bar"].to_numpy()[:, None],
        )

    def rerank(self, candidates: DataFrame) -> DataFrame:
        """Return the exact scores of each query's top ``k`` candidates from each block."""
        k = self.k
        ids_to_fetch = candidates.select(*_TILE_KEYS, F.explode("fresh").alias("id"))
        candidate_vectors = self.index.entries.select("id", "vector").join(
            ids_to_fetch, "id"
        )
        tiles = _group_by_tile(candidates.drop("fresh")).cogroup(
            _group_by_tile(candidate_vectors)
        )
        schema = "query_id long, vec_id long, score double"
        return tiles.applyInArrow(
            lambda left, right: _exact_top_k(left, right, k), schema
        )

    def best(self, scored: DataFrame) -> DataFrame:
        """Return each query's ``k`` highest scores, ranked."""
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = scored.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= self.k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _scan(self, queries: DataFrame, select_fn: Callable) -> DataFrame:
        """Return the candidates that ``select_fn`` selects from upper bounds on residual scores."""
        min_bits = self.index.min_bits
        seed = self.index.seed
        confidence = self.confidence

        def scan_tile(
            tile_key: tuple, query_table: pa.Table, code_table: pa.Table
        ) -> pa.Table:
            quantizer = BitQuantizer(tile_key[0].as_py(), min_bits, seed)
            return _select_candidates(
                query_table if len(code_table) else query_table[:0],
                code_table,
                quantizer,
                confidence,
                select_fn,
            )

        tiled_queries = self._dealt(queries, "query", "index")
        tiled_codes = self._dealt(self.codes, "index", "query")
        schema = f"{tiled_queries.select(_QUERY_COLUMNS).schema.toDDL()}, picked array<long>, fresh array<long>"
        candidates = (
            _group_by_tile(tiled_queries)
            .cogroup(_group_by_tile(tiled_codes))
            .applyInArrow(scan_tile, schema)
        )
        return candidates.filter(F.size("picked") > 0)

    def _dealt(self, df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to one block of ``side`` and replicate it per block of ``other_side``."""
        block = F.pmod(F.xxhash64("id"), F.col(f"{side}_blocks")).cast("int")
        other_block = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1))
        return df.join(self.grid, "length").select(
            "*", block.alias(f"{side}_block"), other_block.alias(f"{other_side}_block")
        )


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Group by tile, repartitioning over all cores because cost scales with pairs, not bytes."""
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    df = df.toDF(*df.columns)
    return df.repartition(get_parallelism(df.sparkSession), *_TILE_KEYS).groupBy(
        _TILE_KEYS
    )


def _select_candidates(
    query_table: pa.Table,
    code_table: pa.Table,
    quantizer: BitQuantizer,
    confidence: float,
    select_fn: Callable,
) -> pa.Table:
    ids = code_table["id"].to_numpy()
    scales = code_table["scale"].to_numpy()
    codes = np.frombuffer(b"".join(code_table["code"].to_pylist()), np.uint8)
    words = codes_to_words(codes.reshape(-1, quantizer.bits // 8))
    margins = confidence * code_table["error"].to_numpy()
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for batch in (
        query_table.to_batches(_ESTIMATE_BATCH_SIZE // (len(ids) + 1) + 1)
        if len(query_table)
        else ()
    ):
        unit_vectors, norms = normalize_vectors(_to_matrix(batch["vector"]))
        upper_bounds = (
            quantizer.estimate(unit_vectors, words, scales) + margins
        ) * norms[:, None]
        mask = select_fn(upper_bounds, batch)
        results.append((mask.sum(axis=1), ids[np.nonzero(mask)[1]]))
    counts, candidate_ids = map(np.concatenate, zip(*results))
    offsets = lengths_to_offsets(counts)
    first_seen = np.flatnonzero(~pd.Index(candidate_ids).duplicated())
    id_lists = [
        to_list_array(candidate_ids, offsets),
        to_list_array(candidate_ids[first_seen], first_seen.searchsorted(offsets)),
    ]
    return pa.table(
        [*query_table.select(_QUERY_COLUMNS).columns, *id_lists],
        [*_QUERY_COLUMNS, "picked", "fresh"],
    )


def _exact_top_k(query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
    vector_table = vector_table.sort_by("id")
    candidate_lists = query_table["picked"].combine_chunks()
    ids = vector_table["id"].to_numpy()
    vectors = _to_matrix(vector_table["vector"].combine_chunks())
    query_ids = query_table["id"].to_numpy()
    results = []
    for query_id, query, candidate_ids in zip(
        query_ids, _to_matrix(query_table["vector"].combine_chunks()), candidate_lists
    ):
        positions = ids.searchsorted(np.sort(candidate_ids.values.to_numpy()))
        positions = positions[ids[positions] != query_id]
        scores = (vectors[positions] * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        results.append((ids[positions[top_k]], scores[top_k]))
    query_ids = query_ids.repeat([len(scores) for _, scores in results])
    return pa.table(
        [query_ids, *map(np.concatenate, zip(*results))],
        ["query_id", "vec_id", "score"],
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return ``id``, ``vector`` and ``length`` of rows with an id and a finite, non-zero vector."""
    df = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    max_abs = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    has_no_nulls = ~F.exists("vector", lambda component: component.isNull())
    df = df.filter(
        F.col("id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )
    return df.withColumn("length", F.size("vector"))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    first = F.min(F.struct("vector", "length")).alias("first")
    return df.groupBy("id").agg(first).select("id", "first.*")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
