"""Score documents with count-based language models that may be far too large to broadcast.

A model splits a text into items, such as words or bytes in context, and the text's score is the sum
of their log probabilities. The most frequent items, up to a fixed limit, are looked up in a
broadcast table during the scan, since they would otherwise skew the join that scores the remaining
items. The texts themselves are never shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.llm.arrays import to_list_array, to_struct_array, row_sums
from fieldbrief.llm.blocks import BroadcastModel, map_text_blocks, map_texts
from fieldbrief.llm.frames import with_row_id, pack_rows, unpack_columns, expand_struct
from fieldbrief.sources.store import materialized

MAX_BROADCAST_ITEMS = 1 << 19
_MAX_BROADCAST_ITEM_BYTES = 40
_BLOCK_BYTES = 1 << 21
_COUNT_BUCKET_RATIO = 1.05

# Returns the flattened items of a block of texts and the offsets of each text's items.
ItemExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class CountModel:
    """Count-based language model.

    ``seen`` holds ``(item, count, log10)`` for the training items, and ``unseen`` adds a ``log10``
    column to a DataFrame of out-of-vocabulary items.
    """

    cut: ItemExtractor
    seen: DataFrame
    unseen: Callable[[DataFrame], DataFrame]
    training_items: int


def count_items(
    docs: DataFrame, text_col: str, extractor: ItemExtractor, item_type: str
) -> DataFrame:
    """Return ``(item, count)`` over all texts, aggregating by block and task before the shuffle."""

    def count_block(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            pc.value_counts(extractor(texts)[0]).flatten(), ["item", "count"]
        )

    partial_counts = map_text_blocks(
        docs, text_col, count_block, f"item {item_type}, count long", _BLOCK_BYTES
    )
    return materialized(
        partial_counts.groupBy("item").agg(F.sum("count").alias("count"))
    )


def score_texts(
    docs: DataFrame,
    models: Mapping[str, CountModel],
    text_col: str = "text",
    max_broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Replace the text column with a ``(n_items, n_seen, log10)`` struct named after each model.

    Null texts are scored as empty strings. Rows are scored independently and need no id, so
    duplicate rows are preserved. Other columns are kept unless they share a model's name.
    ``max_broadcast_items`` does not affect the result.
    """
    scanned = expand_struct(
        pack_rows(docs, text_col),
        _score_frequent_items(docs, models, max_broadcast_items),
    )
    row_without_text = F.col("row").withField(text_col, F.lit(""))
    scanned = with_row_id(scanned.select(row_without_text.alias("row"), *models))

    scored = scanned
    for name, model in models.items():
        partial_score = F.col(name)
        rare_items = scanned.select(
            "number", F.explode(partial_score["rare"]).alias("item")
        )
        total_score = F.struct(
            partial_score["n_items"].alias("n_items"),
            (partial_score["n_items"] - F.coalesce("n_unseen", F.lit(0))).alias(
                "n_seen"
            ),
            (partial_score["log10"] + F.coalesce("rare_log10", F.lit(0.0))).alias(
                "log10"
            ),
        )
        scored = scored.join(_score_rare_items(rare_items, model), "number", "left")
        scored = scored.withColumn(name, total_score).drop("n_unseen", "rare_log10")
    return scored.select(*unpack_columns(docs.drop(text_col, *models)), *models)


def _score_frequent_items(
    docs: DataFrame, models: Mapping[str, CountModel], max_items: int
) -> Column:
    """Return each model's item count, log10 sum over frequent items, and remaining rare items."""
    extractors = {name: model.cut for name, model in models.items()}
    tables = {
        name: _collect_frequent_items(model.seen, max_items)
        for name, model in models.items()
    }
    broadcast = BroadcastModel(docs.sparkSession, tables)

    def score_block(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **{
                name: _lookup_frequent_items(*extract(texts), broadcast.value[name])
                for name, extract in extractors.items()
            }
        )

    def field_ddl(name: str) -> str:
        item_type = dict(models[name].seen.dtypes)["item"]
        return f"`{name}` struct<n_items long, log10 double, rare array<{item_type}>>"

    return map_texts(
        "text", score_block, ", ".join(map(field_ddl, models)), _BLOCK_BYTES
    )


def _collect_frequent_items(seen: DataFrame, max_items: int) -> pa.Table:
    """Collect ``(item, log10)`` from the highest count buckets that fit within ``max_items``."""
    count_bucket = F.floor(F.log(_COUNT_BUCKET_RATIO, "count"))
    short_items = seen.filter(
        F.octet_length(F.col("item").cast("string")) <= _MAX_BROADCAST_ITEM_BYTES
    )
    running_total, cutoff = 0, -1
    for bucket, size in sorted(
        short_items.groupBy(count_bucket).count().collect(), reverse=True
    ):
        running_total += size
        if running_total > max_items:
            cutoff = bucket
            break
    return (
        short_items.filter(count_bucket > cutoff)
        .select("item", "log10")
        .toArrow()
        .combine_chunks()
    )


def _lookup_frequent_items(
    items: pa.Array, offsets: np.ndarray, frequent: pa.Table
) -> pa.StructArray:
    indices = pc.index_in(items, frequent["item"]).fill_null(len(frequent)).to_numpy()
    rare_positions = np.flatnonzero(indices == len(frequent))
    return to_struct_array(
        n_items=np.diff(offsets),
        log10=row_sums(np.append(frequent["log10"].to_numpy(), 0.0)[indices], offsets),
        rare=to_list_array(
            items.take(rare_positions), rare_positions.searchsorted(offsets)
        ),
    )


def _score_rare_items(rare_items: DataFrame, model: CountModel) -> DataFrame:
    """Return each row's log10 sum over its rare items and the number unseen in training."""
    seen_scores = model.seen.select("item", "log10")
    matched = rare_items.join(seen_scores, "item", "left").groupBy("number")
    matched = materialized(
        matched.agg(
            F.sum("log10").alias("log10"),
            F.collect_list(F.when(F.col("log10").isNull(), F.col("item"))).alias(
                "unseen"
            ),
        )
    )
    unseen_scores = model.unseen(
        matched.select("number", F.explode("unseen").alias("item"))
    )
    partial_scores = matched.select("number", "log10", F.lit(0).alias("new"))
    partial_scores = partial_scores.union(
        unseen_scores.select("number", "log10", F.lit(1))
    )
    return partial_scores.groupBy("number").agg(
        F.sum("log10").alias("rare_log10"), F.sum("new").alias("n_unseen")
    )
