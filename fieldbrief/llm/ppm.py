"""Byte-level prediction by partial matching (PPM) with escape method D, full and update exclusion.

Each byte is coded in the longest context in which it was observed. In a context with total count
``T`` and ``D`` distinct symbols, a symbol with count ``c`` has probability ``(2c - 1) / 2T``, and
the escape to the next shorter context has probability ``D / 2T``. After an escape, the symbols of
the longer context are excluded (full exclusion). A shorter context counts a symbol once per longer
context that escaped to it (update exclusion). An escape from the empty context falls back to a
uniform distribution over the remaining symbols.

The context trie is stored as an edge table. Each edge packs its context bytes and the next symbol
into one integer path. The symbols of a longer context are a subset of those of the shorter one, so
exclusion reduces to one normalization factor per context, which is included in its escape edge.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief.llm.scoring import CountModel, count_items
from fieldbrief.llm.words import SPACE_BYTE, split_on_whitespace
from fieldbrief.sources.store import materialized

MAX_ORDER = 5

# The alphabet is all bytes plus a boundary symbol, which left-pads and terminates each text.
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257
_ESCAPE_SYMBOL = 257
_SYMBOL_BITS = 9

# Contexts of up to one byte have at most 258 * 258 edges, which is few enough to broadcast.
_SHALLOW_DEPTH = 1


def fit_ppm_model(
    docs: DataFrame, text_col: str = "text", order: int = 4
) -> CountModel:
    """Fit a PPM model on all texts, using contexts of up to ``order`` bytes.

    Each text is encoded as its ASCII-lowercased words, each followed by one space, and then the
    boundary symbol. Null texts are treated as empty, and duplicate rows are counted every time.
    With no training texts, every symbol has probability 1/257.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    extract_ngrams = partial(_extract_packed_ngrams, order=order)
    counts = count_items(docs, text_col, extract_ngrams, "long")
    trie = materialized(_add_edge_probabilities(_count_edges(counts, order)))
    max_order_edges = trie.filter(
        (F.col("depth") == order) & F.col("count").isNotNull()
    )
    return CountModel(
        cut=extract_ngrams,
        seen=max_order_edges.select(F.col("path").alias("item"), "count", "log10"),
        unseen=partial(_score_with_backoff, trie=trie, order=order),
        training_items=counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0],
    )


def _extract_packed_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each symbol with its ``order`` preceding symbols; return the n-grams and text offsets."""
    words = split_on_whitespace(texts)
    keep_mask = words.data != SPACE_BYTE
    keep_mask[words.ends] = True
    text_ends = np.append(0, np.cumsum(words.ends - words.starts + 1))[words.bounds]
    symbols = np.insert(
        words.data[keep_mask].astype(np.uint16), text_ends[1:], BOUNDARY_SYMBOL
    )
    offsets = text_ends + np.arange(len(text_ends))

    lagged_symbols = [symbols]
    for _ in range(order):
        lagged_symbols.append(np.roll(lagged_symbols[-1], 1))
        lagged_symbols[-1][offsets[:-1]] = BOUNDARY_SYMBOL
    paths = np.zeros(len(symbols), np.int64)
    for column in reversed(lagged_symbols):
        paths <<= _SYMBOL_BITS
        paths |= column
    return pa.array(paths), offsets


def _count_edges(counts: DataFrame, order: int) -> DataFrame:
    """Return ``(depth, path, count)`` edges for every context length."""
    suffixes = counts.select(
        F.explode(F.sequence(F.lit(1), F.lit(order))).alias("depth"), "item"
    )
    suffixes = suffixes.select(
        "depth", _last("item", F.col("depth") + 1).alias("path")
    ).distinct()
    lower_order_groups = suffixes.groupBy(
        (F.col("depth") - 1).alias("depth"), _last("path", F.col("depth")).alias("path")
    )
    return lower_order_groups.count().union(
        counts.select(F.lit(order), "item", "count")
    )


def _add_edge_probabilities(edges: DataFrame) -> DataFrame:
    """Add a ``log10`` probability to each edge, and an escape edge with a null count per context.

    Each window partition is limited to the children of one shorter context, so it holds at most
    257 * 257 edges.
    """
    depth, count = F.col("depth"), F.col("count")
    edges = edges.withColumns(
        {
            "context": F.shiftright("path", _SYMBOL_BITS),
            "symbol": _last("path", F.lit(1)),
        }
    ).withColumn("shorter", _last("context", F.greatest(depth - 1, F.lit(0))))
    partition_keys = ["depth", "shorter"]
    edges = edges.repartition(*partition_keys).withColumn(
        "weight_below",
        2 * F.count("*").over(Window.partitionBy(*partition_keys, "symbol")) - 1,
    )
    context_window = Window.partitionBy(*partition_keys, "context")
    total_weight = 2 * F.sum(count).over(context_window)
    n_symbols = F.count("*").over(context_window)
    lower_order_weight = 2 * F.count("*").over(Window.partitionBy(*partition_keys))
    excluded_mass = F.when(depth == 0, n_symbols / ALPHABET_SIZE).otherwise(
        F.sum("weight_below").over(context_window) / lower_order_weight
    )
    weighted_edges = edges.select(
        "depth",
        "path",
        "count",
        F.log10((2 * count - 1) / total_weight).alias("log10"),
        F.log10(F.try_divide(n_symbols / total_weight, 1 - excluded_mass)).alias(
            "escape_log10"
        ),
        (F.col("symbol") == F.min("symbol").over(context_window)).alias("first"),
    )
    is_escape = F.col("escape")
    escape_flags = F.when(F.col("first"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return weighted_edges.withColumn("escape", F.explode(escape_flags)).select(
        "depth",
        F.when(is_escape, _escape_path("path")).otherwise(F.col("path")).alias("path"),
        F.when(~is_escape, count).alias("count"),
        F.when(is_escape, F.col("escape_log10"))
        .otherwise(F.col("log10"))
        .alias("log10"),
    )


def _score_with_backoff(items: DataFrame, trie: DataFrame, order: int) -> DataFrame:
    """Add ``log10`` to items whose symbol was not observed in their full context.

    The score is the symbol's log probability in the longest context that contains it, plus the
    escape log probabilities of all longer known contexts.
    """
    depth, is_escape = F.col("depth"), F.col("escape")
    suffix = _last("item", depth + 1)
    lookups = (
        items.select("item")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .withColumn("escape", F.explode(F.lit([False, True])))
        .withColumn("path", F.when(is_escape, _escape_path(suffix)).otherwise(suffix))
    )
    is_shallow = depth <= _SHALLOW_DEPTH
    join_keys = ["depth", "path"]
    matched_edges = lookups.filter(is_shallow).join(
        F.broadcast(trie.filter(is_shallow)), join_keys
    )
    matched_edges = matched_edges.union(
        lookups.filter(~is_shallow).join(trie.filter(~is_shallow), join_keys)
    )

    levels = range(order + 1)
    scores_by_depth = matched_edges.groupBy("item").agg(
        *(
            F.max(F.when((depth == d) & ~is_escape, F.col("log10"))).alias(f"own{d}")
            for d in levels
        ),
        *(
            F.max(F.when((depth == d) & is_escape, F.col("log10"))).alias(f"escape{d}")
            for d in levels
        ),
    )
    log_prob = -F.log10(F.lit(ALPHABET_SIZE))
    for level in levels:
        log_prob = F.coalesce(
            f"own{level}", F.coalesce(f"escape{level}", F.lit(0.0)) + log_prob
        )
    return items.join(scores_by_depth, "item", "left").select(
        *items.columns, log_prob.alias("log10")
    )


def _last(path: Column | str, n_symbols: Column) -> Column:
    """Return the last ``n_symbols`` symbols of a packed path."""
    return F.pmod(
        path,
        F.call_function("shiftleft", F.lit(1).cast("long"), n_symbols * _SYMBOL_BITS),
    )


def _escape_path(path: Column | str) -> Column:
    """Return the packed path of the escape edge for the same context."""
    return F.shiftleft(F.shiftright(path, _SYMBOL_BITS), _SYMBOL_BITS) + _ESCAPE_SYMBOL
