"""Build a prefix trie over conversations, merging shared leading turns into common nodes.

A trainer that traverses the trie computes each shared prefix only once. Identical conversations are
first deduplicated into one sequence, with their count as its weight and their ids as its end list.
Sequences that are not a proper prefix of another are the leaves. Node metrics are then aggregated
over the weighted prefixes of the sequences.

Texts are read once and never shuffled. Each prefix is identified by a cumulative 128-bit hash of
its turns, with a new random key per trie, so two prefixes collide with probability 2**-128 for any
input. No task has to collect a whole conversation or all members or children of a node.
"""

import hashlib
import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fieldbrief.operators.skew import MAX_GROUP_ROWS, has_skewed_group, number_rows
from fieldbrief.sources.store import materialized

# A node is keyed by its smallest member id and its depth.
NODE_KEYS = ["conv_id", "depth"]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IDS_PER_PART = 4_096

_PREFIX_HASH_COLUMNS = ["prefix_high", "prefix_low"]
_PARENT_HASH_COLUMNS = ["parent_high", "parent_low"]
_STEP_HASH_COLUMNS = ["step_high", "step_low"]
_SEGMENT_KEYS = ["conv_id", "stretch"]
_SIBLING_SALT_BUCKETS = 1_024
_DIGESTS_PER_BATCH = 10_000
_DIGEST_SCHEMA = pa.struct(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)


@dataclass(frozen=True)
class PrefixTrie:
    """The tables of a prefix trie. A node's *members* are the conversations that share its prefix.

    ``nodes`` has one row per distinct prefix of ``depth`` turns, starting with the root at depth 0:

    - ``conv_id``: the smallest member id, and ``turn``: that member's turn number at this node;
    - ``parent_conv_id``: with ``depth - 1``, the key of the parent; null for the root;
    - ``n_convs``, ``n_children`` and ``n_leaves``: counts of members, children and subtree leaves;
    - ``n_tokens``: the tokens in its last turn, and ``saved_tokens``: the tokens saved in its
      subtree by computing each node once instead of ``n_convs`` times.

    ``ends`` lists the sorted ``conv_ids`` that end at each node, in chunks of at most
    ``IDS_PER_PART`` numbered by ``part``. ``sequences`` has the terminal nodes, with the number of
    conversations ending there as ``weight``, and ``is_leaf``. Training on only the leaves covers
    every turn of every conversation.

    ``losses`` holds the loss weights for those turns. Each non-root node is scored once, as the
    ``turn`` at its ``depth`` in the smallest leaf ``conv_id`` of its subtree, with its member count
    as ``weight``. A leaf's other turns serve only as context. The weighted loss equals the loss
    over all conversations.
    """

    nodes: DataFrame
    ends: DataFrame
    sequences: DataFrame
    losses: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    n_tokens: Column | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> PrefixTrie:
    """Build a trie from ``turns``, which has an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_ids`` may list additional conversations; those without turns end at the root.
    ``n_tokens`` computes a turn's token count from its role and text, and defaults to a word count.
    Conversations longer than ``max_group_rows`` turns are processed in segments of that size.

    A null role or text is treated as empty, and texts may have any length. A null ``turn`` sorts
    first. Ties on ``turn`` are broken by role and then by text digest, so identical conversations
    always sort the same way. A duplicate row counts as another turn. Rows with a null ``conv_id``
    and all other columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    paths = materialized(
        _build_paths(turns.where("conv_id IS NOT NULL"), n_tokens, max_group_rows)
    )
    end_lists = materialized(_group_identical_conversations(paths, conv_ids))
    sequences = materialized(
        end_lists.groupBy(*_PREFIX_HASH_COLUMNS, "depth").agg(
            F.min(F.col("conv_ids")[0]).alias("conv_id"),
            F.sum(F.size("conv_ids")).alias("weight"),
            F.min("tokens_through").alias("all_tokens"),
        )
    )

    base_nodes = materialized(
        _expand_prefixes(paths, sequences, max_group_rows)
        .groupBy(*_PREFIX_HASH_COLUMNS, *_PARENT_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.min("n_tokens").alias("n_tokens"))
    )
    # Salt the parent key to avoid skew when a node has many children.
    salted_child_counts = (
        base_nodes.dropna().groupBy(*_PARENT_HASH_COLUMNS, _salt()).count()
    )
    proper_prefixes = salted_child_counts.toDF(*_PREFIX_HASH_COLUMNS, "salt", "count")
    leaves = sequences.join(proper_prefixes, _PREFIX_HASH_COLUMNS, "anti")
    annotated_sequences = materialized(
        _annotate_sequences(sequences, leaves, base_nodes)
    )

    child_counts = proper_prefixes.groupBy(_PREFIX_HASH_COLUMNS).agg(
        F.sum("count").alias("n_children")
    )
    parents = proper_prefixes.join(base_nodes, _PREFIX_HASH_COLUMNS).select(
        *_PREFIX_HASH_COLUMNS, "salt", "conv_id"
    )
    prefixes = _expand_prefixes(paths, annotated_sequences, max_group_rows)
    nodes = (
        _aggregate_prefixes(prefixes)
        .join(child_counts, _PREFIX_HASH_COLUMNS, "left")
        .select("*", _salt())
        .join(
            parents.toDF(*_PARENT_HASH_COLUMNS, "salt", "parent_conv_id"),
            [*_PARENT_HASH_COLUMNS, "salt"],
            "left",
        )
        .fillna(0, "n_children")
    )
    metric_cols = [
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "n_tokens",
        "turn",
    ]
    node_ids = base_nodes.select(*_PREFIX_HASH_COLUMNS, "conv_id")
    return PrefixTrie(
        nodes.select(*NODE_KEYS, "parent_conv_id", *metric_cols),
        end_lists.join(node_ids, _PREFIX_HASH_COLUMNS).select(
            *NODE_KEYS, "part", "conv_ids"
        ),
        annotated_sequences.drop("conv_id")
        .join(node_ids, _PREFIX_HASH_COLUMNS)
        .select(*NODE_KEYS, "weight", "is_leaf"),
        _aggregate_losses(prefixes),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to the nodes: the SHA-256 of each end list as comma-separated decimal ids.

    SHA-256 must be computed sequentially, so a single task streams all parts of a list through the
    hash, holding one batch in memory at a time.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, node_parts in groupby(parts, lambda part: part[:2]):
            digest = hashlib.sha256()
            for index, (*_, joined_ids) in enumerate(node_parts):
                digest.update(f"{',' if index else ''}{joined_ids}".encode())
            yield *node_key, digest.hexdigest()

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _DIGEST_SCHEMA))

    digests = (
        trie.ends.repartition(*NODE_KEYS)
        .sortWithinPartitions(*NODE_KEYS, "part")
        .select(
            *NODE_KEYS,
            F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("listed"),
        )
        .mapInArrow(iter_digest_batches, from_arrow_type(_DIGEST_SCHEMA))
    )
    return trie.nodes.join(digests, NODE_KEYS, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _build_paths(
    turns: DataFrame, n_tokens: Column | None, max_group_rows: int
) -> DataFrame:
    """Compute each turn's ``depth``, parent and prefix hashes, and cumulative token count."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    n_tokens = (
        F.regexp_count(text, F.lit(WORD_PATTERN)) if n_tokens is None else n_tokens
    )
    steps = materialized(
        turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            role.alias("role"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.coalesce(n_tokens, F.lit(0)).cast("long").alias("n_tokens"),
        )
    )
    is_skewed = has_skewed_group(steps, ["conv_id"], max_group_rows)
    order = ["turn", "role", "digest"]
    steps = number_rows(steps, ["conv_id"], order, "depth", split_groups=is_skewed)

    hash_input = F.concat_ws(
        ":", F.lit(secrets.token_hex(16)), "depth", F.hex("digest"), "role"
    )
    steps = steps.withColumn("hash", F.sha2(hash_input, 256)).selectExpr(
        "conv_id",
        "turn",
        "n_tokens",
        "bigint(depth) AS depth",
        f"(depth - 1) div {max_group_rows:d} AS stretch",
        "bigint(conv(substr(hash, 1, 16), 16, -10)) AS step_high",
        "bigint(conv(substr(hash, 17, 16), 16, -10)) AS step_low",
    )
    paths = steps.withColumns(
        _running_totals(_cumulative_window(_SEGMENT_KEYS, "depth"))
    )
    if is_skewed:
        paths = _add_segment_offsets(paths, steps)
    parent_hashes = (
        F.col(prefix).bitwiseXOR(F.col(step)).alias(name)
        for prefix, step, name in zip(
            _PREFIX_HASH_COLUMNS, _STEP_HASH_COLUMNS, _PARENT_HASH_COLUMNS
        )
    )
    return paths.select(
        *_SEGMENT_KEYS,
        "depth",
        "turn",
        "n_tokens",
        "tokens_through",
        *_PREFIX_HASH_COLUMNS,
        *parent_hashes,
    )


def _cumulative_window(keys: list[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _running_totals(window: WindowSpec) -> dict[str, Column]:
    totals = {
        name: F.bit_xor(step).over(window)
        for name, step in zip(_PREFIX_HASH_COLUMNS, _STEP_HASH_COLUMNS)
    }
    return {**totals, "tokens_through": F.sum("n_tokens").over(window)}


def _add_segment_offsets(paths: DataFrame, steps: DataFrame) -> DataFrame:
    """Offset each segment's running totals by the totals of all preceding segments."""
    segment_aggs = [
        *(F.bit_xor(step).alias(step) for step in _STEP_HASH_COLUMNS),
        F.sum("n_tokens").alias("n_tokens"),
    ]
    totals = _running_totals(_cumulative_window(["conv_id"], "stretch"))
    preceding_totals = F.struct(
        *(total.alias(name) for name, total in totals.items())
    ).alias("before")
    offsets = steps.groupBy(_SEGMENT_KEYS).agg(*segment_aggs)
    offsets = offsets.select(
        "conv_id", (F.col("stretch") + 1).alias("stretch"), preceding_totals
    )
    return paths.join(offsets, _SEGMENT_KEYS, "left").withColumns(
        {
            **{
                name: F.expr(f"{name} ^ nvl(before.{name}, 0)")
                for name in _PREFIX_HASH_COLUMNS
            },
            "tokens_through": F.expr("tokens_through + nvl(before.tokens_through, 0)"),
        }
    )


def _with_root_defaults(df: DataFrame) -> DataFrame:
    zero_cols = ["depth", "n_tokens", "tokens_through", *_PREFIX_HASH_COLUMNS]
    return df.withColumns(dict.fromkeys(zero_cols, F.lit(0).cast("long")))


def _group_identical_conversations(
    paths: DataFrame, conv_ids: DataFrame | None
) -> DataFrame:
    """Collect the ids of identical conversations, split into parts by id range."""
    if conv_ids is not None:
        roots = _with_root_defaults(conv_ids.select("conv_id").dropna())
        paths = paths.unionByName(roots, allowMissingColumns=True)
    sequence_keys = [*_PREFIX_HASH_COLUMNS, "depth"]
    return (
        paths.groupBy("conv_id")
        .agg(
            *(
                F.max_by(name, "depth").alias(name)
                for name in [*sequence_keys, "tokens_through"]
            )
        )
        .groupBy(
            *sequence_keys,
            F.shiftright("conv_id", IDS_PER_PART.bit_length() - 1).alias("part"),
        )
        .agg(
            F.sort_array(F.collect_list("conv_id")).alias("conv_ids"),
            F.min("tokens_through").alias("tokens_through"),
        )
    )


def _expand_prefixes(
    paths: DataFrame, sequences: DataFrame, max_group_rows: int
) -> DataFrame:
    """Expand each sequence to one row per prefix, including the empty one, keeping other columns."""
    sequence_attrs = sequences.drop(*_PREFIX_HASH_COLUMNS)
    segment = F.expr(f"explode(sequence(0, depth div {max_group_rows:d}))")
    non_root_prefixes = paths.join(
        sequence_attrs.withColumn("stretch", segment).drop("depth"), _SEGMENT_KEYS
    )
    return non_root_prefixes.unionByName(
        _with_root_defaults(sequence_attrs), allowMissingColumns=True
    )


def _annotate_sequences(
    sequences: DataFrame, leaves: DataFrame, base_nodes: DataFrame
) -> DataFrame:
    """Add ``is_leaf`` and ``own_tokens``, the token total of nodes keyed by the sequence's id."""
    token_totals = base_nodes.groupBy("conv_id").agg(
        F.sum("n_tokens").alias("own_tokens")
    )
    return (
        sequences.join(
            leaves.select("conv_id", F.lit(True).alias("is_leaf")), "conv_id", "left"
        )
        .join(token_totals, "conv_id", "left")
        .fillna({"is_leaf": False, "own_tokens": 0})
    )


def _aggregate_prefixes(prefixes: DataFrame) -> DataFrame:
    """Aggregate each node's metrics over the weighted sequences that pass through it.

    Without prefix sharing, every member computes all its tokens from this node onward. With sharing,
    a node is computed only by the sequence whose id is in its key. Those nodes always form a suffix
    of that sequence, so it computes the lesser of its ``own_tokens`` and its remaining tokens.
    """
    remaining_tokens = F.expr("all_tokens - tokens_through + n_tokens")
    saved_tokens = F.col("weight") * remaining_tokens - F.least(
        "own_tokens", remaining_tokens
    )
    return prefixes.groupBy(_PREFIX_HASH_COLUMNS).agg(
        *(
            F.min(name).alias(name)
            for name in [*NODE_KEYS, *_PARENT_HASH_COLUMNS, "n_tokens"]
        ),
        F.min_by("turn", "conv_id").alias("turn"),
        F.sum("weight").alias("n_convs"),
        F.count_if("is_leaf").alias("n_leaves"),
        F.sum(saved_tokens).alias("saved_tokens"),
    )


def _aggregate_losses(prefixes: DataFrame) -> DataFrame:
    leaf_id = F.when(F.col("is_leaf"), F.col("conv_id"))
    node_groups = prefixes.where("depth > 0").groupBy(*_PREFIX_HASH_COLUMNS, "depth")
    return node_groups.agg(
        F.min(leaf_id).alias("conv_id"),
        F.min_by("turn", leaf_id).alias("turn"),
        F.sum("weight").alias("weight"),
    ).select(*NODE_KEYS, "turn", "weight")


def _salt() -> Column:
    return F.pmod(F.col(_PREFIX_HASH_COLUMNS[0]), F.lit(_SIBLING_SALT_BUCKETS)).alias(
        "salt"
    )
