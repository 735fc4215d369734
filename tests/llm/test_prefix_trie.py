"""Tests for the conversation prefix trie against an in-memory reference. All turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldbrief.llm.prefix_trie import (
    IDS_PER_PART,
    WORD_PATTERN,
    build_prefix_trie,
    with_end_digests,
)
from tests.compare import assert_rows_equal
from tests.llm.inputs import INTERNAL_COLUMN_NAMES

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def hash_conversation_ids(conv_ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(conv_ids))).encode()).hexdigest()


def group_conversations(rows: list[tuple], extra_ids=()) -> dict[int, tuple]:
    def sort_key(row: tuple) -> tuple:
        text_digest = hashlib.sha256((row[3] or "").encode()).digest()
        return row[1] is not None, row[1] or 0, row[2] or "", text_digest

    conversations = defaultdict(tuple, dict.fromkeys(extra_ids, ()))
    for conv_id, _, role, text in sorted(rows, key=sort_key):
        conversations[conv_id] += ((role or "", text or ""),)
    conversations.pop(None, None)
    return conversations


def build_reference_trie(rows: list[tuple], extra_ids=()) -> list[tuple]:
    conversations = group_conversations(rows, extra_ids)
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)

    def count_words(node: tuple) -> int:
        return len(re.findall(WORD_PATTERN, node[-1][1])) if node else 0

    child_counts = {
        node: sum(other[:-1] == node for other in ids_by_prefix if other)
        for node in ids_by_prefix
    }
    nodes = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        nodes.append(
            (
                min(ids),
                len(node),
                min(ids_by_prefix[node[:-1]]) if node else None,
                len(ids),
                child_counts[node],
                sum(child_counts[other] == 0 for other in subtree),
                sum(
                    (len(ids_by_prefix[other]) - 1) * count_words(other)
                    for other in subtree
                ),
                count_words(node),
                hash_conversation_ids(
                    conv_id for conv_id in ids if conversations[conv_id] == node
                ),
            )
        )
    return nodes


def generate_edge_case_turns() -> list[tuple]:
    """Generate turns with nulls, ties and duplicates, using few texts so that prefixes overlap."""
    rng = random.Random(11)
    texts = ["hi", "hi there\tyou", "", None, "a\xa0b \x0b c"]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 6 + [0, None]),
            rng.choice(["user"] * 6 + ["", None]),
            text,
        )
        for conv_id in [*range(-20, 130), None, 2**62]
        for turn, text in enumerate(rng.choices(texts, k=rng.randint(1, 5)))
    ]
    long_conv_rows = [
        (conv_id, turn, "user", f"step {turn}")
        for conv_id in (500, 501)
        for turn in range(21)
    ]
    return [
        *rows,
        *rows[::37],
        *long_conv_rows[:-1],
        (502, 0, "user", "word " * 200_000),
    ]


def test_small_trie_matches_expected_rows(spark):
    conversations = {
        7: ["be brief", "sow when?", "in April"],
        3: ["be brief", "sow when?"],
        5: ["be brief", "sow when?", "in April"],
        9: ["be brief", "how deep?"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in conversations
        for turn, text in enumerate(conversations[conv_id])
    ]
    trie = build_prefix_trie(spark.createDataFrame(rows, TURN_SCHEMA))
    assert_rows_equal(
        trie.nodes,
        [
            (3, 0, None, 4, 1, 2, 12, 0, None),
            (3, 1, 3, 4, 2, 2, 12, 2, 0),
            (3, 2, 3, 3, 1, 1, 6, 2, 1),
            (5, 3, 3, 2, 0, 1, 2, 2, 2),
            (9, 2, 3, 1, 0, 1, 0, 2, 1),
        ],
    )
    assert_rows_equal(
        trie.sequences, [(3, 2, 1, False), (5, 3, 2, True), (9, 2, 1, True)]
    )
    assert_rows_equal(trie.ends, [(3, 2, 0, [3]), (5, 3, 0, [5, 7]), (9, 2, 0, [9])])
    assert_rows_equal(
        trie.losses, [(5, 1, 0, 4), (5, 2, 1, 3), (5, 3, 2, 2), (9, 2, 1, 1)]
    )


@pytest.mark.parametrize("max_group_rows", [1_000, 4, 1])
def test_edge_cases_match_reference_trie_for_any_group_size(spark, max_group_rows):
    rows = generate_edge_case_turns()
    extra_ids = [-99, 3, 900, None]
    conflicting_columns = {
        name: F.lit("mine")
        for name in {*INTERNAL_COLUMN_NAMES, "depth", "digest"} - {"turn"}
    }
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(conflicting_columns)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in extra_ids], "conv_id long"
    )
    trie = build_prefix_trie(turns_df, conv_ids_df, max_group_rows=max_group_rows)
    assert_rows_equal(
        with_end_digests(trie).drop("turn"), build_reference_trie(rows, extra_ids)
    )

    conversations = group_conversations(rows)
    prefix_counts = Counter(
        turns[: i + 1] for turns in conversations.values() for i in range(len(turns))
    )
    losses = trie.losses.collect()
    assert sorted(
        (conversations[row.conv_id][: row.depth], row.weight) for row in losses
    ) == sorted(prefix_counts.items())
    leaves = trie.sequences.filter("is_leaf").collect()
    assert {row.conv_id for row in losses} == {row.conv_id for row in leaves}


def test_turn_order_and_role_text_boundary_distinguish_prefixes(spark):
    rows = [(1, 0, "a", "x"), (1, 1, "a", "y"), (2, 0, "a", "y"), (2, 1, "a", "x")]
    rows += [(3, 0, "ax", ""), (4, 0, "a", "x"), (4, 1, "a", "x")]
    trie = build_prefix_trie(spark.createDataFrame(rows, TURN_SCHEMA))
    assert_rows_equal(with_end_digests(trie).drop("turn"), build_reference_trie(rows))


def test_duplicate_conversation_ids_are_split_into_bounded_parts(spark):
    ids = range(-5_000, 10_000)
    turns_df = spark.range(ids.start, ids.stop).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hello there' AS text"
    )
    trie = build_prefix_trie(turns_df, n_tokens=F.length("text"))
    assert trie.ends.agg(F.max(F.size("conv_ids"))).first()[0] == IDS_PER_PART
    leaf = with_end_digests(trie).filter("depth = 1").first()
    assert (leaf.saved_tokens, leaf.ends_sha256) == (
        11 * (len(ids) - 1),
        hash_conversation_ids(ids),
    )


def test_empty_input_produces_no_nodes(spark):
    assert (
        with_end_digests(
            build_prefix_trie(spark.createDataFrame([], TURN_SCHEMA))
        ).collect()
        == []
    )
