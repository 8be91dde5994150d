"""Tests for the double-array and sharded tries against brute force. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples

from courseloom.llm import reports
from courseloom.llm.double_array import NO_NODE, DoubleArrayTrie
from courseloom.llm.prefix_trie import PrefixTrie
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_corpus, generate_text

DDL = "conv_id bigint, turn bigint, role string, text string"
COUNT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved",
]
CODE_STRATEGY = strategies.sampled_from([0, 1, 2, 7, 90])
SEQUENCES_STRATEGY = strategies.lists(strategies.lists(CODE_STRATEGY, max_size=5))


def brute_force_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_bytes = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )

    def build_row(prefix, ids):
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        node_position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        totals = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_bytes[prefix],
        )
        return (
            *node_position,
            *totals,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_row(*node) for node in ids_by_prefix.items())


def make_conversation_tables(spark, conversations):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id in conversations
        for n, turn in enumerate(conversations[conv_id])
    ]
    return make_corpus(spark, rows, DDL), make_corpus(
        spark, zip(conversations), "conv_id bigint"
    )


def generate_conversations(count):
    rng = random.Random(count)
    turns = [
        ("user", "hi"),
        ("user", "čau 😀"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("", ""),
    ]
    conversations = {
        n * 37: rng.choices(turns, k=rng.randrange(7)) for n in range(-9, count)
    }
    return conversations | dict.fromkeys(range(1, 37 * count, 74), turns[:3])


def flatten_sequences(sequences):
    return np.array(sum(sequences, []), np.int64), np.array(
        list(map(len, sequences)), np.int64
    )


@examples(deadline=None, database=None, derandomize=True)
@given(SEQUENCES_STRATEGY, SEQUENCES_STRATEGY)
def test_only_stored_prefixes_have_slots_and_slots_are_unique(stored, queries):
    def list_prefixes(sequences):
        return [tuple(codes[: n + 1]) for codes in sequences for n in range(len(codes))]

    visited_slots = DoubleArrayTrie(*flatten_sequences(stored)).walk(
        *flatten_sequences(stored + queries)
    )
    prefix_slots = {
        pair
        for pair in zip(list_prefixes(stored + queries), visited_slots)
        if pair[1] != NO_NODE
    }
    assert sorted(prefix for prefix, _ in prefix_slots) == sorted(
        set(list_prefixes(stored))
    )
    assert len({slot for _, slot in prefix_slots}) == len(prefix_slots)


def test_double_array_is_densely_packed():
    codes = np.random.default_rng(0).integers(30, size=40_000)
    used_slots = np.flatnonzero(DoubleArrayTrie(codes, np.full(5_000, 8)).check >= 0)
    assert len(used_slots) > 0.95 * used_slots[-1]


@pytest.mark.parametrize("shard_turns", [1, 25])
def test_nodes_are_independent_of_sharding(spark, settings, shard_turns):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    conversations = generate_conversations(300)
    nodes_df = PrefixTrie(*make_conversation_tables(spark, conversations)).nodes(
        shard_turns
    )
    assert collect_sorted_rows(nodes_df, *COUNT_COLUMNS) == [
        node[:-1] for node in brute_force_nodes(conversations)
    ]


def test_report_matches_brute_force_with_skewed_and_deep_conversations(spark):
    deep_turns = [("user", str(n % 7)) for n in range(400)]
    conversations = generate_conversations(600) | {
        -2: deep_turns,
        -3: deep_turns[:300] + [("user", generate_text(1, 100_000))],
    }
    report_df = reports.summarize_shared_prefixes(
        *make_conversation_tables(spark, conversations)
    )
    assert collect_sorted_rows(report_df) == brute_force_nodes(conversations)


def test_handles_nulls_ties_and_duplicate_turns(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "b", "xy"),
        (1, 0, "a", "z"),
        (1, 0, "a", "z"),
    ]
    rows += [(None, 4, "", ""), (None, 5, "a", "z"), (None, 6, "c", "")]
    assert collect_sorted_rows(
        PrefixTrie(make_corpus(spark, rows, DDL)).nodes(), *COUNT_COLUMNS, "size"
    ) == [
        (None, 3, 1, 1, 0, 1, 0, 0),
        (1, 0, None, 2, 1, 2, 1, 0),
        (1, 1, 1, 2, 1, 2, 1, 0),
        (1, 2, 1, 2, 2, 2, 1, 1),
        (1, 3, 1, 1, 1, 1, 0, 1),
        (1, 4, 1, 1, 0, 1, 0, 2),
    ]


@pytest.mark.parametrize("talks", [{}, {5: [], 3: []}])
def test_input_without_turns_yields_at_most_the_root_node(spark, talks):
    report_df = reports.summarize_shared_prefixes(
        *make_conversation_tables(spark, talks)
    )
    assert collect_sorted_rows(report_df) == brute_force_nodes(talks)
