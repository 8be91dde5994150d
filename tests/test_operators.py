"""Tests for the generic operators against brute-force results, with skewed keys and nulls."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from courseloom.operators import constraints, joins, multisets, overlaps
from courseloom.operators.components import find_connected_components
from courseloom.operators.dedup import keep_first, keep_last
from courseloom.operators.numbering import (
    get_next_ids,
    add_row_numbers,
    add_row_numbers_per_group,
)
from tests.builders import collect_sorted_rows, table


def generate_memberships(seed):
    """Generate distinct (group, member) pairs for many small groups and three large ones."""
    rng = random.Random(seed)
    small_group_pairs = {(rng.randrange(40), rng.randrange(60)) for _ in range(220)}
    large_group_pairs = {
        (100 + n, member) for n in range(3) for member in rng.sample(range(70), 35)
    }
    return sorted(small_group_pairs | large_group_pairs)


def collect_groups_by_member(pairs):
    groups_by_member = defaultdict(set)
    for group, member in pairs:
        groups_by_member[member].add(group)
    return dict(sorted(groups_by_member.items()))


def test_deduplication_preserves_nulls(spark):
    df = table(
        spark, "k int, at int, v string", [(1, 2, "b"), (1, 1, None), (None, 5, "c")]
    )
    assert collect_sorted_rows(keep_first(df, ["k"], ["at"])) == [
        (None, 5, "c"),
        (1, 1, None),
    ]
    latest_df = keep_last(df, ["k"], ["at"], copies=F.count("*"))
    assert collect_sorted_rows(latest_df) == [(None, 5, "c", 1), (1, 2, "b", 2)]


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_row_numbers_do_not_depend_on_partitioning(spark, settings, partitions):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.enabled": False,
        }
    )
    values = [(None if n % 7 == 0 else 0 if n % 2 else n % 5, n) for n in range(300)]
    df = table(spark, "k int, v int", values)

    numbered_df = add_row_numbers(df, [desc("v")], "n", start=2**40)
    assert collect_sorted_rows(numbered_df, "v", "n") == [
        (v, 2**40 + 299 - v) for v in range(300)
    ]

    expected = [
        (v, sum(other_key == k for other_key, _ in values[: v + 1])) for k, v in values
    ]
    assert (
        collect_sorted_rows(add_row_numbers_per_group(df, ["k"], ["v"], "n"), "v", "n")
        == expected
    )


def test_numbering_handles_empty_input(spark):
    empty_df = table(spark, "k int, v int", [])
    assert add_row_numbers(empty_df, ["v"], "n").collect() == []
    assert add_row_numbers_per_group(empty_df, ["k"], ["v"], "n").collect() == []
    assert get_next_ids(
        {"k": [empty_df], "v": [empty_df, table(spark, "v int", [(4,)])]}
    ) == {"k": 1, "v": 5}


def test_next_ids_start_above_primary_and_foreign_keys(spark):
    parent_df = table(spark, "a int, b int, c int", [(5, 5, -9)])
    child_df = table(spark, "a int, b int, c int", [(3, 8, None), (None, 6, -20)])
    assert get_next_ids(dict.fromkeys("abc", [parent_df, child_df])) == {
        "a": 6,
        "b": 9,
        "c": -8,
    }


def test_lookups_handle_duplicate_null_and_unmatched_keys(spark):
    df = table(spark, "name string", [("a",), ("a",), ("b",), (None,)])
    dimension_df = table(spark, "name string, id int", [("a", 9), ("a", 3), (None, 1)])
    assert collect_sorted_rows(joins.lookup_id(df, dimension_df, ["name"], "id")) == [
        ("a", 3),
        ("a", 3),
    ]
    assert collect_sorted_rows(
        joins.null_safe_anti_join(df, dimension_df, ["name"])
    ) == [("b",)]
    with pytest.raises(SparkRuntimeException, match='No id for {"name":"b"}'):
        joins.lookup_id_or_fail(df, dimension_df, ["name"], "id").collect()


def test_constraints_detect_key_violations_and_orphans(spark):
    df = table(spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (3, None), (None, 1)])
    assert collect_sorted_rows(constraints.find_key_violations(df, ["a", "b"])) == [
        (None, 1, "null_key", 1),
        (1, 1, "repeated_key", 2),
        (3, None, "null_key", 1),
    ]
    assert collect_sorted_rows(
        constraints.orphans(df, table(spark, "a int", [(3,)]), "a")
    ) == [(1, 3)]


def test_diff_rows_preserves_multiplicity(spark):
    old_df = table(spark, "v int", [(1,), (1,), (1,), (None,), (2,)])
    new_df = table(spark, "v int", [(1,), (None,), (None,), (2,)])
    diff_df = multisets.diff_rows(["v"], old=old_df, new=new_df)
    assert collect_sorted_rows(diff_df) == [("new", None), ("old", 1), ("old", 1)]


def test_replicates_rows_in_chunks(spark):
    df = table(spark, "v string, n bigint", [("a", 1), ("b", 3), ("c", 7)])
    replicated_df = multisets.replicate_rows(df, "n", chunk=3)
    assert Counter(row.v for row in replicated_df.collect()) == {"a": 1, "b": 3, "c": 7}


def test_connected_components_handle_long_chains_and_large_groups(spark):
    chain = random.Random(2).sample(range(1000, 2000), 300)
    pairs = [(edge, chain[edge + offset]) for edge in range(299) for offset in (0, 1)]
    pairs += [(500, member) for member in range(-50, 50)] + [(501, 2**62), (501, 2**62)]
    expected = [(member, min(chain), 300) for member in chain]
    expected += [(member, -50, 100) for member in range(-50, 50)] + [(2**62, 2**62, 1)]
    assert collect_sorted_rows(
        find_connected_components(table(spark, "g int, m bigint", pairs), "g", "m")
    ) == sorted(expected)


@pytest.mark.parametrize("at_least", [1, 3])
def test_overlapping_pairs_match_brute_force(spark, at_least):
    pairs = generate_memberships(at_least)
    expected = [
        (a, b, len(groups_a & groups_b), len(groups_a), len(groups_b))
        for (a, groups_a), (b, groups_b) in combinations(
            collect_groups_by_member(pairs).items(), 2
        )
        if len(groups_a & groups_b) >= at_least
    ]
    result_df = overlaps.find_overlapping_pairs(
        table(spark, "g int, m int", pairs), "m", "g", at_least
    )
    assert expected and collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    pairs = generate_memberships(4)
    expected = [
        (
            a,
            b,
            len(groups_a & groups_b),
            len(groups_a & groups_b) / len(groups_a | groups_b),
        )
        for (a, groups_a), (b, groups_b) in combinations(
            collect_groups_by_member(pairs).items(), 2
        )
        if len(groups_a & groups_b) / len(groups_a | groups_b) >= threshold
    ]
    result_df = overlaps.find_similar_pairs(
        table(spark, "g int, m int", pairs), "m", "g", threshold
    )
    assert expected and collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("block_rows", [1, 6, 1000])
def test_distinct_neighbour_counts_match_brute_force(spark, block_rows):
    pairs = generate_memberships(5)
    groups_by_member = collect_groups_by_member(pairs)
    expected_counts = {
        m: sum(bool(groups & other) for other in groups_by_member.values()) - 1
        for m, groups in groups_by_member.items()
    }
    df = table(spark, "g int, m int", pairs + pairs[-5:])
    result_df = overlaps.count_distinct_neighbours(df, "g", "m", block_rows)
    assert collect_sorted_rows(result_df) == [
        (member, count) for member, count in expected_counts.items() if count
    ]


def test_block_join_matches_inner_join(spark):
    left_df = table(
        spark,
        "k int, a int",
        [*generate_memberships(6), (100, 1), (100, 1), (None, 1), (77, 1)],
    )
    right_df = table(
        spark, "k int, b int", [*generate_memberships(7), (100, None), (None, 2)]
    )
    joined_df = joins.join_in_blocks(left_df, right_df, ["k"], block_rows=4)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "k")
    )


@pytest.mark.parametrize(
    "find_pairs",
    [
        lambda df: overlaps.find_overlapping_pairs(df, "m", "g", 3),
        lambda df: overlaps.find_similar_pairs(df, "m", "g", 0.9),
    ],
    ids=["sharing", "similar"],
)
def test_skewed_group_pairs_are_distributed_across_partitions(
    spark, settings, monkeypatch, find_pairs
):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 16}
    )
    partition_sizes = []

    def join_spy(*args):
        pairs_df = joins.join_in_blocks(*args)
        partition_sizes.extend(
            count
            for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
        )
        return pairs_df

    monkeypatch.setattr(overlaps, "join_in_blocks", join_spy)
    find_pairs(spark.range(4500).selectExpr("id % 3 AS g", "id div 3 AS m"))
    assert sum(partition_sizes) == 1500**2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_two_large_groups_with_identical_members_produce_one_pair(spark, monkeypatch):
    pair_counts = []

    def join_spy(*args):
        pair_counts.append((pairs_df := joins.join_in_blocks(*args)).count())
        return pairs_df

    monkeypatch.setattr(overlaps, "join_in_blocks", join_spy)
    df = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS g", "id AS m"
    )
    result_df = (
        overlaps.count_distinct_neighbours(df, "g", "m").groupBy("partners").count()
    )
    assert collect_sorted_rows(result_df) == [(99_999, 100_000)] and pair_counts == [1]
