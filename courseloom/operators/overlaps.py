"""Exact set overlap and similarity queries that avoid enumerating all pairs in a large group.

Sets are given as distinct (set id, element) rows. The overlap and similarity joins use prefix
filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", WWW 2007): with
elements ordered by ascending frequency, two sets that overlap enough must share one of their rarer
elements, so frequent elements are never used to generate candidate pairs. The remaining pairs are
generated with a block join, which spreads the pairs of a single element across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    greatest,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from courseloom.operators.joins import (
    BLOCK_ROWS,
    join_in_blocks,
    aggregate_for_skew_join,
)
from courseloom.operators.numbering import add_row_numbers_per_group
from courseloom.workspace import materialize, materialize_with_metrics

_ROUNDING_TOLERANCE = 1e-9


def _sides(rows: DataFrame, *join_keys: str) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a self-join, with non-key columns suffixed ``_a`` and ``_b``."""
    non_key_columns = [column for column in rows.columns if column not in join_keys]
    left, right = (
        rows.withColumnsRenamed({c: f"{c}_{side}" for c in non_key_columns})
        for side in "ab"
    )
    return left, right


def _with_count(
    rows: DataFrame, count_source: DataFrame, keys: list[str], name: str
) -> DataFrame:
    return rows.join(
        aggregate_for_skew_join(count_source, keys, **{name: count("*")}), keys
    )


def _get_set_sizes_and_suffixes(members: DataFrame, min_overlap: int) -> DataFrame:
    """Return the ``size`` and suffix (``tail``) of each set with at least ``min_overlap`` elements.

    The suffix holds the set's ``min_overlap - 1`` most frequent elements.
    """
    # Spark also applies the rank limit before the shuffle, so no task sorts an entire large set.
    frequency_window = Window.partitionBy("id").orderBy(
        desc("frequency"), desc("element")
    )
    suffix_entry = when(col("rank") < min_overlap, struct("frequency", "element"))
    suffixes = (
        _with_count(members, members, ["element"], "frequency")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= min_overlap)
        .groupBy("id")
        .agg(sort_array(collect_list(suffix_entry)).alias("tail"))
    )
    sizes = members.groupBy("id").agg(count("*").alias("size"))
    return sizes.filter(col("size") >= min_overlap).join(suffixes, "id")


def _count_prefix_overlaps(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the pairs of sets whose prefixes overlap, with the number of shared prefix elements."""
    prefixes = members.join(sets, "id").filter(
        ~array_contains("tail.element", col("element"))
    )
    prefixes_a, prefixes_b = _sides(
        materialize(prefixes.select("id", "element"), "heads"), "element"
    )
    sets_a, sets_b = _sides(sets)
    return (
        join_in_blocks(prefixes_a, prefixes_b, ["element"])
        .filter(col("id_a") < col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(count("*").alias("before_tails"))
        .join(sets_a, "id_a")
        .join(sets_b, "id_b")
    )


def find_overlapping_pairs(
    rows: DataFrame, set_id: str, element: str, min_overlap: int
) -> DataFrame:
    """Find the pairs of sets that share at least ``min_overlap`` elements.

    Returns ``id_a`` < ``id_b``, ``shared``, ``size_a`` and ``size_b``. Each set's suffix, its
    ``min_overlap - 1`` most frequent elements, generates no candidates and is checked afterwards.
    """
    members = materialize(rows.select(set_id, element).toDF("id", "element"), "members")
    sets = materialize(_get_set_sizes_and_suffixes(members, min_overlap), "sets")

    # Any remaining shared element is in whichever suffix starts with the rarer element.
    use_a = col("tail_a") <= col("tail_b")
    suffix = when(use_a, col("tail_a")).otherwise(col("tail_b"))
    other_set_id = when(use_a, col("id_b")).otherwise(col("id_a"))
    pair_columns = ["id_a", "id_b", "size_a", "size_b", "before_tails"]
    return (
        _count_prefix_overlaps(members, sets)
        .select(
            *pair_columns,
            other_set_id.alias("id"),
            explode_outer(suffix["element"]).alias("element"),
        )
        .join(members.withColumn("hit", lit(True)), ["id", "element"], "left")
        .groupBy(pair_columns)
        .agg((col("before_tails") + count("hit")).alias("shared"))
        .filter(col("shared") >= min_overlap)
        .select("id_a", "id_b", "shared", "size_a", "size_b")
    )


def _find_candidate_pairs(
    members: DataFrame, threshold: float, scope: Sequence[str]
) -> DataFrame:
    """Find candidate pairs using prefix and positional filtering.

    A pair must share an element at a position where both sets have enough elements remaining to
    reach the threshold. Side ``a`` is the smaller set, which must share a larger fraction of its
    elements than side ``b``.
    """
    with_frequency = _with_count(members, members, [*scope, "element"], "frequency")
    with_size = _with_count(with_frequency, members, [*scope, "id"], "size")
    ranked = add_row_numbers_per_group(
        with_size, [*scope, "id"], ["frequency", "element"], "rank"
    )
    smaller, larger = _sides(ranked, *scope, "element")

    def has_enough_remaining(side: str, required: Column) -> Column:
        return (
            col(f"size_{side}") - col(f"rank_{side}") + 1
            >= required - _ROUNDING_TOLERANCE
        )

    size_a, size_b = col("size_a"), col("size_b")
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = overlap_ratio * (size_a + size_b)
    smaller = smaller.filter(has_enough_remaining("a", 2 * overlap_ratio * size_a))
    larger = larger.filter(has_enough_remaining("b", threshold * size_b))
    return (
        join_in_blocks(smaller, larger, [*scope, "element"])
        .filter((size_a < size_b) | ((size_a == size_b) & (col("id_a") < col("id_b"))))
        .filter(
            has_enough_remaining("a", min_overlap)
            & has_enough_remaining("b", min_overlap)
        )
        .select(*scope, "id_a", "id_b", (size_a + size_b).alias("sizes"))
        .distinct()
    )


def find_similar_pairs(
    rows: DataFrame,
    set_id: str,
    element: str,
    threshold: float,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Find the pairs of sets within a ``scope`` whose Jaccard similarity is at least ``threshold``.

    The threshold must be positive. Returns the scope columns, ``id_a`` < ``id_b``, ``shared`` and
    ``similarity``.
    """
    members = rows.select(*scope, set_id, element).toDF(*scope, "id", "element")
    members = materialize(members, "members")
    members_a, members_b = _sides(members, *scope, "element")
    candidates = _find_candidate_pairs(members, threshold, scope)
    return (
        candidates.join(members_a, [*scope, "id_a"])
        .join(members_b, [*scope, "id_b", "element"], "semi")
        .groupBy(candidates.columns)
        .agg(count("*").alias("shared"))
        .select(
            *scope,
            least("id_a", "id_b").alias("id_a"),
            greatest("id_a", "id_b").alias("id_b"),
            "shared",
            (col("shared") / (col("sizes") - col("shared"))).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _sum_neighbour_weights(members: DataFrame, block_rows: int) -> DataFrame:
    """For each ``member``, sum the ``weight`` of the distinct members of its groups, itself included.

    A member's primary group (``home``), the one with the largest total weight, contributes that
    total without generating pairs. Its other groups add only neighbours outside the primary group.
    """
    with_size = members.join(
        aggregate_for_skew_join(members, ["group"], size=F.sum("weight")), "group"
    )
    primary_groups = with_size.groupBy("member").agg(
        F.max(struct("size", "group")).alias("home")
    )
    primary_groups = materialize(primary_groups, "homes")
    secondary_groups = members.join(
        primary_groups.select("member", col("home.group").alias("home")), "member"
    )
    secondary_groups = materialize(
        secondary_groups.filter(col("group") != col("home")).drop("weight"), "visits"
    )

    pairs = join_in_blocks(
        secondary_groups,
        members.toDF("group", "other", "weight"),
        ["group"],
        block_rows,
    )
    pairs = pairs.select("member", "home", "other", "weight").distinct()
    outside_primary = pairs.join(
        members.toDF("home", "other", "weight"), ["home", "other"], "anti"
    )
    weights = primary_groups.select("member", "home.size").union(
        outside_primary.select("member", "weight")
    )
    return weights.groupBy("member").agg(F.sum("size").alias("reach"))


def count_distinct_neighbours(
    rows: DataFrame, group: str, member: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Count the distinct other members (``partners``) that share a group with each ``member``.

    Members with no neighbours are omitted. Members that belong to the same large groups (more than
    ``block_rows`` members) form one weighted equivalence class, and only classes are paired within
    those groups. Small groups contribute only the pairs that share no large group.
    """
    members = rows.select(group, member).toDF("group", "member").distinct()
    with_size = materialize(_with_count(members, members, ["group"], "size"), "members")
    is_large = col("size") > block_rows
    large_groups = sort_array(collect_list(when(is_large, col("group")))).alias("large")
    signatures = materialize(with_size.groupBy("member").agg(large_groups), "profiles")

    small_a, small_b = _sides(
        with_size.filter(~is_large).join(signatures, "member"), "group"
    )
    pairs = small_a.join(small_b, "group").filter("member_a != member_b")
    pairs = pairs.filter(~arrays_overlap("large_a", "large_b")).select(
        "member_a", "member_b"
    )
    partial_counts = pairs.distinct().select("member_a", lit(1))

    classes = signatures.filter(size("large") > 0).groupBy("large")
    classes = classes.agg(F.min("member").alias("first"), count("*").alias("weight"))
    classes, metrics = materialize_with_metrics(classes, "classes", count=count("*"))
    if metrics["count"]:
        weighted_members = classes.selectExpr(
            "explode(large) AS group", "first AS member", "weight"
        )
        neighbour_weights = classes.join(
            _sum_neighbour_weights(weighted_members, block_rows).toDF("first", "reach"),
            "first",
        )
        partial_counts = partial_counts.union(
            signatures.join(neighbour_weights, "large").selectExpr(
                "member", "reach - 1"
            )
        )
    totals = (
        partial_counts.toDF(member, "partners").groupBy(member).agg(F.sum("partners"))
    )
    return totals.toDF(member, "partners")
