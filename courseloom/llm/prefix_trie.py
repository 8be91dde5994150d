"""Build a trie of conversations to find shared prefixes and the savings from caching them.

Turns are hashed before any shuffle, so each conversation becomes a *path* of digests. Identical
paths are counted and deduplicated. The distinct paths are sorted and split into *shards* of bounded
size, which avoids skew even when a third of all conversations share the same first turn.

Each shard loads its paths into a double-array trie and traverses it to emit nodes. Because shards
are ranges of sorted paths, a node can appear in another shard only if it lies on its shard's first
or last path. Spark merges these few boundary (*upper*) nodes; all other nodes are already final.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    lead,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from courseloom.llm.corpus import text_or_empty
from courseloom.llm.double_array import ROOT, DoubleArrayTrie, iter_by_depth
from courseloom.llm.tasks import iter_batch_ranges, sizes_to_offsets, concat_ranges
from courseloom.operators.multisets import union_all
from courseloom.workspace import materialize

_DIGEST_BYTES = 16

_NODE_COLUMNS = ["node", "parent", "depth", "size"]
_TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved"]
_COLUMNS = [*_NODE_COLUMNS, "conv_id", "parent_conv_id", *_TOTAL_COLUMNS]

# An upper node has one row per boundary path (``side``) it lies on. Its totals exclude contributions
# from upper nodes, and a node on both boundary paths reports them only on the first.
_SHARD_SCHEMA = pa.schema(
    {
        **{
            name: pa.binary() if name in ("node", "parent") else pa.int64()
            for name in _COLUMNS
        },
        "side": pa.int64(),
        "under_upper": pa.bool_(),
        "shard": pa.int64(),
    }
)


def _digest(content: Column) -> Column:
    return substring(unhex(sha2(content, 256)), 1, _DIGEST_BYTES)


def _prefix_digests(path: memoryview) -> Iterator[bytes]:
    hasher = hashlib.sha256()
    for start in range(0, len(path), _DIGEST_BYTES):
        hasher.update(path[start : start + _DIGEST_BYTES])
        yield hasher.digest()[:_DIGEST_BYTES]


def _assign_dense_ids(turn_digests: bytes, depths: np.ndarray) -> np.ndarray:
    """Assign ids to distinct turns in depth order, so that siblings usually get consecutive ids."""
    digests = pa.Array.from_buffers(
        pa.binary(_DIGEST_BYTES), len(depths), [None, pa.py_buffer(turn_digests)]
    )
    order = np.argsort(depths, kind="stable")
    ids = np.zeros(len(depths), np.int64)
    ids[order] = digests.take(order).dictionary_encode().indices
    return ids


class _TrieShard:
    """Trie nodes for a range of sorted, distinct paths. Node attributes are indexed by trie slot."""

    def __init__(self, paths: pa.RecordBatch):
        turn_digests = b"".join(paths["path"].to_pylist())
        self._lengths = pc.list_value_length(paths["sizes"]).to_numpy().astype(np.int64)
        depths = concat_ranges(np.ones_like(self._lengths), self._lengths)
        ids = _assign_dense_ids(turn_digests, depths)
        trie = DoubleArrayTrie(ids, self._lengths)
        self._visits = trie.walk(ids, self._lengths)
        self._parents = trie.check.clip(ROOT)

        offsets = sizes_to_offsets(self._lengths)
        first_path = self._visits[: offsets[1]]
        last_path = self._visits[offsets[-2] :]
        self._sides = np.append(ROOT, first_path), np.append(ROOT, last_path)
        self._upper = self._by_slot(True, np.concatenate(self._sides)) > 0

        node_digests = [hashlib.sha256().digest()[:_DIGEST_BYTES]]
        for start, stop in pairwise((offsets * _DIGEST_BYTES).tolist()):
            node_digests += _prefix_digests(memoryview(turn_digests)[start:stop])
        self._names = pa.array(node_digests).take(
            self._by_slot(np.arange(1, len(node_digests)), self._visits)
        )
        self._depths = self._by_slot(depths, self._visits)
        self._sizes = self._by_slot(paths["sizes"].flatten(), self._visits)
        self._count_members(paths["conv_id"], paths["n_convs"].to_numpy())

    def rows(self, shard_id: int) -> pa.RecordBatch:
        inner_nodes = np.unique(self._visits[~self._upper[self._visits]])
        groups = inner_nodes, *self._sides
        nodes = np.concatenate(groups)
        sides = np.repeat([-1, 0, 1], list(map(len, groups)))
        has_totals = (sides < 1) | ~np.isin(nodes, self._sides[0])
        parents = pa.array(self._parents[nodes], mask=nodes == ROOT)
        columns = {
            "node": self._names.take(nodes),
            "parent": self._names.take(parents),
            "depth": self._depths[nodes],
            "size": self._sizes[nodes],
            "conv_id": self._first_members.take(nodes),
            "parent_conv_id": self._first_members.take(parents),
            **{
                name: total[nodes] * has_totals
                for name, total in zip(_TOTAL_COLUMNS, self._totals())
            },
            "side": pa.array(sides, mask=sides < 0),
            "under_upper": self._upper[self._parents[nodes]],
            "shard": np.full(len(nodes), shard_id),
        }
        return pa.record_batch(columns, _SHARD_SCHEMA)

    def _by_slot(self, values: object, slots: np.ndarray | int) -> np.ndarray:
        slot_values = np.zeros(len(self._parents), np.int64)
        slot_values[slots] = values
        return slot_values

    def _count_members(self, conv_ids: pa.Array, conv_counts: np.ndarray) -> None:
        self._members = self._by_slot(conv_counts.sum(), ROOT)
        np.add.at(self._members, self._visits, conv_counts.repeat(self._lengths))
        order = pc.sort_indices(conv_ids).to_numpy()
        min_ranks = self._by_slot(len(order), self._visits)
        np.minimum.at(min_ranks, self._visits, np.argsort(order).repeat(self._lengths))
        self._first_members = conv_ids.take(order[min_ranks])

    def _totals(self) -> tuple[np.ndarray, ...]:
        """Aggregate subtree totals bottom-up, adding each non-upper node to its parent."""
        n_children, n_leaves, saved = (self._by_slot(0, ROOT) for _ in range(3))
        for _, positions in reversed(list(iter_by_depth(self._lengths))):
            nodes = np.unique(self._visits[positions])
            nodes = nodes[~self._upper[nodes]]
            n_leaves[nodes] += n_children[nodes] == 0
            saved[nodes] += (self._members[nodes] - 1) * self._sizes[nodes]
            for total, increment in (
                (n_children, 1),
                (n_leaves, n_leaves[nodes]),
                (saved, saved[nodes]),
            ):
                np.add.at(total, self._parents[nodes], increment)
        return self._members, n_children, n_leaves, saved


def _traverse_shards(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    for batch in filter(len, batches):
        lengths = pc.list_value_length(batch["sizes"]).to_numpy()
        for start, stop in iter_batch_ranges(lengths, shard_turns):
            yield _TrieShard(batch[start:stop]).rows(next(shard_ids))


def _merge_upper_nodes(upper_nodes: DataFrame) -> DataFrame:
    """Merge upper nodes across shards into one row each, with totals for the full subtree.

    Each node's contribution is assigned to exactly one of the boundary paths it lies on. That path
    contains all its ancestors, so running sums along the paths, added up by node, count every
    descendant exactly once.
    """
    upper_nodes = upper_nodes.withColumn("way", struct("shard", "side"))
    sum_aggs = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    min_aggs = F.min("conv_id").alias("conv_id"), F.min("way").alias("lent_to")
    merged = upper_nodes.groupBy(_NODE_COLUMNS).agg(*sum_aggs, *min_aggs)
    child_counts = merged.groupBy(col("parent").alias("node")).count()
    n_children = col("n_children") + coalesce("count", lit(0))
    contributions = merged.join(child_counts, "node", "left").withColumns(
        {
            "n_children": n_children,
            "n_leaves": col("n_leaves") + (n_children == 0).cast("bigint"),
            "saved": col("saved") + (col("n_convs") - 1) * col("size"),
        }
    )

    path_window = Window.partitionBy("way").orderBy(desc("depth"))
    is_assigned = col("way") == col("lent_to")
    running_sums = {
        n: F.sum(when(is_assigned, col(n))).over(path_window)
        for n in ("n_leaves", "saved")
    }
    path_nodes = upper_nodes.select("node", "way").join(contributions, "node")
    path_nodes = path_nodes.withColumns(
        {**running_sums, "parent_conv_id": lead("conv_id").over(path_window)}
    )
    by_node = path_nodes.groupBy(
        [name for name in _COLUMNS if name not in running_sums]
    )
    return by_node.agg(*[F.sum(name).alias(name) for name in running_sums])


class PrefixTrie:
    """Prefix trie over ``conversations``, which has one row per turn: ``conv_id``, ``turn``, ``role``
    and ``text``. The optional ``all_conv_ids`` (a ``conv_id`` column) adds conversations with no turns.

    Turns are equal if their role and text match; a null role or text is treated as empty. Rows are
    ordered by ``turn`` (nulls first), then role and digest, and duplicate rows count as separate
    turns. Rows with a null ``conv_id`` form one conversation, whose id sorts last. Empty input
    produces no nodes. Text length is unlimited, but each turn uses about 500 bytes of task memory.
    """

    def __init__(self, conversations: DataFrame, all_conv_ids: DataFrame | None = None):
        conv_id = col("conv_id").cast("bigint").alias("conv_id")
        role = coalesce("role", lit(""))
        text = text_or_empty()
        digest = _digest(concat_ws(":", octet_length(role), role, text)).alias("digest")
        turn = struct(
            "turn", role.alias("role"), digest, octet_length(text).alias("size")
        )
        turns = conversations.select(conv_id, turn.alias("turn"))
        if all_conv_ids is not None:
            turns = turns.unionByName(
                all_conv_ids.select(conv_id), allowMissingColumns=True
            )

        sorted_turns = turns.groupBy("conv_id").agg(
            sort_array(collect_list("turn")).alias("turns")
        )
        path = unhex(array_join(transform("turns.digest", F.hex), "")).alias("path")
        paths = sorted_turns.select("conv_id", path, col("turns.size").alias("sizes"))
        self._paths = materialize(paths, "paths")

    def ends(self) -> DataFrame:
        """Return each ``conv_id`` with the ``node`` at which the conversation ends."""
        return self._paths.select("conv_id", _digest(col("path")).alias("node"))

    def nodes(self, shard_turns: int = 2**16) -> DataFrame:
        """Return one row per distinct conversation prefix, including the empty prefix.

        ``node`` is a deterministic digest of the prefix, and ``parent`` is the digest of the prefix
        one turn shorter. ``depth`` is the number of turns, and ``size`` is the length of the last
        turn's text in UTF-8 bytes. ``n_convs`` counts the conversations with this prefix,
        ``conv_id`` is their smallest id, and ``parent_conv_id`` is the parent's ``conv_id``.
        ``n_children`` counts direct children. For the subtree rooted at the node, ``n_leaves``
        counts its leaves and ``saved`` is the bytes saved by storing each node once instead of once
        per conversation. ``shard_turns`` is the approximate maximum number of turns a task holds at
        a time, and does not affect the result.
        """
        aggs = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
        distinct_paths = self._paths.groupBy("path", "sizes").agg(*aggs)
        sorted_paths = distinct_paths.repartitionByRange("path").sortWithinPartitions(
            "path"
        )
        traverse = partial(_traverse_shards, shard_turns=shard_turns)
        shard_nodes = materialize(
            sorted_paths.mapInArrow(traverse, from_arrow_schema(_SHARD_SCHEMA)),
            "shards",
        )

        inner_nodes = shard_nodes.where("side IS NULL")
        upper_nodes = shard_nodes.where("side IS NOT NULL")
        merged = materialize(_merge_upper_nodes(upper_nodes), "upper-nodes")
        # Most nodes may be children of the root. Include the shard in the join key to avoid skew.
        parents = upper_nodes.select("shard", "node").distinct().join(merged, "node")
        parents = parents.selectExpr(
            "shard", "node AS parent", "conv_id AS parent_conv_id"
        )
        children = inner_nodes.where("under_upper").drop("parent_conv_id")
        parts = (
            merged,
            children.join(parents, ["shard", "parent"]),
            inner_nodes.where("NOT under_upper"),
        )
        return union_all(part.select(_COLUMNS) for part in parts)
