"""Node table implementations of the searches in :mod:`courseloom.plans.documents.search`.

They return the same rows without parsing any JSON. Each starts with a predicate that is pushed down
to Parquet, and runs entirely in the JVM. Values are fetched last, and only for the entries that
remain after deduplication.

The deduplicated entries are never broadcast. They grow with the table, and Spark would estimate
their size from the compressed node numbers, without accounting for the values nested under them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from courseloom.operators.dedup import keep_last
from courseloom.plans.documents import shape
from courseloom.plans.documents.search import NESTED_KINDS
from courseloom.workspace import materialize

_NODE_KEY = ["doc_seq", "node_no"]


def _quote_json_string(text: str) -> Column:
    json_array = to_json(array(text))
    return when(col(text).isNotNull(), substring(json_array, 2, length(json_array) - 2))


def _aggregate_json_text() -> Column:
    """Build an aggregate expression that serializes the subtree rooted at ``top`` to JSON.

    A node's opening token sorts at its ``node_no``, and its closing token after its ``last_no``.
    """
    node_no = col("node_no")
    kind = col("value_kind")
    is_descendant = node_no > col("top")
    open_token = concat_ws(
        "",
        when(is_descendant & (node_no > col("parent_no") + 1), ","),
        when(is_descendant, concat(_quote_json_string("node_key"), lit(":"))),
        when(kind == "object", "{")
        .when(kind == "array", "[")
        .when(kind == "string", _quote_json_string("value_text"))
        .otherwise(coalesce("value_text", lit("null"))),
    )
    close_token = when(kind == "object", "}").when(kind == "array", "]")

    def collect_tokens(position_col: str, is_closing: bool, text: Column) -> Column:
        sort_key = (
            col(position_col).alias("after"),
            lit(is_closing).alias("closes"),
            (-node_no).alias("inner"),
        )
        return collect_list(
            when(text.isNotNull(), struct(*sort_key, text.alias("text")))
        )

    tokens = concat(
        collect_tokens("node_no", False, open_token),
        collect_tokens("last_no", True, close_token),
    )
    return array_join(sort_array(tokens)["text"], "")


def _with_fields(
    nodes: DataFrame, parents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add a column to ``parents`` for each field, holding the text of that child node."""
    if not fields:
        return parents
    parent_ids = parents.select("doc_seq", col("node_no").alias("parent_no")).hint(
        "merge"
    )
    children = nodes.filter(col("node_key").isin(*fields)).join(
        parent_ids, parent_ids.columns, "semi"
    )
    aggs = [
        F.max(when(col("node_key") == field, col("value_text"))) for field in fields
    ]
    pivoted = children.groupBy(parent_ids.columns).agg(*aggs).toDF(*_NODE_KEY, *fields)
    return parents.join(pivoted.hint("merge"), _NODE_KEY, "left")


def _merge_latest_entries(
    nodes: DataFrame,
    entry_filter: Column,
    subtree_filter: Column,
    order_col: str,
    fields: Sequence[str],
) -> DataFrame:
    """Return the last entry matching ``entry_filter`` per year and key, with its value.

    ``subtree_filter`` must match those entries and all of their descendants.
    """
    node_no = col("node_no")
    entries = nodes.filter(entry_filter & ~col("in_array")).selectExpr(
        "academic_year",
        "node_key AS key",
        *_NODE_KEY,
        "last_no",
        f"{order_col} AS position",
    )
    latest = keep_last(entries, ["academic_year", "key"], ["doc_seq", "position"])
    subtree_node_no = explode(sequence("node_no", "last_no"))
    subtree_ids = (
        materialize(latest, "entries")
        .select("doc_seq", subtree_node_no, node_no)
        .toDF(*_NODE_KEY, "top")
    )
    subtree_nodes = nodes.filter(subtree_filter).join(
        subtree_ids.hint("merge"), _NODE_KEY
    )

    def max_if(condition: Column, column: str) -> Column:
        return F.max(when(condition, col(column)))

    is_root = node_no == col("top")
    is_field = col("parent_no") == col("top")
    value = struct(
        max_if(is_root, "value_kind").alias("_kind"),
        max_if(is_root, "value_text").alias("_text"),
        _aggregate_json_text().alias("_json"),
        *[
            max_if(is_field & (col("node_key") == f), "value_text").alias(f)
            for f in fields
        ],
    )
    merged = subtree_nodes.groupBy("academic_year", "doc_seq", "top").agg(
        max_if(is_root, "node_key").alias("key"), value.alias("value")
    )
    return merged.select("academic_year", "key", "doc_seq", "value")


def deep_values(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences of each scalar, including JSON null, under each key. Skips arrays."""
    is_scalar = ~col("value_kind").isin(*NESTED_KINDS)
    matches = nodes.filter(col("node_key").isin(*keys) & is_scalar & ~col("in_array"))
    counts = matches.groupBy("node_key", "value_text").count()
    return counts.toDF("search_key", "value_text", "occurrences")


def child_keys(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences of each child key in the objects under each key. Skips arrays."""
    matches = nodes.filter(col("parent_key").isin(*keys) & ~col("in_array"))
    counts = matches.groupBy("parent_key", "node_key").count()
    return counts.toDF("search_key", "child_key", "occurrences")


def merge_children(nodes: DataFrame, key: str, fields: Sequence[str] = ()) -> DataFrame:
    """Merge each year's objects under ``key``, keeping the entry whose owner node starts last."""
    is_under_key = col("node_path").contains(
        f"/{key.replace('~', '~0').replace('/', '~1')}/"
    )
    return _merge_latest_entries(
        nodes, col("parent_key") == key, is_under_key, "owner_no", fields
    )


def merge_at_depth(
    nodes: DataFrame, depth: int, fields: Sequence[str] = ()
) -> DataFrame:
    """Merge each year's objects at ``depth`` (0 is the root), keeping the last entry per key."""
    node_depth = col("node_depth")
    return _merge_latest_entries(
        nodes, node_depth == depth + 1, node_depth > depth, "node_no", fields
    )


def course_index(nodes: DataFrame, *keys: str) -> DataFrame:
    """Return the last ``course`` per year and course key, with ``copies`` and ``first_seen``.

    The ``course`` struct holds the course id and the text values of ``keys``.
    """
    records = nodes.filter("parent_key = 'predmeti' AND value_kind = 'object'")
    outermost = records.dropna(subset="node_key").filter(
        "node_path NOT LIKE '%/predmeti/%/%'"
    )
    latest = keep_last(
        outermost.select(
            "academic_year", col("node_key").alias("course_key"), *_NODE_KEY
        ),
        ["academic_year", "course_key"],
        _NODE_KEY,
        copies=count("*"),
        first_seen=F.min(struct(_NODE_KEY)),
    )
    enriched = _with_fields(nodes, materialize(latest, "records"), ["ISVU", *keys])
    course_id = shape.read_id(col("ISVU")).alias("course_id")
    return enriched.select(
        *latest.columns, course_id, struct("ISVU", *keys).alias("course")
    )
