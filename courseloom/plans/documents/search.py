"""Search documents at any depth, without assuming a schema.

Source documents also contain courses in drafts, archives and prerequisites. These functions find
them, and resolve duplicate keys by document order: year, ``doc_seq``, position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from courseloom.functions.json_reader import (
    DESCENDANTS,
    EACH,
    Step,
    outermost,
    objects_with_keys,
    record_type,
    select_keys,
)
from courseloom.operators.dedup import keep_last
from courseloom.plans.documents import flatten, shape

NESTED_KINDS = ("object", "array")


def _find_nodes(documents: DataFrame, *path: Step) -> DataFrame:
    return flatten.nodes(documents, path, "entry_no")


def _keep_last_per_key(found: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    return keep_last(
        found, ["academic_year", key], ["doc_seq", "entry_no"], **aggregates
    )


def _each_entry(fields: Sequence[str]) -> Step:
    value_type = record_type("_kind", "_text", "_json", *fields)
    return EACH.of_any_kind().key_as("key").value_as("value", value_type)


def deep_values(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each scalar value, including JSON null, under each key. Arrays are not traversed."""
    key_step = select_keys(*keys).of_any_kind().key_as("search_key")
    return (
        _find_nodes(
            documents,
            objects_with_keys(*keys),
            key_step.value_as("value", record_type("_kind", "_text")),
        )
        .filter(~col("value._kind").isin(*NESTED_KINDS))
        .groupBy("search_key", col("value._text").alias("value_text"))
        .agg(count("*").alias("occurrences"))
    )


def child_keys(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each child key of the objects under each key. Arrays are not traversed."""
    children = _find_nodes(
        documents,
        objects_with_keys(*keys),
        select_keys(*keys).key_as("search_key"),
        EACH.of_any_kind().key_as("child_key"),
    )
    return children.groupBy("search_key", "child_key").agg(
        count("*").alias("occurrences")
    )


def merge_children(
    documents: DataFrame, key: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Merge each year's objects under ``key`` into one map, as rows of ``key`` and ``value``.

    For duplicate keys the last entry is kept, ordered by the start position of its owning object.
    Each value has ``_kind``, ``_text`` and ``_json``, plus the text of any requested ``fields``.
    """
    return _keep_last_per_key(
        _find_nodes(
            documents, objects_with_keys(key), select_keys(key), _each_entry(fields)
        ),
        "key",
    )


def merge_at_depth(
    documents: DataFrame, depth: int, fields: Sequence[str] = ()
) -> DataFrame:
    """Merge each year's objects at ``depth``, like :func:`merge_children`. The root has depth 0."""
    return _keep_last_per_key(
        _find_nodes(documents, *[EACH] * depth, _each_entry(fields)), "key"
    )


def find_course_records(documents: DataFrame, *keys: str) -> DataFrame:
    """Return all course records, placed or not, as ``course_key``, ``course_id`` and ``course``."""
    records = _find_nodes(documents, outermost("predmeti"), shape.each_course(*keys))
    return records.withColumn("course_id", shape.read_id(col("course.ISVU")))


def course_index(documents: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate :func:`find_course_records` by year and course key, keeping the last record.

    ``copies`` is the record count per key, and ``first_seen`` orders keys by first occurrence.
    """
    return _keep_last_per_key(
        find_course_records(documents, *keys),
        "course_key",
        copies=count("*"),
        first_seen=F.min(struct("doc_seq", "entry_no")),
    )


def profile_structure(documents: DataFrame) -> DataFrame:
    """Count nodes and distinct documents by depth, key and JSON type.

    Array elements are labelled ``[]``, and all-digit keys ``#``.
    """
    profile_step = DESCENDANTS.key_as("key").value_as(
        "values", record_type("depth", "kind", "count")
    )
    key = col("key")
    label = when(key.isNull(), "[]").when(key.rlike(r"\A[0-9]+\z"), "#").otherwise(key)
    grouped = _find_nodes(documents, profile_step).groupBy(
        col("values.depth").cast("int").alias("node_depth"),
        label.alias("key_label"),
        col("values.kind").alias("value_kind"),
    )
    return grouped.agg(
        F.sum(col("values.count").cast("bigint")).alias("nodes"),
        count_distinct("doc_seq").alias("documents"),
    )
