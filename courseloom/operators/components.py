"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration every node is labelled with its lowest-hashing neighbour, itself included, and edges
between nodes with the same label are dropped. The graph never grows, and the number of iterations
is logarithmic in its size, regardless of its diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.workspace import materialize


def _normalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = edges.select(
        least(src, dst).alias("low"), greatest(src, dst).alias("high")
    )
    return materialize(endpoints.filter(col("low") != col("high")).distinct(), "links")


def _compute_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("low") <= hash_node("high"), col("low")).otherwise(
        col("high")
    )
    candidates = edges.select(
        explode(array("low", "high")).alias("node"), min_hash_node.alias("label")
    )
    labels = candidates.groupBy("node").agg(
        min_by("label", hash_node("label")).alias("label")
    )
    return materialize(labels, "labels")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value of the column with its label, if it has one."""
    labelled = df.join(labels.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(df.columns)


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each of the distinct ``nodes`` (one column) as ``node``, with its component ``label``.

    Two nodes have the same label if ``edges`` (two columns) contains a path between them.
    """
    remaining_edges = _normalize_edges(edges, *edges.columns)
    label_mappings = []
    while not remaining_edges.isEmpty():
        labels = _compute_labels(remaining_edges, seed=len(label_mappings))
        label_mappings.append(labels)
        remaining_edges = _normalize_edges(
            _relabel(_relabel(remaining_edges, "low", labels), "high", labels),
            "low",
            "high",
        )

    # Compose the mappings in reverse order so that the smallest tables are joined first.
    label_mappings.insert(0, nodes.toDF("node").withColumn("label", col("node")))
    final_labels = label_mappings.pop()
    for labels in reversed(label_mappings):
        final_labels = _relabel(labels, "label", final_labels)
    return materialize(final_labels, "components")


def find_connected_components(
    memberships: DataFrame, group: str, member: str
) -> DataFrame:
    """Return each ``member`` with its component's smallest member (``component``) and ``size``.

    Members are connected if they share a group. Each group is represented as a star, with edges
    from its smallest member to the others, rather than by all of its pairs.
    """
    hubs = aggregate_for_skew_join(memberships, [group], hub=F.min(member))
    star_edges = memberships.join(hubs, group).select(member, "hub")
    labels = label_components(memberships.select(member).distinct(), star_edges)
    components = aggregate_for_skew_join(
        labels, ["label"], component=F.min("node"), size=count("*")
    )
    return labels.join(components, "label").select(
        col("node").alias(member), "component", "size"
    )
