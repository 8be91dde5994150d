"""Store every JSON value of the documents as a table row, so that JSON is decoded only once.

Each delivery adds a folder of Parquet files. Rows are sorted by key, so a key lookup reads only
the matching row groups and pages. See :mod:`courseloom.plans.documents.node_search`.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from courseloom.functions.json_reader import JSON_TYPE_NAMES, decode_document, text_of
from courseloom.session import limit_arrow_batch_size
from courseloom.sources import filesystem
from courseloom.sources.lease import Lease
from courseloom.workspace import materialize_with_metrics

# Executors receive this module with each task, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_SCHEMA = pa.schema(
    {
        "doc_seq": pa.int64(),
        "academic_year": pa.int32(),
        "node_no": pa.int64(),
        "parent_no": pa.int64(),
        "owner_no": pa.int64(),
        "last_no": pa.int64(),
        "node_depth": pa.int32(),
        "in_array": pa.bool_(),
        "parent_key": pa.string(),
        "node_key": pa.string(),
        "value_kind": pa.string(),
        "node_path": pa.string(),
        "value_text": pa.string(),
    }
)

_FILE_SORT_COLUMNS = ("node_key", "parent_key", "doc_seq", "node_no")

# Each task sorts its documents' node rows, which are about 15 times the size of the JSON text.
_TEXT_BYTES_PER_TASK = 16 * 2**20

_BATCH_BYTES = 4 * 2**20
_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 * 2**20}


def _iter_node_rows(root: dict) -> Iterator[tuple]:
    """Yield the columns from ``node_no`` onward for each node, keeping only one path in memory.

    Traversal is post-order, because a container's ``last_no`` is known only after its children.
    """
    node_no, path, stack = 0, b"", []
    children = iter(root.items())
    parent_no = 0
    owner_no = 0
    parent_key = None
    in_array = False
    while True:
        depth = len(stack) + 1
        for step, value in children:
            node_no += 1
            key = text_of(step)
            kind = JSON_TYPE_NAMES.get(type(value), "null")
            token = (
                b"%d" % step
                if key is None
                else key.replace(b"~", b"~0").replace(b"/", b"~1")
            )
            pointer = path + b"/" + token
            if kind == "object" or kind == "array":
                stack.append(
                    (
                        children,
                        parent_no,
                        owner_no,
                        parent_key,
                        in_array,
                        kind,
                        len(path),
                    )
                )
                children = iter(value.items()) if kind == "object" else enumerate(value)
                parent_no, owner_no, parent_key, path = node_no, parent_no, key, pointer
                in_array = in_array or kind == "array"
                break
            position = node_no, parent_no, owner_no, node_no, depth, in_array
            yield position + (parent_key, key, kind, pointer, text_of(value))
        else:
            if not stack:
                return
            container_no, key = parent_no, parent_key
            children, parent_no, owner_no, parent_key, in_array, kind, path_end = (
                stack.pop()
            )
            position = container_no, parent_no, owner_no, node_no, depth - 1, in_array
            yield position + (parent_key, key, kind, path, None)
            path = path[:path_end]


def _build_sorted_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Build a batch in the file sort order, so that Spark's sort only has to merge sorted runs."""
    batch = pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_NODE_SCHEMA)))
    sort_keys = [(column, "ascending") for column in _FILE_SORT_COLUMNS]
    return batch.sort_by(sort_keys, null_placement="at_start")


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for document in (row for batch in batches for row in batch.to_struct_array()):
        doc_seq, year, text = document.as_py().values()
        for row in _iter_node_rows(decode_document(text)[0]):
            rows.append((doc_seq, year, *row))
            buffered_bytes += len(row[-2]) + len(row[-1] or b"")
            if buffered_bytes > _BATCH_BYTES:
                yield _build_sorted_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield _build_sorted_batch(rows)


class NodeTable:
    """The node table stored in ``folder``. Appends are atomic, and a lease serialises writers.

    Each task decodes and sorts about ``task_bytes`` of JSON text, regardless of delivery size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, task_bytes: int = _TEXT_BYTES_PER_TASK
    ):
        self.spark = spark
        self.folder = folder
        self.task_bytes = task_bytes

    def read(self) -> DataFrame:
        """Return one row per non-root node of each valid document, including objects and arrays.

        ``node_no`` numbers a document's nodes from 1 in document order; the root is 0.
        ``parent_no`` is a node's parent, ``owner_no`` its grandparent, and ``last_no`` the last
        node in its subtree. ``node_path`` is its JSON Pointer, ``node_key`` and ``parent_key`` are
        null for array elements, and ``in_array`` is true if any ancestor is an array. Only scalars
        have a ``value_text``.
        """
        node_paths = [
            path.removesuffix("documents") + "nodes" for path in self._registers()
        ]
        return self.spark.read.schema(from_arrow_schema(_NODE_SCHEMA)).parquet(
            *node_paths
        )

    def extend(self, documents: DataFrame) -> int:
        """Append the documents whose ``doc_seq`` is not yet stored, and return their count.

        Invalid documents produce no nodes. A duplicate ``doc_seq`` in the delivery is an error.
        """
        spark = self.spark
        with Lease(spark, f"{self.folder}/_lease"), filesystem.scratch_scope(
            spark, "nodes"
        ):
            stored_ids = spark.read.schema("doc_seq bigint").parquet(*self._registers())
            doc_stats = documents.groupBy("doc_seq").agg(
                count("*").alias("count"), F.sum(octet_length("doc")).alias("size")
            )
            flagged = doc_stats.join(
                stored_ids.withColumn("known", lit(True)), "doc_seq", "left"
            )
            aggregates = {
                "all": count("*"),
                "known": count("known"),
                "most": F.max("count"),
            }
            new_bytes = zeroifnull(F.sum(when(isnull("known"), col("size"))))
            flagged, metrics = materialize_with_metrics(
                flagged, "numbers", new_bytes=new_bytes, **aggregates
            )
            if metrics["all"] == metrics["known"]:
                return 0
            if metrics["most"] > 1:
                raise ValueError(
                    "Several documents of the delivery have the same doc_seq."
                )
            new_ids = flagged.where("known IS NULL").select(
                col("doc_seq").cast("bigint")
            )
            new_docs = (
                documents.join(new_ids, "doc_seq", "semi")
                if metrics["known"]
                else documents
            )
            self._write(new_docs, new_ids, metrics["new_bytes"])
        return metrics["all"] - metrics["known"]

    def _write(self, documents: DataFrame, doc_ids: DataFrame, text_bytes: int) -> None:
        limit_arrow_batch_size(self.spark)
        version_dir = filesystem.get_next_version_path(self.spark, self.folder)
        raw_docs = documents.select(
            "doc_seq", "academic_year", col("doc").cast("binary")
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            text_bytes // self.task_bytes + 1,
        )
        nodes = raw_docs.repartition(num_partitions, "doc_seq").mapInArrow(
            _decode_batches, from_arrow_schema(_NODE_SCHEMA)
        )
        sorted_nodes = nodes.sortWithinPartitions(*_FILE_SORT_COLUMNS)
        sorted_nodes.write.options(**_ROW_GROUP_OPTIONS).parquet(f"{version_dir}/nodes")
        doc_ids.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            f"{version_dir}/documents"
        )

    def _registers(self) -> list[str]:
        return filesystem.list_completed_dirs(self.spark, f"{self.folder}/v*/documents")
