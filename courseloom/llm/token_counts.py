"""Count tokens per document in flat token files that have separators but no index.

Files of any size are split into fixed-size blocks, and each block is searched for the
end-of-document id with one vectorized comparison. A document may span many blocks, so a prefix scan
gives each block the end position of the previous document and the number of preceding documents.
Only the separator positions are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    raise_error,
    sequence,
    struct,
    transform,
    when,
)

from courseloom.operators.prefix_scan import exclusive_scan
from courseloom.sources.task_files import resolve_filesystem
from courseloom.workspace import materialize

_TOKENS_PER_TASK = 2**27


def _list_token_files(spark: SparkSession, path: str, width: int) -> DataFrame:
    """List each non-empty file's ``uri`` and number of ``tokens`` without reading its content."""
    uri = col("_metadata.file_path")
    size_error = raise_error(concat(uri, lit(f" is no sequence of {width}-byte ids")))
    token_count = when(
        col("length") % width == 0, expr(f"length div {width}")
    ).otherwise(size_error)
    listing = spark.read.format("binaryFile").load(path)
    return listing.select(uri.alias("uri"), token_count.alias("tokens")).filter(
        "tokens > 0"
    )


def _find_separators(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, end_id: int, total: int
) -> Iterator[pa.RecordBatch]:
    """Yield the exclusive end positions of the documents that end in each block.

    The final document ends at the end of the input, even without a separator.
    """
    for batch in batches:
        for uri, token_offset, size, position in zip(*batch.to_pydict().values()):
            file_system, path = resolve_filesystem(uri)
            with file_system.open_input_file(path) as file:
                content = file.read_at(
                    size * dtype.itemsize, token_offset * dtype.itemsize
                )
            is_end = np.frombuffer(content, dtype, size) == end_id
            is_unterminated = position + size == total and not is_end[-1]
            is_end[-1] |= is_unterminated
            ends = pa.array(
                [position + np.flatnonzero(is_end) + 1], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {"position": [position], "ends": ends, "cut_off": [is_unterminated]}
            )


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return each document's zero-based ``document_no``, ``start``, ``n_tokens`` and ``terminated``.

    ``path`` is a file, directory or glob accessible to both Spark and PyArrow. The files must
    contain only ids of the NumPy ``dtype``. They are read as one sequence in path order, so a
    document may span files. Counts include the ``end_id``, so an empty document has a count of 1.
    Tokens after the last end id form an unterminated document. Empty files are ignored, and an input
    with no tokens returns no rows. A file that ends in the middle of an id fails the job with an
    error naming that file.
    """
    files = materialize(
        _list_token_files(spark, path, np.dtype(dtype).itemsize), "token-files"
    )
    total = files.agg(F.sum("tokens")).first()[0] or 0
    token_offset = explode(sequence(lit(0), col("tokens") - 1, lit(block_tokens)))
    block_offsets = exclusive_scan(files, ["uri"], before=(F.sum, "tokens")).withColumn(
        "skipped", token_offset
    )
    blocks = block_offsets.select(
        "uri",
        "skipped",
        least(col("tokens") - col("skipped"), lit(block_tokens)).alias("size"),
        (col("before") + col("skipped")).alias("position"),
    )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, total // _TOKENS_PER_TASK
    )
    find_separators = partial(
        _find_separators, dtype=np.dtype(dtype), end_id=end_id, total=total
    )
    separators = blocks.repartition(num_partitions, "position").mapInArrow(
        find_separators, "position bigint, ends array<bigint>, cut_off boolean"
    )
    summary_columns = {"n_ends": F.size("ends"), "last_end": array_max("ends")}
    scanned_blocks = exclusive_scan(
        materialize(separators.withColumns(summary_columns), "separators"),
        ["position"],
        documents_before=(F.sum, "n_ends"),
        open_since=(F.max, "last_end"),
    )

    def build_document_struct(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), "open_since")
        return struct(
            (col("documents_before") + index).alias("document_no"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (~col("cut_off") | (end < total)).alias("terminated"),
        )

    return scanned_blocks.select(inline(transform("ends", build_document_struct)))
