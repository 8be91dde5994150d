"""Export documents as flat binary files of token ids, the format many training frameworks read."""

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode, size

from courseloom.llm.corpus import ensure_parallelism, text_or_empty
from courseloom.llm.tokenizer import Encoder, Vocabulary
from courseloom.operators.prefix_scan import exclusive_scan
from courseloom.sources import filesystem
from courseloom.sources.task_files import resolve_filesystem
from courseloom.workspace import materialize


def _write_file(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    uri: str,
    dtype: str,
) -> Iterator[pa.RecordBatch]:
    """Write to a temp file that Spark ignores, then rename, so failed attempts stay invisible."""
    partition_id = TaskContext.get().partitionId()
    doc_ids = []
    file_system, folder = resolve_filesystem(uri)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            for token_ids, _ in encoder().encode(batch["text"]):
                file.write(token_ids.astype(dtype).tobytes())
    file_system.move(temp_path, f"{folder}/tokens-{partition_id:08}.bin")
    yield pa.record_batch(
        {"task": [partition_id], "doc_ids": pa.array([doc_ids], pa.list_(pa.int64()))}
    )


def write_flat_files(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, dtype: str = "<u2"
) -> DataFrame:
    """Write each row's token ids and an EOS token to a new directory, without shuffling or indexing.

    Returns a mapping from ``document_no`` to ``doc_id``, numbered from 0 across the files in
    filename order. A null or empty text produces only the EOS token. Duplicate rows are all
    written, texts are never truncated, and empty input produces only empty files.
    """
    if vocabulary.id_bits() > 8 * np.dtype(dtype).itemsize:
        raise ValueError(f"The ids of this vocabulary do not fit in {dtype}.")
    spark = documents.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    uri = filesystem.ensure_dir(spark, folder)
    write_partition = partial(
        _write_file, encoder=vocabulary.encoder(spark), uri=uri, dtype=dtype
    )

    # Sort within partitions so that every attempt of a task writes the same bytes.
    texts = ensure_parallelism(documents).select(
        "doc_id", text_or_empty().alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    files = sorted_texts.mapInArrow(
        write_partition, "task bigint, doc_ids array<bigint>"
    )
    files = materialize(files.withColumn("documents", size("doc_ids")), "flat-files")
    file_offsets = exclusive_scan(files, ["task"], before=(F.sum, "documents"))
    doc_positions = file_offsets.select(
        "before", posexplode("doc_ids").alias("place", "doc_id")
    )
    return doc_positions.selectExpr("before + place AS document_no", "doc_id")
