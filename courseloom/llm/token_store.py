"""Store a tokenized corpus as bit-packed binary files, sorted by ``doc_id`` or shuffled per epoch.

``shards/*.bin`` contain only *blocks*. A block holds the token ids of whole documents, each
followed by the end id, packed at the minimum bit width for the vocabulary. ``index`` is a Parquet
table with one row per block: its ``shard`` and byte ``offset``, its ``bits`` per id, the corpus
position of its first id (``start``), its ``n_tokens``, and its documents' ``doc_ids`` and
``lengths``. The location of any id can therefore be computed and read without loading its block.

Each task attempt writes a uniquely named shard, and Spark commits the index rows of only one
attempt. Orphaned shards from a lost executor are never indexed, so they are never read.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from courseloom.llm import bit_packing
from courseloom.llm.corpus import document_key, text_or_empty
from courseloom.llm.tasks import iter_batch_ranges, sizes_to_offsets
from courseloom.llm.tokenizer import Encoder, Vocabulary
from courseloom.operators.prefix_scan import exclusive_scan
from courseloom.sources import filesystem
from courseloom.sources.task_files import resolve_filesystem
from courseloom.workspace import materialize

_TOKENS_PER_TASK = 2**26

_BLOCK_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "bits": pa.int32(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], block_tokens: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield each block's token ids and the index metadata for its documents."""
    for batch in batches:
        doc_ids = batch["doc_id"]
        for ids, lengths in encoder().encode(batch["text"]):
            offsets = sizes_to_offsets(lengths)
            for low, high in iter_batch_ranges(lengths, block_tokens):
                doc_metadata = {
                    "doc_ids": doc_ids[low:high].to_pylist(),
                    "lengths": lengths[low:high],
                }
                yield ids[offsets[low] : offsets[high]], doc_metadata
            doc_ids = doc_ids[len(lengths) :]


def _write_shard(
    batches: Iterator[pa.RecordBatch], blocks: Callable, shards_uri: str, bits: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    shard = {
        "task": partition_id,
        "shard": f"{partition_id:06}-{uuid.uuid4().hex}.bin",
        "bits": bits,
    }
    file_system, path = resolve_filesystem(f"{shards_uri}/{shard['shard']}")
    file, index_rows = None, []
    with ExitStack() as stack:
        for ids, doc_metadata in blocks(batches):
            file = file or stack.enter_context(file_system.open_output_stream(path))
            index_rows.append(
                shard | doc_metadata | {"offset": file.tell(), "n_tokens": len(ids)}
            )
            file.write(bit_packing.pack(ids, bits))
    yield pa.RecordBatch.from_pylist(index_rows, _BLOCK_SCHEMA)


def read_ids(shards_uri: str, block: dict, start: int, count: int) -> np.ndarray:
    """Read ``count`` ids from position ``start`` in a block, fetching only the bytes needed.

    ``block`` is a row of the index.
    """
    file_system, path = resolve_filesystem(f"{shards_uri}/{block['shard']}")
    offset, size = bit_packing.byte_range(block["bits"], start, count)
    with file_system.open_input_file(path) as file:
        packed = file.read_at(size, block["offset"] + offset)
    if len(packed) < size:
        raise OSError(f"{path} is shorter than its index says.")
    return bit_packing.unpack(packed, block["bits"])[start % bit_packing.GROUP_SIZE :][
        :count
    ]


def _read_blocks(
    batches: Iterator[pa.RecordBatch], shards_uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in map(pa.StructScalar.as_py, batch.to_struct_array()):
            ids = read_ids(shards_uri, block, 0, block["n_tokens"])
            offsets = sizes_to_offsets(block["lengths"])
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32) * 4),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": block["lengths"],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(offsets) - 1, buffers
                    ),
                }
            )


def _add_epoch_keys(texts: DataFrame, seed: int) -> DataFrame:
    """Assign a document's n-th copy to epoch n, with a seeded random order within each epoch.

    Copies are aggregated into a count first, so heavy duplication does not create a hot key.
    """
    copy_counts = texts.groupBy("key", "text").count()
    copies = copy_counts.withColumn("epoch", explode(sequence(lit(1), "count")))
    sort_hash = xxhash64(lit(seed), "epoch", "key").alias("draw")
    return copies.select(struct("epoch", sort_hash, "key.*").alias("key"), "text")


class TokenStore:
    """A token store in a ``folder`` accessible to both Spark and PyArrow, such as on HDFS or S3."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        block_tokens: int = 2**18,
        epoch_seed: int | None = None,
    ) -> "TokenStore":
        """Tokenize the full text of every row and write it to the folder, which must not exist.

        A null or empty text is stored as just the end id, and a long text produces a block larger
        than ``block_tokens``. An empty input produces a store with no blocks. Rows are sorted by
        ``doc_id`` with nulls last, and duplicate rows are all written consecutively.

        With an ``epoch_seed``, rows are instead ordered for sequential reading: every document once
        in shuffled order, then the documents that have a second copy, reshuffled, and so on.
        """
        if filesystem.exists(self.spark, self.folder):
            raise FileExistsError(self.folder)
        shards_uri = filesystem.ensure_dir(self.spark, f"{self.folder}/shards")
        encode_blocks = partial(
            _encode_blocks,
            encoder=vocabulary.encoder(self.spark),
            block_tokens=block_tokens,
        )
        bits = vocabulary.id_bits()
        write_shard = partial(
            _write_shard, blocks=encode_blocks, shards_uri=shards_uri, bits=bits
        )

        texts = documents.select(
            document_key().alias("key"), text_or_empty().alias("text")
        )
        texts = texts if epoch_seed is None else _add_epoch_keys(texts, epoch_seed)
        ordered = texts.repartitionByRange("key").sortWithinPartitions("key")
        ordered = ordered.select(
            col("key.doc_id").cast("bigint").alias("doc_id"), "text"
        )
        written_blocks = materialize(
            ordered.mapInArrow(write_shard, from_arrow_schema(_BLOCK_SCHEMA)), "blocks"
        )
        index = exclusive_scan(
            written_blocks, ["task", "offset"], start=(F.sum, "n_tokens")
        )
        writer = index.drop("task").write.options(**filesystem.SUCCESS_MARKER_OPTIONS)
        writer.parquet(f"{self.folder}/index")
        return self

    def index(self) -> DataFrame:
        """Read the index table, which has one row per block."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Read all shards and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` is a binary column of little-endian 32-bit integers, which can be decoded with
        ``np.frombuffer(ids, "<u4")``.
        """
        index = self.index()
        (total_tokens,) = index.agg(F.sum("n_tokens")).first()
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            (total_tokens or 0) // _TOKENS_PER_TASK,
        )
        return index.repartition(num_partitions, "start").mapInArrow(
            partial(_read_blocks, shards_uri=self._shards_uri()),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def span(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids from corpus position ``start``, or fewer if the corpus ends first."""
        stop = start + count
        shards_uri = self._shards_uri()
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        blocks = (
            self.index().drop("doc_ids", "lengths").where(overlaps).orderBy("start")
        )
        parts = [np.zeros(0, "<u4")]
        for block in blocks.collect():
            local_start = max(start - block.start, 0)
            local_stop = min(stop - block.start, block.n_tokens)
            parts.append(
                read_ids(
                    shards_uri, block.asDict(), local_start, local_stop - local_start
                )
            )
        return np.concatenate(parts)

    def _shards_uri(self) -> str:
        return filesystem.get_qualified_uri(self.spark, f"{self.folder}/shards")
