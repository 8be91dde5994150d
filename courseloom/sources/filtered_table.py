"""An append-only Parquet table with Bloom filters on its keys, so small batches skip most files.

Each append writes a *segment*: data files range-partitioned by key hash, and a blocked Bloom filter
(Putze, Sanders and Singler, 2007) stored as a table. A key's hash selects one block of eight words,
and one bit in each word. Each block records the file that contains its keys, so probing is a join
that yields the few files that may contain an incoming key. Only those are read and compared
exactly. The filter has one row per 8 to 16 keys and a false positive rate below 1 in 10,000.

Segments of similar size are compacted, so the number of filters to probe is logarithmic in the
table size rather than linear in the batch count. Superseded segments are kept for active readers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    substring_index,
    xxhash64,
)

from courseloom.operators.joins import null_safe_anti_join
from courseloom.sources import filesystem
from courseloom.sources.lease import Lease
from courseloom.workspace import materialize, materialize_with_metrics

_WORD_COLUMNS = [f"word_{number}" for number in range(8)]
_KEYS_PER_BLOCK = 16
_HASH_BITS = 63


def _with_bloom_bits(hashed_df: DataFrame, shift: Column) -> DataFrame:
    """Add ``shift``, the ``block`` index (``hash >> shift``) and a single-bit mask per word."""
    bit_masks = {
        word: expr(f"shiftleft(1L, int(shiftright(xxhash64(hash), {6 * index}) & 63))")
        for index, word in enumerate(_WORD_COLUMNS)
    }
    with_shift = hashed_df.withColumn("shift", shift)
    return with_shift.withColumns(
        {"block": expr("shiftright(hash, shift)"), **bit_masks}
    )


def _get_data_path(filter_path: str) -> str:
    return f"{filter_path.rpartition('/')[0]}/rows"


def _get_oldest_covered_segment(filter_path: str) -> str:
    """Return the name of the oldest segment whose rows are included in this filter's segment."""
    return filter_path.split("-")[-2]


class BloomFilteredTable:
    """A table stored in ``folder`` with Bloom filters on ``keys``. Key matching is null-safe.

    The first append fixes the schema. Segments are committed atomically and a lease serializes
    writers. The newest segments are compacted once ``segments_per_merge`` are of similar size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        rows_per_file: int = 2**20,
        segments_per_merge: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.rows_per_file = rows_per_file
        self.segments_per_merge = segments_per_merge

    def read(self) -> DataFrame:
        """Read all rows. Requires at least one prior append, even of an empty batch."""
        return self.spark.read.parquet(*map(_get_data_path, self._filters()))

    def candidates(self, batch: DataFrame) -> DataFrame:
        """Return the rows of the data files that may contain a key from the batch.

        Only the file names are collected to the driver, since Spark needs them to read the files.
        """
        filter_paths = self._filters()
        batch = self._conformed(batch)
        if not filter_paths:
            return batch.limit(0)
        shifts = sorted({int(path.rpartition("-")[2]) for path in filter_paths})
        probes = _with_bloom_bits(
            batch.select(self._hash()).distinct(), explode(lit(shifts))
        )
        probes = materialize(probes, "probes").alias("probe")
        joined_df = (
            self.spark.read.parquet(*filter_paths)
            .alias("held")
            .join(probes, ["shift", "block"])
        )
        hits = joined_df.filter(
            " AND ".join(f"(held.{word} & probe.{word}) != 0" for word in _WORD_COLUMNS)
        )
        files = [
            f"{self.folder}/{file}"
            for (file,) in hits.select("file").distinct().collect()
        ]
        return self.spark.read.schema(batch.schema).parquet(*files)

    def absent(self, batch: DataFrame) -> DataFrame:
        """Return the batch rows whose key is not in the table, without deduplicating them."""
        return null_safe_anti_join(
            self._conformed(batch), self.candidates(batch), self.keys
        )

    def append_if_absent(self, batch: DataFrame) -> int:
        """Append the :meth:`absent` rows and return their count. Existing rows are not updated."""
        spark = self.spark
        with Lease(spark, f"{self.folder}/_lease") as lease, filesystem.scratch_scope(
            spark, "new"
        ):
            new_df = self.absent(materialize(batch, "delivered"))
            staged_df, metrics = materialize_with_metrics(
                new_df, "absent", size=count("*")
            )
            if metrics["size"] or not self._filters():
                self._add_segment(staged_df, metrics["size"], lease)
                self._merge_newest(lease)
        return metrics["size"]

    def _merge_newest(self, lease: Lease) -> None:
        """Compact the newest segments, including one only if newer ones total half its size or more."""
        paths_to_merge, newer_bytes = [], 0
        for path in reversed(self._filters()):
            segment_bytes = filesystem.get_total_size(self.spark, _get_data_path(path))
            if paths_to_merge and segment_bytes > 2 * newer_bytes:
                break
            paths_to_merge.append(path)
            newer_bytes += segment_bytes
        if len(paths_to_merge) >= max(self.segments_per_merge, 2):
            df = self.spark.read.parquet(*map(_get_data_path, paths_to_merge))
            self._add_segment(
                df, df.count(), lease, _get_oldest_covered_segment(paths_to_merge[-1])
            )

    def _add_segment(
        self, df: DataFrame, row_count: int, lease: Lease, oldest_segment: str = ""
    ) -> None:
        """Write a segment that supersedes all segments from ``oldest_segment`` onward, if given."""
        segment_path = filesystem.get_next_version_path(self.spark, self.folder)
        oldest_segment = oldest_segment or segment_path.rpartition("/")[2]
        # Salt the hash so that a hot key can span several files, each with its own filter block.
        range_keys = self._hash(), xxhash64(
            "_metadata.file_path", "_metadata.row_index"
        )
        keyed_df = df.select(
            struct(*range_keys).alias("place"), struct("*").alias("row")
        )
        partitioned_df = keyed_df.repartitionByRange(
            row_count // self.rows_per_file + 1, "place"
        )
        partitioned_df.select("row.*").write.parquet(f"{segment_path}/rows")

        shift = _HASH_BITS - (row_count // _KEYS_PER_BLOCK).bit_length()
        file_col = substring_index("_metadata.file_path", "/", -3).alias("file")
        hashed_df = self.spark.read.parquet(f"{segment_path}/rows").select(
            file_col, self._hash()
        )
        by_block = _with_bloom_bits(hashed_df, lit(shift)).groupBy(
            "shift", "block", "file"
        )
        writer = by_block.agg(
            *[bit_or(word).alias(word) for word in _WORD_COLUMNS]
        ).write
        lease.confirm()
        writer.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            f"{segment_path}/filter-{oldest_segment}-{shift}"
        )

    def _hash(self) -> Column:
        return shiftrightunsigned(xxhash64(*self.keys), 64 - _HASH_BITS).alias("hash")

    def _conformed(self, batch: DataFrame) -> DataFrame:
        """Cast the batch to the table's schema, since a number's hash depends on its type."""
        if not (filter_paths := self._filters()):
            return batch
        return batch.to(self.spark.read.parquet(_get_data_path(filter_paths[0])).schema)

    def _filters(self) -> list[str]:
        """Return the filter paths of the segments that have not been superseded, oldest first."""
        live_paths: list[str] = []
        for path in filesystem.list_completed_dirs(
            self.spark, f"{self.folder}/v*/filter-*"
        ):
            live_paths = [
                old
                for old in live_paths
                if _get_oldest_covered_segment(old) < _get_oldest_covered_segment(path)
            ] + [path]
        return live_paths
