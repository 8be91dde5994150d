"""A document archive with an inverted index from programme acronym to file and row group.

Without the index, a report on one programme has to scan the full text of every document. With it,
the report reads a few index rows and then only the row groups they point to.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    substring_index,
)

from courseloom.plans.documents import flatten, shape
from courseloom.plans.views import filter_by_year
from courseloom.sources import filesystem
from courseloom.sources.lease import Lease
from courseloom.sources.task_files import open_file

_COLUMNS = ["doc_seq", "academic_year", "doc"]
_DOCUMENTS_DDL = "doc_seq bigint, academic_year int, doc string"
_INDEX_DDL = (
    "acronym string, academic_year int, file string, row_group bigint, row bigint"
)


class IndexedArchive:
    """An indexed archive in a ``folder`` accessible to both Spark and PyArrow.

    Indexed paths are relative, so the folder can be moved as a whole. A delivery and its index
    become visible atomically, and a lease serializes writers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def add(self, documents: DataFrame, row_group_bytes: int = 2**18) -> None:
        """Write a delivery unmodified, in small row groups, and index its valid documents."""
        options = {
            "parquet.block.size": row_group_bytes,
            "parquet.page.size.row.check.min": 1,
        }
        with Lease(self.spark, f"{self.folder}/_lease"):
            version_path = filesystem.get_next_version_path(self.spark, self.folder)
            documents.write.options(**options).parquet(f"{version_path}/documents")
            entries = self._entries(self._stored(f"{version_path}/documents"))
            writer = entries.sortWithinPartitions("acronym").write
            writer.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
                f"{version_path}/index"
            )

    def documents(self) -> DataFrame:
        """Read the documents of all committed deliveries."""
        return self._stored(
            *[path.removesuffix("index") + "documents" for path in self._indexes()]
        )

    def row_groups(self, acronym: str, year: int | None = None) -> DataFrame:
        """Return each ``file`` and ``row_group`` containing the acronym, with matching ``rows``."""
        index = self.spark.read.schema(_INDEX_DDL).parquet(*self._indexes())
        entries = filter_by_year(index, year).filter(col("acronym") == acronym)
        return entries.groupBy("file", "row_group").agg(
            collect_list("row").alias("rows")
        )

    def with_acronym(self, acronym: str, year: int | None = None) -> DataFrame:
        """Read the documents containing this exact programme acronym, optionally for one year."""
        uri = filesystem.get_qualified_uri(self.spark, self.folder)

        def read_matching_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            locations = (
                location for batch in batches for location in batch.to_pylist()
            )
            for file_path, file_locations in groupby(locations, itemgetter("file")):
                with open_file(f"{uri}/{file_path}") as file, pq.ParquetFile(
                    file
                ) as reader:
                    for location in file_locations:
                        row_group = reader.read_row_group(
                            location["row_group"], _COLUMNS
                        )
                        yield from row_group.select(_COLUMNS).take(
                            location["rows"]
                        ).to_batches()

        # Set the partition count explicitly, or Spark would coalesce these small partitions.
        num_partitions = self.spark.sparkContext.defaultParallelism
        matches = self.row_groups(acronym, year).repartition(num_partitions, "file")
        return matches.sortWithinPartitions("file", "row_group").mapInArrow(
            read_matching_rows, _DOCUMENTS_DDL
        )

    def _entries(self, documents: DataFrame) -> DataFrame:
        uri = filesystem.get_qualified_uri(self.spark, self.folder)

        @arrow_udf("row_group bigint, row bigint")
        def locate_rows(files: pa.Array, row_indices: pa.Array) -> pa.Array:
            files = files.dictionary_encode()
            row_groups = np.zeros(len(row_indices), np.int64)
            offsets = row_indices.to_numpy().copy()
            for file_index, file_path in enumerate(files.dictionary):
                with open_file(f"{uri}/{file_path}") as file:
                    footer = pq.read_metadata(file)
                row_counts = [
                    footer.row_group(n).num_rows for n in range(footer.num_row_groups)
                ]
                starts = np.cumsum([0, *row_counts])
                mask = files.indices.to_numpy() == file_index
                row_groups[mask] = np.searchsorted(starts, offsets[mask], "right") - 1
                offsets[mask] -= starts[row_groups[mask]]
            return pa.StructArray.from_arrays(
                [row_groups, offsets], ["row_group", "row"]
            )

        relative_path = substring_index("_metadata.file_path", "/", -3).alias("file")
        with_metadata = documents.select("*", relative_path, "_metadata.row_index")
        parsed = flatten.parse(with_metadata, programmes=shape.PROGRAMMES)
        acronym = explode_outer(array_distinct("programmes.programme.Info.akronim"))
        exploded = parsed.select(
            acronym.alias("acronym"), "academic_year", "file", "row_index"
        )
        entries = exploded.dropna(subset="acronym").withColumn(
            "place", locate_rows("file", "row_index")
        )
        return entries.select("acronym", "academic_year", "file", "place.*")

    def _stored(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(_DOCUMENTS_DDL).parquet(*paths)

    def _indexes(self) -> list[str]:
        return filesystem.list_completed_dirs(self.spark, f"{self.folder}/v*/index")
