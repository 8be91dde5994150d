"""A streaming source that lists the files under a directory, regardless of name or age.

Spark's file source ignores some names, skips files older than those it has already seen, and keeps
every name in driver memory. This source instead uses per-directory fingerprints as its offset: the
file count and a checksum of the file names. A micro-batch lists the directories whose fingerprint
has changed, with one task per directory. An unchanged tree triggers no Spark job.
"""

import re
import sys
from collections.abc import Iterator
from hashlib import blake2b
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from courseloom.sources import filesystem
from courseloom.sources.listing import LISTING_SCHEMA, entries, iter_listing_batches

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_YEAR_FOLDER_PATTERN = re.compile(r"(?:academic_year=)?(-?[0-9]+)")


class FolderStreamReader(DataSourceStreamReader):
    """Recursively lists the academic year directories under ``uri``."""

    def __init__(self, uri: str):
        self._uri = uri.rstrip("/")

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        top_level_dirs = [name for name, is_folder in entries(self._uri) if is_folder]
        pending = [
            f"{name}/"
            for name in filter(_YEAR_FOLDER_PATTERN.fullmatch, top_level_dirs)
        ]
        fingerprints = {}
        while pending:
            folder, file_count, checksum = pending.pop(), 0, 0
            for name, is_folder in entries(self._uri, folder):
                if is_folder:
                    pending.append(f"{folder}{name}/")
                else:
                    file_count += 1
                    checksum ^= int.from_bytes(
                        blake2b(name.encode(), digest_size=8).digest()
                    )
            fingerprints[folder] = f"{file_count}:{checksum:x}"
        return dict(sorted(fingerprints.items()))

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[InputPartition]:
        return [
            InputPartition(folder) for folder in end if end[folder] != start.get(folder)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        year_dir, _, subfolder = partition.value.partition("/")
        year = int(_YEAR_FOLDER_PATTERN.fullmatch(year_dir)[1])
        return iter_listing_batches(year, f"{self._uri}/{quote(year_dir)}", subfolder)


class _FolderDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "courseloom_folder"

    def schema(self) -> StructType:
        return from_arrow_schema(LISTING_SCHEMA)

    def streamReader(self, schema: StructType) -> FolderStreamReader:
        return FolderStreamReader(self.options["uri"])


def stream_changed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``academic_year``, ``uri`` and ``file_name`` for all files in changed directories."""
    spark.dataSource.register(_FolderDataSource)
    uri = filesystem.get_qualified_uri(spark, folder)
    return spark.readStream.format(_FolderDataSource.name()).option("uri", uri).load()
