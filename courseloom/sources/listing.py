"""List folders of any size on the executors, in bounded batches.

Spark's built-in listing is held on the driver, and skips empty files and names like ``_7.json``.
"""

import os
import sys
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from courseloom.sources import filesystem
from courseloom.sources.task_files import resolve_filesystem

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = pa.schema(
    {"academic_year": pa.int32(), "uri": pa.string(), "file_name": pa.string()}
)

NAMES_AT_ONCE = 10_000


def entries(uri: str, subfolder: str = "") -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each entry in a folder.

    Local and mounted folders are streamed. On other file systems, PyArrow loads the full listing.
    """
    file_system, root = resolve_filesystem(uri)
    path = f"{root}/{subfolder}".rstrip("/")
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(path) as listing:
            yield from (
                (entry.name, entry.is_dir())
                for entry in listing
                if entry.is_file() or entry.is_dir()
            )
    else:
        listing = file_system.get_file_info(FileSelector(path))
        yield from (
            (entry.base_name, entry.type == FileType.Directory) for entry in listing
        )


def iter_listing_batches(
    year: int, uri: str, subfolder: str = ""
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the files in a year's folder or its ``subfolder/``, named relative to ``uri``."""
    names = (
        subfolder + name for name, is_folder in entries(uri, subfolder) if not is_folder
    )
    while batch := list(islice(names, NAMES_AT_ONCE)):
        yield pa.record_batch(
            [[year] * len(batch), [uri] * len(batch), batch], schema=LISTING_SCHEMA
        )


def list_files(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    """Return the ``academic_year``, folder ``uri`` and ``file_name`` of every file in the folders."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (row for batch in batches for row in batch.to_pylist()):
            yield from iter_listing_batches(folder["academic_year"], folder["uri"])

    uris = [filesystem.get_qualified_uri(spark, folder) for folder in folders.values()]
    folder_table = pa.table(
        [list(folders), uris], schema=pa.schema(list(LISTING_SCHEMA)[:2])
    )
    return spark.createDataFrame(folder_table).mapInArrow(
        list_folders, from_arrow_schema(LISTING_SCHEMA)
    )


def with_file_sizes(files: DataFrame) -> DataFrame:
    """Add a ``size`` column. Each file needs a metadata call, so the work is spread across all cores."""

    @arrow_udf("bigint")
    def get_sizes(uris: pa.Array, names: pa.Array) -> pa.Array:
        locations = {uri: resolve_filesystem(uri) for uri in uris.unique().to_pylist()}
        resolved_files = zip(map(locations.get, uris.to_pylist()), names.to_pylist())
        sizes = [
            fs.get_file_info(f"{root}/{name}").size
            for (fs, root), name in resolved_files
        ]
        return pa.array(sizes, pa.int64())

    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(cores, "file_name").withColumn(
        "size", get_sizes("uri", "file_name")
    )
