"""Read and write folders of UTF-8 documents, stored one per file or one per line."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    spark_partition_id,
    substring_index,
    url_decode,
    xxhash64,
)

from courseloom.operators.numbering import add_row_numbers_per_group
from courseloom.operators.prefix_scan import exclusive_scan
from courseloom.session import limit_arrow_batch_size
from courseloom.sources import filesystem
from courseloom.sources.listing import list_files, with_file_sizes
from courseloom.sources.task_files import resolve_filesystem
from courseloom.workspace import materialize, materialize_with_metrics

_FILES_PER_TASK = 2_000
_BYTES_PER_TASK = 128 * 2**20

# Broadcast threshold in JSON Lines splits (hundreds of terabytes). Each split needs only two numbers.
_BROADCAST_SPLITS = 2_000_000


def read_document_folders(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    """Read each file as a row of ``doc_seq``, ``academic_year``, ``file_name`` and ``doc``.

    Files are read regardless of their name. The documents do not contain the year, so ``folders``
    maps each year to its folder. ``doc_seq`` numbers a folder's files from 1, ordered by the last
    number in the file name and then by name. A minus sign counts only at the start of a name, and
    files without a number sort first.
    """
    return read_listed_files(with_file_sizes(list_files(spark, folders)))


def read_listed_files(files: DataFrame) -> DataFrame:
    """Like :func:`read_document_folders`, but read from a file listing that includes sizes."""
    spark = files.sparkSession

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = {
                uri: resolve_filesystem(uri)
                for uri in batch["uri"].unique().to_pylist()
            }
            for index, row in enumerate(batch.to_pylist()):
                file_system, path = locations[row["uri"]]
                with file_system.open_input_file(f"{path}/{row['file_name']}") as file:
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([file.read()])
                    )

    required_tasks = greatest(
        count("*") / _FILES_PER_TASK, F.sum("size") / _BYTES_PER_TASK
    )
    listing, metrics = materialize_with_metrics(files, "files", tasks=required_tasks)
    file_number = regexp_extract("file_name", r"((?:\A-)?[0-9]+)[^0-9]*\z", 1).try_cast(
        "decimal(38)"
    )
    numbered = add_row_numbers_per_group(
        listing, ["academic_year"], [file_number, "file_name"], "doc_seq"
    )

    num_tasks = max(spark.sparkContext.defaultParallelism, int(metrics["tasks"]))
    schema = numbered.withColumn("content", lit(None).cast("binary")).schema
    files = numbered.repartition(num_tasks, "academic_year", "doc_seq").mapInArrow(
        read_files, schema
    )
    doc = col("content").cast("string").alias("doc")
    return files.select("doc_seq", "academic_year", "file_name", doc)


def read_document_files(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Read a single year's folder with :func:`read_document_folders`."""
    return read_document_folders(spark, {year: folder})


def file_name() -> Column:
    """Return the URL-decoded name of each row's source file, preserving literal plus signs."""
    encoded_name = substring_index("_metadata.file_path", "/", -1)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def read_document_lines(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Read a folder of JSON Lines files of any size, such as one exported year, as one row per line.

    ``doc_seq`` numbers the lines from 1, with files ordered by path. A first pass counts the lines
    in each split, so the document text is neither shuffled nor copied.
    """
    start = col("_metadata.file_block_start")
    length = col("_metadata.file_block_length")
    lines = spark.read.text(folder).select(
        "_metadata.file_path",
        start.alias("start"),
        xxhash64("_metadata.file_path", start, length, spark_partition_id()).alias(
            "split"
        ),
        monotonically_increasing_id().alias("serial"),
        file_name(),
        col("value").alias("doc"),
    )
    by_split = lines.groupBy("file_path", "start", "split")
    counts = by_split.agg(count("*").alias("lines"), F.min("serial").alias("first"))
    counts, metrics = materialize_with_metrics(counts, "line-counts", splits=count("*"))
    counts = exclusive_scan(counts, ["file_path", "start"], before=(F.sum, "lines"))
    offsets = materialize(
        counts.selectExpr("split", "before + 1 - first AS shift"), "line-shifts"
    )
    if metrics["splits"] <= _BROADCAST_SPLITS:
        offsets = broadcast(offsets)

    split_mismatch_error = raise_error(
        f"{folder} was split in another way when its lines were counted."
    )
    return lines.join(offsets, "split", "left").select(
        (col("serial") + coalesce("shift", split_mismatch_error)).alias("doc_seq"),
        lit(year).alias("academic_year"),
        "file_name",
        "doc",
    )


def write_document_files(
    documents: DataFrame, folder: str, path: Column | None = None
) -> None:
    """Write each ``doc`` to its ``path``, by default ``<doc_seq>.json``, in a new folder."""
    if filesystem.exists(documents.sparkSession, folder):
        raise FileExistsError(folder)
    path = concat("doc_seq", lit(".json")) if path is None else path
    add_document_files(documents, folder, path)


def add_document_files(documents: DataFrame, folder: str, path: Column) -> None:
    """Write each ``doc`` to its ``path`` in a folder that may already contain files.

    A null ``doc`` produces an empty file. Spark's writers cannot set file names, so the tasks write
    the files directly. Task retries are idempotent.
    """
    limit_arrow_batch_size(documents.sparkSession)
    uri = filesystem.ensure_dir(documents.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            paths = [
                f"{root}/{relative_path}" for relative_path in batch["path"].to_pylist()
            ]
            for parent in {file_path.rpartition("/")[0] for file_path in paths}:
                file_system.create_dir(parent)
            for file_path, content in zip(paths, batch["content"]):
                with file_system.open_output_stream(
                    file_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["path"])

    content = coalesce("doc", lit("")).cast("binary")
    contents = documents.select(path.alias("path"), content.alias("content"))
    contents.mapInArrow(write_files, "path string").count()
