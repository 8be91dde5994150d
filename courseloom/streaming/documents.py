"""Streaming transformations and sinks for incoming documents.

Files can arrive more than a year late and must still be processed, so no watermarks are used. The
state store holds one small row per key and never the document text.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    octet_length,
    pmod,
    sha2,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from courseloom.functions.json_reader import EACH, without_columns
from courseloom.operators.dedup import keep_last
from courseloom.plans.documents import flatten, shape
from courseloom.plans.loading.loader import load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.schema import TABLE_NAMES
from courseloom.sources.catalog import Store
from courseloom.sources.filesystem import exists, ensure_dir, scratch_folder
from courseloom.workspace import materialize

_PLACEMENT_KEYS = (*without_columns(shape.COURSE_LISTS), EACH.key_as("course_key"))
_DEDUP_KEY = ["academic_year", "doc_sha256"]
_DEDUP_SALTS = 64

# Broadcast up to this many row locators to avoid shuffling the document text.
_BROADCAST_LOCATORS = 250_000


def build_load_writer(
    documents: DataFrame,
    store: Store,
    quarantine: Quarantine,
    tables: Sequence[str] = TABLE_NAMES,
) -> DataStreamWriter:
    """Build a writer that loads each micro-batch into the store.

    Loads insert only new keys, so replays are idempotent. For the same reason, a lecturer, course
    or programme keeps the attributes from the first batch that contains it.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_folder(store.spark, "batch") as scratch_dir:
            load_documents(batch_df, store, quarantine, tables, scratch_dir)

    return documents.writeStream.foreachBatch(load_batch)


def latest_staff(documents: DataFrame) -> DataFrame:
    """Return each lecturer's latest record and ``mentions`` count.

    The latest record is determined by load order, regardless of arrival time.
    """
    mentions = flatten.identified_holders(documents).drop("holder_key")
    latest = keep_last(
        mentions, ["staff_id"], flatten.HOLDER_ORDER, mentions=count("*")
    )
    return latest.drop("placement_no", "holder_no")


def daily_intake(documents: DataFrame) -> DataFrame:
    """Count documents, rejected documents and placements per export day and faculty."""
    parsed = flatten.parse(
        documents.dropna(subset="exported_at"), placements=_PLACEMENT_KEYS
    )
    return parsed.groupBy(
        col("exported_at").cast("date").alias("export_day"), "faculty_code"
    ).agg(
        count("*").alias("documents"),
        count("rejection").alias("rejected"),
        zeroifnull(F.sum(array_size("placements"))).alias("placements"),
    )


def _row_locator_columns() -> tuple[Column, Column]:
    return col("_metadata.file_path").alias("file"), col("_metadata.row_index").alias(
        "row"
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate a file stream by year and content hash, returning ``file`` and ``row`` locators.

    Streaming deduplication does no partial aggregation before its shuffle. A salted first pass
    prevents a frequently redelivered document from skewing a single task.
    """
    salt = pmod(xxhash64("doc_seq"), _DEDUP_SALTS).alias("salt")
    digest = sha2("doc", 256).alias("doc_sha256")
    digests = documents.dropna(subset="doc").select(
        "academic_year", digest, salt, *_row_locator_columns()
    )
    return (
        digests.dropDuplicates([*_DEDUP_KEY, "salt"])
        .dropDuplicates(_DEDUP_KEY)
        .drop("salt")
    )


def build_dedup_writer(documents: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that appends distinct documents with their ``doc_sha256`` and ``doc_bytes``.

    The text is fetched from the batch's source files only after :func:`deduplicate_documents`.
    A replayed batch appends only the missing rows.
    """
    spark = documents.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{output}/batch={batch_id}"
        with scratch_folder(spark, "batch") as scratch_dir:
            locators = materialize(batch_df, "firsts", scratch_dir)
            if exists(spark, batch_dir):
                existing_df = spark.read.schema(locators.schema).parquet(batch_dir)
                locators = locators.join(existing_df, _DEDUP_KEY, "anti")
            counts_by_file = dict(locators.groupBy("file").count().collect())
            files = list(map(unquote, counts_by_file))
            if sum(counts_by_file.values()) <= _BROADCAST_LOCATORS:
                locators = broadcast(locators)
            if files:
                source_df = (
                    spark.read.schema(documents.schema)
                    .parquet(*files)
                    .select("*", *_row_locator_columns())
                )
                matched_df = source_df.join(
                    locators, ["academic_year", "file", "row"]
                ).drop("file", "row")
                output_df = matched_df.withColumn(
                    "doc_bytes", octet_length("doc").cast("bigint")
                )
                output_df.write.mode("append").parquet(batch_dir)

    ensure_dir(spark, output)
    return deduplicate_documents(documents).writeStream.foreachBatch(write_batch)
