"""Entry points that backfill each stream from a data directory and return its output table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans import views
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.sources.snapshot import read_documents, read_timings
from courseloom.sources.store import create_empty_store
from courseloom.streaming import documents, timings
from courseloom.streaming.inbox import Backfill
from courseloom.streaming.keyed_table import UpsertTable
from courseloom.workspace import make_unique_path

_DEDUPLICATED_DDL = (
    "academic_year int, doc_sha256 string, doc_bytes bigint, doc_seq bigint"
)


def _create_document_backfill(spark: SparkSession, data_dir: str) -> Backfill:
    return Backfill(
        read_documents(spark, data_dir), "doc_seq", make_unique_path(spark, "stream")
    )


def _run_update_stream(
    backfill: Backfill, transform: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> DataFrame:
    table = UpsertTable(transform(backfill.stream), keys, f"{backfill.folder}/output")
    backfill.run(table.writer())
    return table.read(backfill.archive.sparkSession)


def _run_append_stream(
    backfill: Backfill, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    stream_df = transform(backfill.stream)
    output_path = f"{backfill.folder}/output"
    backfill.run(stream_df.writeStream.format("parquet").option("path", output_path))
    return backfill.archive.sparkSession.read.schema(stream_df.schema).parquet(
        output_path
    )


def stream_load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load all twelve tables into an empty store and return the stored placements."""
    backfill = _create_document_backfill(spark, data_dir)
    store = create_empty_store(spark)
    backfill.run(
        documents.build_load_writer(backfill.stream, store, Quarantine.beside(store))
    )
    placements = views.get_stored_placements(store)
    return placements.select(*views.PLACEMENT_KEY, "mandatory", "erasmus_students")


def stream_latest_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record per lecturer. Late-arriving files never overwrite newer data."""
    backfill = _create_document_backfill(spark, data_dir)
    return _run_update_stream(backfill, documents.latest_staff, ["staff_id"])


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain document, rejection and placement counts per export day and faculty."""
    backfill = _create_document_backfill(spark, data_dir)
    return _run_update_stream(
        backfill, documents.daily_intake, ["export_day", "faculty_code"]
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents within each year, however often or late they are redelivered."""
    backfill = _create_document_backfill(spark, data_dir)
    output_path = f"{backfill.folder}/output"
    backfill.run(documents.build_dedup_writer(backfill.stream, output_path))
    deduplicated_df = spark.read.schema(_DEDUPLICATED_DDL).parquet(output_path)
    return deduplicated_df.select("academic_year", "doc_sha256", "doc_bytes", "doc_seq")


def stream_paired_timings(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Join each relational timing to the document timings that follow within ``seconds``."""
    backfill = Backfill(
        read_timings(spark, data_dir), "timing_id", make_unique_path(spark, "stream")
    )
    return _run_append_stream(
        backfill, lambda stream: timings.join_timings_within(stream, seconds)
    )
