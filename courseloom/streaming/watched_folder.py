"""Watch a directory for new raw JSON files and load each one exactly once.

Every processed file is recorded in the store's load log (``receipts``), and each batch's listing is
anti-joined against it. A load stages its log entries before appending any rows and commits them
after the last append. An interrupted load is therefore detected and completed on restart, and its
log entries keep the row counts from the first attempt.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from courseloom.operators.joins import anti_join_unique_keys
from courseloom.operators.prefix_scan import exclusive_scan
from courseloom.plans.loading.files import with_document_row_counts
from courseloom.plans.loading.integrity import TableDelta
from courseloom.plans.loading.loader import prepared_load
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.plans.loading.staging import Incoming, stage_documents
from courseloom.plans.views import PLACEMENT_KEY
from courseloom.schema import TABLE_NAMES
from courseloom.sources import filesystem
from courseloom.sources.appending import append_if_absent
from courseloom.sources.json_files import read_listed_files
from courseloom.sources.listing import with_file_sizes
from courseloom.sources.store import ParquetStore
from courseloom.streaming.folder_source import stream_changed_listings
from courseloom.workspace import make_unique_path, materialize, materialize_with_metrics

BYTES_PER_LOAD = 2**37

_FILE_KEY = ["academic_year", "file_name"]
_LOAD_LOG_DDL = (
    "academic_year int, file_name string, file_bytes bigint, status string, "
    "placement_keys bigint, placement_rows bigint"
)


def _build_load_log(incoming: Incoming, deltas: Mapping[str, TableDelta]) -> DataFrame:
    status = (
        when(col("rejection").isNull(), "loaded")
        .otherwise("quarantined")
        .alias("status")
    )
    return with_document_row_counts(
        incoming.documents.select(*_FILE_KEY, "doc_seq", "file_bytes", status),
        placement_keys=incoming.placements.select("doc_seq", *PLACEMENT_KEY)
        .dropna()
        .distinct(),
        placement_rows=deltas["semester_course"].rows,
    ).drop("doc_seq")


class FolderLoader:
    """Loads the files under ``folder/<academic year>`` into the store at ``target``.

    A file is identified by its year and relative path, and must appear atomically. The same content
    under a different name counts as a new file. Any backlog is split into loads of about
    ``bytes_per_load``. The checkpoint and load log are kept in the store's ``watch`` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: str,
        bytes_per_load: int = BYTES_PER_LOAD,
    ):
        self.spark = spark
        self.folder = folder
        self.store = ParquetStore(spark, target)
        self.bytes_per_load = bytes_per_load
        self._state = f"{target}/watch"

    def start(self, poll_seconds: int = 60) -> StreamingQuery:
        """Resume from the checkpoint and poll for new files until the query is stopped."""
        filesystem.ensure_dir(self.spark, f"{self._state}/receipts")
        writer = stream_changed_listings(
            self.spark, self.folder
        ).writeStream.foreachBatch(self._take)
        writer = writer.trigger(processingTime=f"{poll_seconds:d} seconds")
        return writer.start(checkpointLocation=f"{self._state}/progress")

    def catch_up(self) -> None:
        """Resume from the checkpoint, load all available files, and stop."""
        query = self.start(poll_seconds=0)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def receipts(self) -> DataFrame:
        """Read the load log: each file's size, status, and distinct and inserted placements."""
        return self.spark.read.schema(_LOAD_LOG_DDL).parquet(f"{self._state}/receipts")

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.spark
        staging_dir = f"{self._state}/begun/{batch_id}"
        with filesystem.scratch_scope(spark, "batch"):
            batch_df.write.parquet(listing_path := make_unique_path(spark, "listing"))
            listing_df = spark.read.schema(batch_df.schema).parquet(listing_path)
            if staged_log_path := filesystem.get_latest_completed_dir(
                spark, f"{staging_dir}/v*"
            ):
                staged_log_df = spark.read.parquet(staged_log_path)
                self._load(
                    with_file_sizes(listing_df.join(staged_log_df, _FILE_KEY, "semi")),
                    staged_log_path,
                )
            for files in self._in_loads(
                with_file_sizes(
                    anti_join_unique_keys(listing_df, self.receipts(), _FILE_KEY)
                )
            ):
                self._load(files, filesystem.get_next_version_path(spark, staging_dir))

    def _in_loads(self, files: DataFrame) -> list[DataFrame]:
        files, metrics = materialize_with_metrics(
            files, "new-files", size=F.sum("size")
        )
        if metrics["size"] is None:
            return []
        if metrics["size"] <= self.bytes_per_load:
            return [files]
        load_id_col = expr(f"before div {self.bytes_per_load:d}")
        files = materialize(
            exclusive_scan(files, _FILE_KEY, before=(F.sum, "size")), "loads"
        )
        load_ids = sorted(files.select(load_id_col).distinct().collect())
        return [
            files.filter(load_id_col == load_id).drop("before")
            for (load_id,) in load_ids
        ]

    def _load(self, files: DataFrame, staged_log_path: str) -> None:
        def stage_load_log(deltas: Mapping[str, TableDelta]) -> None:
            if not filesystem.exists(self.spark, staged_log_path):
                writer = _build_load_log(incoming, deltas).write
                writer.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
                    staged_log_path
                )

        with filesystem.scratch_scope(self.spark, "load"), prepared_load(
            self.store
        ) as get_load:
            file_size = octet_length("doc").cast("bigint")
            incoming = stage_documents(
                read_listed_files(files).withColumn("file_bytes", file_size),
                TABLE_NAMES,
            )
            get_load().add(
                incoming, Quarantine.beside(self.store), before_append=stage_load_log
            )
            append_if_absent(
                self.spark.read.parquet(staged_log_path),
                f"{self._state}/receipts",
                _FILE_KEY,
            )
