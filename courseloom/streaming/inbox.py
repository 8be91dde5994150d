"""Read an inbox directory of incoming Parquet files as a stream."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from courseloom.session import STATE_SETTINGS
from courseloom.sources.filesystem import ensure_dir

_QUANTILE_RELATIVE_ERROR = 0.01
_FILES_PER_BATCH = 2_000

# A range of a sorted archive is written by few tasks. Small row groups keep its reads parallel.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 2**20}


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream files oldest first, limiting batches to ``bytes_per_batch`` or else 2,000 files."""
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)
    return reader.option("maxFilesPerTrigger", _FILES_PER_BATCH).parquet(folder)


def create_stream_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Create a streaming session with an on-disk state store and the given partition count."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    for key, value in STATE_SETTINGS.items():
        session.conf.set(key, spark.conf.get(key, value))
    return session


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _split_into_ranges(
    archive: DataFrame, order_col: str, count: int
) -> Iterator[DataFrame]:
    """Split rows into ascending ranges of roughly equal size on a non-null numeric column."""
    probabilities = [step / count for step in range(1, count)]
    remaining_df = archive
    for boundary in sorted(
        set(archive.approxQuantile(order_col, probabilities, _QUANTILE_RELATIVE_ERROR))
    ):
        yield remaining_df.filter(col(order_col) <= int(boundary))
        remaining_df = archive.filter(col(order_col) > int(boundary))
    yield remaining_df


class Backfill:
    """Replays an archived table as a ``stream``, with inbox and checkpoint in a new ``folder``."""

    def __init__(self, archive: DataFrame, order_col: str, folder: str):
        self.archive = archive
        self.order = order_col
        self.folder = folder
        self._inbox = f"{folder}/inbox"

        # The number of state partitions is fixed when a query first starts, and every batch commits
        # all of them. Adaptive query execution cannot change it, so size it to the archive.
        parallelism = archive.sparkSession.sparkContext.defaultParallelism
        session = create_stream_session(
            archive.sparkSession, max(archive.rdd.getNumPartitions(), parallelism)
        )
        ensure_dir(session, self._inbox)
        self.stream = read_inbox(session, self._inbox, archive.schema)

    def run(self, writer: DataStreamWriter, batches: int = 3) -> None:
        """Replay the archive in ascending batches through a writer built on ``stream``.

        The query stops after each batch and restarts from its checkpoint, like a scheduled job.
        """
        for batch_df in _split_into_ranges(self.archive, self.order, batches):
            batch_df.write.options(**_ROW_GROUP_OPTIONS).mode("append").parquet(
                self._inbox
            )
            run_available_now(writer, f"{self.folder}/progress")
