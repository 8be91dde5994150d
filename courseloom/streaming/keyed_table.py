"""A Parquet upsert sink for streams in update mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from courseloom.operators.dedup import keep_last
from courseloom.sources import filesystem


class UpsertTable:
    """A merge-on-read table that holds the latest row per key from a stream of updates.

    Parquet cannot be updated in place, so each batch appends its changed rows with the batch ID,
    and reads keep the latest row per key. A replayed batch appends the same rows with the same ID,
    so replays are idempotent.

    Every ``batches_per_folder`` batches, the current rows are compacted into a new directory so
    reads do not slow down over time. Earlier directories are no longer read and can be expired.
    """

    def __init__(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        path: str,
        batches_per_folder: int = 50,
    ):
        self.updates = updates
        self.keys = keys
        self.path = path
        self.batches_per_folder = batches_per_folder

    def writer(self) -> DataStreamWriter:
        return self.updates.writeStream.outputMode("update").foreachBatch(self._append)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._latest(spark).select(self.updates.columns)

    def _latest(self, spark: SparkSession) -> DataFrame:
        folder = filesystem.get_latest_completed_dir(spark, f"{self.path}/from_batch=*")
        schema = f"{self.updates.schema.toNullable().toDDL()}, batch_id bigint"
        if folder is None:
            return spark.createDataFrame([], schema).limit(0)
        return keep_last(
            spark.read.schema(schema).parquet(folder), self.keys, ["batch_id"]
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        output_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        folder = f"{self.path}/from_batch={batch_id - batch_id % self.batches_per_folder:012d}"
        if filesystem.get_latest_completed_dir(spark, folder) is None:
            output_df = output_df.unionByName(self._latest(spark))
        output_df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).mode(
            "append"
        ).parquet(folder)
