"""Append to a single Parquet table that has no key constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from courseloom.operators.joins import null_safe_anti_join
from courseloom.sources import filesystem
from courseloom.workspace import materialize_with_metrics


def append_rows(batch: DataFrame, path: str) -> int:
    """Append the batch and return its row count. An empty batch is a no-op if the table exists."""
    spark = batch.sparkSession
    if not filesystem.exists(spark, path):
        parent_dir, _, name = path.rstrip("/").rpartition("/")
        return materialize_with_metrics(
            batch, name, parent_dir or ".", size=count("*")
        )[1]["size"]
    with filesystem.scratch_folder(spark, "batch") as scratch_dir:
        staged_df, metrics = materialize_with_metrics(
            batch, "rows", scratch_dir, size=count("*")
        )
        if metrics["size"]:
            staged_df.write.mode("append").parquet(path)
    return metrics["size"]


def append_if_absent(batch: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Append the rows whose key is not yet in the table and return their count.

    Existing rows are never updated, key matching is null-safe, and the batch is not deduplicated.
    """
    spark = batch.sparkSession
    if filesystem.exists(spark, path):
        existing_keys = spark.read.schema(batch.select(*keys).schema).parquet(path)
        batch = null_safe_anti_join(batch, existing_keys, keys)
    return append_rows(batch, path)
