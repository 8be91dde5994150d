"""Materialize intermediate results on shared storage and run Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For data with many string columns: a small dictionary page makes high-cardinality columns fall
# back to plain encoding early. Dictionary encoding would otherwise take half of the write time.
SMALL_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": 2**14}

_MAX_THREADS = 32
_SCOPE_PROPERTY = "courseloom.scratch"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="courseloom-"))
    return context.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, grouped by application."""
    context = spark.sparkContext
    app_dir = f"{get_shared_folder(spark)}/courseloom-{context.applicationId}"
    return f"{context.getLocalProperty(_SCOPE_PROPERTY) or app_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def fresh_paths_in(spark: SparkSession, folder: str) -> Iterator[None]:
    """Temporarily point :func:`make_unique_path` at ``folder`` for this thread and its children."""
    context = spark.sparkContext
    previous_scope = context.getLocalProperty(_SCOPE_PROPERTY)
    context.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        context.setLocalProperty(_SCOPE_PROPERTY, previous_scope)


def materialize(
    rows: DataFrame,
    label: str,
    folder: str | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Write the rows as Parquet to ``folder`` (default: the shared directory) and read them back.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream plans also get
    column pruning and accurate size statistics, which Spark uses to choose broadcast joins.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{folder}/{label}" if folder else make_unique_path(spark, label)
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    label: str,
    folder: str | None = None,
    options: Mapping | None = None,
    **aggregates: Column,
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [value.alias(name) for name, value in aggregates.items()]
    materialized_df = materialize(
        rows.observe(observation, *metric_cols), label, folder, options
    )
    return materialized_df, observation.get


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions to a thread pool, so small jobs run concurrently.

    On exit, wait for all submitted actions and raise the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(max_workers=_MAX_THREADS) as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
