"""Combine and compare tables as multisets of rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

_COPIES_PER_CHUNK = 100_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables that have the same columns in the same order.

    A balanced tree of unions keeps Spark from reanalysing a growing plan for every table.
    """
    tables = list(tables)
    if len(tables) <= 1:
        (table,) = tables
        return table
    middle = len(tables) // 2
    return union_all(tables[:middle]).union(union_all(tables[middle:]))


def diff_counts(columns: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Return the values of ``columns`` whose counts differ between two tables; nulls compare equal.

    Each keyword argument passes a table and names the output column that holds its count.
    """
    left, right = sides
    tagged = union_all(
        df.select(*columns, lit(name).alias("_side")) for name, df in sides.items()
    )
    counts = [count_if(col("_side") == name).alias(name) for name in sides]
    return tagged.groupBy(*columns).agg(*counts).filter(col(left) != col(right))


def diff_rows(columns: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Compute ``EXCEPT ALL`` in both directions, reading each table once.

    The ``side`` column names the table that has the extra row.
    """
    left, right = sides
    extra_rows = diff_counts(columns, **sides).select(
        when(col(left) > col(right), left).otherwise(right).alias("side"),
        *columns,
        F.abs(col(left) - col(right)).alias("_copies"),
    )
    return replicate_rows(extra_rows, "_copies")


def replicate_rows(
    df: DataFrame, count_column: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row by its positive ``count_column`` value, spreading large counts across tasks."""
    chunk_starts = explode(sequence(lit(1), count_column, lit(chunk)))
    # Set the partition count explicitly, or Spark would coalesce these small input partitions.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks = df.withColumn("_start", chunk_starts).repartition(
        num_partitions, *df.columns, "_start"
    )
    chunk_size = least(col(count_column) - col("_start") + 1, lit(chunk)).cast("int")
    replicated = chunks.withColumn("_copy", explode(array_repeat(lit(0), chunk_size)))
    return replicated.drop(count_column, "_start", "_copy")
