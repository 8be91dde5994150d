"""Set-based primary key and foreign key checks, since Parquet enforces neither constraint."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(operator.or_, [col(column).isNull() for column in columns])


def find_key_violations(
    df: DataFrame, key: Sequence[str], incomplete: Column | None = None
) -> DataFrame:
    """Return ``key`` values that contain a null or are duplicated, with ``problem`` and ``row_count``.

    ``incomplete`` overrides the null check when some key columns do not apply to every row.
    """
    incomplete = any_null(key) if incomplete is None else incomplete
    problem = when(incomplete, "null_key").when(col("row_count") > 1, "repeated_key")
    key_counts = df.groupBy(*key).agg(count("*").alias("row_count"))
    return key_counts.select(*key, problem.alias("problem"), "row_count").dropna(
        subset="problem"
    )


def orphans(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return non-null foreign keys missing from ``parent``, as ``missing_id`` and ``row_count``."""
    reference_counts = (
        child.dropna(subset=column).groupBy(column).agg(count("*").alias("row_count"))
    )
    missing = reference_counts.join(parent.select(column), column, "anti")
    return missing.select(col(column).cast("bigint").alias("missing_id"), "row_count")
