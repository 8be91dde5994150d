"""Running aggregates (prefix scans) over tables or groups of any size.

A window would sort each group in one task. Here the rows are range partitioned, a window over the
per-partition totals computes each partition's carry-in value, and the partitions are then scanned
in parallel. They are materialized first, so a task retry cannot sample different range boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id, struct

from courseloom.workspace import materialize

ScanAggregate = tuple[Callable[[str], Column], str]


def exclusive_scan(
    df: DataFrame,
    order: Sequence[str],
    per: Sequence[str] = (),
    **aggregates: ScanAggregate
) -> DataFrame:
    """For each ``name=(F.sum or F.max, column)``, add the aggregate of the group's preceding rows.

    The result is 0 when there are no preceding values. Range partitioning samples its input, so
    materialize expensive inputs beforehand.
    """
    partition_keys = {
        "_group": struct(*per) if per else lit(0),
        "_run": spark_partition_id(),
    }
    partitioned = materialize(
        df.repartitionByRange(*per, *order).withColumns(partition_keys), "runs"
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)

    partition_totals = partitioned.groupBy(*partition_keys).agg(
        *[func(column).alias(column) for func, column in aggregates.values()]
    )
    across_partitions = preceding_rows.partitionBy("_group").orderBy("_run")
    carry_in = partition_totals.withColumns(
        {
            column: func(column).over(across_partitions)
            for func, column in aggregates.values()
        }
    )

    # Prepend each partition's carry-in value as an extra row to avoid a join.
    combined = partitioned.unionByName(
        carry_in.withColumn("_carried", lit(True)), allowMissingColumns=True
    )
    within_partition = preceding_rows.partitionBy(*partition_keys).orderBy(
        desc("_carried"), *order
    )
    scanned = combined.withColumns(
        {
            name: coalesce(func(column).over(within_partition), lit(0))
            for name, (func, column) in aggregates.items()
        }
    )
    return scanned.filter(col("_carried").isNull()).select(*df.columns, *aggregates)
