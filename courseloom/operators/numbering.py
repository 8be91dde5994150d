"""Assign ordered, consecutive row numbers to a table of any size.

``row_number`` would sort each group, or the whole table, in one task. Here the rows are range
partitioned and numbered in parallel, and each partition is then offset by the sizes of the
preceding partitions. The sorted rows are materialized first, so a task retry cannot sample
different range boundaries. The sort samples its input, so materialize expensive inputs beforehand.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from courseloom.operators.multisets import union_all
from courseloom.workspace import materialize, materialize_with_metrics


def _sort_with_partition_positions(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    position_columns = {
        "_run": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return df.orderBy(*order).withColumns(position_columns)


def _get_partition_sizes(sorted_df: DataFrame, *keys: Column) -> DataFrame:
    by_partition = sorted_df.groupBy(*keys, "_run")
    return by_partition.agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )


def add_row_numbers_and_count(
    df: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    start: int = 1,
    folder: str | None = None,
) -> tuple[DataFrame, int]:
    """Add row numbers from ``start`` as ``output_column``; return the result and its row count.

    At most one row per sort partition is collected to the driver.
    """
    metric_exprs = {
        "run": F.min("_run"),
        "size": count("*"),
        "last_serial": F.max("_serial"),
    }
    sorted_df, metrics = materialize_with_metrics(
        _sort_with_partition_positions(df, order),
        output_column,
        folder,
        several=F.max("_run") > F.min("_run"),
        **metric_exprs,
    )
    sizes = (
        _get_partition_sizes(sorted_df).collect()
        if metrics["several"]
        else [[metrics[key] or 0 for key in metric_exprs]]
    )
    offsets, last_number = {0: 0}, start - 1
    for partition_id, size, last_serial in sorted(sizes):
        last_number += size
        offsets[partition_id] = last_number - last_serial
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    row_number = expr(f"_serial + array({offsets_sql})[_run]").alias(output_column)
    return sorted_df.select(*df.columns, row_number), metrics["size"]


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Add row numbers from ``start`` as ``output_column``."""
    return add_row_numbers_and_count(df, order, output_column, start)[0]


def add_row_numbers_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add row numbers from 1 within each group as ``output_column``, for groups of any size."""
    sorted_df = materialize(
        _sort_with_partition_positions(df, [*keys, *order]), output_column
    )
    group_key = struct(*keys).alias("_group")
    last_number = F.sum("size").over(Window.partitionBy("_group").orderBy("_run"))
    offset = (last_number - col("last_serial")).alias("_shift")
    offsets = materialize(
        _get_partition_sizes(sorted_df, group_key).select("_group", "_run", offset),
        "shifts",
    )
    with_offsets = sorted_df.select("*", group_key).join(offsets, ["_group", "_run"])
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )


def _get_max_ids(tables: Sequence[tuple[str, DataFrame]]) -> dict[str, int]:
    ids = [
        df.selectExpr(f"'{column}' AS name", f"{column} AS id") for column, df in tables
    ]
    return (
        dict(union_all(ids).groupBy("name").max("id").dropna().collect()) if ids else {}
    )


def get_next_ids(tables_by_id: Mapping[str, Sequence[DataFrame]]) -> dict[str, int]:
    """Return the maximum id plus one for each id column, or 1 if its tables contain no ids.

    List the table that owns the ids first. The others are scanned only for larger ids, so Parquet
    statistics let Spark skip most of their files.
    """
    owner_max_ids = _get_max_ids(
        [(column, tables[0]) for column, tables in tables_by_id.items()]
    )
    filtered_tables = [
        (
            column,
            (
                df.filter(col(column) > owner_max_ids[column])
                if column in owner_max_ids
                else df
            ),
        )
        for column, tables in tables_by_id.items()
        for df in tables[1:]
    ]
    max_ids = owner_max_ids | _get_max_ids(filtered_tables)
    return {column: max_ids.get(column, 0) + 1 for column in tables_by_id}
