"""Compact the small files left in a store by incremental loads and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from courseloom.operators.multisets import union_all
from courseloom.schema import TABLES
from courseloom.sources.store import ParquetStore
from courseloom.workspace import background


def compact(store: ParquetStore) -> DataFrame:
    """Rewrite every table and return row counts per table and year partition.

    Every load and report scans the null-year partition of hours, holders and placements. After
    compaction, it contains only rows whose parent is missing or also has a null year.
    """
    with background(store.spark) as submit:
        for name in TABLES:
            submit(store.compact, name)
    row_partitions = union_all(
        store.read_as_filed(name).select(
            lit(name), "academic_year" if table.year_from else lit(None).cast("int")
        )
        for name, table in TABLES.items()
    ).toDF("table_name", "academic_year")
    return row_partitions.groupBy(row_partitions.columns).agg(
        count("*").alias("row_count")
    )
