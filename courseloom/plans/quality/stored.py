"""Audit the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from courseloom.operators.constraints import orphans
from courseloom.operators.multisets import union_all
from courseloom.plans import views
from courseloom.schema import TABLE_NAMES, TABLES
from courseloom.sources.catalog import Catalog


def find_broken_references(
    catalog: Catalog, tables: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """Find foreign key values with no parent row, checking only references among ``tables``."""
    return union_all(
        orphans(catalog.read(name), catalog.read(parent), column).select(
            lit(name).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for name in tables
        for column, parent in TABLES[name].references.items()
        if parent in tables
    )


def _with_child_totals(
    catalog: Catalog, **children: tuple[DataFrame, Column]
) -> DataFrame:
    """Return the offerings with one column per keyword argument, summed over their child rows.

    All totals are aggregated before a single join, so an offering with many child rows does not
    cause skew.
    """
    amounts_df = union_all(
        child_df.select(
            "course_year_id", lit(name).alias("total"), amount.alias("amount")
        )
        for name, (child_df, amount) in children.items()
    )
    totals_df = amounts_df.groupBy("course_year_id").agg(
        *[
            F.sum(when(col("total") == name, col("amount"))).alias(name)
            for name in children
        ]
    )
    return (
        catalog.read("course_year")
        .join(totals_df, "course_year_id", "left")
        .fillna(0, [*children])
    )


def find_incomplete_offerings(catalog: Catalog) -> DataFrame:
    """Find offerings with no valid holder, no positive contact hours or no placement."""
    one = lit(1)
    counts_df = _with_child_totals(
        catalog,
        holder=(views.get_valid_holders(catalog), one),
        hours=(catalog.read("course_hours").filter(col("contact_hours") > 0), one),
        placement=(catalog.read("semester_course"), one),
    )
    flags = {f"no_{kind}": col(kind) == 0 for kind in ("holder", "hours", "placement")}
    incomplete_df = counts_df.withColumns(flags).filter(greatest(*flags))
    return incomplete_df.select("course_year_id", "course_id", "academic_year", *flags)


def count_rows_per_year(catalog: Catalog) -> DataFrame:
    """Count each year's offerings and their child rows, and sum their contact hours."""
    hours_df = catalog.read("course_hours")
    one = lit(1)
    children = {
        "hour_rows": (hours_df, one),
        "holder_rows": (catalog.read("course_holder"), one),
        "placement_rows": (catalog.read("semester_course"), one),
        "total_hours": (hours_df, col("contact_hours")),
    }
    sum_exprs = [F.sum(name).alias(name) for name in children]
    by_year = _with_child_totals(catalog, **children).groupBy("academic_year")
    return by_year.agg(count("*").alias("offering_rows"), *sum_exprs)
