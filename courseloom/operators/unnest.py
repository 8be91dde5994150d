"""Explode array columns into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer


def unnest(
    df: DataFrame, array: Column | str, position_column: str, *parent_columns: str
) -> DataFrame:
    """Return one row per struct in ``array``: ``parent_columns``, its 1-based position and its fields.

    For a plain ``posexplode`` Spark infers a non-empty filter and pushes it below the projection
    that built the array, which would parse every document twice. ``posexplode_outer`` avoids this.
    """
    exploded = df.select(
        *parent_columns, posexplode_outer(array).alias("_index", "_element")
    )
    return exploded.filter(col("_index").isNotNull()).select(
        *parent_columns, (col("_index") + 1).alias(position_column), "_element.*"
    )
