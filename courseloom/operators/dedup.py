"""Deduplicate rows by key, using a sort order to select the row to keep.

``dropDuplicates`` keeps an arbitrary row. These operators select the row with an aggregate, so
each task shuffles one row per key and a hot key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, max_by, min_by, struct

SortOrder = Sequence[Column | str]


def descending(column: str) -> Column:
    """Return a sort key that orders an integer column in descending order."""
    return bitwise_not(column)


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: dict[str, Column],
) -> DataFrame:
    payload = struct(*[column for column in rows.columns if column not in keys])
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(payload, struct(*order)).alias("_kept"), *agg_exprs
    )
    return deduplicated.select(*keys, "_kept.*", *aggregates)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return the first row per key, plus any ``aggregates`` over all rows with that key."""
    return _deduplicate(min_by, rows, keys, order, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return the last row per key, plus any ``aggregates`` over all rows with that key."""
    return _deduplicate(max_by, rows, keys, order, aggregates)
