"""Helpers that extend Spark's array and map functions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    create_map,
    get,
    lit,
    sort_array,
    struct,
    transform,
)


def map_of(values: Mapping[str, object]) -> Column:
    """Build a map column from a mapping of keys to columns or literals."""
    return create_map(*[lit(item) for entry in values.items() for item in entry])


def struct_of(columns: Mapping[str, Column]) -> Column:
    """Build a struct column from a mapping of field names to columns."""
    return struct(*[column.alias(name) for name, column in columns.items()])


def count_matching(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy the predicate."""
    return array_size(F.filter(array, predicate)).cast("bigint")


def total(array: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty and null if any element is null."""
    return aggregate(array, lit(0).cast("bigint"), lambda acc, x: acc + x)


def count_repeated(array: Column) -> Column:
    """Count the distinct elements that occur more than once."""

    def count_second_occurrences(sorted_array: Column) -> Column:
        def is_second_occurrence(element: Column, index: Column) -> Column:
            lag_1 = get(sorted_array, index - 1)
            lag_2 = get(sorted_array, index - 2)
            return (element == lag_1) & ~element.eqNullSafe(lag_2)

        return array_size(F.filter(sorted_array, is_second_occurrence)).cast("bigint")

    # Bind the sorted array to a lambda variable to avoid re-sorting it for each element.
    return transform(F.array(sort_array(array)), count_second_occurrences)[0]
