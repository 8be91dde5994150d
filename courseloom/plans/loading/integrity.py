"""Validate the primary and foreign keys of a load's new rows before any are written."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count_if,
    expr,
    shiftright,
    when,
    xxhash64,
)

from courseloom.operators.constraints import any_null
from courseloom.operators.multisets import union_all
from courseloom.schema import TABLE_NAMES, TABLES
from courseloom.sources.catalog import Catalog

_KEY_COLUMNS = ("table_no", "first", "second")

# Up to this many new rows, their keys are broadcast so that only matching stored keys are shuffled.
_MAX_BROADCAST_ROWS = 50_000


class IntegrityError(Exception):
    """New rows would violate a primary key or foreign key constraint."""


@dataclass(frozen=True)
class TableDelta:
    """The rows added to a table. ``rows`` has the table's columns plus its natural key."""

    rows: DataFrame
    count: int


def _build_key_usage_sql(table_name: str, key: Sequence[str], role: str) -> str:
    """Build the SQL struct for one usage of a table's primary key. Keys are one or two integers."""
    first, second = (*key, "0")[:2]
    return (
        f"named_struct('table_no', {TABLE_NAMES.index(table_name)}, "
        f"'first', bigint({first}), 'second', bigint({second}), "
        f"'new', {int(role == 'new')}, 'stored', {int(role == 'stored')})"
    )


def _explode_key_usages(rows: DataFrame, *usage_exprs: str) -> DataFrame:
    return rows.selectExpr(f"inline(array({', '.join(usage_exprs)}))")


def _get_new_key_usages(deltas: Mapping[str, TableDelta], name: str) -> DataFrame:
    table = TABLES[name]
    foreign_keys = [
        _build_key_usage_sql(parent, [column], "reference")
        for column, parent in table.references.items()
        if parent in deltas
    ]
    return _explode_key_usages(
        deltas[name].rows,
        _build_key_usage_sql(name, table.primary_key, "new"),
        *foreign_keys,
    )


def _get_key_usages(
    deltas: Mapping[str, TableDelta], changed_tables: Sequence[str], stored: Catalog
) -> DataFrame:
    """Return the new rows' primary and foreign keys, plus the stored keys that may match them."""
    parents = {
        parent for name in changed_tables for parent in TABLES[name].references.values()
    }
    new_keys = union_all(_get_new_key_usages(deltas, name) for name in changed_tables)
    stored_keys = union_all(
        _explode_key_usages(
            stored.read(name),
            _build_key_usage_sql(name, TABLES[name].primary_key, "stored"),
        )
        for name in deltas
        if name in changed_tables or name in parents
    )
    if sum(deltas[name].count for name in changed_tables) <= _MAX_BROADCAST_ROWS:
        # Inner join, because Spark would plan a semi join per table. Duplicate matches are harmless.
        key_hashes = broadcast(new_keys.select(xxhash64(*_KEY_COLUMNS).alias("wanted")))
        stored_keys = stored_keys.join(
            key_hashes, xxhash64(*_KEY_COLUMNS) == col("wanted")
        ).drop("wanted")
    return new_keys.union(stored_keys)


def _are_keys_valid(key_usages: DataFrame) -> bool:
    """Check all key constraints, packing 64 consecutive ids per bitmap to reduce shuffle size."""
    bit = expr("shiftleft(1L, int(first & 63))")
    bitmaps = key_usages.groupBy(
        "table_no", shiftright("first", 6).alias("word"), "second"
    ).agg(
        F.sum("new").alias("new_rows"),
        bit_or(bit * col("new")).alias("new"),
        bit_or(bit * col("stored")).alias("stored"),
        bit_or(bit).alias("mentioned"),
    )
    has_violation = when(any_null(["word", "second"]), col("new_rows") > 0).otherwise(
        expr("new_rows > bit_count(new & ~stored) OR mentioned != (new | stored)")
    )
    return bitmaps.filter(has_violation).count() == 0


def validate_new_rows(deltas: Mapping[str, TableDelta], stored: Catalog) -> None:
    """Raise :class:`IntegrityError` if the new rows violate a key constraint.

    New primary keys must be non-null and unique, and foreign keys between the given tables must
    match a parent row. Existing violations in stored rows do not fail the load, and a table is read
    only if it has new rows or is referenced by them. All tables are checked in one aggregation,
    because a join per constraint would take about two dozen shuffles. Per-key counts are computed
    only if that check fails, to build the error message.
    """
    changed_tables = [name for name in deltas if deltas[name].count]
    if not changed_tables:
        return
    key_usages = _get_key_usages(deltas, changed_tables, stored)
    if _are_keys_valid(key_usages):
        return
    per_key = key_usages.groupBy(*_KEY_COLUMNS).agg(
        F.sum("new").alias("new"), F.sum("stored").alias("stored")
    )
    new_count = col("new")
    total_count = col("new") + col("stored")
    has_null_key = any_null(["first", "second"])
    per_table = per_key.groupBy("table_no").agg(
        count_if((new_count > 0) & ((total_count > 1) | has_null_key)).alias(
            "bad_keys"
        ),
        count_if((total_count == 0) & ~has_null_key).alias("missing_keys"),
    )
    counts_by_table = {TABLE_NAMES[row.table_no]: row for row in per_table.collect()}
    violations = [
        f"{name} ({row.bad_keys} null or repeated, {row.missing_keys} missing)"
        for name, row in counts_by_table.items()
        if row.bad_keys or row.missing_keys
    ]
    if violations:
        raise IntegrityError(
            "No rows were added. Broken keys in " + "; ".join(sorted(violations))
        )
