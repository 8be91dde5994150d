"""Append a load's rows to a store that generates its own surrogate keys.

The load is planned and validated with provisional ids greater than any stored id. After each
append, the generated ids are read back by natural key, using one join instead of a round trip per
row. They then replace the provisional ids in dependent tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from courseloom.operators.joins import lookup_id_or_fail
from courseloom.plans.loading.integrity import TableDelta
from courseloom.schema import TABLES, Table, group_by_dependency_level
from courseloom.sources.catalog import Store
from courseloom.workspace import background, materialize


def _build_id_mapping(rows: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Map each provisional id to its ``assigned`` id. A struct key makes the join null-safe."""
    (id_column,), join_key = table.primary_key, struct(*table.natural_key).alias("key")
    stored_ids = stored.select(join_key, col(id_column).alias("assigned"))
    id_mapping = lookup_id_or_fail(
        rows.select(join_key, id_column), stored_ids, ["key"], "assigned"
    )
    return materialize(id_mapping.drop("key"), "assigned-ids")


def _remap_ids(rows: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    remapped = rows.join(id_map, column, "left").withColumn(
        column, coalesce("assigned", column)
    )
    return remapped.select(rows.columns)


def append_with_assigned_ids(
    store: Store, deltas: Mapping[str, TableDelta], years: list[int]
) -> dict[str, TableDelta]:
    """Append all new rows, parent tables first, and return them with their store-assigned ids."""
    id_maps: dict[str, DataFrame] = {}
    appended = dict(deltas)

    def append_table(table: Table) -> None:
        rows = deltas[table.name].rows
        for column in table.references:
            rows = (
                _remap_ids(rows, column, id_maps[column]) if column in id_maps else rows
            )
        rows = materialize(rows, table.name) if table.references else rows
        store.append(table.name, rows)
        if table.generated_id:
            (column,) = table.primary_key
            id_maps[column] = _build_id_mapping(
                rows, store.read_for_years(table.name, *years), table
            )
            rows = _remap_ids(rows, column, id_maps[column])
        appended[table.name] = TableDelta(rows, deltas[table.name].count)

    for level in group_by_dependency_level(
        name for name in deltas if deltas[name].count
    ):
        with background(store.spark) as submit:
            for name in level:
                submit(append_table, TABLES[name])
    return appended
