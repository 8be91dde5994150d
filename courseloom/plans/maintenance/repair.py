"""Repair duplicates from loads without an existence check, and orphans from table-by-table dumps.

Each repair is idempotent and safe to retry after a failure. For tables partitioned by year, only
the affected partitions are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from courseloom.operators.joins import lookup_id
from courseloom.operators.multisets import union_all
from courseloom.plans.quality.stored import find_broken_references
from courseloom.schema import TABLES, Table, get_child_tables
from courseloom.sources.appending import append_if_absent
from courseloom.sources.store import ParquetStore
from courseloom.workspace import background, materialize

_HAS_BROKEN_YEAR_SQL = "array_contains(broken, 'academic_year')"


def _find_duplicate_ids(store: ParquetStore, table: Table) -> DataFrame:
    """Map duplicate ids to their ``survivor``, the lowest id with the same non-null natural key."""
    (id_column,) = table.primary_key
    rows = store.read(table.name)
    candidates = rows.withColumnRenamed(id_column, "survivor")
    resolved = lookup_id(rows, candidates, table.natural_key, "survivor").select(
        id_column, "survivor"
    )
    return materialize(resolved.filter(col("survivor") != col(id_column)), "duplicates")


def _remap_to_survivors(
    rows: DataFrame, table: Table, duplicates: DataFrame
) -> DataFrame:
    """Remap foreign keys to surviving ids. On a key collision, keep the lowest original id's row.

    Changed rows list the year partitions of their source rows in ``former_years``.
    """
    id_column = duplicates.columns[0]
    year = col("academic_year") if table.year_from else lit(None).cast("int")
    remapped = rows.join(duplicates, id_column, "left").withColumns(
        {id_column: coalesce("survivor", id_column), "original": col(id_column)}
    )
    value_columns = [
        name
        for name in table.columns
        if name not in (*table.primary_key, "academic_year")
    ]
    has_changed = (count("survivor") > 0) | (count("*") > 1)
    merged = remapped.groupBy(*table.primary_key).agg(
        *[min_by(column, "original").alias(column) for column in value_columns],
        count("*").alias("source_rows"),
        F.max(year).alias("academic_year"),
        when(has_changed, flatten(collect_set(array(year)))).alias("former_years"),
    )
    return materialize(merged, table.name)


def _merge_duplicates(
    store: ParquetStore, name: str, duplicates: DataFrame
) -> dict[str, DataFrame]:
    """Rewrite the child tables before deleting the duplicate parents, and return the children."""

    def rewrite_child(child: str) -> DataFrame:
        rows = _remap_to_survivors(
            store.read_as_filed(child), TABLES[child], duplicates
        )
        store.replace_years(
            child, rows, rows.selectExpr("explode(former_years) AS academic_year")
        )
        return rows.select(*TABLES[child].columns, "source_rows")

    store.create([name, *get_child_tables(name)])
    with background(store.spark) as submit:
        futures = {
            child: submit(rewrite_child, child) for child in get_child_tables(name)
        }
    id_column = duplicates.columns[0]
    rows_to_delete = store.read(name).join(duplicates, id_column, "semi")
    store.rewrite(
        name, lambda df: df.join(duplicates, id_column, "anti"), touching=rows_to_delete
    )
    return {child: future.result() for child, future in futures.items()}


def merge_duplicate_semester_years(store: ParquetStore) -> DataFrame:
    """Keep the lowest id per semester and year, and reassign the duplicates' placements to it.

    Returns the repaired placements, each with the number of ``source_rows`` merged into it.
    """
    duplicates = _find_duplicate_ids(store, TABLES["semester_year"])
    return _merge_duplicates(store, "semester_year", duplicates)["semester_course"]


def merge_duplicate_keys(store: ParquetStore) -> DataFrame:
    """Deduplicate by natural key, and return each ``merged_id`` with its ``survivor``.

    Parent tables are processed first because merging semesters can create duplicate semester-years.
    """
    id_mappings = []
    for name, table in TABLES.items():
        if table.generated_id:
            duplicates = _find_duplicate_ids(store, table)
            if not duplicates.isEmpty():
                _merge_duplicates(store, name, duplicates)
            id_mappings.append(duplicates.select(lit(name), "*"))
    return union_all(id_mappings).toDF("table_name", "merged_id", "survivor")


def _with_broken_columns(
    rows: DataFrame, table: Table, missing_ids: DataFrame
) -> DataFrame:
    """Add a ``broken`` array listing the foreign key columns that have no parent row."""
    columns = rows.columns
    for column in table.references:
        matches_column = (col("table_name") == table.name) & (
            col("column_name") == column
        )
        ids = (
            missing_ids.filter(matches_column)
            .select("missing_id", "column_name")
            .toDF(column, f"_{column}")
        )
        rows = rows.join(ids, column, "left")
    broken = array_compact(array(*[f"_{column}" for column in table.references]))
    return rows.select(*columns, broken.alias("broken"))


def _build_orphan_log(flagged: DataFrame, table: Table) -> DataFrame:
    in_primary_key = arrays_overlap("broken", lit(list(table.primary_key)))
    return flagged.filter(array_size("broken") > 0).select(
        lit(table.name).alias("table_name"),
        array_join("broken", ", ").alias("broken_columns"),
        when(in_primary_key, "removed").otherwise("cleared").alias("remedy"),
        to_json(struct(table.columns), {"ignoreNullFields": "false"}).alias("row_json"),
    )


def _repair_broken_references(flagged: DataFrame, table: Table) -> DataFrame:
    valid_references = {
        c: when(~array_contains("broken", c), col(c)) for c in table.references
    }
    return flagged.withColumns(valid_references).dropna(subset=list(table.primary_key))


def set_aside_orphans(store: ParquetStore) -> DataFrame:
    """Restore referential integrity so the tables satisfy their foreign key constraints.

    A dangling foreign key is set to null; if it is part of the primary key, the row is deleted. The
    affected rows are first saved unmodified to ``quarantine/orphans``, and are returned.
    """
    missing_ids = materialize(find_broken_references(store), "missing-ids")
    flagged = {
        table: _with_broken_columns(store.read(name), table, missing_ids)
        for name, table in TABLES.items()
        if table.references
    }
    log = union_all(_build_orphan_log(rows, table) for table, rows in flagged.items())
    affected_tables = [
        name for (name,) in missing_ids.select("table_name").distinct().collect()
    ]
    log = materialize(log.filter(col("table_name").isin(affected_tables)), "orphans")
    append_if_absent(
        log, f"{store.root}/quarantine/orphans", ["table_name", "row_json"]
    )

    def repair_table(table: Table) -> None:
        rows = _with_broken_columns(store.read_as_filed(table.name), table, missing_ids)
        orphans = rows.filter(array_size("broken") > 0)
        # Nulling a row's year moves it to another partition, which must happen atomically.
        if (
            table.year_from == table.name
            and orphans.filter(_HAS_BROKEN_YEAR_SQL).first()
        ):
            store.replace(table.name, _repair_broken_references(rows, table))
        else:
            store.replace_years(
                table.name, _repair_broken_references(rows, table), orphans
            )

    store.create(affected_tables)
    with background(store.spark) as submit:
        for name in affected_tables:
            submit(repair_table, TABLES[name])
    return log
