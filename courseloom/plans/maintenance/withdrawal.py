"""Delete an incorrectly loaded academic year from a store, along with the rows only it used."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json

from courseloom.operators.joins import null_safe_anti_join, aggregate_for_skew_join
from courseloom.operators.multisets import union_all
from courseloom.schema import TABLES, get_child_tables
from courseloom.sources.appending import append_if_absent
from courseloom.sources.store import ParquetStore
from courseloom.workspace import materialize

# Removal reason per table. Order matters: each table's deletes are derived from the earlier ones.
_REMOVAL_REASONS = {
    **dict.fromkeys(["academic_year", "course_year", "semester_year"], "year"),
    **dict.fromkeys(["course_hours", "course_holder", "semester_course"], "dependent"),
    **dict.fromkeys(["course", "staff", "teaching_type", "semester"], "unused"),
    **dict.fromkeys(["programme", "level"], "unused"),
}


def _exclude_removed_rows(df: DataFrame, name: str, removed: DataFrame) -> DataFrame:
    return null_safe_anti_join(df, removed, TABLES[name].primary_key)


def _find_dependent_rows(
    store: ParquetStore, name: str, removed: dict[str, DataFrame]
) -> DataFrame:
    """Return the rows with a foreign key to any removed row."""
    df = store.read_as_filed(name)
    foreign_keys = {
        c: parent for c, parent in TABLES[name].references.items() if parent in removed
    }
    flagged_df = df
    for column, parent in foreign_keys.items():
        removed_keys_df = aggregate_for_skew_join(
            removed[parent], [column], **{parent: count("*")}
        )
        flagged_df = flagged_df.join(removed_keys_df, column, "left")
    return flagged_df.dropna("all", subset=list(foreign_keys.values())).select(
        df.columns
    )


def _find_newly_unreferenced_rows(
    store: ParquetStore, name: str, removed: dict[str, DataFrame]
) -> DataFrame:
    """Return the rows referenced by at least one removed row and by no remaining row."""
    (key_column,) = TABLES[name].primary_key
    references_df = union_all(
        df.select(key_column, lit(is_removed).alias("lost"))
        for child in get_child_tables(name)
        for df, is_removed in ((store.read(child), False), (removed[child], True))
    )
    all_removed = 2 * count_if("lost") == count("*")
    unused_df = aggregate_for_skew_join(
        references_df, [key_column], unused=all_removed
    ).filter("unused")
    return store.read(name).join(unused_df, key_column, "semi")


def _build_removal_log(name: str, df: DataFrame) -> DataFrame:
    table = TABLES[name]
    # Log teaching types by acronym, since that is how users identify them.
    key = (
        ("course_year_id", "type_acronym")
        if name == "course_hours"
        else table.primary_key
    )
    return df.select(
        lit(name).alias("table_name"),
        col(key[0]).cast("bigint").alias("row_id"),
        (col(key[1]) if key[1:] else lit(None)).cast("string").alias("key_part"),
        lit(_REMOVAL_REASONS[name]).alias("reason"),
        to_json(struct(table.columns), {"ignoreNullFields": "false"}).alias("row_json"),
    )


def withdraw_year(store: ParquetStore, year: int) -> DataFrame:
    """Delete the year's rows, cascade to their dependents, and delete rows left unreferenced.

    Rows that were already unreferenced are kept. The removed rows are first backed up in full to
    ``quarantine/withdrawn``, and are returned. Tables are rewritten in reverse cascade order, so an
    interrupted withdrawal can be completed by rerunning it.
    """
    store.create()
    removed: dict[str, DataFrame] = {}
    for name, reason in _REMOVAL_REASONS.items():
        if reason == "year":
            df = store.read(name).filter(col("academic_year") == year)
        else:
            df = (
                _find_dependent_rows
                if reason == "dependent"
                else _find_newly_unreferenced_rows
            )(store, name, removed)
        removed[name] = materialize(df, name)

    log_df = materialize(
        union_all(_build_removal_log(name, df) for name, df in removed.items()),
        "withdrawn",
    )
    append_if_absent(
        log_df, f"{store.root}/quarantine/withdrawn", ["table_name", "row_json"]
    )
    for name, df in reversed(removed.items()):
        store.rewrite(
            name,
            lambda stored_df: _exclude_removed_rows(stored_df, name, df),
            touching=df,
        )
    return log_df
