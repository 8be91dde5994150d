"""Maintenance and export entry points. Corrections are applied to a working copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from courseloom.defaults import SURNAME, YEAR
from courseloom.plans.maintenance import (
    compaction,
    erasure,
    export,
    reload,
    repair,
    updates,
    withdrawal,
)
from courseloom.sources.snapshot import DUMPED_TABLES, Snapshot, read_documents
from courseloom.sources.store import create_working_copy
from courseloom.workspace import make_unique_path, materialize


def upsert_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the course table from the latest documents."""
    return updates.upsert_courses(
        read_documents(spark, data_dir), create_working_copy(spark, data_dir)
    )


def staff_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the change history of each lecturer's surname and teaching title."""
    return materialize(
        updates.build_title_history(read_documents(spark, data_dir)), "title-history"
    )


def replace_year_placements(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Sync each incoming programme's placements for a year with its latest document."""
    store = create_working_copy(spark, data_dir)
    changes = reload.replace_placements(read_documents(spark, data_dir), store, year)
    return changes.drop("academic_year")


def withdraw_academic_year(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Delete a year and any rows only it used; return the rows deleted from the dumped tables."""
    removed = withdrawal.withdraw_year(create_working_copy(spark, data_dir), year).drop(
        "row_json"
    )
    dumped = removed.filter(col("table_name").isin(*DUMPED_TABLES)).distinct()
    return dumped.withColumn("table_name", concat(lit("db_"), "table_name"))


def erase_lecturers(
    spark: SparkSession, data_dir: str, surname: str = SURNAME
) -> DataFrame:
    """Erase lecturers by surname from the store and documents, and return the documents."""
    documents = read_documents(spark, data_dir)
    store = create_working_copy(spark, data_dir)
    lecturers = store.read("staff").filter(col("last_name") == surname)
    redacted = erasure.erase_lecturers(
        store, documents, lecturers, make_unique_path(spark, "archive")
    )
    return redacted.select("doc_seq", "outcome", "entries_removed", "doc")


def merge_duplicate_semester_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate semester-years and return the repaired placements."""
    return repair.merge_duplicate_semester_years(create_working_copy(spark, data_dir))


def merge_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate levels, semesters and offerings by natural key, and return the id mapping."""
    return repair.merge_duplicate_keys(create_working_copy(spark, data_dir))


def set_aside_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out dangling foreign keys or delete their rows, and return the affected rows."""
    return repair.set_aside_orphans(create_working_copy(spark, data_dir))


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the tables sorted by key and partitioned by year; return partition row counts."""
    return compaction.compact(create_working_copy(spark, data_dir))


def export_catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as nested documents, one JSON line per programme and year."""
    return export.export_documents(
        Snapshot(spark, data_dir), make_unique_path(spark, "export")
    )
