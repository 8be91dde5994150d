"""Reload a corrected year by syncing stored curricula with each programme's latest document."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.plans.loading.loader import LoadRun
from courseloom.plans.loading.staging import Incoming, stage_documents
from courseloom.plans.views import (
    PLACEMENT_KEY,
    filter_by_year,
    get_stored_placements,
    get_academic_years,
)
from courseloom.schema import TABLES, with_ancestors
from courseloom.sources.filesystem import scratch_folder
from courseloom.sources.store import ParquetStore
from courseloom.workspace import materialize


def _filter_by_programmes(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``programme_id`` appears in ``reference_df``."""
    programmes = aggregate_for_skew_join(
        reference_df, ["programme_id"], mentions=count("*")
    )
    return df.join(programmes, "programme_id", "semi")


def _keep_latest_programme_versions(incoming: Incoming) -> Incoming:
    """Keep only the programme and placement rows from each programme's latest document."""
    latest = aggregate_for_skew_join(
        incoming.programmes, ["programme_id"], doc_seq=F.max("doc_seq")
    )
    return replace(
        incoming,
        programmes=incoming.programmes.join(latest, latest.columns, "semi"),
        placements=incoming.placements.join(latest, latest.columns, "semi"),
    )


def _diff_placements(incoming: Incoming, stored: DataFrame) -> DataFrame:
    """Diff by natural key. Duplicates on a side merge into one row, mandatory if any of them is."""
    is_mandatory = coalesce("mandatory", lit(False))
    new_side = incoming.placements.select(*PLACEMENT_KEY, is_mandatory.alias("new"))
    old_side = _filter_by_programmes(stored, incoming.programmes)
    old_side = old_side.select(*PLACEMENT_KEY, is_mandatory.alias("old"))
    new, old = bool_or("new"), bool_or("old")
    operation = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(new != old, "update")
    )
    return (
        new_side.unionByName(old_side, allowMissingColumns=True)
        .dropna(subset=PLACEMENT_KEY)
        .groupBy(PLACEMENT_KEY)
        .agg(operation.alias("operation"), new.alias("mandatory"))
        .dropna(subset="operation")
    )


def _apply_updates_and_deletes(
    store: ParquetStore, stored: DataFrame, changes: DataFrame
) -> None:
    name = "semester_course"
    key = list(TABLES["semester_course"].primary_key)
    edits = stored.drop("mandatory").join(changes, PLACEMENT_KEY)
    edits = edits.select(*key, "operation", col("mandatory").alias("new_flag"))
    edits = materialize(edits.distinct(), "placement-edits")

    def apply_edits(df: DataFrame) -> DataFrame:
        retained = df.join(edits, key, "left").filter(
            ~col("operation").eqNullSafe("delete")
        )
        return retained.withColumn("mandatory", coalesce("new_flag", "mandatory"))

    store.create([name])
    year = col("academic_year")
    candidates = store.read_as_filed(name).filter(
        year.isin(get_academic_years(changes)) | year.isNull()
    )
    store.rewrite(name, apply_edits, touching=candidates.join(edits, key, "semi"))


def _insert_placements(
    store: ParquetStore, incoming: Incoming, changes: DataFrame
) -> None:
    """Insert the new placements along with any missing parent rows."""
    inserts = changes.filter(col("operation") == "insert")
    programmes = _filter_by_programmes(incoming.programmes, inserts)
    to_load = replace(
        incoming,
        levels=programmes.dropna(subset="level_name"),
        programmes=programmes,
        semesters=inserts,
        placements=incoming.placements.drop("mandatory").join(inserts, PLACEMENT_KEY),
    )
    LoadRun(store, with_ancestors("semester_course")).add(to_load)


def replace_placements(
    documents: DataFrame, store: ParquetStore, year: int
) -> DataFrame:
    """Insert, update and delete the year's placements for each incoming programme.

    Other programmes and other years' files are left untouched. Returns one row per change, with
    its ``operation``. Idempotent: a rerun applies only the remaining changes after a failure, and
    is a no-op after success.
    """
    with scratch_folder(store.spark, "reload") as scratch:
        incoming = stage_documents(
            filter_by_year(documents, year), ["programme", "course"], scratch
        )
        latest = _keep_latest_programme_versions(incoming)
        stored = get_stored_placements(store, year)
        changes = materialize(_diff_placements(latest, stored), "placement-changes")
        if not changes.isEmpty():
            _apply_updates_and_deletes(store, stored, changes)
            _insert_placements(store, latest, changes)
    return changes
