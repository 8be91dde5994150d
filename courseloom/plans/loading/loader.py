"""Load catalogue documents into a store.

A load stages the documents, computes every table's new rows, validates their keys, and only then
appends them, parent tables first. Only missing natural keys are inserted, so loads are idempotent
and an interrupted load can be completed by rerunning it.

Offerings, taught semesters and their link tables are compared only against the incoming years, so
the store's history does not slow down later loads.

Loads into the same store can run concurrently. They stage their documents in parallel, and each
holds the write lock from reading the maximum ids until its last append.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from courseloom.operators.numbering import get_next_ids, add_row_numbers_and_count
from courseloom.plans.loading import rules
from courseloom.plans.loading.assigned_ids import append_with_assigned_ids
from courseloom.plans.loading.integrity import TableDelta, validate_new_rows
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.plans.loading.staging import (
    SOURCE_BY_TABLE,
    Incoming,
    read_staged,
    stage_documents,
)
from courseloom.plans.quality.deliveries import with_refusal_reason
from courseloom.schema import (
    TABLE_NAMES,
    TABLES,
    get_child_tables,
    group_by_dependency_level,
)
from courseloom.sources.catalog import Catalog, Store, YearSlice
from courseloom.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    get_latest_completed_dir,
    get_next_version_path,
    scratch_folder,
)
from courseloom.workspace import (
    SMALL_DICTIONARY_OPTIONS,
    background,
    materialize,
    materialize_with_metrics,
)

_RULES_BY_TABLE = {
    "academic_year": rules.new_years,
    "level": rules.new_levels,
    "teaching_type": rules.new_teaching_types,
    "programme": rules.new_programmes,
    "semester": rules.new_semesters,
    "semester_year": rules.new_semester_years,
    "course": rules.new_courses,
    "course_year": rules.new_offerings,
    "staff": rules.new_staff,
    "course_hours": rules.new_hours,
    "course_holder": rules.new_holders,
    "semester_course": rules.new_placements,
}

# The rules for these tables use only each offering's first placement, computed once and shared.
_FIRST_PLACEMENT_TABLES = {"course", "course_year", "course_hours", "course_holder"}

# The rules for these tables match on level or teaching type names, so they accept a collation.
_NAME_MATCHED_TABLES = {"level", "teaching_type", "programme", "course_hours"}


def _materialize_offerings(incoming: Incoming, folder: str) -> DataFrame:
    if incoming.offerings is not None:
        return incoming.offerings
    first_placements = rules.first_placements(incoming.placements)
    return materialize(
        first_placements,
        "offerings",
        folder,
        SMALL_DICTIONARY_OPTIONS | SUCCESS_MARKER_OPTIONS,
    )


class _PlannedCatalog(Catalog):
    """A view of the stored and pending rows. Reads block until the table's new rows are computed."""

    def __init__(self, stored: Catalog, delta_futures: Mapping[str, Future]):
        self.spark = stored.spark
        self._stored = stored
        self._new_rows = delta_futures

    def read(self, name: str) -> DataFrame:
        stored_df = self._stored.read(name)
        if name not in self._new_rows:
            return stored_df
        return stored_df.union(
            self._new_rows[name].result().rows.select(stored_df.columns)
        )


class LoadRun:
    """A single load of ``tables``. The constructor creates them and reads the next available ids."""

    def __init__(
        self,
        store: Store,
        tables: Sequence[str],
        work_folder: str | None = None,
        collation: str | None = None,
    ):
        self._store = store
        self._collation = collation
        self._work_folder = work_folder
        self._tables = sorted(set(tables), key=TABLE_NAMES.index)
        store.create(self._tables)
        self._first_ids = self._find_first_ids()

    def add(
        self,
        incoming: Incoming,
        quarantine: Quarantine | None = None,
        before_append: Callable[[Mapping[str, TableDelta]], None] | None = None,
    ) -> dict[str, TableDelta]:
        """Compute, validate and append the new rows, and quarantine invalid input."""
        stored = YearSlice(self._store, incoming.years)
        deltas = self._plan(incoming, stored)
        with background(self._store.spark) as submit:
            # Planning saturates all cores, so overlap these writes with the small jobs after it.
            if quarantine:
                submit(quarantine.keep_rejected, incoming.documents)
                submit(quarantine.keep_findings, incoming, self._tables)
            validate_new_rows(deltas, stored)
            if before_append:
                before_append(deltas)
            if self._store.assigns_ids:
                return append_with_assigned_ids(self._store, deltas, incoming.years)
            self._append(deltas)
        return deltas

    def _append(self, deltas: Mapping[str, TableDelta]) -> None:
        for table_group in group_by_dependency_level(
            name for name in deltas if deltas[name].count
        ):
            with background(self._store.spark) as submit:
                for name in table_group:
                    submit(self._store.append, name, deltas[name].rows)

    def _find_first_ids(self) -> dict[str, int]:
        """Return the next ids, also skipping foreign key values so orphans never match a new row."""
        max_ids_by_column = {
            column: [
                self._store.read_largest(table, column)
                for table in [name, *get_child_tables(name)]
            ]
            for name in self._tables
            if TABLES[name].generated_id
            for column in TABLES[name].primary_key
        }
        return get_next_ids(max_ids_by_column)

    def _plan(self, incoming: Incoming, stored: YearSlice) -> dict[str, TableDelta]:
        """Compute all tables' new rows concurrently. Each table blocks on its dependencies."""
        spark = self._store.spark
        delta_futures: dict[str, Future] = {}
        planned = _PlannedCatalog(stored, delta_futures)

        def plan_table(name: str, offerings_future: Future | None) -> TableDelta:
            uses_offerings = name in _FIRST_PLACEMENT_TABLES
            source = (
                offerings_future.result()
                if uses_offerings
                else getattr(incoming, SOURCE_BY_TABLE[name])
            )
            options = (
                {"collation": self._collation} if name in _NAME_MATCHED_TABLES else {}
            )
            return self._write_down(
                name, _RULES_BY_TABLE[name](source, stored, planned, **options)
            )

        with scratch_folder(spark, "planning") as scratch, background(spark) as submit:
            offerings_future = None
            if _FIRST_PLACEMENT_TABLES.intersection(self._tables):
                offerings_future = submit(_materialize_offerings, incoming, scratch)
            for name in self._tables:
                delta_futures[name] = submit(plan_table, name, offerings_future)
        return {name: future.result() for name, future in delta_futures.items()}

    def _write_down(self, name: str, df: DataFrame) -> TableDelta:
        """Materialize a table's new rows. Ids are generated deterministically, in natural key order."""
        if not TABLES[name].generated_id:
            df, metrics = materialize_with_metrics(
                df, name, self._work_folder, count=count("*")
            )
            return TableDelta(df, metrics["count"])
        (id_column,) = TABLES[name].primary_key
        first_id = self._first_ids[id_column]
        return TableDelta(
            *add_row_numbers_and_count(
                df, df.columns, id_column, first_id, self._work_folder
            )
        )


@contextmanager
def prepared_load(
    store: Store,
    tables: Sequence[str] = TABLE_NAMES,
    folder: str | None = None,
    collation: str | None = None,
) -> Iterator[Callable[[], LoadRun]]:
    """Acquire the write lock in the background while the caller stages, and hold it until exit.

    Yields a function that blocks until the lock is acquired and then returns the :class:`LoadRun`.
    """
    with ExitStack() as lock_stack, background(store.spark) as submit:

        def prepare() -> LoadRun:
            lock_stack.enter_context(store.writing())
            return LoadRun(store, tables, folder, collation)

        yield submit(prepare).result


def _stage_if_needed(documents: DataFrame, folder: str) -> Incoming:
    """Stage the documents for all tables, or reuse the latest completed attempt in ``folder``."""
    spark = documents.sparkSession
    completed_path = get_latest_completed_dir(spark, f"{folder}/v[0-9]*/offerings")
    if completed_path:
        incoming = read_staged(spark, completed_path.removesuffix("/offerings"))
        return replace(incoming, offerings=spark.read.parquet(completed_path))
    attempt_path = get_next_version_path(spark, folder)
    incoming = stage_documents(documents, TABLE_NAMES, attempt_path)
    return replace(incoming, offerings=_materialize_offerings(incoming, attempt_path))


def load_documents(
    documents: DataFrame,
    store: Store,
    quarantine: Quarantine,
    tables: Sequence[str] = TABLE_NAMES,
    work_folder: str | None = None,
    strict: bool = False,
    collation: str | None = None,
    staging_folder: str | None = None,
) -> dict[str, TableDelta]:
    """Load documents for any number of academic years, earliest year first.

    Missing tables are created. Invalid input is quarantined and never fails the load. Pass
    ``tables`` to load a subset. Foreign keys to excluded tables are not validated, so use
    :func:`courseloom.schema.with_ancestors` unless the parent tables are loaded separately.

    A ``strict`` load rejects and quarantines the entire document if it lacks a required key or
    violates a key, type or length constraint. Rejected documents do not affect the others.

    Level and teaching type names are compared exactly unless a ``collation`` is given.

    The returned new rows are materialized in the shared folder, or in ``work_folder``, which must
    be empty.

    ``staging_folder`` checkpoints the parsed documents, so a load restarted with the same folder
    skips parsing. It is valid for one batch only: use a new folder if the documents or ``strict``
    change. The rows still to be inserted are always recomputed against the store.
    """
    if not tables or not set(tables) <= set(TABLE_NAMES):
        raise ValueError(
            f"Expected some of the tables {TABLE_NAMES}, got {tuple(tables)}."
        )
    with (
        scratch_folder(store.spark, "staging") as scratch,
        prepared_load(store, tables, work_folder, collation) as get_load_run,
    ):
        input_df = with_refusal_reason(documents) if strict else documents
        if staging_folder:
            incoming = _stage_if_needed(input_df, staging_folder)
        else:
            incoming = stage_documents(input_df, tables, scratch)
        return get_load_run().add(incoming, quarantine)


def dry_run(documents: DataFrame, quarantine: Quarantine) -> None:
    """Populate the quarantine as a real load would, without accessing a store."""
    spark = documents.sparkSession
    with scratch_folder(spark, "staging") as scratch, background(spark) as submit:
        incoming = stage_documents(documents, TABLE_NAMES, scratch)
        submit(quarantine.keep_rejected, incoming.documents)
        submit(quarantine.keep_findings, incoming, TABLE_NAMES)
