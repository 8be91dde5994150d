"""Tests for the loader: inserts, quarantining, idempotency and failure recovery."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from courseloom.plans import views
from courseloom.plans.loading import jobs
from courseloom.plans.loading.files import load_folder
from courseloom.plans.loading.integrity import (
    TableDelta,
    IntegrityError,
    validate_new_rows,
)
from courseloom.plans.loading.loader import LoadRun, dry_run, load_documents
from courseloom.plans.loading.lookups import resolve_semesters
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.plans.loading.staging import stage_documents
from courseloom.plans.quality.stored import find_broken_references
from courseloom.schema import (
    TABLE_NAMES,
    TABLES,
    group_by_dependency_level,
    with_ancestors,
)
from courseloom.sources.store import ParquetStore, count_table_rows
from tests.builders import (
    TWO_PROGRAMMES,
    InMemoryCatalog,
    catalog,
    course,
    documents,
    make_holder,
    make_programme,
    make_semester,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_tables_equal, run_reference_query

EXPECTED_ROW_COUNTS = {
    "academic_year": 1,
    "level": 2,
    "teaching_type": 3,
    "programme": 2,
    "semester": 3,
    "semester_year": 3,
    "course": 5,
    "course_year": 5,
    "staff": 2,
    "course_hours": 5,
    "course_holder": 4,
    "semester_course": 7,
}


def load(store, *contents, year=2023, tables=TABLE_NAMES):
    """Load the documents and return inserted row counts per table, omitting unchanged tables."""
    documents_df = documents(store.spark, *contents, year=year)
    deltas = load_documents(documents_df, store, Quarantine.beside(store), tables)
    return {name: delta.count for name, delta in deltas.items() if delta.count}


def collect_store_contents(store):
    return {name: collect_sorted_rows(store.read(name)) for name in TABLE_NAMES}


def test_initial_load_populates_all_tables(loaded_store):
    assert dict(count_table_rows(loaded_store).collect()) == EXPECTED_ROW_COUNTS
    assert find_broken_references(loaded_store).collect() == []
    assert collect_sorted_rows(loaded_store.read("level")) == [
        (1, "diplomski"),
        (2, "preddiplomski"),
    ]


def test_deduplication_keeps_first_course_and_last_staff_record(loaded_store):
    offered_df = views.get_offered_courses(loaded_store).filter(col("course_id") == 100)
    assert collect_sorted_rows(offered_df, "course_name", "erasmus_students") == [
        ("Programiranje", 2)
    ]
    assert collect_sorted_rows(
        loaded_store.read("staff"), "staff_id", "teaching_title"
    ) == [
        (7, "prof."),
        (8, "pred."),
    ]


def test_repeated_load_writes_no_files(loaded_store):
    files = sorted(Path(loaded_store.root).rglob("*"))
    assert load(loaded_store, TWO_PROGRAMMES) == {}
    assert sorted(Path(loaded_store.root).rglob("*")) == files


def test_next_year_adds_offerings_for_existing_courses_and_preserves_ids(
    spark, loaded_store, tmp_path
):
    store = ParquetStore(spark, str(tmp_path), base=loaded_store)
    third_semester = catalog(
        make_programme(10, make_semester(3), level="preddiplomski")
    )
    assert load(store, TWO_PROGRAMMES, third_semester, year=2024) == {
        "academic_year": 1,
        "semester": 1,
        "semester_year": 4,
        "course_year": 5,
        "course_hours": 5,
        "course_holder": 4,
        "semester_course": 7,
    }
    after = collect_store_contents(store)
    assert all(
        set(rows) <= set(after[name])
        for name, rows in collect_store_contents(loaded_store).items()
    )


def test_interrupted_load_leaves_no_orphans_and_completes_on_rerun(
    spark, loaded_store, tmp_path
):
    class FailingStore(ParquetStore):
        def append(self, name, df):
            if name == "semester_year":
                super().append(name, df.filter(col("semester_year_id") == 1))
                raise OSError("disk full")
            super().append(name, df)

    with pytest.raises(OSError, match="disk full"):
        load(FailingStore(spark, str(tmp_path)), TWO_PROGRAMMES)
    store = ParquetStore(spark, str(tmp_path))
    assert find_broken_references(store).collect() == []
    assert load(store, TWO_PROGRAMMES) == {"semester_year": 2, "semester_course": 7}
    assert collect_store_contents(store) == collect_store_contents(loaded_store)


def test_new_ids_start_above_orphaned_foreign_keys(spark, tmp_path):
    base = InMemoryCatalog(
        spark, course_year=[(5, 1, 2020, 0)], course_holder=[(2**40, 7)]
    )
    store = ParquetStore(spark, str(tmp_path), base)
    load(
        store,
        catalog(make_programme(1, make_semester(1, {"a": course(1)}))),
        tables=["course_year"],
    )
    assert collect_sorted_rows(store.read("course_year"), "course_year_id") == [
        (5,),
        (2**40 + 1,),
    ]


def test_load_does_not_read_links_from_other_years(spark, loaded_store, tmp_path):
    class NoFullScanStore(ParquetStore):
        def read(self, name):
            assert TABLES[name].year_from in (
                None,
                name,
            ), f"all years of {name} were read"
            return super().read(name)

        def read_largest(self, name, column):
            return super().read(name).select(column)

    store = NoFullScanStore(spark, loaded_store.root)
    quarantine = Quarantine(spark, str(tmp_path))
    deltas = load_documents(documents(spark, "[]", year=2030), store, quarantine)
    assert not any(delta.count for delta in deltas.values())


def test_load_into_imported_store_prunes_link_partitions_of_other_years(
    spark, tmp_path
):
    dump = InMemoryCatalog(
        spark,
        semester_year=[(2, 1, 2020)],
        course_year=[(3, 100, 2020, 0)],
        course_hours=[(3, 1, "P", 30)],
        course_holder=[(3, 7)],
        semester_course=[(3, 2, True)],
    )
    load_run = LoadRun(ParquetStore(spark, str(tmp_path), dump), TABLE_NAMES)
    for name in ("course_hours", "course_holder", "semester_course"):
        (old_partition_file,) = tmp_path.glob(f"{name}/*/academic_year=2020/*.parquet")
        # Corrupt the file so that the load fails if it tries to read it.
        old_partition_file.write_text("no Parquet")
    deltas = load_run.add(
        stage_documents(documents(spark, TWO_PROGRAMMES, year=2024), TABLE_NAMES)
    )
    assert {name: delta.count for name, delta in deltas.items()} == EXPECTED_ROW_COUNTS


def test_placement_linked_to_another_years_offering_is_not_reinserted(spark, tmp_path):
    base = InMemoryCatalog(
        spark,
        semester=[(1, 10, 1)],
        semester_year=[(2, 1, 2023)],
        course_year=[(3, 100, 2020, 0)],
        semester_course=[(3, 2, False)],
    )
    store = ParquetStore(spark, str(tmp_path), base)
    content = catalog(make_programme(10, make_semester(1, {"a": course(100)})))
    assert load(store, content, tables=["course_year", "semester_course"]) == {
        "course_year": 1
    }


def test_dry_run_reports_invalid_documents_rows_and_values(spark, tmp_path):
    courses = {
        "a": course(1, credits="5,5", hours={"predavanja": 30}),
        "b": course("x"),
    }
    quarantine = Quarantine(spark, str(tmp_path))
    dry_run(
        documents(spark, None, catalog(make_programme(1, make_semester(1, courses)))),
        quarantine,
    )
    assert collect_sorted_rows(
        quarantine.faults(), "doc_seq", "table_name", "field_name", "problem"
    ) == [
        (1, None, None, "empty"),
        (2, "course", "ECTS", "unreadable"),
        (2, "course", "ISVU", "unreadable"),
        (2, "course", "course_id", "null_key"),
        (2, "course_hours", "satnica.key", "too_long"),
        (2, "semester_course", "programme_id, semester_no, course_id", "null_key"),
        (2, "teaching_type", "satnica.key", "too_long"),
    ]


def test_dirty_input_is_quarantined_once(spark, tmp_path):
    courses = {
        "a": course(1, credits="5,5", holders=[make_holder("gost")]),
        "b": course(None),
        "c": course("1"),
    }
    dirty_doc = catalog(make_programme(1, make_semester(1, courses)))
    store = ParquetStore(spark, str(tmp_path))
    for _ in range(2):
        load(
            store,
            '{"cut": ',
            dirty_doc,
            tables=[*with_ancestors("semester_course"), "staff"],
        )

    quarantine = Quarantine.beside(store)
    assert collect_sorted_rows(
        quarantine.documents(), "doc_seq", "rejection", "doc"
    ) == [(1, "malformed", '{"cut": ')]
    assert collect_sorted_rows(
        quarantine.findings(), "table_name", "problem", "occurrences"
    ) == [
        ("course", "null_key", 1),
        ("course", "unreadable", 1),
        ("semester_course", "null_key", 1),
        ("semester_course", "repeated_key", 1),
        ("staff", "null_key", 1),
        ("staff", "unreadable", 1),
    ]
    assert collect_sorted_rows(store.read("course")) == [(1, None, "Seminar", None)]


@pytest.mark.parametrize(
    ("new_programmes", "complaint"),
    [
        ([(1, None)], r"programme \(1 null or repeated"),
        ([(2, None), (2, None)], r"programme \(1 null or repeated"),
        ([(None, None)], r"programme \(1 null or repeated"),
        ([(2, 8)], r"level \(0 null or repeated, 1 missing"),
    ],
)
@pytest.mark.parametrize("count", [2, 10**9], ids=["broadcast", "shuffled"])
def test_key_violations_raise_integrity_error(spark, new_programmes, complaint, count):
    stored_catalog = InMemoryCatalog(spark, programme=[(1, None, None, None, 404)])
    programmes_df = table(spark, "programme_id bigint, level_id bigint", new_programmes)
    deltas = {
        "level": TableDelta(stored_catalog.read("level"), 0),
        "programme": TableDelta(programmes_df, count),
    }
    with pytest.raises(IntegrityError, match=complaint):
        validate_new_rows(deltas, stored_catalog)


def test_files_load_in_numeric_order_and_invalid_files_are_quarantined(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for number, name in [(10, "Kasnije"), (9, "Računarstvo")]:
        content = catalog(make_programme(1, make_semester(1, {"a": course(1, name)})))
        text = json.dumps(content, indent=2, ensure_ascii=False)
        (folder / f"plan {number}.json").write_text(text, encoding="utf-8")
    (folder / "no text 11.json").touch()
    (folder / "error.json").write_text("<html>")

    load_folder(spark, str(folder), 2023, str(tmp_path / "store"))
    store = ParquetStore(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(store.read("course")) == [
        (1, None, "Računarstvo", Decimal(5))
    ]
    assert collect_sorted_rows(
        Quarantine.beside(store).documents(), "file_name", "rejection"
    ) == [
        ("error.json", "malformed"),
        ("no text 11.json", "empty"),
    ]


def test_failed_lookup_rejects_and_reports_document(spark, loaded_store, tmp_path):
    known_programme = make_programme(20, make_semester(1), level="diplomski")
    documents_df = documents(
        spark,
        catalog(known_programme),
        catalog(known_programme, make_programme(20, level="nova")),
    )
    report_path = str(tmp_path / "refused")
    assert collect_sorted_rows(
        resolve_semesters(documents_df, loaded_store, report_path), "doc_seq"
    ) == [(1,)]
    assert collect_sorted_rows(spark.read.parquet(report_path)) == [
        (2, 1, '{"level_name":"nova"}')
    ]


def test_new_teaching_types_get_distinct_positive_ids(spark, odd_dir):
    inserted_df = jobs.load_teaching_type(spark, odd_dir)
    assert_tables_equal(
        inserted_df.select("type_acronym"),
        run_reference_query(odd_dir, "new_teaching_types"),
    )
    ids = [row.teaching_type_id for row in inserted_df.collect()]
    assert min(ids) > 0 and len(set(ids)) == len(ids)


def test_dependency_levels_order_parent_tables_first():
    written_tables = set()
    for dependency_level in group_by_dependency_level(reversed(TABLE_NAMES)):
        assert all(
            set(TABLES[name].references.values()) <= written_tables
            for name in dependency_level
        )
        written_tables.update(dependency_level)
    assert written_tables == set(TABLE_NAMES)
