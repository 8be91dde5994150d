"""Tests that maintenance operations apply the changes they report and are idempotent."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, size, xxhash64

from courseloom.plans import views
from courseloom.plans.documents import flatten, shape
from courseloom.plans.maintenance import compaction, export, reload, repair, updates
from courseloom.plans.maintenance.withdrawal import withdraw_year
from courseloom.plans.quality import deliveries
from courseloom.plans.quality.stored import find_broken_references
from courseloom.schema import TABLE_NAMES
from courseloom.sources.snapshot import Snapshot
from courseloom.sources.store import ParquetStore
from tests.builders import (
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


def make_single_semester_catalog(*courses):
    return catalog(
        make_programme(
            1, make_semester(1, {str(n): value for n, value in enumerate(courses)})
        )
    )


def test_upsert_uses_first_record_from_latest_year(spark, tmp_path):
    stored_rows = [
        (1, None, "old", None),
        (2, None, None, None),
        (3, None, "kept", None),
    ]
    store = ParquetStore(
        spark, str(tmp_path), base=InMemoryCatalog(spark, course=stored_rows)
    )
    latest_doc = make_single_semester_catalog(
        *[course(n, name, None) for n, name in [(1, None), (1, "x"), (2, None)]]
    )
    late_arriving_doc = make_single_semester_catalog(
        course(1, "y"), course(4, "new", None)
    )
    documents_df = documents(spark, latest_doc, year=2024)
    documents_df = documents_df.union(documents(spark, late_arriving_doc, first_seq=2))

    merged_df = updates.upsert_courses(documents_df, store)
    assert collect_sorted_rows(
        merged_df, "course_id", "course_name", "outcome", "source_year"
    ) == [
        (1, None, "updated", 2024),
        (2, None, "unchanged", 2024),
        (3, "kept", "unchanged", None),
        (4, "new", "inserted", 2023),
    ]
    assert (
        collect_sorted_rows(updates.upsert_courses(documents_df, store), "outcome")
        == [("unchanged",)] * 4
    )


def test_title_history_spans_missing_years_and_starts_new_period_on_each_change(spark):
    titles = {2020: "doc.", 2022: "doc.", 2023: None, 2024: "doc."}
    documents_df = documents(spark)
    for year, title in titles.items():
        content = make_single_semester_catalog(
            course(1, holders=[make_holder(7, teaching_title=title)])
        )
        documents_df = documents_df.union(
            documents(spark, content, year=year, first_seq=-year)
        )
    history_df = updates.build_title_history(documents_df)
    assert collect_sorted_rows(
        history_df, "from_year", "until_year", "teaching_title"
    ) == [
        (2020, 2023, "doc."),
        (2023, 2024, None),
        (2024, None, "doc."),
    ]


def test_reload_applies_latest_document_and_inserts_missing_parents(
    spark, loaded_store, tmp_path
):
    store = ParquetStore(spark, str(tmp_path), base=loaded_store)
    superseded_doc = catalog(make_programme(10, make_semester(9, {"a": course(900)})))
    corrected_doc = catalog(
        make_programme(10, make_semester(1, {"a": course(100)}, {"b": course(101)})),
        make_programme(
            30,
            make_semester(4, elective={"c": course(300)}),
            make_semester(4, {"c": course(300)}),
        ),
    )
    documents_df = documents(spark, superseded_doc, corrected_doc)

    changes_df = reload.replace_placements(documents_df, store, 2023)
    assert collect_sorted_rows(changes_df, "course_id", "operation") == [
        (101, "update"),
        (102, "delete"),
        (103, "delete"),
        (300, "insert"),
    ]
    assert collect_sorted_rows(
        views.get_stored_placements(store), *views.PLACEMENT_KEY[1:], "mandatory"
    ) == [
        (10, 1, 100, True),
        (10, 1, 101, False),
        (20, 1, 100, False),
        (20, 1, 103, False),
        (20, 1, 104, True),
        (30, 4, 300, True),
    ]
    assert find_broken_references(store).collect() == []
    assert reload.replace_placements(documents_df, store, 2023).collect() == []


def two_years(spark):
    """Build a catalog where course 1 and staff 7 span both years and IDs 2 and 8 are 2023-only."""
    return InMemoryCatalog(
        spark,
        academic_year=[(2022,), (2023,)],
        level=[(1, "a"), (2, "b"), (3, "never used")],
        programme=[(n, None, None, None, n) for n in (1, 2)],
        semester=[(1, 1, 1), (2, 2, 1)],
        semester_year=[(1, 1, 2022), (2, 2, 2023)],
        course=[(n, None, None, None) for n in (1, 2)],
        course_year=[(1, 1, 2022, 0), (2, 2, 2023, 0), (3, 1, 2023, 0)],
        staff=[(n, None, None, None, None) for n in (7, 8)],
        course_holder=[(1, 7), (2, 8), (3, 7)],
        semester_course=[(1, 1, True), (2, 2, True), (3, 1, True)],
    )


def test_reload_does_not_rewrite_other_year_partitions(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path), base=two_years(spark))
    store.create()
    other_year_files = sorted(tmp_path.glob("semester_course/**/academic_year=2022/*"))
    reload.replace_placements(documents(spark, catalog(make_programme(2))), store, 2023)
    assert collect_sorted_rows(store.read("semester_course")) == [
        (1, 1, True),
        (3, 1, True),
    ]
    assert (
        sorted(tmp_path.glob("semester_course/**/academic_year=2022/*"))
        == other_year_files
        != []
    )


def test_interrupted_withdrawal_completes_on_rerun(spark, tmp_path):
    class FailingStore(ParquetStore):
        def rewrite(self, name, change, touching):
            if name == "semester":
                raise OSError("disk full")
            super().rewrite(name, change, touching)

    with pytest.raises(OSError, match="disk full"):
        withdraw_year(FailingStore(spark, str(tmp_path), base=two_years(spark)), 2023)
    store = ParquetStore(spark, str(tmp_path))
    withdraw_year(store, 2023)

    before = two_years(spark).rows
    expected = {name: rows[:1] for name, rows in before.items()} | {
        "level": before["level"][::2]
    }
    assert {name: collect_sorted_rows(store.read(name)) for name in before} == expected
    withdrawn_counts_df = (
        spark.read.parquet(f"{tmp_path}/quarantine/withdrawn")
        .groupBy("table_name")
        .count()
    )
    assert dict(withdrawn_counts_df.collect()) == {
        name: len(before[name]) - len(expected[name]) for name in before
    }
    assert withdraw_year(store, 2023).isEmpty()


def test_merging_duplicate_semester_years_rewrites_parent_and_link_tables(
    spark, tmp_path
):
    invalid_catalog = InMemoryCatalog(
        spark,
        semester_year=[(1, 5, 2023), (2, 5, 2023), (3, None, 2023), (4, None, 2023)],
        semester_course=[
            (7, 1, None),
            (7, 2, True),
            (8, 2, False),
            (8, 4, True),
            (8, 9, True),
        ],
    )
    store = ParquetStore(spark, str(tmp_path), base=invalid_catalog)
    expected_links = [(7, 1, None), (8, 1, False), (8, 4, True), (8, 9, True)]
    for _ in range(2):
        repair.merge_duplicate_semester_years(store)
        assert collect_sorted_rows(store.read("semester_year"), "semester_year_id") == [
            (1,),
            (3,),
            (4,),
        ]
        assert collect_sorted_rows(store.read("semester_course")) == expected_links


def test_repair_does_not_rewrite_other_year_partitions(spark, tmp_path):
    invalid_catalog = two_years(spark)
    invalid_catalog.rows["course_year"].append((4, 2, 2023, 0))
    invalid_catalog.rows["course_holder"] += [(4, 8), (4, 404)]
    store = ParquetStore(spark, str(tmp_path), base=invalid_catalog)
    store.create()
    store.append(
        "course_holder",
        table(spark, "course_year_id bigint, staff_id bigint", [(4, 8)]),
    )
    other_year_files = sorted(tmp_path.glob("**/academic_year=2022/*"))
    repair.merge_duplicate_keys(store)
    repair.set_aside_orphans(store)
    assert collect_sorted_rows(store.read("course_holder")) == [(1, 7), (2, 8), (3, 7)]
    assert sorted(tmp_path.glob("**/academic_year=2022/*")) == other_year_files != []


def test_merging_semesters_and_offerings_cascades_to_link_tables(spark, tmp_path):
    invalid_catalog = InMemoryCatalog(
        spark,
        semester=[(1, 10, 1), (2, 10, 1), (3, None, 1), (4, None, 1)],
        semester_year=[(5, 2, 2023), (6, 1, 2023), (7, 2, 2022)],
        course_year=[(8, 100, 2023, 1), (9, 100, 2023, 2)],
        course_hours=[(8, 1, "P", None), (9, 1, "P", 30), (9, 2, "V", 15)],
        course_holder=[(8, 70), (9, 70), (9, 71), (404, 71)],
        semester_course=[(8, 6, False), (9, 5, True)],
    )
    store = ParquetStore(spark, str(tmp_path), base=invalid_catalog)
    expected_merges = [
        ("course_year", 9, 8),
        ("semester", 2, 1),
        ("semester_year", 6, 5),
    ]
    assert collect_sorted_rows(repair.merge_duplicate_keys(store)) == expected_merges
    assert {
        name: collect_sorted_rows(store.read(name)) for name in invalid_catalog.rows
    } == {
        "semester": [(1, 10, 1), (3, None, 1), (4, None, 1)],
        "semester_year": [(5, 1, 2023), (7, 1, 2022)],
        "course_year": [(8, 100, 2023, 1)],
        "course_hours": [(8, 1, "P", None), (8, 2, "V", 15)],
        "course_holder": [(8, 70), (8, 71), (404, 71)],
        "semester_course": [(8, 5, False)],
    }
    files = sorted(tmp_path.rglob("*"))
    assert repair.merge_duplicate_keys(store).collect() == []
    assert sorted(tmp_path.rglob("*")) == files


def test_orphan_repair_nulls_foreign_key_or_deletes_row_if_in_primary_key(
    spark, tmp_path
):
    invalid_catalog = InMemoryCatalog(
        spark,
        academic_year=[(2023,)],
        staff=[(7, None, None, None, None)],
        course_year=[(1, 404, 2023, 5), (2, None, None, None)],
        course_holder=[(1, 7), (1, 404), (404, 404), (404, 404)],
    )
    store = ParquetStore(spark, str(tmp_path), base=invalid_catalog)
    orphan_offering_json = (
        '{"course_year_id":1,"course_id":404,"academic_year":2023,"erasmus_students":5}'
    )
    orphan_holder_json = '{"course_year_id":404,"staff_id":404}'
    expected = [
        *[("course_holder", "course_year_id, staff_id", "removed", orphan_holder_json)]
        * 2,
        ("course_holder", "staff_id", "removed", '{"course_year_id":1,"staff_id":404}'),
        ("course_year", "course_id", "cleared", orphan_offering_json),
    ]
    assert collect_sorted_rows(repair.set_aside_orphans(store)) == expected
    assert collect_sorted_rows(store.read("course_year")) == [
        (1, None, 2023, 5),
        (2, None, None, None),
    ]
    assert collect_sorted_rows(store.read("course_holder")) == [(1, 7)]

    assert repair.set_aside_orphans(store).collect() == []
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine/orphans"))
        == expected
    )


def test_compaction_reduces_file_count_and_preserves_rows(
    spark, loaded_store, tmp_path
):
    store = ParquetStore(spark, str(tmp_path), base=loaded_store)
    store.create(["course_holder"])
    for link in [(3, 7), (3, 8), (404, 7)]:
        store.append(
            "course_holder",
            InMemoryCatalog(spark, course_holder=[link]).read("course_holder"),
        )
    before = {name: collect_sorted_rows(store.read(name)) for name in TABLE_NAMES}

    summary_df = compaction.compact(store).filter(col("table_name") == "course_holder")
    assert collect_sorted_rows(summary_df, "academic_year", "row_count") == [
        (None, 1),
        (2023, 6),
    ]
    assert len(store.read("course_holder").inputFiles()) == 2
    assert {
        name: collect_sorted_rows(store.read(name)) for name in TABLE_NAMES
    } == before


def test_exported_documents_round_trip_to_stored_placements(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "export")
    summary_df = export.export_documents(Snapshot(spark, odd_dir), folder)
    exported_df = spark.read.text(folder).select(
        xxhash64("value").alias("doc_seq"), "academic_year", col("value").alias("doc")
    )
    assert deliveries.count_missing_fields(exported_df).collect() == []

    expected = run_reference_query(odd_dir, "exported_placements").drop(
        ["course_year_id", "semester_year_id"]
    )
    assert_tables_equal(
        flatten.placements(exported_df).select(expected.schema.names), expected
    )

    placements_df = flatten.flatten_placement_records(
        exported_df, shape.HOURS, shape.HOLDERS
    )
    counts_df = placements_df.groupBy("academic_year", "programme_id").agg(
        count_distinct("semester_no"),
        count("*"),
        F.sum(size("course.satnica")),
        F.sum(size("course.nositelji")),
    )
    assert collect_sorted_rows(summary_df.drop("doc")) == collect_sorted_rows(counts_df)


def test_export_preserves_nulls_and_deduplicates_holders(spark):
    stored_catalog = InMemoryCatalog(
        spark,
        programme=[(1, None, None, None, 404)],
        semester=[(2, 1, 3)],
        semester_year=[(4, 2, 2023)],
        course=[(5, None, 'a "b"\n', None)],
        course_year=[(6, 5, 2023, None)],
        staff=[(7, "Ana", "Horvat", None, "doc.")],
        course_hours=[(6, 1, "P", None)],
        course_holder=[(6, 7), (6, 7), (6, 404)],
        semester_course=[(6, 4, None)],
    )
    (row,) = export.build_catalog_documents(stored_catalog).collect()
    exported_programme = json.loads(row.doc)["programmes"]["1"]
    assert (
        exported_programme["Info"]
        == make_programme(1, name=None, acronym=None, level=None)["Info"]
    )
    assert exported_programme["3"]["izborni"]["2"]["predmeti"] == {
        "5": course(
            5, 'a "b"\n', None, {"P": None}, [make_holder(7)], PMkod=None, erasmus=None
        )
    }
