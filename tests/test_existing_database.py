"""Tests for loading into a database with existing names and ids, and for collation-aware matching."""

import pytest

from courseloom.plans.loading import jobs
from courseloom.plans.loading.loader import load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.plans.reports import relational
from courseloom.sources.store import ParquetStore
from tests.builders import (
    InMemoryCatalog,
    catalog,
    course,
    documents,
    make_programme,
    make_semester,
    collect_sorted_rows,
)
from tests.comparison import assert_tables_equal, run_reference_query


def test_foreign_keys_use_database_assigned_ids(spark, odd_dir):
    actual = jobs.load_database_assigned_ids(spark, odd_dir)
    expected = run_reference_query(odd_dir, "placed_hours")
    assert_tables_equal(actual.select(expected.column_names), expected)
    for columns in (
        ("semester_year_id", "academic_year", "programme_id", "semester_no"),
        ("course_year_id", "academic_year", "course_id"),
        ("teaching_type_id", "type_acronym"),
    ):
        key_rows = set(collect_sorted_rows(actual, *columns))
        assert (
            len({row[0] for row in key_rows})
            == len({row[1:] for row in key_rows})
            == len(key_rows)
        )


def test_load_uses_collation_for_name_lookups(spark, tmp_path):
    existing = InMemoryCatalog(
        spark, level=[(5, "Viša"), (6, "VIŠA")], teaching_type=[(3, "P", None)]
    )
    store = ParquetStore(spark, str(tmp_path), existing)
    semester = make_semester(
        1, {"a": course(1, hours={"p ": 1, "p": 2, "v": 3, "V": 4})}
    )
    levels = ["vis\u030ca ", "visa", "VISA"]
    document = catalog(
        *[make_programme(n, semester, level=name) for n, name in enumerate(levels)]
    )
    tables = ["level", "programme", "teaching_type", "course_year", "course_hours"]
    quarantine = Quarantine.beside(store)
    load_documents(
        documents(spark, document), store, quarantine, tables, collation="hr_CI_RTRIM"
    )
    assert collect_sorted_rows(store.read("level")) == [
        (5, "Viša"),
        (6, "VIŠA"),
        (7, "VISA"),
    ]
    assert collect_sorted_rows(store.read("programme"), "level_id") == [
        (5,),
        (7,),
        (7,),
    ]
    assert collect_sorted_rows(store.read("course_hours")) == [
        (1, 3, "P", 2),
        (1, 4, "V", 4),
    ]


def test_reports_filter_by_exact_match_unless_given_a_collation(loaded_store):
    for report, stored_value, filter_value in (
        (relational.holder_courses, "Horvat", "HORVAT "),
        (relational.programme_curriculum, "PD-I", "pd-i"),
    ):
        assert report(loaded_store, 2023, filter_value).isEmpty()
        actual = collect_sorted_rows(
            report(loaded_store, 2023, filter_value, "hr_CI_RTRIM")
        )
        assert (
            actual
            == collect_sorted_rows(report(loaded_store, 2023, stored_value))
            != []
        )
