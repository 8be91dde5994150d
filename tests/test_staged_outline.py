"""Tests that load steps avoid scanning unneeded staged rows. All test documents are synthetic."""

import json

import pytest

from courseloom.plans.loading import quarantine
from courseloom.plans.loading.staging import stage_documents
from courseloom.schema import TABLE_NAMES
from tests.builders import (
    catalog,
    course,
    documents,
    make_holder,
    make_programme,
    make_semester,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def delivered(spark):
    # Synthetic data: null keys of each kind, a duplicate ID, a type mismatch and corrupt documents.
    invalid_courses = [
        course(0),
        course(None, holders=[make_holder(None)]),
        course(50, credits="x"),
    ]
    courses = dict(enumerate([*map(course, range(50)), *invalid_courses]))
    semesters = make_semester(1, courses), make_semester(None, {"k": course(51)})
    return documents(
        spark,
        catalog(make_programme(1, *semesters), make_programme(None)),
        "{",
        None,
        "{}",
    )


@pytest.fixture(scope="module")
def incoming(delivered):
    return stage_documents(delivered, TABLE_NAMES)


def test_low_volume_record_types_are_read_without_scanning_valid_placements(
    spark, incoming
):
    for record_type in (
        "documents",
        "levels",
        "teaching_types",
        "programmes",
        "semesters",
    ):
        assert (
            spark.read.parquet(*getattr(incoming, record_type).inputFiles()).count()
            == 7
        )
    assert incoming.placements.count() == 54


def test_all_invalid_rows_are_reported(spark, delivered, incoming, tmp_path):
    full_quarantine = quarantine.Quarantine(spark, f"{tmp_path}/all")
    full_quarantine.keep_findings(incoming, TABLE_NAMES)
    columns = "table_name", "problem", "occurrences", "value_text"
    findings = collect_sorted_rows(full_quarantine.findings(), *columns)
    assert [row[:3] for row in findings] == [
        ("course", "null_key", 1),
        ("course", "unreadable", 1),
        ("programme", "null_key", 1),
        ("semester", "null_key", 1),
        ("semester_course", "null_key", 1),
        ("semester_course", "null_key", 1),
        ("semester_course", "repeated_key", 1),
        ("staff", "null_key", 1),
    ]
    assert json.loads(findings[3][3]) == dict(
        programme_id=1, semester_no=None, programme_name="Informatika", semester_seq=2
    )
    semester_quarantine = quarantine.Quarantine(spark, f"{tmp_path}/semesters")
    semester_quarantine.keep_findings(
        stage_documents(delivered, ["semester"]), ["semester"]
    )
    assert collect_sorted_rows(semester_quarantine.findings(), *columns) == [
        findings[3]
    ]
