"""Tests that restarted loads reuse already parsed documents. All test documents are synthetic."""

from unittest.mock import Mock

from courseloom.plans.documents import flatten
from courseloom.plans.loading import jobs, rules
from courseloom.plans.loading.loader import LoadRun, load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.sources.store import ParquetStore
from tests.builders import (
    course,
    documents,
    make_catalog_with_courses,
    collect_sorted_rows,
)


def test_documents_are_parsed_once_across_three_attempts(
    spark, sample_dir, monkeypatch
):
    parse_spy = Mock(wraps=flatten.parse)
    first_placements_spy = Mock(wraps=rules.first_placements)
    monkeypatch.setattr(flatten, "parse", parse_spy)
    monkeypatch.setattr(rules, "first_placements", first_placements_spy)
    monkeypatch.setattr(LoadRun, "add", Mock(return_value={}))
    jobs.load_catalog_resume(spark, sample_dir)
    assert (
        LoadRun.add.call_count,
        parse_spy.call_count,
        first_placements_spy.call_count,
    ) == (3, 1, 1)


def test_restart_quarantines_invalid_rows_and_ignores_incomplete_staging(
    spark, tmp_path
):
    # Synthetic data: unparseable and missing values, a duplicate ID, and corrupt documents.
    dirty_catalog = make_catalog_with_courses(
        course(1, erasmus=4), course(1, erasmus=9), course(2, erasmus="x"), course(None)
    )
    documents_df = documents(spark, dirty_catalog, "{", None, "{}")
    store = ParquetStore(spark, f"{tmp_path}/store")
    staging_dir = f"{tmp_path}/staging"
    quarantine = Quarantine.beside(store)
    (tmp_path / "staging/v000001/offerings").mkdir(parents=True)

    load_documents(
        documents_df, store, quarantine, ["course"], staging_folder=staging_dir
    )
    assert collect_sorted_rows(quarantine.findings(), "table_name") == [("course",)]
    tables = ["course", "course_year"]
    inserted = load_documents(
        documents_df, store, quarantine, tables, staging_folder=staging_dir
    )
    assert [inserted[name].count for name in tables] == [0, 2]
    assert collect_sorted_rows(store.read("course_year")) == [
        (1, 1, 2023, 4),
        (2, 2, 2023, 0),
    ]
    assert collect_sorted_rows(quarantine.findings(), "table_name") == [
        ("course",),
        ("course_year",),
    ]
    assert collect_sorted_rows(quarantine.documents(), "doc_seq") == [(2,), (3,)]


def test_empty_load_can_be_restarted(spark, tmp_path):
    store = ParquetStore(spark, f"{tmp_path}/store")
    staging_dir = f"{tmp_path}/staging"
    for _ in range(2):
        inserted = load_documents(
            documents(spark),
            store,
            Quarantine.beside(store),
            ["course"],
            staging_folder=staging_dir,
        )
        assert inserted["course"].count == 0
