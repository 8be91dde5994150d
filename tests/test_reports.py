"""Tests for the standard reports, using a catalogue small enough to verify by hand."""

import pytest

from courseloom.plans.reports import (
    differences,
    from_documents,
    jobs,
    relational,
    timings,
)
from courseloom.plans.reports.standard import ReportParameters
from tests.builders import (
    TWO_PROGRAMMES,
    InMemoryCatalog,
    documents,
    collect_rows,
    collect_sorted_rows,
)
from tests.comparison import assert_tables_equal, run_reference_query


@pytest.fixture
def delivered(spark):
    return documents(spark, TWO_PROGRAMMES)


def collect_in_report_order(report):
    return [row[2:] for row in collect_sorted_rows(report)]


def test_course_under_two_keys_counts_twice_only_in_document_report(
    loaded_store, delivered
):
    assert collect_rows(relational.courses_per_holder(loaded_store, 2023)) == [
        ("Ana", "Horvat", 2),
        ("Šime", "Horvat", 2),
    ]
    assert collect_in_report_order(from_documents.courses_per_holder(delivered)) == [
        (7, "Ana", "Horvat", 3),
        (8, "Šime", "Horvat", 2),
    ]
    assert collect_rows(
        differences.courses_per_holder(loaded_store, delivered, 2023)
    ) == [(7, 2, 3)]


def test_two_matching_holders_yield_two_rows_only_in_relational_report(
    loaded_store, delivered
):
    assert collect_sorted_rows(
        relational.holder_courses(loaded_store, 2023, "Horvat")
    ) == [
        ("Ana", "Horvat", "Programiranje"),
        ("Ana", "Horvat", "Seminar"),
        ("Šime", "Horvat", "Seminar"),
        ("Šime", "Horvat", "Seminar"),
    ]
    assert collect_in_report_order(
        from_documents.holder_courses(delivered, "Horvat")
    ) == [
        (100, "Programiranje"),
        (101, "Seminar"),
        (104, "Seminar"),
    ]


def test_missing_hours_are_null_in_relational_report_and_zero_in_document_report(
    loaded_store, delivered
):
    assert collect_rows(relational.hours_per_credit(loaded_store, 2023, 5)) == [
        ("Programiranje", 5, 60, 12),
        ("Seminar", 5, 45, 9),
        ("Praksa", 5, None, None),
    ]
    assert collect_in_report_order(from_documents.hours_per_credit(delivered)) == [
        (100, 5, 60, 12),
        (104, 5, 30, 6),
        (101, 5, 15, 3),
        (102, 5, 0, 0),
        (103, 0, 60, None),
    ]


def test_hours_per_credit_is_null_for_zero_credits(loaded_store):
    report = relational.hours_per_credit(loaded_store, 2023, 0)
    assert collect_rows(report) == [("Tjelesni", 0, 30, None)]


def test_full_curriculum_sorts_by_level_only_in_relational_report(
    loaded_store, delivered
):
    informatics = [("Programiranje",), ("Seminar",), ("Praksa",), ("Tjelesni",)]
    sql_rows = collect_rows(
        relational.full_curriculum(loaded_store, 2023), "course_name"
    )
    assert sql_rows == [("Seminar",), ("Programiranje",), ("Tjelesni",), *informatics]
    json_rows = collect_rows(
        from_documents.full_curriculum(delivered).orderBy("row_no"), "course_name"
    )
    assert json_rows == [
        *informatics,
        ("Seminar",),
        ("Programiranje I",),
        ("Tjelesni",),
    ]


def test_full_curriculum_sorts_with_croatian_collation(spark):
    names = dict(enumerate(["Dizajn", "čuvanje", "Ceste"]))
    catalog = InMemoryCatalog(
        spark,
        programme=[(n, name, None, None, None) for n, name in names.items()],
        semester=[(n, n, 1) for n in names],
        semester_year=[(n, n, 2023) for n in names],
        semester_course=[(1, n, True) for n in names],
    )
    report = relational.full_curriculum(catalog, 2023, collation="hr_CI")
    assert collect_rows(report, "programme_name") == [
        ("Ceste",),
        ("čuvanje",),
        ("Dizajn",),
    ]


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def by_semester(row):
    return nulls_first_key(row.semester_no), [True, False, None].index(row.mandatory)


def by_programme(row):
    return nulls_first_key(
        row.level_name, row.programme_name, row.module_name
    ), by_semester(row)


def by_hours(row):
    return row.total_hours is None, -(row.total_hours or 0)


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (jobs.report_courses_per_holder, lambda row: -row.course_count),
        (jobs.report_hours_per_credit, by_hours),
        (jobs.report_programme_curriculum, by_semester),
        (jobs.report_full_curriculum, by_programme),
    ],
)
def test_report_rows_are_sorted(spark, odd_dir, job, key):
    sort_keys = [key(row) for row in job(spark, odd_dir).collect()]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_benchmark_records_sql_and_json_row_counts_and_timings(loaded_store, delivered):
    result = timings.benchmark_reports(
        loaded_store, delivered, ReportParameters(2023, "Horvat", "nobody's", 5)
    )
    assert collect_sorted_rows(result, "report_name", "sql_rows", "json_rows") == [
        ("courses_per_holder", 2, 2),
        ("full_curriculum", 7, 7),
        ("holder_courses", 4, 3),
        ("hours_per_credit", 3, 5),
        ("programme_curriculum", 0, 0),
    ]
    for row in result.collect():
        assert row.pct_diff == pytest.approx((row.json_s - row.sql_s) / row.sql_s * 100)
        assert row.faster == ("JSON" if row.json_s < row.sql_s else "SQL")


def test_paired_timings_match_reference_and_include_summaries(spark, odd_dir):
    pairs = jobs.compare_paired_timings(spark, odd_dir)
    assert_tables_equal(
        pairs.drop("summary_line"), run_reference_query(odd_dir, "paired_timings")
    )
    for row in pairs.collect():
        times = f"SQL {row.sql_s:.6f} s, JSON {row.json_s:.6f} s"
        margin = (
            ""
            if row.pct_diff is None
            else f" by {abs(row.pct_diff):.2f}% of the SQL time"
        )
        assert (
            row.summary_line
            == f"{row.query_name}: {times}, {row.faster} is faster{margin}"
        )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, larger_dir):
    measurements = run_reference_query(larger_dir, "measurements").to_pylist()
    estimates = jobs.approx_timing_quantiles(spark, larger_dir).collect()
    assert sum(row.measurements for row in estimates) == len(measurements)
    for row in estimates:
        times = sorted(
            m["elapsed_s"] for m in measurements if m["query_name"] == row.query_name
        )
        assert (row.measurements, row.min_s, row.max_s) == (
            len(times),
            times[0],
            times[-1],
        )
        for quantile, estimate in [
            (0.5, row.p50_s),
            (0.95, row.p95_s),
            (0.99, row.p99_s),
        ]:
            ranks = [rank for rank, value in enumerate(times, 1) if value == estimate]
            rank_error = min(abs(rank - quantile * len(times)) for rank in ranks)
            assert rank_error <= 0.002 * len(times) + 1
