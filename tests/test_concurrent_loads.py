"""Tests for the writer lease and concurrent loads."""

import time
from collections import Counter

import pytest

from courseloom.plans.loading import jobs
from courseloom.sources.catalog import create_empty_table
from courseloom.sources.lease import LEASE_SECONDS_SETTING, Lease, LeaseLostError
from courseloom.sources.store import ParquetStore
from courseloom.workspace import background
from tests.comparison import run_reference_query


@pytest.fixture
def impatient(spark):
    session = spark.newSession()
    session.conf.set(LEASE_SECONDS_SETTING, 2)
    return session


def test_lease_is_mutually_exclusive(spark, tmp_path):
    events = []

    def write(writer_id):
        for _ in range(3):
            with Lease(spark, f"{tmp_path}/a lease"):
                events.append(writer_id)
                time.sleep(0.01)
                events.append(writer_id)

    with background(spark) as submit:
        for writer_id in range(6):
            submit(write, writer_id)
    assert len(events) == 36 and events[::2] == events[1::2]


def test_active_holder_renews_lease(impatient, tmp_path):
    def acquire_lease():
        with Lease(impatient, str(tmp_path)):
            return time.monotonic()

    with background(impatient) as submit, Lease(impatient, str(tmp_path)) as lease:
        waiter = submit(acquire_lease)
        time.sleep(3)
        lease.confirm()
        released_at = time.monotonic()
    assert waiter.result() > released_at


def test_stalled_holder_loses_lease_and_cannot_write(spark, impatient, tmp_path):
    stalled_store = ParquetStore(spark, str(tmp_path))
    with stalled_store.writing():
        with ParquetStore(impatient, str(tmp_path)).writing():
            pass
        with pytest.raises(LeaseLostError):
            stalled_store.append("level", create_empty_table(spark, "level"))


def test_concurrent_loads_match_single_load_without_duplicate_ids(spark, odd_dir):
    rows = jobs.load_concurrent_years(spark, odd_dir).collect()
    for name in ("semester", "semester_year", "course_year"):
        table_rows = [row for row in rows if row.table_name == name]
        expected = run_reference_query(odd_dir, f"load_{name}")
        assert sorted(row.new_id for row in table_rows) == sorted(
            expected[f"{name}_id"].to_pylist()
        )
        key_columns = [
            column for column in expected.column_names if column in rows[0].asDict()
        ]
        actual = Counter(
            tuple(row[column] for column in key_columns) for row in table_rows
        )
        assert actual == Counter(
            zip(*expected.select(key_columns).to_pydict().values())
        )

    year_counts = Counter(row[2:4] for row in rows if row.table_name == "semester_year")
    assert all(
        row.child_rows == year_counts[row[2:4]]
        for row in rows
        if row.table_name == "semester"
    )
    placements = run_reference_query(odd_dir, "load_semester_course").to_pydict()
    placement_counts = Counter(
        zip(placements["academic_year"], placements["course_id"])
    )
    offerings = [row for row in rows if row.table_name == "course_year"]
    assert all(
        row.child_rows == placement_counts[row.academic_year, row.course_id]
        for row in offerings
    )
