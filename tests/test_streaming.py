"""Tests for streaming queries with late data, restarts and replayed batches."""

import hashlib
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from courseloom.plans.loading.quarantine import Quarantine
from courseloom.schema import TABLE_NAMES
from courseloom.sources.snapshot import DOCUMENTS_DDL, TIMINGS_DDL
from courseloom.sources.store import ParquetStore, count_table_rows
from courseloom.streaming import documents as streams
from courseloom.streaming import inbox, jobs, timings
from courseloom.streaming.inbox import run_available_now, read_inbox
from courseloom.streaming.keyed_table import UpsertTable
from tests.builders import (
    catalog,
    course,
    documents,
    make_holder,
    make_programme,
    make_semester,
    collect_sorted_rows,
    table,
)
from tests.comparison import run_reference_query


class StreamHarness:
    """Manage inbox, output and checkpoint folders, and run the stream once per input batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = str(folder / "inbox")
        self.output = str(folder / "output")
        self.progress = folder / "progress"
        (folder / "inbox").mkdir()

    def stream(self, schema):
        return read_inbox(self.spark, self.inbox, schema)

    def deliver(self, writer, *batches):
        for batch in batches:
            batch.write.mode("append").parquet(self.inbox)
            run_available_now(writer, str(self.progress))

    def replay(self, writer, batch_id):
        """Rerun the stream as if it had crashed between writing a batch and committing it."""
        for commit_file in (self.progress / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
        run_available_now(writer, str(self.progress))


@pytest.fixture
def harness(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": 2})
    return StreamHarness(spark, tmp_path)


def make_single_course_catalog(**course_fields):
    return catalog(
        make_programme(1, make_semester(1, {"a": course(1, **course_fields)}))
    )


def test_late_and_replayed_documents_preserve_latest_staff_record(spark, harness):
    latest_staff_df = streams.latest_staff(harness.stream(DOCUMENTS_DDL))
    staff_table = UpsertTable(latest_staff_df, ["staff_id"], harness.output)
    harness.deliver(
        staff_table.writer(),
        documents(
            spark,
            make_single_course_catalog(holders=[make_holder(7, "Nova")]),
            year=2024,
        ),
        documents(
            spark,
            make_single_course_catalog(holders=[make_holder(7, "Stara")]),
            year=2023,
            first_seq=2,
        ),
    )
    harness.replay(staff_table.writer(), 1)
    assert spark.read.parquet(harness.output).count() == 3
    assert collect_sorted_rows(staff_table.read(spark), "first_name", "mentions") == [
        ("Nova", 2)
    ]


def test_upsert_table_reads_only_latest_folder(spark, harness):
    counts_df = harness.stream("k int").groupBy("k").count()
    counts_table = UpsertTable(counts_df, ["k"], harness.output, batches_per_folder=2)
    assert counts_table.read(spark).collect() == []

    batches = [[(None,), (1,)], [(1,), (2,)], [(2,)]]
    harness.deliver(
        counts_table.writer(), *[table(spark, "k int", rows) for rows in batches]
    )
    harness.replay(counts_table.writer(), 2)
    assert collect_sorted_rows(counts_table.read(spark)) == [(None, 1), (1, 2), (2, 2)]
    folders = {Path(file).parent.name for file in counts_table.read(spark).inputFiles()}
    assert folders == {"from_batch=000000000002"}


def test_load_is_idempotent_on_batch_replay(spark, harness):
    store = ParquetStore(spark, harness.output)
    stream_df = harness.stream(DOCUMENTS_DDL)
    writer = streams.build_load_writer(
        stream_df, store, Quarantine.beside(store), ["course_year"]
    )
    harness.deliver(
        writer, documents(spark, make_single_course_catalog(erasmus=3), "{")
    )
    harness.replay(writer, 0)
    assert collect_sorted_rows(store.read("course_year")) == [(1, 1, 2023, 3)]
    assert Quarantine.beside(store).documents().count() == 1


def test_stream_loads_all_tables_across_restart(spark, harness):
    store = ParquetStore(spark, harness.output)
    second_course = course(2, hours={"V": 1}, holders=[make_holder(8)])
    second_catalog = catalog(make_programme(1, make_semester(1, {"b": second_course})))
    harness.deliver(
        streams.build_load_writer(
            harness.stream(DOCUMENTS_DDL), store, Quarantine.beside(store)
        ),
        documents(
            spark, make_single_course_catalog(hours={"P": 30}, holders=[make_holder(7)])
        ),
        documents(spark, second_catalog, first_seq=2),
    )
    single_row_tables = [
        "academic_year",
        "level",
        "programme",
        "semester",
        "semester_year",
    ]
    assert dict(count_table_rows(store).collect()) == {
        name: 2 - (name in single_row_tables) for name in TABLE_NAMES
    }


def test_deduplication_state_persists_across_restarts(spark, harness):
    writer = streams.build_dedup_writer(harness.stream(DOCUMENTS_DDL), harness.output)
    harness.deliver(
        writer,
        documents(spark, "ć", "ć", None),
        documents(spark, "ć", first_seq=4).union(
            documents(spark, "ć", year=2024, first_seq=5)
        ),
    )
    harness.replay(writer, 1)
    assert (
        "doc"
        not in streams.deduplicate_documents(harness.stream(DOCUMENTS_DDL)).columns
    )
    digest = hashlib.sha256("ć".encode()).hexdigest()
    output_df = spark.read.parquet(harness.output)
    assert collect_sorted_rows(
        output_df, "academic_year", "doc", "doc_sha256", "doc_bytes"
    ) == [
        (2023, "ć", digest, 2),
        (2024, "ć", digest, 2),
    ]


def test_backlog_is_processed_in_bounded_batches_even_without_broadcast(
    spark, harness, monkeypatch
):
    monkeypatch.setattr(inbox, "_FILES_PER_BATCH", 2)
    monkeypatch.setattr(streams, "_BROADCAST_LOCATORS", 1)
    for i in range(3):
        backlog_df = documents(spark, "again", str(i), first_seq=2 * i)
        backlog_df.coalesce(1).write.mode("append").parquet(harness.inbox)
    writer = streams.build_dedup_writer(harness.stream(DOCUMENTS_DDL), harness.output)
    run_available_now(writer, str(harness.progress))
    output_df = spark.read.parquet(harness.output)
    assert collect_sorted_rows(output_df, "doc") == [("0",), ("1",), ("2",), ("again",)]
    assert collect_sorted_rows(output_df.groupBy("batch").count()) == [(0, 3), (1, 1)]


def test_deduplication_keeps_one_source_row_per_distinct_document(spark, odd_dir):
    source_rows = {
        tuple(row.values())
        for row in run_reference_query(odd_dir, "document_digests").to_pylist()
    }
    deduplicated_rows = collect_sorted_rows(
        jobs.stream_drop_redeliveries(spark, odd_dir)
    )
    assert set(deduplicated_rows) <= source_rows
    assert [row[:3] for row in deduplicated_rows] == sorted(
        {row[:3] for row in source_rows}
    )


def test_timings_join_regardless_of_arrival_order(spark, harness):
    # Start just before the Unix epoch, where time bucket indices are negative.
    start = datetime(1969, 12, 31, 23, 58, 59, 500_000)

    def make_timing(timing_id, query_name, offset_s):
        return timing_id, 1, start + timedelta(seconds=offset_s), query_name, 1.0

    json_timings = [
        make_timing(n, "q (JSON)", offset_s)
        for n, offset_s in enumerate([-0.000001, 0, 60, 60.000001])
    ]
    pairs = timings.join_timings_within(harness.stream(TIMINGS_DDL), 60)
    harness.deliver(
        pairs.writeStream.option("path", harness.output),
        table(spark, TIMINGS_DDL, json_timings),
        table(
            spark,
            TIMINGS_DDL,
            [make_timing(9, "q", 0), make_timing(9, "q", 0), *json_timings],
        ),
    )
    output_df = spark.read.parquet(harness.output)
    assert collect_sorted_rows(output_df, "sql_timing_id", "json_timing_id") == [
        (9, 1),
        (9, 2),
    ]
