"""Check that Bloom filters, catalog tables, bucketing and indexing reduce I/O without changing results."""

import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from courseloom.operators.joins import null_safe_anti_join
from courseloom.plans.documents import flatten
from courseloom.plans.documents.archive import IndexedArchive
from courseloom.plans.loading.loader import load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.schema import TABLE_NAMES, TABLES
from courseloom.sources.filtered_table import BloomFilteredTable
from courseloom.sources.lease import Lease, LeaseLostError
from courseloom.sources.offering_buckets import OfferingBuckets
from courseloom.sources.session_tables import SessionTables
from tests.builders import (
    InMemoryCatalog,
    catalog,
    course,
    documents,
    make_catalog_with_courses,
    make_programme,
    collect_sorted_rows,
    table,
)


def test_small_batch_scans_a_small_fraction_of_existing_keys(spark, tmp_path):
    existing_df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS id", "'k' AS kind", "'old' AS note"
    )
    bloom_table = BloomFilteredTable(
        spark, f"{tmp_path}/a table", ["id", "kind"], rows_per_file=2_500
    )
    assert bloom_table.append_if_absent(existing_df) == 100_000
    assert spark.read.parquet(f"{tmp_path}/a table/v*/filter-*").count() < 100_000 / 8

    rows = [(None, "k", "new"), (5, "k", "new"), (5, None, "new"), (5, None, "twice")]
    rows += [(-n, "k", "new") for n in range(1, 500)]
    batch_df = table(spark, "id int, kind string, note string", rows)
    assert 0 < bloom_table.candidates(batch_df).count() < 0.08 * 100_000
    assert bloom_table.candidates(batch_df.filter("id < 0")).isEmpty()

    expected = collect_sorted_rows(
        null_safe_anti_join(batch_df, existing_df, bloom_table.keys)
    )
    assert [bloom_table.append_if_absent(batch_df) for _ in range(2)] == [501, 0]
    assert collect_sorted_rows(bloom_table.read().filter("note != 'old'")) == expected


def test_compaction_merges_small_segments_without_rewriting_large_segment(
    spark, tmp_path
):
    bloom_table = BloomFilteredTable(spark, str(tmp_path), ["id"], segments_per_merge=2)
    bloom_table.append_if_absent(spark.range(50_000))
    for new_id in -1, -2, -3:
        batch_df = table(spark, "id bigint", [(7,), (-1,), (new_id,), (None,), (None,)])
        assert bloom_table.append_if_absent(batch_df) == (4 if new_id == -1 else 1)

    appended_rows = collect_sorted_rows(
        bloom_table.read().filter("id < 0 OR id IS NULL")
    )
    assert appended_rows == [(None,), (None,), (-3,), (-2,), (-1,), (-1,)]
    assert {file.split("/")[-3] for file in bloom_table.read().inputFiles()} == {
        "v000001",
        "v000006",
    }

    # Remove the _SUCCESS marker to simulate an interrupted compaction.
    next(tmp_path.glob("v000006/filter-*/_SUCCESS")).unlink()
    assert (
        collect_sorted_rows(bloom_table.read().filter("id < 0 OR id IS NULL"))
        == appended_rows
    )


def test_catalog_tables_support_loading_partition_pruning_and_reregistration(
    spark, loaded_store, tmp_path, plan_of
):
    tables = SessionTables(spark, f"{tmp_path}/the store", "published")
    tables.copy_from(loaded_store)
    for name in TABLE_NAMES:
        rows = collect_sorted_rows(
            spark.table(f"published.{name}"), *TABLES[name].columns
        )
        assert rows == collect_sorted_rows(loaded_store.read(name))
    statistics = spark.sql(
        "DESCRIBE EXTENDED published.course_year course_id"
    ).collect()
    assert dict(statistics).items() >= {
        ("min", "100"),
        ("max", "104"),
        ("distinct_count", "5"),
    }

    documents_df = documents(spark, make_catalog_with_courses(course(100)), year=2024)
    load_documents(documents_df, tables, Quarantine.beside(tables))
    reregistered_tables = SessionTables(spark, tables.root, "found_again")
    reregistered_tables.create()
    placements = reregistered_tables.read_for_years("semester_course", 2024)
    assert collect_sorted_rows(placements) == [(6, 4, True)]
    assert re.search(r"PartitionFilters: .*academic_year.*2024", plan_of(placements))
    assert spark.table("found_again.semester_course").count() == 8


def test_bucketed_joins_avoid_shuffle_and_hot_key_skew(
    spark, settings, tmp_path, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    links = [(n % 500 if n % 3 else 7, n, True) for n in range(9_000)]
    offerings = [(n, -n, 2023, 0) for n in range(490)]
    source = InMemoryCatalog(spark, course_year=offerings, semester_course=links)
    buckets = OfferingBuckets(spark, "bucketed").write(
        source, str(tmp_path), buckets=16
    )
    joined_df = buckets.with_offerings("semester_course")
    orphans_df = buckets.orphans("semester_course")
    assert "Exchange" not in plan_of(joined_df) + plan_of(orphans_df)

    assert collect_sorted_rows(orphans_df) == sorted(
        link for link in links if link[0] >= 490
    )
    assert collect_sorted_rows(
        joined_df, "semester_year_id", "course_id", "is_orphan"
    ) == [
        (n, -offering, False) if offering < 490 else (n, None, True)
        for offering, n, _ in links
    ]
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < len(links) / 8

    with pytest.raises(FileExistsError):
        OfferingBuckets(spark, "other").write(source, str(tmp_path), buckets=16)
    with pytest.raises(ValueError, match="does not belong"):
        OfferingBuckets(spark, "bucketed").write(
            source, f"{tmp_path}/other", buckets=16
        )


def test_links_join_to_offering_added_by_another_writer(spark, tmp_path):
    first_writer = OfferingBuckets(spark, "first_writer").write(
        InMemoryCatalog(spark), str(tmp_path), buckets=2
    )
    links = [(1, n, True) for n in range(100)]
    source = InMemoryCatalog(
        spark, course_year=[(1, 5, 2023, 0)], semester_course=links
    )
    second_writer = OfferingBuckets(spark, "second_writer").attach(str(tmp_path))
    second_writer.extend({"course_year": source.read("course_year")})
    first_writer.extend({"semester_course": source.read("semester_course")})
    assert (
        collect_sorted_rows(first_writer.with_offerings("semester_course"), "course_id")
        == [(5,)] * 100
    )


def test_incremental_bucket_updates_handle_new_hot_keys_and_late_arriving_offerings(
    spark, settings, tmp_path, plan_of, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    links = [(n % 500 if n % 3 else 495, n, True) for n in range(1_500)]
    offerings = [(n, -n, 2023, 0) for n in range(500)]
    source = InMemoryCatalog(spark, course_year=offerings[:490], semester_course=links)
    buckets = OfferingBuckets(spark, "followed").write(
        source, f"{tmp_path}/a b", buckets=16
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    def raise_lease_lost(_):
        raise LeaseLostError

    new_links = [(n % 500 if n % 2 else 7, n, False) for n in range(1_500, 9_000)]
    with monkeypatch.context() as patch, pytest.raises(LeaseLostError):
        patch.setattr(Lease, "confirm", raise_lease_lost)
        buckets.extend(
            {"semester_course": table(spark, TABLES["semester_course"].ddl, new_links)}
        )
    assert buckets.with_offerings("semester_course").count() == len(links)

    updated_source = InMemoryCatalog(
        spark, course_year=offerings, semester_course=links + new_links
    )
    OfferingBuckets(spark, "attached").attach(f"{tmp_path}/a b").catch_up(
        updated_source
    )
    joined_df = buckets.catch_up(updated_source, 2023).with_offerings("semester_course")
    assert "Exchange" not in plan_of(joined_df)
    expected = [(n, -offering, False) for offering, n, _ in links + new_links]
    assert (
        collect_sorted_rows(joined_df, "semester_year_id", "course_id", "is_orphan")
        == expected
    )
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < len(expected) / 6
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_acronym_lookup_reads_only_matching_row_groups(spark, tmp_path):
    acronyms = ["PD-I" if n % 50 == 7 else f"A{n}" for n in range(200)]
    contents = [
        catalog(*[make_programme(n, acronym=name)] * 2)
        for n, name in enumerate(acronyms)
    ]
    archive = IndexedArchive(spark, f"{tmp_path}/archive")
    assert archive.with_acronym("PD-I").isEmpty()
    archive.add(
        documents(spark, *contents, '{"akronim": "PD-I"', None).coalesce(2), 1_000
    )
    archive.add(documents(spark, contents[7], year=2024, first_seq=500))
    expected = flatten.programmes(archive.documents()).filter("acronym = 'PD-I'")

    copy_dir = shutil.copytree(archive.folder, tmp_path / "moved here")
    matching_groups = set(
        collect_sorted_rows(archive.row_groups("PD-I"), "file", "row_group")
    )
    total_groups = 0
    for path in copy_dir.glob("*/documents/*.parquet"):
        footer = pq.read_metadata(path)
        file_bytes = bytearray(path.read_bytes())
        total_groups += footer.num_row_groups
        for group_index in range(footer.num_row_groups):
            if (str(path.relative_to(copy_dir)), group_index) not in matching_groups:
                # Deliberately corrupt the copied row groups that the lookup should skip.
                offset = footer.row_group(group_index).column(2).data_page_offset
                file_bytes[offset : offset + 20] = bytes(20)
        path.write_bytes(file_bytes)

    assert len(matching_groups) == 5 < total_groups / 8
    matched_df = IndexedArchive(spark, str(copy_dir)).with_acronym("PD-I")
    assert collect_sorted_rows(flatten.programmes(matched_df)) == collect_sorted_rows(
        expected
    )
    assert collect_sorted_rows(archive.with_acronym("PD-I", 2024), "doc_seq") == [
        (500,)
    ]
