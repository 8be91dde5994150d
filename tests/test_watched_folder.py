"""Tests for chunked listing and watched-folder failure recovery. Corrupt files are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from courseloom.cli import main
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.sources import listing
from courseloom.sources.store import ParquetStore
from courseloom.streaming.folder_source import FolderStreamReader
from courseloom.streaming.watched_folder import FolderLoader
from tests.builders import (
    course,
    write_files,
    make_catalog_with_courses,
    collect_sorted_rows,
)


def test_lists_only_changed_folders_in_bounded_chunks(tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "NAMES_AT_ONCE", 4)
    reader = FolderStreamReader(tmp_path.as_uri())
    for folder in ("2022", "academic_year=2023", "notes"):
        write_files(tmp_path / folder, {"a": ""})
    previous_offset = reader.latestOffset()
    assert len(reader.partitions(reader.initialOffset(), previous_offset)) == 2
    assert reader.partitions(previous_offset, reader.latestOffset()) == []

    write_files(
        tmp_path / "academic_year=2023" / "may 5%", {f".{n}": "" for n in range(10)}
    )
    (changed_partition,) = reader.partitions(previous_offset, reader.latestOffset())
    chunks = [chunk.to_pylist() for chunk in reader.read(changed_partition)]
    assert list(map(len, chunks)) == [4, 4, 2]
    listed_files = sorted(
        (file["academic_year"], file["file_name"]) for file in sum(chunks, [])
    )
    assert listed_files == [(2023, f"may 5%/.{n}") for n in range(10)]


def test_each_file_is_ingested_once_with_correct_receipt_after_failed_load(
    spark, tmp_path
):
    class FailingStore(ParquetStore):
        def append(self, name, df):
            super().append(name, df)
            if name == "semester_course":
                raise OSError("disk full")

    inbox = tmp_path / "the inbox"
    store_path = str(tmp_path / "store")
    loader = FolderLoader(spark, write_files(inbox, {}), store_path, bytes_per_load=100)
    loader.catch_up()
    assert loader.receipts().isEmpty()

    write_files(
        inbox / "2023",
        {"_1.JSON": make_catalog_with_courses(course(1), course(2), course(2))},
    )
    failing_loader = FolderLoader(spark, str(inbox), store_path)
    failing_loader.store = FailingStore(spark, store_path)
    with pytest.raises(StreamingQueryException, match="disk full"):
        failing_loader.catch_up()

    late_files = {
        "plan [2]": make_catalog_with_courses(course(2), course(3)),
        "x": "{",
        "y": "",
    }
    write_files(inbox / "2023" / "late", late_files)
    os.utime(inbox / "2023" / "late" / "plan [2]", (0, 0))
    loader.catch_up()
    expected_receipts = [
        (2023, "_1.JSON", "loaded", 2, 2),
        (2023, "late/plan [2]", "loaded", 2, 1),
        (2023, "late/x", "quarantined", 0, 0),
        (2023, "late/y", "quarantined", 0, 0),
    ]
    assert (
        collect_sorted_rows(loader.receipts().drop("file_bytes")) == expected_receipts
    )
    assert loader.store.read("semester_course").count() == 3
    quarantined_df = Quarantine.beside(loader.store).documents()
    assert collect_sorted_rows(quarantined_df, "file_name", "fault") == [
        ("late/x", "cut_off"),
        ("late/y", None),
    ]
    assert len(list(tmp_path.glob("store/watch/begun/*/v*"))) == 3

    files_before = sorted(tmp_path.glob("store/**/*.parquet"))
    main(["watch", "--folder", str(inbox), "--store", store_path])
    assert sorted(tmp_path.glob("store/**/*.parquet")) == files_before
