"""Tests for loading arbitrarily named files, loading split files, and strict mode.

The malformed files and lines are synthetic test data.
"""

import json

import pyarrow.compute as pc
import pyarrow.parquet as pq

from courseloom.cli import main
from courseloom.plans.loading import files
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.schema import TABLE_NAMES
from courseloom.sources.json_files import read_document_files, read_document_lines
from courseloom.sources.store import ParquetStore
from tests.builders import (
    TWO_PROGRAMMES,
    course,
    write_files,
    make_catalog_with_courses,
    collect_sorted_rows,
)


def test_each_file_gets_a_unique_sequence_number(spark, tmp_path):
    names = [
        "plan.json",
        "-5.json",
        "5.json",
        "x-5.json",
        ".6",
        "_7.json",
        "100 %+ć.json.gz",
    ]
    names += ["arts2023.json", "physics2023.json", f"{10**30}.json"]
    folder = write_files(tmp_path / "a folder", {name: name for name in names})
    documents_df = read_document_files(spark, folder, 2023)
    assert collect_sorted_rows(documents_df) == [
        (n, 2023, name, name) for n, name in enumerate(names, 1)
    ]


def test_malformed_files_are_quarantined_once_across_deliveries(spark, tmp_path):
    first = {
        "arts2023.json": "{",
        "_7.json": make_catalog_with_courses(course(1), course(2)),
    }
    second = {
        "law2023.json": "{",
        "arts2023.json": "[",
        "_7.json": make_catalog_with_courses(course(2), course(3)),
    }
    third = {"arts2023.json": make_catalog_with_courses(course(1), programme_id=2)}
    folders = [
        write_files(tmp_path / str(n), delivery)
        for n, delivery in enumerate([first, second, third])
    ]
    store_path = str(tmp_path / "store")
    load_summaries = [
        collect_sorted_rows(
            files.load_delivery(spark, {2023: folder}, store_path).drop("academic_year")
        )
        for folder in [*folders, folders[1]]
    ]
    assert load_summaries[1] == [
        ("_7.json", 1, "loaded", 1, 1),
        ("arts2023.json", 2, "quarantined", 0, 0),
        ("law2023.json", 3, "quarantined", 0, 0),
    ]
    assert load_summaries[2] == [("arts2023.json", 1, "loaded", 0, 1)]
    assert load_summaries[3] == [("_7.json", 1, "loaded", 0, 0), *load_summaries[1][1:]]
    quarantined_df = Quarantine.beside(ParquetStore(spark, store_path)).documents()
    assert collect_sorted_rows(quarantined_df, "file_name", "doc") == [
        ("arts2023.json", "["),
        ("arts2023.json", "{"),
        ("law2023.json", "{"),
    ]


def test_lines_are_numbered_without_a_shuffle(spark, settings, tmp_path, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    read_document_lines(
        spark, write_files(tmp_path / "lines", {"a": "{}\n{}\n"}), 2023
    ).explain()
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and " Exchange" not in plan


def test_split_load_matches_whole_file_load_regardless_of_line_order(
    spark, loaded_store, tmp_path
):
    source_dir = write_files(
        tmp_path / "whole", {"1.json": TWO_PROGRAMMES, "2.json": "{"}
    )
    split_dir = tmp_path / "split"
    store = ParquetStore(spark, str(tmp_path / "store"))
    quarantine_args = ["--quarantine", f"{store.root}/quarantine"]
    main(
        [
            "split",
            "--files",
            source_dir,
            "--year",
            "2023",
            "--to",
            str(split_dir),
            *quarantine_args,
        ]
    )

    invalid_lines = ["<html>", json.dumps(TWO_PROGRAMMES)]
    lines = [
        line
        for part_file in split_dir.glob("*/*.json")
        for line in part_file.read_text().splitlines()
    ]
    lines = [*lines[::-1], *invalid_lines]
    (tmp_path / "mixed").mkdir()
    write_files(
        tmp_path / "mixed" / "academic_year=2023", dict(zip("abcd", lines, strict=True))
    )
    main(["load-split", "--split", str(tmp_path / "mixed"), "--store", store.root])

    for name in TABLE_NAMES:
        assert collect_sorted_rows(store.read(name)) == collect_sorted_rows(
            loaded_store.read(name)
        )
    assert collect_sorted_rows(
        Quarantine.beside(store).documents(), "origin", "rejection"
    ) == [
        ("2.json", "malformed"),
        ("c", "no_programme_line"),
        ("d", "no_programme_line"),
    ]


def test_strict_load_rejects_entire_document_with_a_missing_key(spark, tmp_path):
    invalid_doc = make_catalog_with_courses(
        course(1, "refused"), course(2), course(3, nositelji={"7": {"userID": 7}})
    )
    folder = write_files(
        tmp_path / "files",
        {"1": invalid_doc, "2": make_catalog_with_courses(course(1, "loaded"))},
    )
    store = ParquetStore(spark, str(tmp_path / "store"))
    main(
        ["load", "--strict", "--files", folder, "--year", "2023", "--store", store.root]
    )
    assert collect_sorted_rows(store.read("course"), "course_id", "course_name") == [
        (1, "loaded")
    ]
    assert store.read("staff").isEmpty()
    quarantined_df = Quarantine.beside(store).documents()
    assert collect_sorted_rows(quarantined_df, "rejection", "doc") == [
        ("missing_key", json.dumps(invalid_doc))
    ]
