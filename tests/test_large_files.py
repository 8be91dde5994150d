"""Tests comparing parallel chunked reads with whole-file reads. Malformed inputs are synthetic."""

import json
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import length, spark_partition_id

from courseloom.functions.json_reader import decode_document
from courseloom.plans.documents import flatten
from courseloom.plans.loading.files import load_folder
from courseloom.plans.loading.large_files import find_first_errors, load_large_files
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.schema import TABLE_NAMES
from courseloom.sources.large_json import read_json_chunks
from courseloom.sources.store import ParquetStore
from tests.builders import (
    TWO_PROGRAMMES,
    course,
    write_files,
    make_holder,
    make_catalog_with_courses,
    collect_sorted_rows,
)

EDGE_CASE_DOCUMENT = {
    's,"1': {
        "p\\": {"a": '},"x":{', "b": [1, {"c": "\\" * 300}]},
        "ž😀": 5,
        '"': {"d": "],"},
    },
    "items": [{"e": [2, 3]}, '\\"', [4, 5]],
    "none": {},
    "k" * 1500: {"": {}, "last": None},
    "scalar": "č,😀",
}


def write_json_files(path: Path, texts) -> dict[int, str]:
    folder = write_files(
        path / "a folder", {f"[{n}].json": text for n, text in enumerate(texts)}
    )
    return {n: f"{folder}/[{n}].json" for n in range(len(texts))}


@pytest.mark.parametrize("block_bytes", [1, 7, None])
def test_chunks_are_independent_of_block_size(spark, tmp_path, block_bytes):
    texts = [
        json.dumps(EDGE_CASE_DOCUMENT, ensure_ascii=False),
        json.dumps(EDGE_CASE_DOCUMENT, indent=1),
    ]
    chunks = read_json_chunks(spark, write_json_files(tmp_path, texts), block_bytes)
    expected = []
    for key, section in EDGE_CASE_DOCUMENT.items():
        if section and isinstance(section, dict):
            expected += [
                (key, child_key, {key: {child_key: value}})
                for child_key, value in section.items()
            ]
        elif isinstance(section, list):
            expected += [(key, None, {key: [item]}) for item in section]
        else:
            expected.append((key, None, {key: section}))

    rows = chunks.withColumn("task", spark_partition_id()).collect()
    rows.sort(key=lambda row: (row.academic_year, row.doc_seq))
    assert [
        (row.section_key, row.programme_key, json.loads(row.doc)) for row in rows
    ] == 2 * expected
    offsets_by_section = defaultdict(list)
    for row in rows:
        offsets_by_section[row.academic_year, row.section_key].append(row.doc_seq)
        assert (
            row.section_start
            == offsets_by_section[row.academic_year, row.section_key][0]
        )
    assert (
        not block_bytes or len({row.task for row in rows if row.academic_year == 0}) > 1
    )


def test_error_is_reported_iff_file_is_invalid(spark, tmp_path):
    rng = random.Random(0)
    valid_json = '{"a":{"a":{"a":1,"b":[2]},"b":"\\",","c":3},"b":[1,{"a":2},3],"c":4}'
    texts = [
        "",
        " ",
        "{}",
        "{},{}",
        "[1,2]",
        "5",
        "{,}",
        '{"a":1,}',
        '{"a":[,1]}',
        '{"a":[1,]}',
    ]
    texts += [valid_json, valid_json + "}"]
    texts += [
        valid_json.replace('c":3', '\\u0061":3'),
        valid_json.replace('c":4', 'b":4'),
    ]
    for _ in range(500):
        position = rng.randrange(len(valid_json))
        replacement = rng.choice(["", *'{}[],:"\\ab '])
        texts.append(
            valid_json[:position]
            + replacement
            + valid_json[position + rng.randrange(2) :]
        )
    chunks = flatten.parse(
        read_json_chunks(spark, write_json_files(tmp_path, texts), block_bytes=16)
    )
    invalid = [
        (n,) for n, text in enumerate(texts) if decode_document(text.encode())[1]
    ]
    assert collect_sorted_rows(find_first_errors(chunks), "academic_year") == invalid
    assert 50 < len(invalid) < len(texts) - 50


def test_oversized_chunk_from_missing_bracket_is_rejected_and_truncated(
    spark, tmp_path
):
    text = '{"s":{"a":1,"b":{' + '"x":{},' * 100_000 + '"y":2}}'
    chunks = read_json_chunks(
        spark, write_json_files(tmp_path, [text]), 10_000, most_piece_bytes=50_000
    )
    actual = collect_sorted_rows(chunks.select("doc_seq", "refusal", length("doc")))
    assert actual == [(0, None, 13), (12, "too_large", 1000)]


def test_chunked_load_matches_whole_file_load_and_quarantines_truncated_file(
    spark, tmp_path
):
    section = {
        **TWO_PROGRAMMES["section"],
        "nositelji": {"8": make_holder(80), "x": make_holder(81)},
    }
    document = {
        "section": section,
        "razina": "root",
        "satnica": {"A": 1, "B": 2},
        "nositelji": {"7": make_holder(70), "x": make_holder(71), "y": make_holder(72)},
    }
    whole_file_store, chunked_store = (
        ParquetStore(spark, str(tmp_path / name)) for name in ("whole", "cut")
    )
    load_folder(
        spark,
        write_files(tmp_path / "files", {"1": document}),
        0,
        whole_file_store.root,
    )
    files = write_json_files(
        tmp_path,
        [document, json.dumps(make_catalog_with_courses(course(9)) | {"more": 1})[:-1]],
    )
    load_summary = collect_sorted_rows(
        load_large_files(spark, files, chunked_store.root, block_bytes=99)
    )
    assert [row[2:] for row in load_summary[:3]] == [
        ("section", "p0", 10, 4, 4, 4),
        ("section", "p1", 20, 3, 1, 3),
        ("section", "nositelji", None, 0, 0, 0),
    ]
    for name in TABLE_NAMES:
        assert collect_sorted_rows(chunked_store.read(name)) == collect_sorted_rows(
            whole_file_store.read(name)
        )
    quarantined = collect_sorted_rows(
        Quarantine.beside(chunked_store).documents(),
        "file_name",
        "section_key",
        "fault",
    )
    assert quarantined == [("[1].json", "more", "cut_off")]
