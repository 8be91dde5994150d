"""Check that large-load optimizations apply and preserve correctness. All inputs are synthetic."""

import random
import re
import tracemalloc

import pyarrow.parquet as pq
import pytest

from courseloom.plans.documents import flatten
from courseloom.plans.loading import rules
from courseloom.plans.loading.integrity import (
    TableDelta,
    IntegrityError,
    validate_new_rows,
)
from courseloom.plans.loading.staging import stage_documents
from courseloom.sources import json_structure
from courseloom.sources.json_structure import StructuralIndex, NestingState
from courseloom.sources.large_json import read_json_chunks
from tests.builders import (
    TWO_PROGRAMMES,
    InMemoryCatalog,
    catalog,
    course,
    documents,
    make_programme,
    make_semester,
    table,
)


def test_structural_index_peak_memory_is_under_four_times_block_size():
    block = b'{"first":"Ana","last":"Horvat","title":"dr. sc."},' * 100_000
    tracemalloc.start()
    try:
        commas, end_state = StructuralIndex(block).follow(NestingState())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(commas.down_to(0).positions) == 100_000 and end_state == NestingState()
    assert peak_bytes < 4 * len(block)


@pytest.mark.parametrize("at_once", [1, 2, 7, 1000])
@pytest.mark.parametrize("in_string", [0, 1])
def test_structural_index_matches_byte_by_byte_scan(monkeypatch, at_once, in_string):
    monkeypatch.setattr(json_structure, "_BYTES_AT_ONCE", at_once)
    text = bytes(random.Random(0).choices(b'\\\\"{}[],a', k=3000))
    commas, end_state = StructuralIndex(text, 50).follow(NestingState(in_string, 2, 1))
    expected = []
    escaped = False
    object_depth = 2
    array_depth = 1
    for position, char in enumerate(text.decode(), 50):
        in_string ^= char == '"' and not escaped
        escaped = char == "\\" and not escaped
        if not in_string:
            object_depth += (char == "{") - (char == "}")
            array_depth += (char == "[") - (char == "]")
            expected += [(position, object_depth, array_depth)] * (char == ",")
    assert list(zip(*commas)) == expected and end_state == (
        in_string,
        object_depth,
        array_depth,
    )


def test_large_file_partition_count_is_a_multiple_of_core_count(
    spark, tmp_path, plan_of
):
    num_cores = spark.sparkContext.defaultParallelism
    with open(tmp_path / "sparse.json", "wb") as file:
        file.truncate((num_cores + 1) * 128 * 2**20)
    plan = plan_of(read_json_chunks(spark, {2023: file.name}))
    assert set(re.findall(r"RoundRobinPartitioning\((\d+)\)", plan)) == {
        str(2 * num_cores)
    }


def test_placement_sort_key_starts_with_course_id_not_low_cardinality_year(
    spark, plan_of
):
    placements = rules.first_placements(
        flatten.flatten_placement_records(documents(spark, TWO_PROGRAMMES))
    )
    assert set(re.findall(r"Sort \[(\w+)#", plan_of(placements, "simple"))) == {
        "course_id"
    }
    assert placements.columns == ["academic_year", "course_id", "doc_seq", "course"]


def test_staging_avoids_large_parquet_dictionaries(spark, tmp_path):
    courses = {str(n): course(n, f"Course number {n % 4000}") for n in range(12_000)}
    documents_df = documents(
        spark, catalog(make_programme(1, make_semester(1, courses)))
    )
    assert (
        stage_documents(documents_df, ["course"], str(tmp_path)).placements.count()
        == 12_000
    )
    footers = [pq.read_metadata(path) for path in tmp_path.glob("nodes/*.parquet")]
    (row_group,) = [footer.row_group(0) for footer in footers if footer.num_rows]
    dictionary_columns = [
        c
        for c in map(row_group.column, range(row_group.num_columns))
        if c.has_dictionary_page
    ]
    assert dictionary_columns and not any(
        c.path_in_schema.endswith("naziv") for c in dictionary_columns
    )


@pytest.mark.parametrize("count", [5, 10**6])
@pytest.mark.parametrize(
    ("last", "complaint"),
    [
        ((2**63 - 1, None), None),
        ((62, None), r"programme \(1 null or repeated, 0 missing"),
        ((-1, None), r"programme \(1 null or repeated, 0 missing"),
        ((None, 63), r"programme \(1 null or repeated, 0 missing"),
        ((5, 62), r"level \(0 null or repeated, 1 missing"),
    ],
)
def test_integrity_check_distinguishes_adjacent_ids(spark, last, complaint, count):
    existing = InMemoryCatalog(
        spark, programme=[(62, None, None, None, 63)] * 2, level=[(63, "a")]
    )
    rows = [(63, 63), (64, 63), (-1, 63), (-(2**63), None), last]
    programmes = table(spark, "programme_id bigint, level_id bigint", rows)
    deltas = {
        "level": TableDelta(existing.read("level"), 0),
        "programme": TableDelta(programmes, count),
    }
    if complaint:
        with pytest.raises(IntegrityError, match=complaint):
            validate_new_rows(deltas, existing)
    else:
        validate_new_rows(deltas, existing)
