"""Tests for lecturer data erasure. All people and documents are fictional."""

import json

import pyarrow.parquet as pq

from courseloom.defaults import SURNAME
from courseloom.plans.maintenance import jobs
from courseloom.plans.maintenance.erasure import erase_lecturers
from courseloom.sources.store import ParquetStore
from tests.builders import InMemoryCatalog, documents, collect_sorted_rows, table


def erase_recursively(value, ids, parent_key=None):
    if isinstance(value, list):
        return [erase_recursively(item, ids) for item in value]
    if not isinstance(value, dict):
        return value
    return {
        child_key: erase_recursively(child, ids, child_key)
        for child_key, child in value.items()
        if not (
            parent_key == "nositelji"
            and isinstance(child, dict)
            and str(child.get("userID")) in ids
        )
    }


def test_job_matches_recursive_reference(spark, odd_dir):
    staff = pq.read_table(f"{odd_dir}/db_staff.parquet").to_pylist()
    ids = {str(row["staff_id"]) for row in staff if row["last_name"] == SURNAME}
    source_docs = pq.read_table(f"{odd_dir}/catalog_docs.parquet").to_pydict()
    texts = dict(zip(source_docs["doc_seq"], source_docs["doc"]))
    rows = jobs.erase_lecturers(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    assert {row.outcome for row in rows} == {"erased", "unchanged", "withheld"}
    for row in rows:
        if row.outcome != "withheld":
            assert json.loads(row.doc) == erase_recursively(
                json.loads(texts[row.doc_seq]), ids
            )
            assert (row.doc == texts[row.doc_seq]) == (row.entries_removed == 0)


def test_erasure_matches_ids_at_any_depth_and_is_idempotent(spark, tmp_path):
    initial_catalog = InMemoryCatalog(
        spark,
        staff=[(n, None, None, None, None) for n in (7, 7, 8)],
        course_year=[(1, 1, 2023, 0)],
        course_holder=[(1, 7), (1, 8), (404, 7)],
    )
    store = ParquetStore(spark, f"{tmp_path}/store", initial_catalog)
    unchanged_doc = (
        '{ "nositelji": {"7": {"userID": 8}, "a": 7}, "b": {"c": {"userID": 7}} }'
    )
    nested = (
        '{"nositelji": {"a": {"userID": " 7.0", "nositelji": {"b": {"userID": 7}}}}}'
    )
    source_df = documents(
        spark,
        f'{{"z": [{nested}, 1.50], "a": {nested}}}',
        unchanged_doc,
        '{"userID": 7',
    )
    ids = table(spark, "staff_id int", [(7,), (7,), (None,)])
    erased_doc = '{"z":[{"nositelji":{}},1.50],"a":{"nositelji":{}}}'
    other_rows = [
        (2, 2023, "unchanged", 0, unchanged_doc),
        (3, 2023, "withheld", 0, None),
    ]

    cleaned_df = erase_lecturers(store, source_df, ids, f"{tmp_path}/first")
    assert collect_sorted_rows(cleaned_df) == [
        (1, 2023, "erased", 2, erased_doc),
        *other_rows,
    ]
    assert collect_sorted_rows(store.read("staff"), "staff_id") == [(8,)]
    assert collect_sorted_rows(store.read("course_holder")) == [(1, 8)]
    rerun_df = erase_lecturers(store, cleaned_df, ids, f"{tmp_path}/second")
    assert collect_sorted_rows(rerun_df) == [
        (1, 2023, "unchanged", 0, erased_doc),
        *other_rows,
    ]
