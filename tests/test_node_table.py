"""Tests for the node table, including parity with searches that decode the raw documents."""

import pyarrow.parquet as pq
import pytest

from courseloom.plans.documents import jobs, node_search
from courseloom.plans.documents.node_table import NodeTable
from courseloom.sources.snapshot import read_documents
from tests.builders import documents, collect_sorted_rows


@pytest.fixture(scope="module")
def nodes(spark, odd_dir, tmp_path_factory):
    table = NodeTable(spark, str(tmp_path_factory.mktemp("nodes")))
    table.extend(read_documents(spark, odd_dir))
    return table.folder


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (jobs.json_deep_values, "In(node_key, [lastName,razina])"),
        (jobs.json_child_keys, "In(parent_key, [predmeti,satnica])"),
        (jobs.json_merge_children, "EqualTo(parent_key,nositelji)"),
        (jobs.json_entries_at_depth, "EqualTo(node_depth,9)"),
        (jobs.json_collect_records, "EqualTo(parent_key,predmeti)"),
    ],
)
def test_search_pushes_down_filters_without_raw_documents_or_python_udfs(
    spark, odd_dir, nodes, plan_of, monkeypatch, job, pushed
):
    plans = []
    original_materialize = node_search.materialize

    def materialize_spy(df, label):
        plans.append(plan_of(df))
        return original_materialize(df, label)

    monkeypatch.setattr(node_search, "materialize", materialize_spy)
    result_df = job(spark, "no such folder", nodes=nodes)
    plan = "".join([*plans, plan_of(result_df)])
    assert pushed in plan and "Python" not in plan and "Arrow" not in plan
    assert collect_sorted_rows(result_df) == collect_sorted_rows(job(spark, odd_dir))


@pytest.mark.parametrize(
    ("search", "argument"),
    [
        (node_search.merge_children, "nositelji"),
        (node_search.merge_at_depth, 8),
        (node_search.course_index, "naziv"),
    ],
)
def test_search_does_not_broadcast_selected_nodes(
    spark, nodes, plan_of, search, argument
):
    result_df = search(NodeTable(spark, nodes).read(), argument)
    assert result_df.collect()
    assert "Broadcast" not in plan_of(result_df)


def test_nested_entries_keep_their_own_fields(spark, tmp_path):
    table = NodeTable(spark, str(tmp_path))
    outer_json = '{"f":1,"~/":{"b":{"f":2},"c":null}}'
    table.extend(documents(spark, f'{{"~/":{{"a":{outer_json}}}}}'))
    merged_df = node_search.merge_children(table.read(), "~/", ["f"])
    assert collect_sorted_rows(
        merged_df, "key", "value._kind", "value.f", "value._json"
    ) == [
        ("a", "object", "1", outer_json),
        ("b", "object", "2", '{"f":2}'),
        ("c", "null", None, "null"),
    ]


def test_extend_is_idempotent_and_ignores_uncommitted_writes(spark, tmp_path):
    table = NodeTable(spark, str(tmp_path))
    assert table.read().isEmpty()
    first_doc = '{"a/~": [1.50, {"": null}], "\\u0062": "{\\"c\\": true}"}'
    assert table.extend(documents(spark, first_doc, "{")) == 2
    table.read().write.parquet(f"{tmp_path}/v000002/nodes")
    assert table.extend(documents(spark, first_doc)) == 0
    assert table.extend(documents(spark, "{}", '{"x": 1}', '{"y": false}')) == 1
    columns = (
        "doc_seq",
        "node_no",
        "parent_no",
        "node_path",
        "node_key",
        "value_text",
        "in_array",
    )
    assert collect_sorted_rows(table.read(), *columns) == [
        (1, 1, 0, "/a~1~0", "a/~", None, False),
        (1, 2, 1, "/a~1~0/0", None, "1.50", True),
        (1, 3, 1, "/a~1~0/1", None, None, True),
        (1, 4, 3, "/a~1~0/1/", "", None, True),
        (1, 5, 0, "/b", "b", '{"c": true}', False),
        (3, 1, 0, "/y", "y", "false", False),
    ]
    duplicate_df = documents(spark, "{}", first_seq=9)
    with pytest.raises(ValueError, match="same doc_seq"):
        table.extend(duplicate_df.union(duplicate_df))


def test_deeply_nested_values_round_trip(spark, tmp_path):
    table = NodeTable(spark, str(tmp_path))
    nested_json = '{"k":[' * 1500 + '"\\n",{}' + "]}" * 1500
    table.extend(documents(spark, f'{{"top":{nested_json}}}'))
    assert collect_sorted_rows(
        node_search.merge_at_depth(table.read(), 0), "value._json"
    ) == [(nested_json,)]


def test_large_input_is_split_into_sorted_partitions_of_bounded_size(spark, tmp_path):
    doc_count = 100 * spark.sparkContext.defaultParallelism
    text = '{"b": [1], "a": 2}'
    table = NodeTable(spark, str(tmp_path), task_bytes=20 * len(text))
    assert table.extend(documents(spark, *[text] * doc_count).coalesce(1)) == doc_count
    partitions = [pq.read_table(path) for path in tmp_path.glob("v*/nodes/*.parquet")]
    assert sum(map(len, partitions)) == 3 * doc_count
    for partition in partitions:
        rows_per_key = len(partition) // 3
        assert rows_per_key < 50
        assert (
            partition["node_key"].to_pylist()
            == [None] * rows_per_key + ["a"] * rows_per_key + ["b"] * rows_per_key
        )
