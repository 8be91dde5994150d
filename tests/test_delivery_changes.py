"""Tests for change detection between deliveries, using synthetic documents."""

from courseloom.plans.documents.changes import diff_deliveries
from tests.builders import documents, collect_sorted_rows

CHANGE_COLUMNS = ("value_path", "change_kind", "old_value", "new_value")


def make_delivery(*bodies):
    """Build a JSON document with one copy of programme 1 per string of additional members."""
    copies = [
        f'"p{n}": {{"Info": {{"ISVU": 1}}, {body}}}' for n, body in enumerate(bodies)
    ]
    return f'{{"section": {{{", ".join(copies)}}}}}'


def test_compares_values_as_text_and_distinguishes_null_from_missing(spark):
    old = '"a": 5, "b": 5, "c": null, "d": null, "e": [], "f": [1, {"g": "ć"}], "~/": 1, "i": {}'
    new = '"b": 5.0, "a": "5", "c": null, "h": null, "e": {}, "f": [null, {"g": "\\u0107"}], '
    new += '"~/": 2, "i": {"": true}'
    changes = diff_deliveries(documents(spark, make_delivery(old), make_delivery(new)))
    assert collect_sorted_rows(changes, *CHANGE_COLUMNS) == [
        ("/b", "changed", "5", "5.0"),
        ("/d", "removed", None, None),
        ("/e", "changed", "[]", "{}"),
        ("/f/0", "changed", "1", None),
        ("/h", "added", None, None),
        ("/i", "removed", "{}", None),
        ("/i/", "added", None, "true"),
        ("/~0~1", "changed", "1", "2"),
    ]


def test_orders_by_year_and_uses_first_occurrence_in_valid_documents(spark):
    doc_with_duplicates = make_delivery('"a": 1', '"a": 9')
    earlier_df = documents(
        spark,
        make_delivery('"a": 1'),
        doc_with_duplicates,
        make_delivery('"a": 7, "a": 8'),
        first_seq=5,
    )
    changes = diff_deliveries(
        earlier_df.union(documents(spark, make_delivery('"a": 2'), year=2024))
    )
    actual = collect_sorted_rows(
        changes, "doc_seq", "previous_doc_seq", *CHANGE_COLUMNS
    )
    assert actual == [(1, 6, "/a", "changed", "1", "2")]


def test_matches_leaves_by_json_pointer_regardless_of_container_or_depth(spark):
    def make_nested_body(members, leaf_value):
        return members + ', "d": ' + '{"k":' * 3000 + leaf_value + "}" * 3000

    old = make_nested_body('"a": [1, true], "b": {"x": 1}, "c": "{}"', "1")
    new = make_nested_body('"a": {"0": "1", "1": false}, "b": 1, "c": {}', "2")
    changes = diff_deliveries(documents(spark, make_delivery(old), make_delivery(new)))
    assert collect_sorted_rows(changes, *CHANGE_COLUMNS) == [
        ("/a/1", "changed", "true", "false"),
        ("/b", "added", None, "1"),
        ("/b/x", "removed", "1", None),
        ("/d" + "/k" * 3000, "changed", "1", "2"),
    ]


def test_diff_uses_single_udf_with_no_downstream_shuffle(spark, plan_of):
    changes = diff_deliveries(
        documents(spark, make_delivery('"a": 1'), make_delivery('"a": 2'))
    )
    downstream_plan, _ = plan_of(changes, "simple").split("ArrowEvalPython")
    assert "Exchange" not in downstream_plan
