"""Tests for JSON error positions and types. All inputs are synthetic and deliberately corrupted."""

import json

import pytest
from hypothesis import given, settings, strategies

from courseloom.functions.json_errors import describe_error
from courseloom.functions.json_reader import decode_document
from courseloom.plans.documents import jobs
from tests.builders import collect_sorted_rows
from tests.comparison import run_reference_query
from tests.odd_rows import LARGE_ID

VALID_JSON = json.dumps(
    {"a": [-1.5e-20, True, None, {}], "č\\": {"b": '😀"', "c": False}}, indent=1
)


@pytest.mark.parametrize(
    ("marked", "fault"),
    [
        ('{"a": 1, |', "cut_off"),
        ('{"a": |"b\\u00', "cut_off"),
        ('{"a": |tru', "cut_off"),
        ('{"a": 1|.', "cut_off"),
        ("[1.5|e+", "cut_off"),
        ("[|-", "cut_off"),
        ('{"a": 1, "a": 2|', "cut_off"),
        pytest.param("[" * 200_000 + "|", "cut_off", id="deep"),
        ('{"a": 1 |.', "syntax"),
        ('{"a": 1|.}', "syntax"),
        ('{"a": 0|1}', "syntax"),
        ('{"a": 1,|}', "syntax"),
        ('{"a" |"b', "syntax"),
        ("{|tru", "syntax"),
        ('{"😀":\r\n |"b\nc"}', "syntax"),
        ('{"a": |"\\x"}', "syntax"),
        ('{"a": |NaN}', "syntax"),
        ("[1|}", "syntax"),
        ("{} |{}", "syntax"),
        ("|<html>", "syntax"),
        ('{"a": {"a": 1, "b": 2,\n|"\\u0062": 3}, "a": 4}', "repeated_key"),
    ],
)
def test_error_is_reported_at_marked_position(marked, fault):
    before, after = marked.split("|")
    lines = before.split("\n")
    *actual, message = describe_error((before + after).encode())
    assert actual == [fault, len(before), len(lines), len(lines[-1]) + 1] and message


def test_valid_json_prefixes_are_truncation_errors_and_invalid_utf8_is_a_syntax_error():
    assert {
        describe_error(VALID_JSON[:stop].encode())[0] for stop in range(len(VALID_JSON))
    } == {"cut_off"}
    assert describe_error(b'{"a": "\xff"}')[:2] == ("syntax", 6)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    strategies.integers(0, len(VALID_JSON)),
    strategies.text('{}[],:"\\0.eb\n', max_size=2),
)
def test_error_is_reported_iff_decoder_rejects_input_as_malformed(
    position, replacement
):
    text = (VALID_JSON[:position] + replacement + VALID_JSON[position + 1 :]).encode()
    assert bool(describe_error(text)) == (decode_document(text)[1] == "malformed")


def test_each_malformed_document_is_quarantined_with_its_error(spark, odd_dir):
    actual = collect_sorted_rows(
        jobs.locate_json_errors(spark, odd_dir), "doc_seq", "fault", "column_no"
    )
    rejected = run_reference_query(odd_dir, "scan_json_malformed").to_pylist()
    malformed_seqs = sorted(
        row["doc_seq"] for row in rejected if row["reason"] == "malformed"
    )
    assert [doc_seq for doc_seq, fault, _ in actual if fault] == malformed_seqs
    expected = [
        (LARGE_ID + 5, "syntax", 4),
        (LARGE_ID + 6, "repeated_key", 10),
        (LARGE_ID + 7, "repeated_key", 11),
    ]
    assert actual[-4:] == [*expected, (LARGE_ID + 101, "cut_off", 2)]
