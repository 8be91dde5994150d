"""Tests for the JSON reader and numeric parsers. Malformed inputs are synthetic test data."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from courseloom.functions import arrays, json_text, numbers
from courseloom.functions.json_reader import (
    DESCENDANTS,
    EACH,
    EACH_NUMBERED,
    TEXT,
    entries,
    outermost,
    objects_with_keys,
    read_json,
    record_type,
    select_keys,
)
from courseloom.plans.documents.shape import read_credits
from tests.builders import table

ANY_VALUE = (
    EACH.of_any_kind()
    .key_as("key")
    .value_as("value", record_type("_kind", "_text", "_json"))
)


def apply_column_function(spark, function, values, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def follow(spark, text, *path):
    return apply_column_function(
        spark, lambda value: read_json(value, found=path)["found"], [text]
    )[0]


def test_rejection_reasons(spark):
    expected = {
        "{}": None,
        ' \r\n{"a": {"a": 1}, "b": "a"}\t': None,
        None: "empty",
        "": "empty",
        " \t\r\n": "empty",
        "[]": "not_object",
        "null": "not_object",
        '"{}"': "not_object",
        "\f": "malformed",
        "\ufeff{}": "malformed",
        "{} x": "malformed",
        '{"a": 1': "malformed",
        '{"a": 1,}': "malformed",
        '{"a": NaN}': "malformed",
        '{"a": 01}': "malformed",
        "{'a': 1}": "malformed",
        '{"a": "line\nbreak"}': "malformed",
        '{"a": 1, "\\u0061": 1}': "malformed",
        '[{"a": 1, "a": 2}]': "malformed",
    }
    actual = apply_column_function(
        spark, lambda text: read_json(text)["rejection"], expected
    )
    assert dict(zip(expected, actual)) == expected


def test_invalid_utf8_is_malformed(spark):
    actual = apply_column_function(
        spark, lambda text: read_json(text)["rejection"], [b'{"a": "\xe6"}'], "binary"
    )
    assert actual == ["malformed"]


def test_preserves_value_order_type_and_raw_text(spark):
    text = r'{"z": 5.50, "y": "5.50", "x": -0, "w": 1E2, "v": "{}", "u": {"b": [1.0], "a": "ć"}'
    actual = follow(spark, text + ', "t": true, "s": null}', ANY_VALUE)
    assert [(entry.key, *entry.value) for entry in actual] == [
        ("z", "number", "5.50", "5.50"),
        ("y", "string", "5.50", '"5.50"'),
        ("x", "number", "-0", "-0"),
        ("w", "number", "1E2", "1E2"),
        ("v", "string", "{}", '"{}"'),
        ("u", "object", None, '{"b":[1.0],"a":"ć"}'),
        ("t", "boolean", "true", "true"),
        ("s", "null", None, "null"),
    ]


def test_unpaired_surrogate_does_not_fail_the_batch(spark):
    (entry,) = follow(spark, r'{"a\ud800": "b\udc00"}', ANY_VALUE)
    assert (entry.key, *entry.value) == ("a?", "string", "b?", r'"b\udc00"')


def test_type_mismatch_does_not_drop_sibling_values(spark):
    text = (
        '{"a": {"m": {"p": 1, "q": []}, "r": 3}, "b": [], "c": {"m": 5, "r": {"t": 1}}}'
    )
    actual = follow(
        spark,
        text,
        EACH.value_as("node", record_type(m=entries(TEXT), r=record_type("t"))),
    )
    assert [entry.node for entry in actual] == [
        ([("p", "1"), ("q", None)], None),
        ([], ("1",)),
    ]


def test_path_matches_include_ancestor_keys(spark):
    tree = {
        "1": {"b": {"x": {}}, "a": {"y": {}}},
        "1a": {"a": {"w": {}}},
        "٢": {"a": {"z": {}}},
    }
    path = (
        EACH_NUMBERED.key_as("number"),
        select_keys("a", "b").key_as("side"),
        EACH.key_as("leaf"),
    )
    actual = follow(spark, json.dumps(tree), *path)
    assert actual == [("1", "a", "y"), ("1", "b", "x"), ("٢", "a", "z")]


def test_recursive_searches_differ_on_arrays_and_nested_matches(spark):
    tree = {
        "a": {"k": {"n": 1, "k": {"n": 2}}},
        "k": {"n": 3},
        "b": [[{"k": {"n": 4}}]],
    }
    objects_path = objects_with_keys("k"), select_keys("k").value_as(
        "match", record_type("n")
    )
    outermost_step = outermost("k").value_as("match", record_type("n"))
    assert [row.match.n for row in follow(spark, json.dumps(tree), *objects_path)] == [
        "3",
        "1",
        "2",
    ]
    assert [row.match.n for row in follow(spark, json.dumps(tree), outermost_step)] == [
        "1",
        "3",
        "4",
    ]


@pytest.mark.parametrize("depth", [1500, 25_000])
def test_parses_nesting_beyond_spark_parser_depth_limit(spark, depth):
    text = '{"a":' * depth + '{"k":7}' + "}" * depth
    descendants = follow(
        spark,
        text,
        DESCENDANTS.key_as("key").value_as("values", record_type("depth", "kind")),
    )
    assert descendants[-1] == ("k", (str(depth + 1), "number"))
    assert follow(spark, text, ANY_VALUE)[0].value._json == text[len('{"a":') : -1]


def test_decoding_is_independent_of_nesting_depth():
    def try_round_trip(text):
        try:
            return json_text.encode(json_text.decode(text))
        except ValueError:
            return None

    valid = ['{ "a" : [1.50, "x", {}, [ ]], "b": null }', "true, -0", ""]
    malformed = [
        '{"a"}',
        '{"a":}',
        '{"a":1,}',
        "{1:2}",
        '{"a",1}',
        '{"a":1,"a":2}',
        "[1,]",
        "1:2",
    ]
    prefix, suffix = "[" * 20_000, "]" * 20_000
    for text in valid:
        assert (
            try_round_trip(f"{prefix}[{text}]{suffix} ")
            == prefix + try_round_trip(f"[{text}]") + suffix
        )
    for text in [*malformed, "[}", "[", "1 2", ",", "NaN"]:
        assert try_round_trip(f"{prefix}[{text}]{suffix}") is None
    assert try_round_trip(f"{prefix}{suffix},1") is None


INVALID_NUMBERS = [
    None,
    "",
    " ",
    "1 2",
    "\t1",
    "1\n",
    *". - e5 1e 5,5 NaN 5d ٣ 1_0".split(),
]


def generate_numeric_strings():
    choose = random.Random(1).choice
    integer_parts = [
        "",
        "0",
        "007",
        "99",
        "2147483647",
        "2147483648",
        "9223372036854775807",
        "9" * 19,
    ]
    fractional_parts = [
        "",
        ".",
        ".5",
        ".05",
        ".949",
        ".95",
        "." + "9" * 45,
        "." + "0" * 30 + "7",
    ]
    exponents = ["", "", "e0", "E+2", "e-1", "e31", "e-19", "e400", "e-400"]
    for _ in range(600):
        mantissa = choose(integer_parts) + choose(fractional_parts)
        if mantissa.strip("."):
            literal = choose(["", "+", "-"]) + mantissa + choose(exponents)
            yield choose(["", " "]) + literal + choose(["", " "])


@pytest.mark.parametrize(("data_type", "bits"), [("int", 32), ("bigint", 64)])
def test_integers_are_truncated_without_precision_loss(spark, data_type, bits):
    texts = list(generate_numeric_strings())
    truncated = [int(Decimal(text)) for text in texts]
    expected = [
        value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None
        for value in truncated
    ]
    assert (
        apply_column_function(
            spark, lambda text: numbers.read_integer(text, data_type), texts
        )
        == expected
    )


def test_decimals_round_half_away_from_zero(spark):
    texts = list(generate_numeric_strings())
    step, limit = Decimal("0.1"), Decimal("99.95")
    expected = [
        value.quantize(step, ROUND_HALF_UP) if value.copy_abs() < limit else None
        for value in map(Decimal, texts)
    ]
    assert apply_column_function(spark, read_credits, texts) == expected


def test_extreme_exponents_are_parsed_without_expansion(spark):
    texts = ["1e99999999999", "1e-99999999999", "0e99999999999"]
    assert apply_column_function(spark, numbers.read_integer, texts) == [None, 0, 0]
    assert apply_column_function(spark, read_credits, texts) == [None, 0, 0]


@pytest.mark.parametrize(
    "read", [numbers.read_integer, numbers.read_double, read_credits]
)
def test_invalid_numbers_parse_to_null(spark, read):
    assert apply_column_function(spark, read, INVALID_NUMBERS) == [None] * len(
        INVALID_NUMBERS
    )


def test_strict_parse_error_includes_input_text(spark):
    with pytest.raises(SparkRuntimeException, match="15 sati"):
        apply_column_function(
            spark,
            lambda text: numbers.require_parsed(numbers.read_integer(text), text),
            ["15 sati"],
        )


def test_format_fixed_matches_python_rounding(spark):
    values = [0.1926375, 12.125, 1234567.5, 0.0]
    assert apply_column_function(
        spark, lambda value: numbers.format_fixed(value, 6), values, "double"
    ) == [f"{value:.6f}" for value in values]


def test_count_repeated(spark):
    values = [[], [1], [2, 1, 2, 2, 3, 1], None]
    assert apply_column_function(
        spark, arrays.count_repeated, values, "array<int>"
    ) == [0, 0, 2, None]
