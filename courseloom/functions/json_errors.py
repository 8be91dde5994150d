"""Report the location and cause of JSON errors with actionable messages for the data producer.

A decoder's own messages vary by version, are subject to its recursion limit, and do not distinguish
truncated files from corrupt ones. Only rejected documents are re-parsed here.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Patterns for complete and partial RFC 8259 tokens. Invalid UTF-8 bytes are decoded as surrogates.
_STRING = r'"(?:[^"\\\x00-\x1f\udc80-\udcff]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = re.compile(rf'[\[\]{{}},:]|{_STRING}"|(?P<scalar>{_NUMBER}|true|false|null)')
_WHITESPACE = re.compile(r"[ \t\n\r]*+")
_PARTIAL_STRING = re.compile(_STRING + r"(?:\\(?:u[0-9a-fA-F]{0,3})?)?")
_PARTIAL_SCALAR = re.compile(r"-|t|tru?|fa?|fals?|n|nul?")
_PARTIAL_NUMBER = re.compile(rf"{_INTEGER}(?:\.|(?:\.[0-9]++)?[eE][+-]?)")

# A token's type is its first character, or "0" for numbers, booleans and null.
_VALUE_TOKENS = '{["0'
_KEY_TOKENS = '"'

_ERROR_TYPE = pa.struct(
    {
        "fault": pa.string(),
        "char_offset": pa.int64(),
        "line_no": pa.int64(),
        "column_no": pa.int64(),
        "error_message": pa.string(),
    }
)


def _describe_expected_tokens(expected: str) -> str:
    labels = {"0": "a value", _KEY_TOKENS: "a key"}
    token_types = expected.replace(_VALUE_TOKENS, "0")
    return (
        " or ".join(
            labels.get(token_type, repr(token_type)) for token_type in token_types
        )
        or "the end of the text"
    )


def _classify_error(
    text: str, pos: int, last_token_pos: int, expected: str
) -> tuple[str, int, str]:
    if pos == len(text):
        return (
            "cut_off",
            pos,
            f"The text ends where {_describe_expected_tokens(expected)} should follow.",
        )
    if _KEY_TOKENS in expected and (partial_match := _PARTIAL_STRING.match(text, pos)):
        if partial_match.end() == len(text):
            return "cut_off", pos, "The text ends inside this string."
        invalid_char = ascii(text[partial_match.end()])
        return (
            "syntax",
            pos,
            f"This string cannot have {invalid_char}, {partial_match.end() - pos} characters on.",
        )
    in_scalar = "0" in expected and _PARTIAL_SCALAR.fullmatch(text, pos)
    if in_scalar or _PARTIAL_NUMBER.fullmatch(text, last_token_pos):
        return "cut_off", pos, "The text ends inside this value."
    return (
        "syntax",
        pos,
        f"Expected {_describe_expected_tokens(expected)}, but found {ascii(text[pos : pos + 12])}.",
    )


def _find_first_error(text: str) -> tuple[str, int, str] | None:
    # One entry per open container: the keys seen so far for an object, or None for an array.
    stack: list[set[str] | None] = []
    expected = _VALUE_TOKENS
    pos = 0
    last_token_pos = 0
    duplicate_key_error = None
    while (pos := _WHITESPACE.match(text, pos).end()) < len(text) or expected:
        token = _TOKEN.match(text, pos)
        if (
            not token
            or (token_type := "0" if token["scalar"] else text[pos]) not in expected
        ):
            return _classify_error(text, pos, last_token_pos, expected)
        if token_type in "{[":
            stack.append(set() if token_type == "{" else None)
            expected = _KEY_TOKENS + "}" if token_type == "{" else _VALUE_TOKENS + "]"
        elif token_type in ",:":
            expected = (
                _VALUE_TOKENS if token_type == ":" or stack[-1] is None else _KEY_TOKENS
            )
        elif token_type == _KEY_TOKENS and "0" not in expected:
            if (key := json.loads(token[0])) in stack[-1] and not duplicate_key_error:
                duplicate_key_error = (
                    "repeated_key",
                    pos,
                    f"This object already has the key {key[:80]!a}.",
                )
            stack[-1].add(key)
            expected = ":"
        else:
            if token_type in "}]":
                stack.pop()
            expected = "" if not stack else ",]" if stack[-1] is None else ",}"
        last_token_pos, pos = token.span()
    return duplicate_key_error


def describe_error(content: bytes) -> tuple[str, int, int, int, str] | None:
    """Return the :func:`locate_error` fields for a single document, or None if it is valid."""
    text = content.decode(errors="surrogateescape")
    if not (error := _find_first_error(text)):
        return None
    error_type, pos, message = error
    return (
        error_type,
        pos,
        text.count("\n", 0, pos) + 1,
        pos - text.rfind("\n", 0, pos),
        message,
    )


def locate_error(text: Column) -> Column:
    """Return a struct describing the first JSON error, or null for valid or null input.

    The fields are ``fault``, ``char_offset``, ``line_no``, ``column_no`` and ``error_message``.
    The error is reported at the first position that does not start a complete, expected token.
    ``fault`` is ``cut_off`` if appending text could make the document valid, otherwise ``syntax``.
    For well-formed JSON, the first duplicate key is reported as ``repeated_key``. Positions are
    measured in code points, line and column numbers are 1-based, and only a line feed ends a line.
    """

    @arrow_udf(from_arrow_type(_ERROR_TYPE))
    def find_json_error(texts: pa.Array) -> pa.Array:
        errors = [
            describe_error(text.as_py()) if text.is_valid else None for text in texts
        ]
        return pa.array(errors, _ERROR_TYPE)

    return find_json_error(text.cast("binary"))
