"""Decode and encode arbitrarily nested JSON, preserving key order and number formatting.

Numbers are decoded as raw bytes, which preserves their format and distinguishes them from strings.
"""

import json
import sys
from json.decoder import WHITESPACE
from json.encoder import encode_basestring as quote

from pyspark import cloudpickle

# Pickle this module by value with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_LITERALS = {None: "null", True: "true", False: "false"}


def _build_unique_key_dict(pairs: list[tuple[str, object]]) -> dict:
    node = dict(pairs)
    if len(node) < len(pairs):
        raise ValueError("repeated key")
    return node


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _build_container(closing_bracket: str, items: list) -> object:
    if closing_bracket == "]":
        return items
    if any(type(key) is not str for key in items[::2]):
        raise ValueError("a key is no string")
    return _build_unique_key_dict(list(zip(items[::2], items[1::2], strict=True)))


def _decode_with_stack(text: str, decoder: json.JSONDecoder) -> object:
    """Decode JSON iteratively to avoid the recursion limit, using ``decoder`` only for scalars."""
    stack: list[tuple[str | None, list]] = [(None, [])]
    pos, expects_value = 0, True
    while (pos := WHITESPACE.match(text, pos).end()) < len(text):
        char, (closing_bracket, items) = text[pos], stack[-1]
        pos += 1
        if char == closing_bracket and not (expects_value and items):
            stack.pop()
            stack[-1][1].append(_build_container(closing_bracket, items))
            expects_value = False
        elif expects_value and char in _CLOSING_BRACKETS:
            stack.append((_CLOSING_BRACKETS[char], []))
        elif expects_value:
            value, pos = decoder.raw_decode(text, pos - 1)
            items.append(value)
            expects_value = False
        elif closing_bracket and char == (
            ":" if closing_bracket == "}" and len(items) % 2 else ","
        ):
            expects_value = True
        else:
            raise ValueError(f"unexpected {char}")
    if len(stack) > 1 or expects_value:
        raise ValueError("cut off")
    return stack[0][1][0]


def decode(text: str) -> object:
    """Decode a single JSON value. Raises ``ValueError`` on malformed input or duplicate keys."""
    number_hooks = {
        "parse_int": str.encode,
        "parse_float": str.encode,
        "parse_constant": _reject_constant,
    }
    decoder = json.JSONDecoder(object_pairs_hook=_build_unique_key_dict, **number_hooks)
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_with_stack(text, decoder)


def _encode_with_stack(value: object) -> str:
    # Each stack entry is an already encoded prefix, optionally followed by a value to encode.
    parts, stack = [], [("", value)]
    while stack:
        prefix, *nodes = stack.pop()
        parts.append(prefix)
        for node in nodes:
            if node and type(node) is dict:
                members = [(f",{quote(key)}:", item) for key, item in node.items()]
                stack += [
                    ("}",),
                    *members[:0:-1],
                    ("{" + members[0][0][1:], members[0][1]),
                ]
            elif node and type(node) is list:
                stack += [
                    ("]",),
                    *[(",", item) for item in node[:0:-1]],
                    ("[", node[0]),
                ]
            elif type(node) is str:
                parts.append(quote(node))
            else:
                parts.append(node.decode() if type(node) is bytes else json.dumps(node))
    return "".join(parts)


def _encode_recursively(node: object) -> str:
    node_type = type(node)
    if node_type is str:
        return quote(node)
    if node_type is bytes:
        return node.decode()
    if node_type is dict:
        members = [
            f"{quote(key)}:{_encode_recursively(item)}" for key, item in node.items()
        ]
        return f"{{{','.join(members)}}}"
    if node_type is list:
        return f"[{','.join([_encode_recursively(item) for item in node])}]"
    return _LITERALS[node]


def encode(value: object) -> str:
    """Serialize a decoded value as single-line JSON."""
    try:
        return _encode_recursively(value)
    except RecursionError:
        return _encode_with_stack(value)
