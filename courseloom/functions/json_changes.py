"""Compute a leaf-level diff of two JSON documents without flattening their identical subtrees."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from courseloom.functions.json_reader import (
    LEAVES,
    decode_document,
    record_type,
    text_of,
)

# Pickle this module by value with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHANGES_TYPE = pa.list_(
    record_type("value_path", "change_kind", "old_value", "new_value")
)
_EMPTY_CONTAINER_JSON = {dict: b"{}", list: b"[]"}

# Sentinel for a key that is missing on one side, since None represents JSON null.
_MISSING = ...


def _is_known_equal(old: object, new: object) -> bool:
    try:
        return old == new
    except RecursionError:
        return False


def _iter_differences(old: object, new: object) -> Iterator[tuple[str, object, object]]:
    """Yield ``(pointer, old, new)`` for values that may differ.

    If both values are non-empty objects, descend into them instead of yielding them.
    """
    stack = [("", old, new)]
    while stack:
        pointer, old, new = stack.pop()
        if not (type(old) is type(new) is dict and old and new):
            yield pointer, old, new
            continue
        for key in old | new:
            children = old.get(key, _MISSING), new.get(key, _MISSING)
            if not _is_known_equal(*children):
                stack.append(
                    (
                        f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}",
                        *children,
                    )
                )


def _diff_documents(old_text: bytes, new_text: bytes) -> list[tuple]:
    old_leaves, new_leaves = {}, {}
    roots = decode_document(old_text)[0], decode_document(new_text)[0]
    for pointer, *subtrees in _iter_differences(*roots):
        for leaves, subtree in zip((old_leaves, new_leaves), subtrees):
            for subpath, leaf in () if subtree is _MISSING else LEAVES.pick(subtree):
                leaves[text_of(pointer + subpath)] = _EMPTY_CONTAINER_JSON.get(
                    type(leaf)
                ) or text_of(leaf)
    return [
        (path, "added", None, text)
        for path, text in new_leaves.items()
        if path not in old_leaves
    ] + [
        (
            path,
            "changed" if path in new_leaves else "removed",
            text,
            new_leaves.get(path),
        )
        for path, text in old_leaves.items()
        if new_leaves.get(path, _MISSING) != text
    ]


def diff_leaves(old: Column, new: Column) -> Column:
    """Return an array with one struct per leaf that differs between two valid JSON documents.

    Each struct contains ``value_path`` (the leaf's JSON Pointer), ``change_kind`` (``added``,
    ``removed`` or ``changed``), and ``old_value`` and ``new_value`` as strings. Empty objects and
    arrays count as leaves.
    """

    @arrow_udf(from_arrow_type(_CHANGES_TYPE))
    def compare_json(old_docs: pa.Array, new_docs: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_diff_documents, old_docs.to_pylist(), new_docs.to_pylist())),
            _CHANGES_TYPE,
        )

    return compare_json(old.cast("binary"), new.cast("binary"))
