"""A lenient, order-preserving ``from_json``: the only Python UDF on catalogue documents.

No built-in reader handles documents with dynamic keys and an unreliable schema. ``from_json`` nulls
an entire map if one value has the wrong type, reformats numbers and cannot distinguish an object
from a string containing JSON. VARIANT sorts the keys. Neither can search to an arbitrary depth.

This module decodes each document once, in an Arrow batch, and returns the values along the
requested *paths* as arrays of strings. Numeric parsing, validation and merging are left to Spark.
"""

import gc
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, compress, filterfalse, repeat
from operator import contains, is_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from courseloom.functions.json_text import decode, encode

# Pickle this module by value with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit the chunk size because decoded JSON uses many times more memory than the raw text.
_BYTES_AT_ONCE = 2**20

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
}

Pairs = Iterable[tuple[str | None, object]]
_PathResult = tuple[list, pa.RecordBatch]

TEXT = pa.string()


def record_type(*text_fields: str, **nested_fields: pa.DataType) -> pa.DataType:
    """Build the Arrow type for an object with known keys. Non-object values are read as null.

    A text field holds a string's content or the source text of a number or boolean, and is null
    otherwise. A record with a ``_kind`` field accepts any JSON value and may also include the
    metadata fields ``_text``, ``_json`` and, for objects, ``_size``.
    """
    return pa.struct({**dict.fromkeys(text_fields, TEXT), **nested_fields})


def entries(value: pa.DataType) -> pa.DataType:
    """Build the Arrow type for an object with dynamic keys, as a list of key-value entries.

    Entries are in document order. Non-object values are read as an empty list.
    """
    return pa.list_(record_type("key", value=value))


@dataclass(frozen=True)
class Step:
    """A path step that selects values from an object. Non-object values are skipped by default."""

    pick: Callable[[dict], Pairs]
    any_kind: bool = False
    key_name: str | None = None
    value_field: pa.Field | None = None

    def key_as(self, name: str) -> "Step":
        return replace(self, key_name=name)

    def value_as(self, name: str, data_type: pa.DataType) -> "Step":
        return replace(self, value_field=pa.field(name, data_type))

    def of_any_kind(self) -> "Step":
        """Return a step that also matches non-object values. Only valid at the end of a path."""
        return replace(self, any_kind=True)


Path = tuple[Step, ...]


def without_columns(path: Path) -> Path:
    """Return a path with the same selectors but no output columns."""
    return tuple(Step(step.pick) for step in path)


@dataclass(frozen=True)
class _KeySelector:
    keys: tuple[str, ...]

    def __call__(self, node: dict) -> Pairs:
        return [(key, node[key]) for key in self.keys if key in node]


def _owners(keys: tuple[str, ...], root: dict) -> Pairs:
    objects, stack = [], [root]
    while stack:
        objects.append(node := stack.pop())
        for child in reversed(node.values()):
            if type(child) is dict:
                stack.append(child)
    return zip(repeat(None), filterfalse(frozenset(keys).isdisjoint, objects))


def _find_outermost(wanted: str, root: dict) -> Pairs:
    stack = [(None, root)]
    while stack:
        key, node = stack.pop()
        if key == wanted:
            yield key, node
        elif type(node) is dict:
            stack += reversed(node.items())
        elif type(node) is list:
            stack += zip(repeat(None), reversed(node))


def _walk_breadth_first(root: dict) -> Pairs:
    depth, level = 1, [root]
    while level:
        keys = chain.from_iterable(
            n if type(n) is dict else repeat(None, len(n)) for n in level
        )
        values = list(
            chain.from_iterable(n.values() if type(n) is dict else n for n in level)
        )
        for (key, value_type), count in Counter(zip(keys, map(type, values))).items():
            yield key, {
                "depth": str(depth),
                "kind": JSON_TYPE_NAMES.get(value_type, "null"),
                "count": str(count),
            }
        depth, level = depth + 1, [
            value for value in values if type(value) in (dict, list)
        ]


def _iter_leaves(root: dict) -> Pairs:
    stack = [("", root)]
    while stack:
        pointer, node = stack.pop()
        if node and type(node) is dict:
            escaped_keys = [key.replace("~", "~0").replace("/", "~1") for key in node]
            stack += zip([f"{pointer}/{key}" for key in escaped_keys], node.values())
        elif node and type(node) is list:
            stack += [(f"{pointer}/{index}", item) for index, item in enumerate(node)]
        else:
            yield pointer, node


def _filter_children(keys: tuple[str, ...], text: str, parent: dict) -> Pairs:
    for key, child in parent.items():
        value = reduce(
            lambda node, k: node.get(k) if type(node) is dict else None, keys, child
        )
        if text_of(value) == text.encode():
            yield key, child


EACH = Step(dict.items)
EACH_NUMBERED = Step(
    lambda node: [pair for pair in node.items() if pair[0].isdecimal()]
)

# Yields the ``count`` of an object's descendants, grouped by key, ``kind`` and ``depth``.
DESCENDANTS = Step(_walk_breadth_first)

# Selects all nested scalars and empty containers, keyed by JSON Pointer (RFC 6901).
LEAVES = Step(_iter_leaves, any_kind=True)


def each_matching(*keys: str, text: str) -> Step:
    """Like ``EACH``, but select only objects whose value at the nested ``keys`` equals ``text``."""
    return Step(partial(_filter_children, keys, text))


def select_keys(*keys: str) -> Step:
    """Select the values of ``keys``, in the order given."""
    return Step(_KeySelector(keys))


def objects_with_keys(*keys: str) -> Step:
    """Select all objects containing any of ``keys``, in pre-order. Arrays are not traversed."""
    return Step(partial(_owners, keys))


def outermost(key: str) -> Step:
    """Select the values of ``key`` at any depth, traversing arrays but not the matched values."""
    return Step(partial(_find_outermost, key))


def decode_document(text: bytes | None) -> tuple[dict, str | None]:
    """Return ``(root, None)`` for a valid document, or ``({}, reason)`` for a rejected one."""
    if not text or not text.strip(b" \t\r\n"):
        return {}, "empty"
    try:
        root = decode(text.decode())
    except ValueError:
        return {}, "malformed"
    return (root, None) if type(root) is dict else ({}, "not_object")


def text_of(value: object) -> bytes | None:
    if type(value) is str:
        return value.encode(errors="replace")
    if type(value) is bool:
        return b"true" if value else b"false"
    return value if type(value) is bytes else None


_METADATA_EXTRACTORS = {
    "_kind": lambda value: JSON_TYPE_NAMES.get(type(value), "null"),
    "_text": lambda value: value,
    "_size": lambda value: str(len(value)) if type(value) is dict else None,
    "_json": lambda value: encode(value).encode(errors="backslashreplace"),
}


def _to_bool_array(flags: Iterable[bool]) -> np.ndarray:
    return np.frombuffer(bytes(flags), bool)


def _object_mask(values: list) -> np.ndarray:
    return _to_bool_array(map(is_, map(type, values), repeat(dict)))


def _sizes(nodes: list[dict]) -> np.ndarray:
    return np.fromiter(map(len, nodes), np.int64, len(nodes))


def _flatten_entries(nodes: list[dict]) -> tuple[list, list]:
    return list(chain.from_iterable(nodes)), list(
        chain.from_iterable(map(dict.values, nodes))
    )


def _to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    """Convert decoded JSON values to an Arrow array of the given type."""
    if data_type == TEXT:
        # Arrow validates UTF-8 much faster for a whole column than for each number separately.
        try:
            return pa.array(values, pa.binary()).cast(TEXT)
        except (TypeError, UnicodeError):
            return pa.array(map(text_of, values), TEXT)
    nodes = values.copy()
    non_object_mask = ~_object_mask(values)
    for index in np.flatnonzero(non_object_mask).tolist():
        nodes[index] = {}
    if pa.types.is_list(data_type):
        entry_fields = zip(_flatten_entries(nodes), data_type.value_type)
        columns = [_to_arrow_array(items, field.type) for items, field in entry_fields]
        pairs = pa.StructArray.from_arrays(columns, type=data_type.value_type)
        return pa.ListArray.from_arrays(np.append(0, _sizes(nodes).cumsum()), pairs)

    def extract_field(name: str) -> Iterator:
        extractor = _METADATA_EXTRACTORS.get(name)
        return (
            map(extractor, values) if extractor else map(dict.get, nodes, repeat(name))
        )

    columns = [
        _to_arrow_array(list(extract_field(field.name)), field.type)
        for field in data_type
    ]
    null_mask = None if "_kind" in data_type.names else pa.array(non_object_mask)
    return pa.StructArray.from_arrays(columns, type=data_type, mask=null_mask)


def _apply_selector(
    pick: Callable[[dict], Pairs], nodes: list[dict]
) -> tuple[np.ndarray, list, list]:
    """Apply a selector to all nodes and return the matches' parent indices, keys and values.

    The two common selectors (all entries, single key) have fast paths with no per-node Python call.
    """
    if pick is dict.items:
        return np.arange(len(nodes)).repeat(_sizes(nodes)), *_flatten_entries(nodes)
    if isinstance(pick, _KeySelector) and len(pick.keys) == 1:
        (key,) = pick.keys
        has_key = bytes(map(contains, nodes, repeat(key)))
        values = list(map(itemgetter(key), compress(nodes, has_key)))
        return np.flatnonzero(_to_bool_array(has_key)), [key] * len(values), values
    parent_indices, keys, values = [], [], []
    for index, node in enumerate(nodes):
        for key, value in pick(node):
            parent_indices.append(index)
            keys.append(key)
            values.append(value)
    return np.array(parent_indices, np.int64), keys, values


def _evaluate_path(path: Path, cache: dict[Path, _PathResult]) -> _PathResult:
    """Return a path's matched values and output columns, caching shared path prefixes."""
    if path not in cache:
        step, (nodes, batch) = path[-1], _evaluate_path(path[:-1], cache)
        parent_indices, keys, values = _apply_selector(step.pick, nodes)
        if not step.any_kind and not (is_object := _object_mask(values)).all():
            keys, values = (
                list(compress(items, is_object.tobytes())) for items in (keys, values)
            )
            parent_indices = parent_indices[is_object]
        batch = batch.take(parent_indices)
        if step.key_name:
            batch = batch.append_column(step.key_name, _to_arrow_array(keys, TEXT))
        if step.value_field:
            batch = batch.append_column(
                step.value_field, _to_arrow_array(values, step.value_field.type)
            )
        cache[path] = values, batch
    return cache[path]


def _read(texts: list[bytes | None], paths: dict[str, Path]) -> pa.Array:
    decoded = [decode_document(text) for text in texts]
    rejection = pa.array([reason for _, reason in decoded], TEXT)
    root_result = [root for root, _ in decoded], pa.record_batch(
        {"_text_no": np.arange(len(texts))}
    )
    cache = {(): root_result}
    columns = {"rejection": rejection}
    for name, path in paths.items():
        _, batch = _evaluate_path(path, cache)
        offsets = np.searchsorted(batch["_text_no"], np.arange(len(texts) + 1))
        matches = batch.drop_columns("_text_no").to_struct_array()
        columns[name] = pa.ListArray.from_arrays(
            offsets, matches, mask=rejection.is_valid()
        )
    return pa.record_batch(columns).to_struct_array()


def _in_groups(batches: Iterable[pa.Array]) -> Iterator[list[bytes | None]]:
    """Yield documents in order, in chunks of about 1 MiB regardless of the input batch size."""
    chunk, chunk_bytes = [], 0
    for text in chain.from_iterable(batches):
        chunk.append(text.as_py())
        chunk_bytes += sys.getsizeof(chunk[-1])
        if chunk_bytes >= _BYTES_AT_ONCE:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def read_json(text: Column, **paths: Path) -> Column:
    """Parse a JSON column into a struct of ``rejection`` and one array of matches per path.

    Each element holds the keys and values aliased by the path's steps. Input that is not exactly
    one JSON object with unique keys is rejected as ``empty``, ``not_object`` (valid JSON of another
    type) or ``malformed``, and its arrays are null.
    """

    @arrow_udf(from_arrow_type(_read([], paths).type))
    def decode_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _in_groups(batches):
            # Decoded JSON has no reference cycles, and cyclic GC takes a seventh of the runtime.
            gc.disable()
            try:
                result = _read(texts, paths)
            finally:
                gc.enable()
            yield result

    return decode_json(text.cast("binary"))
