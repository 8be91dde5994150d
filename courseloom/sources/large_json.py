"""Read a JSON file of any size in parallel, with each task holding one block at a time.

A task that starts mid-file cannot know its nesting depth or whether it is inside a string. The
first pass therefore summarizes each block for both cases (starting inside or outside a string), and
prefix sums over the summaries give the actual nesting state at the start of each block. The second
pass splits the file at the commas of its top two levels. Each *chunk* belongs to the block it
starts in and is wrapped in its enclosing brackets, making it a small document with one programme.
"""

import json
import math
import re
import sys
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from courseloom.sources import filesystem
from courseloom.sources.json_structure import StructuralIndex, NestingState, is_escaped
from courseloom.sources.task_files import open_file

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CHUNK_BYTES = 128 * 2**20

_SMALLEST_BLOCK = 2**16
_LARGEST_BLOCK = 16 * 2**20
_BYTES_PER_TASK = 128 * 2**20
_READ_AHEAD_BYTES = 2**16
_EXCERPT_BYTES = 1000

_STRING_PATTERN = rb'"(?:[^"\\]++|\\.)*+"'
_FIRST_KEYS_PATTERN = re.compile(
    rb"\s*\{\s*(%b)\s*:\s*(?:\{\s*(%b))?" % (_STRING_PATTERN, _STRING_PATTERN),
    re.DOTALL,
)

# Chunk prefix and suffix, keyed by the number of open (objects, arrays) at the split point.
_BRACKETS = {
    (1, 0): (b"{", b"}"),
    (2, 0): (b"{KEY:{", b"}}"),
    (1, 1): (b"{KEY:[", b"]}"),
}

# A block's change in nesting state, plus the depth and position of its last minimum-depth comma.
_SUMMARIES_TYPE = pa.list_(
    pa.struct(dict.fromkeys([*NestingState._fields, "depth", "comma"], pa.int64()))
)
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_seq": pa.int64(),
        "academic_year": pa.int32(),
        "file_name": pa.string(),
        "section_start": pa.int64(),
        "section_key": pa.string(),
        "programme_key": pa.string(),
        "refusal": pa.string(),
        "doc": pa.binary(),
    }
)


class _SplitPoint(NamedTuple):
    """A comma and its open (objects, arrays) counts. ``inside`` is None at either end of the file."""

    position: int
    inside: tuple[int, int] | None = None


def _summarize_block(uri: str, offset: int, size: int) -> list[tuple]:
    """Summarize the block twice: assuming it starts outside a string, then inside one."""
    with open_file(uri) as file:
        index = StructuralIndex(
            file.read_at(size, offset), offset, is_escaped(file, offset)
        )
    summaries = []
    for in_string in (0, 1):
        commas, end_state = index.follow(NestingState(in_string))
        depths = commas.objects + commas.arrays
        shallowest_comma = (None, None)
        if len(depths):
            shallowest_comma = depths.min(), commas.down_to(depths.min()).positions[-1]
        summaries.append((*end_state, *shallowest_comma))
    return summaries


def _read_split_points(
    file: pa.NativeFile, block: dict, most_bytes: int
) -> tuple[list[_SplitPoint], bytes]:
    """Return the block's split points and bytes, reading ahead to complete its last chunk.

    Read-ahead stops early if that chunk exceeds ``most_bytes``.
    """
    offset = block["offset"]
    block_end = block["offset"] + block["size"]
    size = block["size"]
    state = NestingState(*(block[field] for field in NestingState._fields))
    split_points, buffers = [] if offset else [_SplitPoint(-1)], []
    while offset < file.size():
        buffers.append(file.read_at(size, offset))
        commas, state = StructuralIndex(
            buffers[-1], offset, is_escaped(file, offset)
        ).follow(state)
        outer_commas = zip(*(column.tolist() for column in commas.down_to(2)))
        split_points += [
            _SplitPoint(position, (objects, arrays))
            for position, objects, arrays in outer_commas
        ]
        offset += len(buffers[-1])
        if (
            not split_points
            or not offset - most_bytes - 1 <= split_points[-1].position < block_end
        ):
            break
        size = min(_READ_AHEAD_BYTES + offset - block_end, _LARGEST_BLOCK)
    num_chunks = sum(point.position < block_end for point in split_points)
    return [*split_points, _SplitPoint(offset)][: num_chunks + 1], b"".join(buffers)


def _read_section_key(file: pa.NativeFile, start: int, most_bytes: int) -> bytes:
    """Return the first JSON string at or after the section start, as raw bytes with its quotes."""
    size = _EXCERPT_BYTES
    while not (
        match := re.match(
            rb'[^"]*+(%b)' % _STRING_PATTERN, file.read_at(size, start), re.DOTALL
        )
    ):
        if size > min(most_bytes, file.size() - start):
            return b'""'
        size *= 4
    return match[1]


def _wrap_chunk(
    body: bytes, left: _SplitPoint, right: _SplitPoint, section_key: bytes
) -> bytes:
    """Wrap a chunk as a standalone document. Stray commas are kept so invalid JSON stays invalid."""
    prefix = suffix = b""
    if left.inside:
        prefix = _BRACKETS.get(left.inside, (b",", b","))[0].replace(
            b"KEY", section_key
        )
        prefix += b"," * (body.lstrip()[:1] in b"}]")
    if right.inside:
        suffix = b"," * (body.rstrip()[-1:] in b"{[")
        suffix += _BRACKETS.get(right.inside, (b",", b","))[1]
    return prefix + body + suffix


def _decode_key(key: bytes | None) -> bytes | None:
    try:
        return key and json.loads(key.decode()).encode(errors="replace")
    except ValueError:
        return None


def _iter_chunks(file: pa.NativeFile, block: dict, most_bytes: int) -> Iterator[dict]:
    split_points, content = _read_split_points(file, block, most_bytes)
    section_start = block["section_start"]
    section_key = None
    for left, right in pairwise(split_points):
        start = left.position + 1
        body = content[start - block["offset"] : right.position - block["offset"]]
        if left.inside is None or sum(left.inside) == 1:
            section_start = start
        elif section_key is None:
            section_key = _read_section_key(file, section_start, most_bytes)

        doc = _wrap_chunk(body, left, right, section_key or b'""')
        rejection_reason = None
        if start == 0 and body.lstrip().startswith(b"["):
            doc = body[:_EXCERPT_BYTES]
            rejection_reason = "not_object"
        elif len(body) > most_bytes:
            doc = doc[: min(_EXCERPT_BYTES, most_bytes)]
            rejection_reason = "too_large"
        key_match = _FIRST_KEYS_PATTERN.match(doc)
        section_key, programme_key = key_match.groups() if key_match else (None, None)
        yield block | {
            "doc_seq": start,
            "section_start": section_start,
            "section_key": _decode_key(section_key),
            "programme_key": _decode_key(programme_key),
            "refusal": rejection_reason,
            "doc": doc,
        }


def _read_blocks(
    batches: Iterator[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        with open_file(block["uri"]) as file:
            yield pa.RecordBatch.from_pylist(
                list(_iter_chunks(file, block, most_bytes)), _CHUNK_SCHEMA
            )


def _with_nesting_state(blocks: DataFrame) -> DataFrame:
    """Add each block's initial nesting state and the start offset of its enclosing section.

    The window aggregates run over one small row per block, about 65,000 rows per terabyte.
    """

    @arrow_udf(from_arrow_type(_SUMMARIES_TYPE))
    def summarize(uris: pa.Array, offsets: pa.Array, sizes: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (uris, offsets, sizes))
        return pa.array(list(map(_summarize_block, *columns)), _SUMMARIES_TYPE)

    def aggregate_preceding(agg_expr: Column) -> Column:
        file_window = Window.partitionBy("academic_year").orderBy("offset")
        return coalesce(
            agg_expr.over(file_window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    is_section_boundary = expr("objects + arrays + own.depth = 1")
    return (
        blocks.withColumn("summaries", summarize("uri", "offset", "size"))
        .withColumn(
            "in_string", aggregate_preceding(expr("sum(summaries[0].in_string)")) % 2
        )
        .withColumn("own", expr("summaries[int(in_string)]"))
        .withColumns(
            {
                field: aggregate_preceding(F.sum(f"own.{field}"))
                for field in ("objects", "arrays")
            }
        )
        .withColumn("next_section", when(is_section_boundary, col("own.comma") + 1))
        .withColumn("section_start", aggregate_preceding(F.max("next_section")))
        .drop("summaries", "own", "next_section")
    )


def read_json_chunks(
    spark: SparkSession,
    files: Mapping[int, str],
    block_bytes: int | None = None,
    most_piece_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Read each academic year's file as chunks. The result does not depend on ``block_bytes``.

    Each chunk is a document whose ``doc_seq`` is its byte offset in the file. It also has its
    section's ``section_start`` and ``section_key``, and its own ``programme_key``. A file is valid
    if and only if all its chunks are valid and both kinds of key are unique among their siblings.

    A chunk larger than ``most_piece_bytes``, such as everything after a missing bracket, is not
    loaded in full. It is returned as an excerpt with ``refusal`` set to ``too_large``. If the file
    is a top-level array, its first chunk is likewise returned as an excerpt, with ``not_object``.
    """
    sizes = {year: filesystem.file_bytes(spark, path) for year, path in files.items()}
    total_bytes = sum(sizes.values())
    cores = spark.sparkContext.defaultParallelism
    block_bytes = block_bytes or min(
        max(total_bytes // (4 * cores), _SMALLEST_BLOCK), _LARGEST_BLOCK
    )
    listing = {
        "academic_year": pa.array(list(files), pa.int32()),
        "uri": pa.array(
            [filesystem.get_qualified_uri(spark, path) for path in files.values()],
            pa.string(),
        ),
        "file_name": pa.array(
            [path.rpartition("/")[2] for path in files.values()], pa.string()
        ),
        "size": pa.array(list(sizes.values()), pa.int64()),
    }

    def rebalance(blocks: DataFrame) -> DataFrame:
        # Use a multiple of the core count: tasks take equally long, so a partial wave leaves cores idle.
        return blocks.repartition(
            cores * max(math.ceil(total_bytes / cores / _BYTES_PER_TASK), 1)
        )

    offset = explode(expr(f"sequence(0L, greatest(size - 1, 0), {block_bytes:d})"))
    blocks = spark.createDataFrame(pa.table(listing)).withColumn("offset", offset)
    blocks = blocks.withColumn(
        "size", least(col("size") - col("offset"), lit(block_bytes))
    )
    read_blocks = partial(_read_blocks, most_bytes=most_piece_bytes)
    chunks = rebalance(_with_nesting_state(rebalance(blocks))).mapInArrow(
        read_blocks, from_arrow_schema(_CHUNK_SCHEMA)
    )
    return chunks.withColumn("doc", col("doc").cast("string"))
