"""Flat summary reports of operator output, with digests in place of long texts and lists.

Use these to compare two runs, or two copies of a corpus, without transferring the texts.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from courseloom.llm.chat_formatting import format_conversations
from courseloom.llm.chat_template import parse_chatml, unescape
from courseloom.llm.corpus import normalize_whitespace
from courseloom.llm.periodic_runs import find_runs
from courseloom.llm.prefix_trie import PrefixTrie

_ROW_BATCH_SIZE = 1000
_ID_BITS_PER_CHUNK = 12

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)
_END_DIGEST_SCHEMA = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROW_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _summarize_example(example: dict) -> dict:
    text = example["text"]
    turns = parse_chatml(example["text"])
    transcript = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
    loss_spans = filter(itemgetter("loss"), example["spans"])
    loss_text = "".join(
        unescape(text[span["text_start"] : span["text_end"]]) for span in loss_spans
    )
    return {
        "conv_id": example["conv_id"],
        "n_turns": len(turns),
        "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        "formatted_chars": len(text),
        "rewrites_history": example["rewrites_history"],
    }


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format each conversation as ChatML, then parse it back and summarize the result.

    Both the turns and the loss text come from the formatted text, the latter via the loss mask.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        examples = (row.as_py() for batch in batches for row in batch.to_struct_array())
        return _to_record_batches(
            map(_summarize_example, examples), _CHAT_DIGEST_SCHEMA
        )

    formatted = format_conversations(conversations)
    return formatted.mapInArrow(
        summarize_batches, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node(node: bytes, chunks: Iterable[dict]) -> dict:
        hasher = hashlib.sha256()
        for index, chunk in enumerate(chunks):
            hasher.update(f"{',' if index else ''}{chunk['ids']}".encode())
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    return _to_record_batches(
        (hash_node(*group) for group in groupby(chunks, itemgetter("node"))),
        _END_DIGEST_SCHEMA,
    )


def _compute_end_digests(ends: DataFrame) -> DataFrame:
    """Hash each node's ids. Chunks are sorted and serialized in parallel; only hashing is sequential."""
    chunk_id = shiftright("conv_id", _ID_BITS_PER_CHUNK).alias("piece")
    ids = array_join(sort_array(collect_list("conv_id")), ",").alias("ids")
    chunks = ends.dropna().groupBy("node", chunk_id).agg(ids)
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    return sorted_chunks.mapInArrow(_hash_chunks, from_arrow_schema(_END_DIGEST_SCHEMA))


def summarize_shared_prefixes(
    conversations: DataFrame, all_conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per :class:`PrefixTrie` node, keyed by its smallest ``conv_id`` and its depth.

    Each UTF-8 byte counts as one token. ``ends_sha256`` is the digest of the sorted, comma-separated
    ids of the conversations that end at the node.
    """
    trie = PrefixTrie(conversations, all_conv_ids)
    return (
        trie.nodes()
        .join(_compute_end_digests(trie.ends()), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            col("saved").alias("saved_tokens"),
            coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
        )
    )


def summarize_repetitions(documents: DataFrame) -> DataFrame:
    """Return each document's number of periodic runs and the run with the most repeats.

    Ties are broken by start and then period. ``runs_sha256`` is the digest of the runs, one per
    line, and ``collapsed_sha256`` is the digest of the remaining words joined by single spaces.
    """

    def pick_most_repeated(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", run.start, run.length, run.period), lit("\n"))

    most_repeated = aggregate("runs", get("runs", 0), pick_most_repeated)
    return (
        find_runs(documents)
        .withColumn("longest", most_repeated)
        .select(
            "doc_id",
            size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            sha2(trim(normalize_whitespace()), 256).alias("collapsed_sha256"),
        )
    )
