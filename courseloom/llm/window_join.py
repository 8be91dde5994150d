"""Match documents against the word windows of a benchmark too large to fit in worker memory.

Workers receive only an automaton of the benchmark's n-grams, whose symbols are word hashes, while
the windows stay in a table. Candidate ranges around the automaton's matches are joined to that
table on their words, so the result is exact, and a text with no n-gram match adds no rows to the
join.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from courseloom.llm.benchmark_windows import (
    SPANS_TYPE,
    NgramAutomaton,
    WordRanges,
    iter_ngrams,
    build_match_spans,
    build_windows,
    words_of,
)
from courseloom.llm.corpus import ensure_parallelism, text_or_empty
from courseloom.llm.tasks import (
    iter_batch_ranges,
    sizes_to_offsets,
    cache_per_worker,
    concat_ranges,
    iter_text_slices,
)
from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.operators.multisets import union_all
from courseloom.operators.numbering import add_row_numbers
from courseloom.workspace import materialize

_ALPHABET_SIZE = 127
_WORD_BATCH_SIZE = 2**19

_COVERAGE_TYPE = pa.struct({"n_words": pa.int64(), "spans": SPANS_TYPE})


def _encode_symbols(words: pa.Array) -> str:
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    symbols = (
        np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.int64) % _ALPHABET_SIZE
        + 1
    )
    return (
        symbols.astype(np.uint8)[encoded.indices.to_numpy()].tobytes().decode("ascii")
    )


def _extract_word_ranges(
    texts: DataFrame, select_ranges: Callable[[pa.Array, np.ndarray], WordRanges]
) -> DataFrame:
    """Return ``name``, ``first``, ``size`` and ``words`` for each selected range of each ``text``."""

    def extract_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["name"]
            for text_slice in iter_text_slices(batch["text"]):
                words, offsets = words_of(text_slice)
                ranges = select_ranges(words, offsets)
                for low, high in iter_batch_ranges(ranges.sizes, _WORD_BATCH_SIZE):
                    text_indices, starts, sizes = (
                        field[low:high].astype(np.int64) for field in ranges
                    )
                    range_words = words.take(concat_ranges(starts, sizes))
                    joined = pc.binary_join(
                        pa.ListArray.from_arrays(sizes_to_offsets(sizes), range_words),
                        " ",
                    )
                    columns = [
                        names.take(text_indices),
                        starts - offsets[text_indices],
                        sizes,
                        joined,
                    ]
                    yield pa.record_batch(columns, ["name", "first", "size", "words"])
                names = names[len(text_slice) :]

    return texts.mapInArrow(
        extract_ranges, "name string, first bigint, size bigint, words string"
    )


def _build_numbered_ngrams(items: DataFrame, window_words: int) -> DataFrame:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, offsets in map(words_of, iter_text_slices(batch["text"])):
                ngrams = iter_ngrams(_encode_symbols(words), offsets, window_words)
                yield pa.record_batch({"piece": pa.array(ngrams, pa.string())})

    ngrams = materialize(
        items.mapInArrow(extract_ngrams, "piece string").distinct(), "pieces"
    )
    return materialize(
        add_row_numbers(ngrams, [col("piece")], "number", start=0), "numbered"
    )


def _automaton(pieces: pa.Table, window_words: int) -> NgramAutomaton:
    return NgramAutomaton((ngram.as_py() for ngram in pieces["piece"]), window_words)


def _find_matching_windows(
    texts: DataFrame, pieces: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return the word ranges that contain an n-gram from ``pieces`` and match a benchmark window."""
    get_automaton = cache_per_worker(
        texts.sparkSession, _automaton, pieces.toArrow(), window_words
    )

    def find_candidates(words: pa.Array, offsets: np.ndarray) -> WordRanges:
        return get_automaton().candidates(_encode_symbols(words), offsets)

    distinct_windows = aggregate_for_skew_join(windows, ["words"], n_items=count("*"))
    return materialize(
        _extract_word_ranges(texts, find_candidates).join(
            distinct_windows, "words", "semi"
        ),
        "occurrences",
    )


def _compute_coverage(text: Column, match_ranges: Column) -> Column:
    """Return a text's ``n_words`` and the ``spans`` covered by its ``match_ranges``, if any."""

    def compute_slice_coverage(texts: pa.Array, ranges: pa.ListArray) -> pa.Array:
        word_counts = np.diff(words_of(texts)[1]).astype(np.int64)
        spans = [[] for _ in word_counts]
        for row in np.flatnonzero(ranges.is_valid()):
            starts, sizes = (field.to_numpy() for field in ranges[row].values.flatten())
            match_mask = np.zeros(word_counts[row], bool)
            match_mask[concat_ranges(starts, sizes)] = True
            spans[row] = build_match_spans(texts[row].as_py(), match_mask)
        return pa.StructArray.from_arrays(
            [word_counts, pa.array(spans, SPANS_TYPE)], type=_COVERAGE_TYPE
        )

    @arrow_udf(from_arrow_type(_COVERAGE_TYPE))
    def map_to_original(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        results = []
        for text_slice in iter_text_slices(texts):
            results.append(
                compute_slice_coverage(text_slice, ranges[: len(text_slice)])
            )
            ranges = ranges[len(text_slice) :]
        return pa.concat_arrays(results)

    return map_to_original(text, match_ranges)


def join_windows(
    documents: DataFrame, items: DataFrame, window_words: int, max_ngrams: int
) -> DataFrame:
    """Return each document as ``row``, with ``n_words`` and the matched ``items`` and ``spans``.

    ``items`` has an ``item`` column and a binary ``text`` column. Each automaton holds at most
    ``max_ngrams`` n-grams; every additional automaton costs another scan of the documents, but
    does not copy them.
    """
    items = materialize(items.select(col("item").alias("name"), "text"), "items")
    windows = _extract_word_ranges(
        items, lambda _, offsets: build_windows(offsets, window_words)
    )
    windows = materialize(
        windows.selectExpr("words", "name AS item").distinct(), "windows"
    )
    ngrams = _build_numbered_ngrams(items, window_words)
    ngram_shards = [
        ngrams.where(col("number").between(start, start + max_ngrams - 1)).select(
            "piece"
        )
        for start in range(0, max(ngrams.count(), 1), max_ngrams)
    ]

    # Key matches by text hash rather than by row, so duplicate texts are aggregated only once.
    documents = ensure_parallelism(documents)
    text = text_or_empty().cast("binary")
    text_hash = sha2(text, 256).alias("name")
    texts = documents.select(text_hash, text.alias("text"))
    matches = union_all(
        _find_matching_windows(texts, shard, windows, window_words)
        for shard in ngram_shards
    )
    ranges_by_text = matches.groupBy("name").agg(
        collect_set(struct("first", "size")).alias("places")
    )
    item_matches = matches.select("name", "words").distinct().join(windows, "words")
    items_by_text = item_matches.groupBy("name").agg(
        sort_array(collect_set("item")).alias("items")
    )
    matches_by_text = materialize(
        ranges_by_text.join(items_by_text, "name"), "findings"
    )

    joined = documents.select(struct("*").alias("row"), text_hash).join(
        matches_by_text, "name", "left"
    )
    row_text = coalesce("row.text", lit("")).cast("binary")
    return joined.withColumn(
        "measures", _compute_coverage(row_text, col("places"))
    ).select(
        "row",
        "measures.n_words",
        coalesce("items", array()).alias("items"),
        "measures.spans",
    )
