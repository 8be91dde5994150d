"""Detect benchmark questions and answers in documents using a single Aho-Corasick automaton.

Each document is normalized and scanned once. Only the windows around an n-gram match are compared
word by word against the benchmark, which each worker caches as an array of word ids. Matched words
are then mapped back to their offsets in the original text. Matching requires no shuffle, unless
the benchmark is too large to broadcast, in which case it falls back to a join.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from courseloom.llm.benchmark_windows import (
    SPANS_TYPE,
    NgramAutomaton,
    iter_ngrams,
    build_match_spans,
    build_windows,
    words_of,
)
from courseloom.llm.corpus import ensure_parallelism, text_or_empty
from courseloom.llm.tasks import cache_per_worker, concat_ranges, iter_text_slices
from courseloom.llm.window_join import join_windows

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Word ids start at 1. The automaton reads them modulo the alphabet size, and no indexed n-gram contains 0.
_UNKNOWN_WORD_ID = 0
_ALPHABET_SIZE = 97

_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "items": pa.list_(pa.string()), "spans": SPANS_TYPE}
)


def _encode_symbols(word_ids: np.ndarray) -> str:
    symbols = np.where(
        word_ids == _UNKNOWN_WORD_ID, _UNKNOWN_WORD_ID, word_ids % _ALPHABET_SIZE + 1
    )
    return symbols.astype(np.uint8).tobytes().decode("ascii")


class _Stretches:
    """Ranges over an array of word ids, defined by their start positions and lengths."""

    def __init__(self, word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.numbers = word_ids
        self.starts = starts
        self.sizes = sizes

    def __getitem__(self, index: np.ndarray) -> "_Stretches":
        return _Stretches(self.numbers, self.starts[index], self.sizes[index])

    def hashes(self, seed: int) -> np.ndarray:
        multipliers = np.random.RandomState(seed).randint(
            2**63, size=self.sizes.max(initial=0)
        )
        hashes = np.zeros(len(self.starts), np.int64)
        for position, multiplier in enumerate(multipliers):
            hashes += self._word(position) * multiplier
        return hashes

    def equal(self, other: "_Stretches") -> np.ndarray:
        is_equal = self.sizes == other.sizes
        for position in range(self.sizes.max(initial=0)):
            is_equal &= self._word(position) == other._word(position)
        return is_equal

    def _word(self, position: int) -> np.ndarray:
        return self.numbers.take(self.starts + position, mode="clip") * (
            position < self.sizes
        )


class _ContaminationScanner:
    """Scan texts using the benchmark's n-gram automaton, vocabulary and window-to-items index."""

    def __init__(self, benchmark: pa.Table, window_words: int):
        items, texts = (
            column.combine_chunks() for column in benchmark.sort_by("item").columns
        )
        words, offsets = words_of(texts)
        words = words.dictionary_encode()
        items = items.dictionary_encode()
        self._vocabulary = words.dictionary
        self._item_ids = items.dictionary

        text_indices, starts, sizes = build_windows(offsets, window_words)
        windows = _Stretches(words.indices.to_numpy() + 1, starts, sizes)
        self._file_windows(windows, items.indices.to_numpy()[text_indices])
        ngrams = iter_ngrams(_encode_symbols(windows.numbers), offsets, window_words)
        self._automaton = NgramAutomaton(ngrams, window_words)

    def scan(self, texts: pa.Array) -> pa.Array:
        words, offsets = words_of(texts)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        text_indices, starts, sizes = self._automaton.candidates(
            _encode_symbols(word_ids), offsets
        )
        candidates = _Stretches(word_ids, starts, sizes)
        window_indices = np.searchsorted(
            self._hashes[:-1], candidates.hashes(self._seed)
        )
        is_match = candidates.equal(self._windows[window_indices])

        match_mask = np.zeros(len(word_ids), bool)
        matches = candidates[is_match]
        match_mask[concat_ranges(matches.starts, matches.sizes)] = True
        spans = [[] for _ in range(len(texts))]
        for i in np.unique(text_indices[is_match]):
            spans[i] = build_match_spans(
                texts[i].as_py(), match_mask[offsets[i] : offsets[i + 1]]
            )
        items = self._items_of(
            len(texts), text_indices[is_match], window_indices[is_match]
        )
        columns = np.diff(offsets).astype(np.int64), items, pa.array(spans, SPANS_TYPE)
        return pa.StructArray.from_arrays(columns, type=_SCAN_RESULT_TYPE)

    def _file_windows(self, windows: _Stretches, items: np.ndarray) -> None:
        """Index the distinct windows and their items by hash, reseeding until there are no collisions."""
        for self._seed in count():
            hashes = windows.hashes(self._seed)
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            duplicates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
            if windows[order[duplicates]].equal(windows[order[duplicates - 1]]).all():
                break
        self._hashes, self._windows = (
            np.delete(hashes, duplicates),
            windows[np.delete(order, duplicates)],
        )
        same_item_duplicates = duplicates[
            items[order[duplicates]] == items[order[duplicates - 1]]
        ]
        self._items = np.delete(items[order], same_item_duplicates)
        item_starts = np.searchsorted(
            np.delete(hashes, same_item_duplicates), self._hashes
        )
        self._item_offsets = np.append(item_starts, len(self._items)).astype(np.int32)

    def _items_of(
        self, n_texts: int, text_indices: np.ndarray, window_indices: np.ndarray
    ) -> pa.Array:
        """Return the sorted, distinct item ids of the windows matched in each text."""
        text_indices, window_indices = np.divmod(
            np.unique(text_indices << 32 | window_indices), 2**32
        )
        starts = self._item_offsets[window_indices]
        counts = self._item_offsets[window_indices + 1] - starts
        packed_pairs = (
            text_indices.repeat(counts) << 32
            | self._items[concat_ranges(starts, counts)]
        )
        text_indices, item_indices = np.divmod(np.unique(packed_pairs), 2**32)
        offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))
        return pa.ListArray.from_arrays(offsets, self._item_ids.take(item_indices))


def _extract_benchmark_texts(benchmark: DataFrame, fields: Sequence[str]) -> DataFrame:
    item = coalesce(col("item_id").cast("string"), lit("")).alias("item")
    text = explode(array(*[col(field).cast("binary") for field in fields])).alias(
        "text"
    )
    return benchmark.select(item, text).dropna().distinct()


def _scan_with_broadcast(
    documents: DataFrame, benchmark_texts: DataFrame, window_words: int
) -> DataFrame:
    get_scanner = cache_per_worker(
        documents.sparkSession,
        _ContaminationScanner,
        benchmark_texts.toArrow(),
        window_words,
    )

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def find_windows(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(get_scanner().scan, iter_text_slices(texts))))

    scan_result = find_windows(text_or_empty().cast("binary")).alias("found")
    return (
        ensure_parallelism(documents)
        .select(struct("*").alias("row"), scan_result)
        .select("row", "found.*")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    most_bytes: int = 2**25,
    most_pieces: int = 2**22,
) -> DataFrame:
    """Return each input ``row`` with ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated``.

    ``benchmark`` has an ``item_id`` and the text columns named in ``fields``, such as question and
    answer. A word matches if it is part of an occurrence of a benchmark window, and ``n_hit`` counts
    these words. A document is contaminated if at least one word, and at least ``percent`` percent of
    its words, match. ``items`` holds the sorted, distinct ids of the matched benchmark items as
    strings, with a null id as the empty string. ``spans`` holds the runs of matched words as
    ``[start, end)`` code point offsets.

    Null text in either table has no words, and each row is evaluated independently. Long texts are
    not split, so each must fit in a task's memory. Empty input returns no rows, and an empty
    benchmark matches nothing.

    A benchmark of up to ``most_bytes`` is broadcast and uses about twenty times its size in memory
    per worker. For a larger one, only the automaton's n-grams are broadcast, up to ``most_pieces``
    per scan, and their matches are joined to the benchmark windows. These limits affect
    performance but never the result.
    """
    benchmark_texts = _extract_benchmark_texts(benchmark, fields)
    (size_bytes,) = benchmark_texts.agg(
        F.sum(octet_length("item") + octet_length("text"))
    ).first()
    if (size_bytes or 0) <= most_bytes:
        results = _scan_with_broadcast(documents, benchmark_texts, window_words)
    else:
        results = join_windows(documents, benchmark_texts, window_words, most_pieces)
    n_hit = aggregate("spans.n_words", lit(0).cast("bigint"), lambda acc, n: acc + n)
    contaminated = (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
    return results.withColumns({"n_hit": n_hit, "contaminated": contaminated})


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, keeping the original columns."""
    results = find_contamination(documents, benchmark, **kwargs)
    return results.where(~col("contaminated")).select("row.*")
