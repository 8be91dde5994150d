"""Word normalization, benchmark windows, and an automaton that finds candidate window matches.

A *window* is 13 consecutive words of a benchmark text, or the whole text if it is shorter. Windows
overlap, so an automaton over all of them would be 13 times the size of the benchmark. Instead, the
automaton indexes 5-word *n-grams* at a stride of 9 words, so that every window contains one. Each
word is encoded as a single symbol.

The words of multiple texts are stored in one flat array, and ``offsets`` mark where each text starts.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from courseloom.llm.tasks import sizes_to_offsets, concat_ranges, split_words

SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["first_word", "n_words", "start", "end"], pa.int64()))
)

# Words are runs of digits, letters and non-ASCII characters. Only A-Z are lowercased.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

_NGRAM_WORDS = 5


class WordRanges(NamedTuple):
    """Word ranges as parallel arrays of text index (``owners``), start position and length."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts into normalized words, returning a flat word array and per-text offsets."""
    normalized = [text.translate(_NORMALIZATION_TABLE) for text in texts.to_pylist()]
    word_lists = split_words(pa.array(normalized, pa.binary()).view(pa.string()))
    return word_lists.flatten(), word_lists.offsets.to_numpy()


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values, as two rows."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def build_match_spans(text: bytes, match_mask: np.ndarray) -> list[dict]:
    """Return a span for each run of matched words, with code point offsets into the original text."""
    byte_starts, byte_ends = _find_true_runs(
        np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8) != 0x20
    )
    char_offsets = sizes_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    starts, stops = _find_true_runs(match_mask)
    columns = (
        starts,
        stops - starts,
        char_offsets[byte_starts[starts]],
        char_offsets[byte_ends[stops - 1]],
    )
    return pa.StructArray.from_arrays(columns, type=SPANS_TYPE.value_type).to_pylist()


def build_windows(offsets: np.ndarray, window_words: int) -> WordRanges:
    """Return all sliding windows over the benchmark texts."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - window_words + 1, lengths > 0)
    return WordRanges(
        np.arange(len(counts), dtype=np.int32).repeat(counts),
        concat_ranges(offsets[:-1], counts).astype(np.int32),
        np.minimum(lengths, window_words).repeat(counts),
    )


def iter_ngrams(symbols: str, offsets: np.ndarray, window_words: int) -> Iterator[str]:
    """Yield the benchmark n-grams to index. A text shorter than a window is a single n-gram."""
    ngram_words = min(_NGRAM_WORDS, window_words)
    for start, stop in pairwise(offsets.tolist()):
        size = ngram_words if stop - start >= window_words else max(stop - start, 1)
        for ngram_start in range(
            start, stop - size + 1, window_words - ngram_words + 1
        ):
            yield symbols[ngram_start : ngram_start + size]


class NgramAutomaton:
    """An Aho-Corasick automaton over benchmark n-grams."""

    def __init__(self, ngrams: Iterable[str], window_words: int):
        self._window = window_words
        self._piece = min(_NGRAM_WORDS, window_words)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for ngram in ngrams:
            self._automaton.add_word(ngram)
        self._automaton.make_automaton()

    def candidates(self, symbols: str, offsets: np.ndarray) -> WordRanges:
        """Return candidate windows: word ranges that equal or contain an indexed n-gram."""
        matches = self._automaton.iter(symbols) if len(self._automaton) else ()
        match_ends, sizes = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        match_starts = match_ends - sizes + 1
        window_starts = match_starts[sizes == self._piece, None] - np.arange(
            self._window - self._piece + 1
        )
        window_starts = np.unique(window_starts.clip(0))
        starts = np.append(match_starts, window_starts)
        sizes = np.append(sizes, np.full(len(window_starts), self._window))
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + sizes <= offsets[text_indices + 1]
        return WordRanges(text_indices[in_bounds], starts[in_bounds], sizes[in_bounds])
