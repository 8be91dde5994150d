"""Detect and collapse consecutive repetitions of a word sequence in a text.

A *run* is a maximal periodic range of words, described by its smallest period. Periods are searched
one scale at a time: those in ``[s, 2s)``, for ``s`` = 1, 2, 4 and so on.

1. Every second block of ``s`` words is matched against the window that follows it, using an exact
   convolution. A run of four periods is long enough to contain such a block and its next occurrence.
2. Each matching block is doubled, once to each side, and matched again. It now spans a full period,
   so only its nearest occurrence can give the period: one seed per block, even in "a a a ...".
3. Adjacent seeds with the same period are merged, then extended word by word at both ends.

A text of ``n`` words takes ``O(n log^2 n)`` time in the worst case. The search needs no shuffle.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from courseloom.llm import ntt
from courseloom.llm.corpus import ensure_parallelism, text_or_empty
from courseloom.llm.tasks import (
    sizes_to_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)

MIN_REPEATS = 4
MIN_WORDS = 6

# Sized so that each batch of transforms fits in a CPU core's cache.
_VALUES_PER_BATCH = 2**15

_WORD_WITH_LEADING_SPACE = re.compile(rb"\s*\S+")

_RUN_TYPE = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()}
)


def _gather_windows(
    words: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return words.take(offsets[:, None] + starts, mode="clip")


def _find_nearest_recurrence(
    words: np.ndarray, starts: np.ndarray, block_size: int, scale: int
) -> np.ndarray:
    """Return the smallest distance in ``[scale, 2 * scale)`` at which each block recurs, or 0."""
    distances = np.zeros(len(starts), np.int64)
    batch_size = max(_VALUES_PER_BATCH // (2 * block_size), 1)
    for offset in range(0, len(starts), batch_size):
        batch_starts = starts[offset : offset + batch_size]
        blocks = _gather_windows(words, batch_starts, np.arange(block_size))
        windows = _gather_windows(
            words, batch_starts + scale, np.arange(2 * block_size)
        )
        matches = ntt.find_exact_matches(blocks, windows)[:scale]
        recurring = np.flatnonzero(matches.any(axis=0))
        distances[offset + recurring] = scale + matches[:, recurring].argmax(axis=0)
    return distances


def _find_periodic_ranges(
    words: np.ndarray, blocks: np.ndarray, scale: int
) -> np.ndarray:
    """Return the maximal periodic ranges seeded by ``blocks`` as three rows: start, length, period."""
    recurring = blocks[_find_nearest_recurrence(words, blocks, scale, scale) > 0]
    seeds = np.append(recurring - scale, recurring)
    periods = _find_nearest_recurrence(words, seeds, 2 * scale, scale)
    order = np.lexsort((seeds, periods))[np.count_nonzero(periods == 0) :]
    seeds, periods = seeds[order], periods[order]

    is_start = (np.diff(periods, prepend=0) != 0) | (np.diff(seeds, prepend=0) > scale)
    starts, stops, periods = (
        seeds[is_start],
        seeds[np.roll(is_start, -1)] + 2 * scale,
        periods[is_start],
    )

    # A range extends by less than a full block, otherwise that block would have been a seed.
    def count_matching_words(origins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        matches = _gather_windows(words, origins, offsets) == _gather_windows(
            words, origins + periods, offsets
        )
        return np.logical_and.accumulate(matches).sum(axis=0)

    starts = starts - count_matching_words(starts - 1, -np.arange(scale))
    stops = stops + count_matching_words(stops, np.arange(scale)) + periods
    return np.stack([starts, stops - starts, periods])


def compute_runs(
    word_lists: pa.ListArray, fewest_repeats: int, min_words: int
) -> pa.ListArray:
    """Return the runs in each list of words, sorted by start and then period."""
    sizes = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    text_starts = sizes_to_offsets(sizes + 1)[:-1] + 1
    # Surround each text with unique sentinel values so that no run crosses a text boundary.
    words = np.zeros(sizes.sum() + len(sizes) + 1, np.uint64)
    words[text_starts + sizes] = np.arange(len(sizes)) + 1
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    words[concat_ranges(text_starts, sizes)] = word_ids + len(sizes) + 1

    candidates = [np.zeros((3, 0), np.int64)]
    for level in range(int(sizes.max(initial=0) // fewest_repeats).bit_length()):
        scale = 2**level
        counts = np.where(sizes >= fewest_repeats * scale, sizes // (2 * scale), 0)
        blocks = text_starts.repeat(counts) + 2 * scale * concat_ranges(
            np.zeros_like(counts), counts
        )
        candidates.append(_find_periodic_ranges(words, blocks, scale))
    runs = np.hstack(candidates)
    runs = runs[:, runs[1] >= np.maximum(min_words, fewest_repeats * runs[2])]

    # Deduplicate runs also found at multiples of their period, keeping the first (smallest scale).
    runs = runs[:, np.unique(runs[0] * len(words) + runs[1], return_index=True)[1]]
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    offsets = np.searchsorted(starts, np.append(text_starts, len(words)))
    columns = starts - text_starts.repeat(np.diff(offsets)), lengths, periods
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, type=_RUN_TYPE)
    )


def _collapse_runs(text: bytes, runs: list[dict]) -> bytes:
    """Remove the words after each run's first period, along with their leading whitespace."""
    words = _WORD_WITH_LEADING_SPACE.findall(text.rstrip())
    for start, length, period in map(dict.values, runs):
        words[start + period : start + length] = [b""] * (length - period)
    return b"".join(words) + text[len(text.rstrip()) :]


def _findings(texts: pa.Array, fewest_repeats: int, min_words: int) -> pa.Array:
    word_lists = split_words(texts)
    runs = compute_runs(word_lists, fewest_repeats, min_words)
    collapsed = [None] * len(texts)
    for index in np.flatnonzero(pc.list_value_length(runs)):
        collapsed[index] = _collapse_runs(
            texts[index].as_buffer().to_pybytes(), runs[index].as_py()
        )
    n_words = pc.list_value_length(word_lists).cast(pa.int64())
    columns = n_words, runs, pa.array(collapsed, pa.binary()).view(pa.string())
    return pa.StructArray.from_arrays(columns, type=_SCAN_RESULT_TYPE)


def find_runs(
    documents: DataFrame, fewest_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the collapsed ``text`` for each input row.

    Words are split on ASCII whitespace and compared exactly. Each run has a ``start``, a ``length``
    and its smallest ``period``, all in words. A run is reported if it spans at least ``min_words``
    words and ``fewest_repeats`` periods; ``fewest_repeats`` must be four or more. Runs may overlap
    or nest, and are sorted by start and then period. Collapsing removes every word that comes after
    the first period of a run containing it; all other words and whitespace are preserved.

    Null text is treated as empty and has no runs. Rows are processed independently, including
    duplicates, and empty input returns no rows. Each text is processed whole: it must fit in task
    memory, and a text of over 67 million words fails the job.
    """
    if fewest_repeats < MIN_REPEATS:
        raise ValueError(
            f"Runs of fewer than {MIN_REPEATS} periods can miss every block."
        )

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def search_runs(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts)
        return pa.concat_arrays(
            [_findings(batch, fewest_repeats, min_words) for batch in slices]
        )

    texts = ensure_parallelism(documents).select(
        "doc_id", text_or_empty().alias("text")
    )
    with_runs = texts.withColumn("found", search_runs("text"))
    text = coalesce("found.collapsed", "text").alias("text")
    return with_runs.select("doc_id", "found.n_words", "found.runs", text)
