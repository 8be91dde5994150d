"""Helpers for the Python side of Spark tasks: size-bounded batching and per-worker caching."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

_SLICE_BYTES = 4 * 2**20
_CACHE_BYTES = 64 * 2**20


def _release_unused_memory() -> None:
    """Release memory that Arrow and glibc retain for reuse, since a worker outlives many jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that evaluates ``factory(*args)`` once per Python worker.

    ``args`` is broadcast, so it must be plain data of bounded size. The result is cached in the
    broadcast value, which a worker drops when it moves on to another job.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
            _release_unused_memory()
        return cache["built"]

    return get_or_create


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_batch_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges.

    The total size of each range, excluding its last item, is below ``target_size``.
    """
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def iter_text_slices(
    texts: pa.Array, most_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``most_bytes`` to bound the memory used by vectorized operations."""
    sizes = pc.binary_length(texts).to_numpy()
    for start, stop in iter_batch_ranges(sizes, most_bytes):
        yield texts[start:stop]
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace. A blank text gives an empty list."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    has_words = pc.greater(pc.binary_length(trimmed), 0)
    return pc.ascii_split_whitespace(pc.if_else(has_words, trimmed, None)).fill_null([])


class WordCache:
    """Memoize an expensive per-word function, evicting the least frequently used words."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], most_bytes: int = _CACHE_BYTES
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        slots = self._slots_of(encoded.dictionary)
        values = self._values.take(slots).take(encoded.indices)
        if self._words.nbytes + self._values.nbytes > self._most_bytes:
            self._forget_half()
        return values

    def _slots_of(self, distinct_words: pa.Array) -> np.ndarray:
        # Build the hash table on the small side (requested words) and probe it with the cache.
        request_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        self._uses[hits] += 1
        slots = np.full(len(distinct_words), -1)
        slots[request_indices[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        return slots

    def _forget_half(self) -> None:
        retained = np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
        self._words, self._values = self._words.take(retained), self._values.take(
            retained
        )
        self._uses = self._uses[retained] // 2
