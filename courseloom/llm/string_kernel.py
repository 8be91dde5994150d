"""A gap-weighted subsequence kernel for text spans, and its Nyström approximation.

Based on Lodhi et al., "Text classification using string kernels" (JMLR 2002), and Williams and
Seeger, "Using the Nyström method to speed up kernel machines" (NIPS 2000). Two spans are similar if
they share subsequences, and a subsequence's weight decays with each symbol it skips. The kernel is
the sum of two *views*, each defined by a ``KernelConfig``. One uses letters only, so that "id iot"
and "i.d.i.o.t" match "idiot". The other includes word separators, which distinguishes a word from
the same letters spread over two harmless adjacent words.

A *window* is the span centered on one symbol, with subsequence weights tapering towards both ends.
Every symbol of a text is the center of a window, so no match is lost at a window boundary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from courseloom.llm.sentences import SEPARATOR, PADDING, encode_texts
from courseloom.llm.tasks import sizes_to_offsets, concat_ranges

DECAY = 0.9

# Repeated pairwise sums at these spacings give a trapezoidal taper with a nine-symbol flat top.
_SPACINGS = (1, 2, 4, 8, 1, 2, 4)
_TAPER_HEIGHT = 8

# A window counts the subsequences that start within its radius. The last ones extend into its tail.
WINDOW_RADIUS = sum(_SPACINGS) // 2
TAIL_LENGTH = 10
WINDOW_WIDTH = 2 * WINDOW_RADIUS + 1 + TAIL_LENGTH

_HASH_MULTIPLIERS = np.random.RandomState(0).randint(2**64, size=8, dtype=np.uint64) | 1
_FILTER_SLOTS_PER_KEY = 32
_SYMBOL_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class KernelConfig:
    """Parameters of one kernel view.

    Subsequences have ``length`` symbols, skip at most ``most_skipped``, and are weighted by
    ``scale``. Separators are included only if ``reads_gaps`` is set.
    """

    length: int
    most_skipped: int
    reads_gaps: bool
    scale: float

    def subsequences(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield the start positions, 64-bit hash keys and skip count for each skip pattern."""
        starts = (
            np.arange(len(symbols))
            if self.reads_gaps
            else np.flatnonzero(symbols != SEPARATOR)
        )
        span = self.length + self.most_skipped
        terms = _HASH_MULTIPLIERS[: self.length, None] * np.append(
            symbols[starts], np.zeros(span, "u8")
        )
        for offsets in combinations(range(1, span), self.length - 1):
            keys = terms[0, : len(starts)].copy()
            for term, offset in zip(terms[1:], offsets):
                keys += term[offset : offset + len(starts)]
            yield starts, keys, offsets[-1] + 1 - self.length

    def weight(self, skipped: int) -> float:
        return self.scale * DECAY**skipped


KERNEL_CONFIGS = (
    KernelConfig(4, 2, reads_gaps=False, scale=1.0),
    KernelConfig(6, 1, reads_gaps=True, scale=0.5),
)


def tapered_sums(values: np.ndarray) -> np.ndarray:
    """Return the taper-weighted sum of the values within ``WINDOW_RADIUS`` of each position."""
    sums = np.pad(values, WINDOW_RADIUS)
    for spacing in _SPACINGS:
        sums = sums[spacing:] + sums[:-spacing]
    return sums / _TAPER_HEIGHT


TAPER_WEIGHTS = tapered_sums(np.eye(WINDOW_WIDTH)[WINDOW_RADIUS])


class _KeyIndex:
    """An index of distinct keys, with a prefilter that fits in CPU cache and rejects most misses."""

    def __init__(self, keys: np.ndarray):
        bits = (_FILTER_SLOTS_PER_KEY * len(keys) + 1).bit_length()
        self._index = pd.Index(keys)
        self._sieve = np.zeros(2**bits, bool)
        self._shift = 64 - bits
        self._sieve[keys >> self._shift] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching keys in ``keys`` and their slots in the index."""
        candidates = np.flatnonzero(
            self._sieve.take((keys >> self._shift).view(np.int64))
        )
        slots = self._index.get_indexer(keys[candidates])
        hits = np.flatnonzero(slots >= 0)
        return candidates[hits], slots[hits]


def _features(
    config: KernelConfig, passages: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passages as sparse unit vectors: keys, passage indices and weights, sorted by key.

    Passages use one skip fewer than the maximum, so a text with one inserted character still
    matches all of their subsequences.
    """
    symbols, offsets = encode_texts(passages, TAIL_LENGTH)
    parts = []
    for starts, keys, skipped in config.subsequences(symbols):
        last_positions = np.roll(starts, 1 - config.length - skipped)
        in_bounds = (symbols[starts] != PADDING) & (symbols[last_positions] != PADDING)
        if skipped < config.most_skipped:
            passage_ids = np.searchsorted(offsets, starts[in_bounds], "right") - 1
            parts.append(
                {
                    "key": keys[in_bounds],
                    "owner": passage_ids,
                    "weight": config.weight(skipped),
                }
            )
    summed = (
        pd.concat(map(pd.DataFrame, parts))
        .groupby(["key", "owner"], as_index=False)
        .sum()
    )
    keys, passage_ids, weights = (column.to_numpy() for _, column in summed.items())
    return (
        keys,
        passage_ids,
        weights / np.sqrt(np.bincount(passage_ids, weights**2))[passage_ids],
    )


class LandmarkIndex:
    """An inverted index from subsequences to the landmark passages of one kernel view."""

    def __init__(self, config: KernelConfig, passages: Sequence[str]):
        self.view, self.passages = config, list(passages)
        keys, self._owners, self._weights = _features(config, passages)
        keys, counts = np.unique(keys, return_counts=True)
        self._keys = _KeyIndex(keys)
        self._offsets = sizes_to_offsets(counts)

    def of_passages(self, passages: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix ``K(passages, landmarks)``."""
        keys, rows, weights = _features(self.view, passages)
        hits, slots = self._keys.find(keys)
        return self._kernel(len(passages), rows[hits], slots, weights[hits])

    def of_windows(self, windows: np.ndarray) -> np.ndarray:
        """Compute ``K(windows, landmarks)`` for rows of ``WINDOW_WIDTH`` symbols."""
        parts = []
        for starts, keys, skipped in self.view.subsequences(windows.ravel()):
            hits, slots = self._keys.find(keys)
            rows, positions = np.divmod(starts[hits], WINDOW_WIDTH)
            parts.append(
                (rows, slots, self.view.weight(skipped) * TAPER_WEIGHTS[positions])
            )
        return self._kernel(len(windows), *map(np.concatenate, zip(*parts)))

    def weigh(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each indexed subsequence's weight in ``K(x, landmarks) @ coefficients``."""
        weighted = self._weights * coefficients[self._owners]
        return np.add.reduceat(weighted, self._offsets[:-1]).astype(np.float32)

    def evidence(
        self, symbols: np.ndarray, subsequence_weights: np.ndarray
    ) -> np.ndarray:
        """Return, per position, the window score contribution of subsequences starting there."""
        contributions = np.zeros(len(symbols), np.float32)
        for offset in range(0, len(symbols), _SYMBOL_BATCH_SIZE):
            batch = symbols[offset : offset + _SYMBOL_BATCH_SIZE + TAIL_LENGTH]
            sums = np.zeros(len(batch), np.float32)
            for starts, keys, skipped in self.view.subsequences(batch):
                hits, slots = self._keys.find(keys)
                sums[starts[hits]] += (
                    self.view.weight(skipped) * subsequence_weights[slots]
                )
            contributions[offset : offset + _SYMBOL_BATCH_SIZE] = sums[
                :_SYMBOL_BATCH_SIZE
            ]
        return contributions

    def _kernel(
        self, num_rows: int, rows: np.ndarray, slots: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        sizes = np.diff(self._offsets)[slots]
        num_cols = len(self.passages)
        postings = concat_ranges(self._offsets[slots], sizes)
        flat_indices = (rows * num_cols).repeat(sizes) + self._owners[postings]
        products = weights.repeat(sizes) * self._weights[postings]
        return (
            np.bincount(flat_indices, products, num_rows * num_cols)
            .reshape(num_rows, num_cols)
            .astype(float)
        )


class Nystrom:
    """Window features ``K @ whitening`` whose inner products approximate one view's kernel."""

    def __init__(self, config: KernelConfig):
        self.landmarks = LandmarkIndex(config, [])
        self.whitening = np.zeros((0, 0))

    def extend(self, passages: Sequence[str], tolerance: float, most: int) -> None:
        """Select landmarks from the passages by pivoted Cholesky, up to ``most`` in total.

        Selection continues while any passage has more than ``tolerance`` of its squared norm
        outside the span of the landmarks. Existing features are unchanged.
        """
        config = self.landmarks.view
        existing = self.landmarks.passages
        projected = self.landmarks.of_passages(passages) @ self.whitening
        residual = (
            LandmarkIndex(config, passages).of_passages(passages)
            - projected @ projected.T
        )
        residual_diag, factor, pivots = (
            residual.diagonal().copy(),
            np.zeros(residual.shape),
            [],
        )
        while (
            len(existing) + len(pivots) < most
            and residual_diag.max(initial=0) > tolerance
        ):
            pivot, previous_rows = residual_diag.argmax(), factor[: len(pivots)]
            row = (residual[pivot] - previous_rows[:, pivot] @ previous_rows) / np.sqrt(
                residual_diag[pivot]
            )
            factor[len(pivots)], residual_diag, pivots = (
                row,
                residual_diag - row**2,
                [*pivots, pivot],
            )

        diag_block = np.linalg.inv(factor[: len(pivots), pivots])
        cross_block = -self.whitening @ projected[pivots].T @ diag_block
        self.whitening = np.block(
            [[self.whitening, cross_block], [np.zeros(cross_block.T.shape), diag_block]]
        )
        self.landmarks = LandmarkIndex(
            config, existing + [passages[pivot] for pivot in pivots]
        )
