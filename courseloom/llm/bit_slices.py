"""Find 64-bit fingerprints within a Hamming radius of each other, comparing 64 at a time.

Fingerprints are bit-sliced in blocks of 64: word ``b`` of a block holds bit ``b`` of each one. A
single XOR then compares one query bit against the whole block. The 64 distance counters are also
bit-sliced, and are updated with carry-save adders (Warren, "Hacker's Delight", chapter 5). They are
initialized to overflow as soon as the distance exceeds the radius, and a block is pruned once all
of its counters have overflowed.
"""

import numpy as np

from courseloom.llm.tasks import iter_batch_ranges, concat_ranges

LANES = 64

_ALL_LANES = ~np.uint64(0)
_COMPARISON_BATCH_SIZE = 8192


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to ``planes[bit, block]``, padding the last block with the last fingerprint."""
    blocks = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES), "edge"))
    transposed = blocks.reshape(-1, LANES, LANES).transpose(2, 0, 1)
    return (
        np.packbits(transposed.ravel(), bitorder="little")
        .view("<u8")
        .reshape(LANES, -1)
    )


def find_lanes_within_radius(
    planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block and return the query index and lane of every match."""
    levels = max(3, radius.bit_length())
    initial_count = 2**levels - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES * (initial_count >> n & 1))
        for n in range(levels)
    ]
    exceeded = np.zeros(len(queries), np.uint64)
    active_indices = np.arange(len(queries))

    for first_bit in range(0, LANES, 2**levels):
        carries = [
            planes[bit][blocks] ^ ((queries >> bit & 1) * _ALL_LANES)
            for bit in range(first_bit, first_bit + 2**levels)
        ]
        for level in range(levels):
            addends, carries = carries, []
            for left, right in zip(addends[::2], addends[1::2]):
                partial_sum = left ^ right
                carries.append(left & right | partial_sum & counters[level])
                counters[level] ^= partial_sum
        exceeded |= carries[0]

        remaining = np.flatnonzero(exceeded != _ALL_LANES)
        active_indices, queries, blocks, exceeded, *counters = (
            values[remaining]
            for values in (active_indices, queries, blocks, exceeded, *counters)
        )
        if not len(active_indices):
            break
    match_rows, lanes = np.nonzero(_unpack_bits(~exceeded))
    return active_indices[match_rows], lanes


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place. ``roots`` maps each element to its set's smallest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_hamming_components(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component.

    Fingerprint ``i`` is compared with the blocks covering ``starts[i]`` to ``stops[i] - 1``, and an
    edge connects each compared pair that differs in at most ``radius`` bits. Edges are merged as
    they are found, so a dense cluster never has all its pairs in memory.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    first_blocks = starts // LANES
    block_counts = np.where(stops > starts, (stops - 1) // LANES - first_blocks + 1, 0)
    for low, high in iter_batch_ranges(block_counts, _COMPARISON_BATCH_SIZE):
        query_indices = np.repeat(np.arange(low, high), block_counts[low:high])
        blocks = concat_ranges(first_blocks[low:high], block_counts[low:high])
        matches, lanes = find_lanes_within_radius(
            planes, fingerprints[query_indices], blocks, radius
        )
        _union_sets(
            roots,
            query_indices[matches],
            np.minimum(blocks[matches] * LANES + lanes, len(roots) - 1),
        )
    return roots
