"""Exact matching of integer blocks within windows, using number-theoretic transforms (NTT).

A block matches its window at a given shift if and only if their sum of squared differences is zero.
That sum equals two sums of squares minus twice the cross-correlation, and the NTT computes the
correlation for all shifts at once (Clifford and Clifford, "Simple deterministic wildcard matching",
2007). All arithmetic is modulo primes, so there is no rounding error. Blocks are transformed in
batches, as the columns of a matrix.
"""

import numpy as np

# Primes of the form k * 2**26 + 1, each with a generator of its multiplicative group.
PRIMES = {2_013_265_921: 31, 1_811_939_329: 13, 469_762_049: 3}
MAX_TRANSFORM_LENGTH = 2**26


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    # NumPy's floor division by a constant is several times faster than its modulo.
    values -= values // prime * prime
    return values


def _reduce_once(values: np.ndarray, prime: int, out: np.ndarray) -> None:
    """Reduce values below ``2 * prime``. Relies on unsigned wraparound for those below ``prime``."""
    np.minimum(values, values - prime, out=out)


def _twiddle_factors(half_length: int, prime: int, sign: int) -> np.ndarray:
    """Return the first ``half_length`` powers of a root of unity of twice that order, as a column."""
    root = pow(PRIMES[prime], sign * (prime - 1) // (2 * half_length), prime)
    powers = np.ones(1, np.uint64)
    while len(powers) < half_length:
        powers = np.append(
            powers, _reduce_mod(powers * pow(root, len(powers), prime), prime)
        )
    return powers[:, None]


def _split_halves(values: np.ndarray, half_length: int) -> np.ndarray:
    return values.reshape(-1, 2, half_length, values.shape[1]).swapaxes(0, 1)


def _forward_ntt(values: np.ndarray, prime: int) -> np.ndarray:
    """Apply the NTT to each column in place. The output is in bit-reversed order."""
    twiddles = _twiddle_factors(len(values) // 2, prime, 1)
    for level in reversed(range(len(twiddles).bit_length())):
        low, high = _split_halves(values, 2**level)
        twiddled = (low + prime - high) * twiddles[:: len(twiddles) >> level]
        _reduce_once(low + high, prime, out=low)
        high[...] = _reduce_mod(twiddled, prime)
    return values


def _inverse_ntt(values: np.ndarray, prime: int) -> np.ndarray:
    """Invert :func:`_forward_ntt`."""
    twiddles = _twiddle_factors(len(values) // 2, prime, -1)
    for level in range(len(twiddles).bit_length()):
        low, high = _split_halves(values, 2**level)
        twiddled = _reduce_mod(high * twiddles[:: len(twiddles) >> level], prime)
        _reduce_once(low + prime - twiddled, prime, out=high)
        _reduce_once(low + twiddled, prime, out=low)
    return _reduce_mod(values * pow(len(values), -1, prime), prime)


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Return ``sum((block - window[shift:][:len(block)]) ** 2) % prime``, with one row per shift.

    Both inputs have one column per block and hold uint64 values below ``prime``. The window length
    must be a power of two. The number of shifts is the window length minus the block length.
    """
    block_size = len(blocks)
    n_shifts = len(windows) - len(blocks)
    if len(windows) > MAX_TRANSFORM_LENGTH:
        raise ValueError(
            f"A transform takes at most {MAX_TRANSFORM_LENGTH} values, not {len(windows)}."
        )
    reversed_blocks = np.zeros(windows.shape, np.uint64)
    reversed_blocks[:block_size] = blocks[::-1]
    spectrum = _forward_ntt(reversed_blocks, prime) * _forward_ntt(
        windows.copy(), prime
    )
    correlations = _inverse_ntt(_reduce_mod(spectrum, prime), prime)[
        block_size - 1 : -1
    ]

    squares = _reduce_mod(windows * windows, prime)
    prefix_sums = np.cumsum(squares, axis=0)
    window_sq_sums = (
        prefix_sums[block_size - 1 : -1] - prefix_sums[:n_shifts] + squares[:n_shifts]
    )
    block_sq_sums = _reduce_mod(blocks * blocks, prime).sum(axis=0)
    return _reduce_mod(
        block_sq_sums + window_sq_sums + 2 * (prime - correlations), prime
    )


def find_exact_matches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the shifts at which each block exactly matches its window.

    A sum is zero if it is zero modulo primes whose product exceeds its upper bound. Only blocks that
    still have a candidate match are transformed with the next prime.
    """
    max_sum = len(blocks) * int(max(blocks.max(initial=0), windows.max(initial=0))) ** 2
    matches = np.ones((len(windows) - len(blocks), blocks.shape[1]), bool)
    columns = np.arange(blocks.shape[1])
    for prime in PRIMES:
        if not max_sum or not len(columns):
            break
        matches[:, columns] &= squared_differences(blocks, windows, prime) == 0
        active = matches[:, columns].any(axis=0)
        columns = columns[active]
        blocks = blocks[:, active]
        windows = windows[:, active]
        max_sum //= prime
    return matches
