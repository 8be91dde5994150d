"""Find the commas in a byte range of JSON, and their nesting depth, without decoding it.

Quotes, brackets and commas are single bytes that never occur inside a multi-byte UTF-8 character,
so a range may start and end at any offset.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NON_STRUCTURAL_BYTES = bytes(byte for byte in range(256) if byte not in b'"{}[],')
_LOOKBEHIND_BYTES = 256

# Small enough for the intermediate arrays to fit in the CPU cache.
_BYTES_AT_ONCE = 2**17


class NestingState(NamedTuple):
    """Parser state at an offset: an in-string flag and the counts of open objects and arrays."""

    in_string: int = 0
    objects: int = 0
    arrays: int = 0


class Commas(NamedTuple):
    """Positions of the commas outside strings, with the object and array nesting depth of each."""

    positions: np.ndarray
    objects: np.ndarray
    arrays: np.ndarray

    def down_to(self, depth: int) -> "Commas":
        within_depth = self.objects + self.arrays <= depth
        return Commas(*(column[within_depth] for column in self))


def is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether the offset is immediately preceded by an odd number of backslashes."""
    for stop in range(offset, 0, -_LOOKBEHIND_BYTES):
        start = max(stop - _LOOKBEHIND_BYTES, 0)
        if stripped := file.read_at(stop - start, start).rstrip(b"\\"):
            return (offset - start - len(stripped)) % 2 == 1
    return offset % 2 == 1


class _SimpleStructuralIndex:
    """A :class:`StructuralIndex` for bytes whose escaped quotes have been replaced with spaces."""

    def __init__(self, masked: bytes, offset: int):
        tokens = np.frombuffer(masked.translate(None, _NON_STRUCTURAL_BYTES), np.uint8)
        non_quote_indices = np.flatnonzero(tokens != ord('"'))
        self._marks = tokens[non_quote_indices]
        self._quotes = len(tokens) - len(non_quote_indices)
        self._after_odd_quotes = (
            (non_quote_indices - np.arange(len(non_quote_indices))) & 1
        ).astype(bool)
        self._comma_positions = (
            np.flatnonzero(np.frombuffer(masked, np.uint8) == ord(",")) + offset
        )

    def follow(self, start: NestingState) -> tuple[Commas, NestingState]:
        outside_string = self._after_odd_quotes == bool(start.in_string)
        tokens = self._marks * outside_string

        def compute_depths(opener: str, closer: str, initial_depth: int) -> np.ndarray:
            deltas = (tokens == ord(opener)).astype(np.int8) - (tokens == ord(closer))
            return np.cumsum(np.append(initial_depth, deltas))

        objects = compute_depths("{", "}", start.objects)
        arrays = compute_depths("[", "]", start.arrays)
        comma_indices = np.flatnonzero(self._marks == ord(","))
        is_delimiter = outside_string[comma_indices]
        positions = self._comma_positions[is_delimiter]
        comma_indices = comma_indices[is_delimiter]
        end = NestingState(
            (start.in_string + self._quotes) % 2, int(objects[-1]), int(arrays[-1])
        )
        return Commas(positions, objects[comma_indices], arrays[comma_indices]), end


class StructuralIndex:
    """Index of the unescaped quotes, brackets and commas in a byte range starting at ``offset``."""

    def __init__(self, data: bytes, offset: int = 0, escaped: bool = False):
        self._parts = []
        for start in range(0, max(len(data), 1), _BYTES_AT_ONCE):
            masked = (b"\\" if escaped else b" ") + data[start : start + _BYTES_AT_ONCE]
            masked = masked.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
            escaped = masked.endswith(b"\\")
            self._parts.append(_SimpleStructuralIndex(masked, offset + start - 1))

    def follow(self, start: NestingState) -> tuple[Commas, NestingState]:
        """Return the commas and the final nesting state, given the initial state."""
        commas_per_part, state = [], start
        for part in self._parts:
            commas, state = part.follow(state)
            commas_per_part.append(commas)
        return Commas(*map(np.concatenate, zip(*commas_per_part))), state
