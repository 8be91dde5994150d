"""Bit-pack unsigned integers at a fixed width of 1 to 32 bits, least significant bit first.

A group of eight values occupies exactly ``bits`` bytes. The n-th value therefore has the same bit
offset in every group, so one strided NumPy operation can process it across all groups.
"""

import numpy as np

GROUP_SIZE = 8

_MAX_BITS = 32


def pack(values: np.ndarray, bits: int) -> bytes:
    """Pack the values into bytes, zero-padding the last group."""
    if not 1 <= bits <= _MAX_BITS or int(values.max(initial=0)) >> bits:
        raise ValueError(f"The values cannot be packed in {bits} bits.")
    groups = np.pad(values, (0, -len(values) % GROUP_SIZE)).reshape(-1, GROUP_SIZE)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype("<u8") << shift
        shifted_bytes = shifted.view(np.uint8).reshape(-1, 8)
        for byte_index in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte_index] |= shifted_bytes[:, byte_index]
    return packed.tobytes()


def byte_range(bits: int, start: int, count: int) -> tuple[int, int]:
    """Return the byte offset and size of the groups covering ``count`` values from index ``start``."""
    return (
        start // GROUP_SIZE * bits,
        (start % GROUP_SIZE + count + GROUP_SIZE - 1) // GROUP_SIZE * bits,
    )


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack all complete groups into little-endian 32-bit integers."""
    values = np.empty((len(packed) // bits, GROUP_SIZE), "<u4")
    padded = packed + bytes(_MAX_BITS + 8)
    for lane in range(GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(values), "<u8", padded, first_byte, (bits,))
        values[:, lane] = words >> shift & (1 << bits) - 1
    return values.ravel()
