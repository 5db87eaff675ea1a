"""Bit packing of fixed-width integers, starting at the least significant bit of the first byte."""

from __future__ import annotations

import numpy as np

from forecourt.llm.arrays import mark_run_starts

# A value must fit one 64-bit load at any of the eight bit offsets within a byte.
MAX_WIDTH = 57
PADDING = 8


def packed_size(count: int, width: int) -> int:
    """Return the size in bytes of ``count`` packed values, including padding for the last 64-bit load."""
    return (count * width + 63) // 64 * 8 + PADDING


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack ``values`` into a byte array. Each value must be less than ``2 ** width``."""
    words = np.zeros(packed_size(len(values), width) // 8, "<u8")
    if width and len(values):
        values = values.astype(np.uint64)
        bit_offsets = np.arange(len(values), dtype=np.uint64) * np.uint64(width)
        word_idx = bit_offsets >> np.uint64(6)
        shift = bit_offsets & np.uint64(63)
        first_idx = np.flatnonzero(mark_run_starts(word_idx))
        words[: len(first_idx)] = np.bitwise_or.reduceat(values << shift, first_idx)
        last_idx = np.append(first_idx[1:], len(values)) - 1
        words[1 : len(first_idx) + 1] |= (
            values[last_idx] >> np.uint64(1) >> (np.uint64(63) - shift[last_idx])
        )
    return words.view(np.uint8)


def unaligned_words(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian 64-bit integer starting at byte ``i``."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def unpack(data: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Read the values at ``indices`` from bit-packed ``data``."""
    bit_offsets = indices * width
    words = unaligned_words(data)[bit_offsets >> 3].view(np.int64)
    return (words >> (bit_offsets & 7)) & ((1 << width) - 1)
