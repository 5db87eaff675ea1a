"""Elias-Fano encoding of non-decreasing integers, with vectorised search over the encoded data.

Each value is split in two. The low bits are packed at a fixed width. The high bits are encoded in
unary: value ``i`` sets bit ``high + i``. This takes ``2 + log2(max_value / count)`` bits per value.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from forecourt.llm import bits
from forecourt.llm.arrays import lengths_to_offsets

_HEADER_BYTES = 16
# Search batch size, chosen so that intermediate arrays fit in the CPU cache.
_TARGETS_PER_STEP = 1 << 14
# Lookup table of the set-bit positions in each byte value, in ascending order.
_SELECT_IN_BYTE_TABLE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as bytes. The values must be non-negative and non-decreasing."""
    count = len(values)
    values = values.astype(np.int64)
    max_value = int(values[-1]) if count else 0
    width = min(max(max_value // max(count, 1), 1).bit_length() - 1, bits.MAX_WIDTH)
    unary = np.zeros(((max_value >> width) + count + 2 + 63) // 64 * 64, bool)
    unary[(values >> width) + np.arange(count)] = True
    header = np.array([count, width], "<i8").view(np.uint8)
    low = bits.pack(values & ((1 << width) - 1), width)
    return np.concatenate([header, low, np.packbits(unary, bitorder="little")])


class _BitSelector:
    """A select index that finds the n-th set bit in an array of 64-bit words."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.before = lengths_to_offsets(np.bitwise_count(words))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self.before, ranks, "right") - 1
        word = self.words[word_idx]
        remaining = (ranks - self.before[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            low_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
            in_upper_half = remaining >= low_popcount
            remaining -= low_popcount * in_upper_half
            shift = in_upper_half * np.uint8(half_width)
            word >>= shift
            bit_offset += shift
        return (
            word_idx * 64
            + bit_offset
            + _SELECT_IN_BYTE_TABLE[(word.view(np.int64) & 255) * 8 + remaining]
        )


class EliasFano:
    """A view of Elias-Fano encoded bytes, such as part of a memory-mapped file."""

    def __init__(self, data: np.ndarray) -> None:
        self.count, self.width = data[:_HEADER_BYTES].view("<i8").tolist()
        high_offset = _HEADER_BYTES + bits.packed_size(self.count, self.width)
        self._low = data[_HEADER_BYTES:high_offset]
        self._high = data[high_offset:].view("<u8")

    @cached_property
    def _nth_one(self) -> _BitSelector:
        return _BitSelector(self._high)

    @cached_property
    def _nth_zero(self) -> _BitSelector:
        return _BitSelector(~self._high)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._nth_one(indices) - indices) << self.width | bits.unpack(
            self._low, self.width, indices
        )

    def decode(self) -> np.ndarray:
        return self[np.arange(self.count)]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        The zeros in the unary part delimit the values that share the target's high bits. A binary
        search over their low bits then finds the index.
        """
        batches = np.split(
            targets, range(_TARGETS_PER_STEP, len(targets), _TARGETS_PER_STEP)
        )
        return tuple(map(np.concatenate, zip(*map(self._successor, batches))))

    def _successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = np.minimum(targets >> self.width, self._nth_zero.before[-1] - 1)
        low = targets & ((1 << self.width) - 1)
        end = self._nth_zero(high) - high
        start = (self._nth_zero(np.maximum(high - 1, 0)) - (high - 1)) * (high > 0)
        active_idx = np.arange(len(targets))
        size = end - start
        while len(unresolved := np.flatnonzero(size > 0)):
            active_idx = active_idx[unresolved]
            size = size[unresolved]
            half = size >> 1
            below_target = (
                bits.unpack(self._low, self.width, start[active_idx] + half)
                < low[active_idx]
            )
            start[active_idx] += below_target * (half + 1)
            size = (size - below_target) >> 1
        return start, (start < end) & (bits.unpack(self._low, self.width, start) == low)
