"""Vectorised word splitting for text batches within a task, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    from_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
)
from forecourt.llm.bits import PADDING, unaligned_words

SPACE = ord(" ")
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = SPACE
    return bytes(table)


# Both tables treat non-ASCII characters as word characters.
WHITESPACE_TRANSLATION = build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


def fingerprint(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each full byte range in ``data``, which must end in ``PADDING`` extra bytes."""
    uint64_view = unaligned_words(data)
    hashes = mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_indices] - 1) >> 3
    word_indices = np.repeat(long_indices, n_tail_chunks)
    chunk_offsets = ranges(1, n_tail_chunks) << 3
    tail_chunks = (
        uint64_view[starts[word_indices] + chunk_offsets]
        & _BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
    )
    tail_chunks = mix64(
        mix64(tail_chunks) + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_indices] += np.add.reduceat(
        tail_chunks, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> WordBatch:
        """Split ``texts`` using a table from ``build_translation_table``. Null texts produce no words."""
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in text_bytes], np.int64)
        )
        data = np.frombuffer(
            b" ".join([b"", *text_bytes, b" " * PADDING]).translate(translation_table),
            np.uint8,
        )
        is_word_byte = data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        return fingerprint(self.data, self.starts[indices], self.lengths[indices])

    def spelled(self, indices: np.ndarray | None = None) -> pa.LargeBinaryArray:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        if indices is None:
            return to_binary_array(
                lengths_to_offsets(self.lengths), self.data[self.data != SPACE]
            )
        lengths = self.lengths[indices]
        return to_binary_array(
            lengths_to_offsets(lengths),
            self.data[ranges(self.starts[indices], lengths)],
        )


class WordCache:
    """Direct-mapped cache that assigns indices to words, so a task rarely processes a word twice.

    Each word hashes to one slot, and hits are verified by comparing bytes with the cached word. A
    word evicted by a collision is assigned a new index the next time it appears.
    """

    def __init__(self, slot_bits: int = 22) -> None:
        self.words = pa.array([], pa.large_binary())
        self._slots = np.zeros(1 << slot_bits, np.int32)
        self._shift = np.uint64(64 - slot_bits)

    def number(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Return the index of each word, and the newly added words in index order."""
        offsets, data = from_bytes(words)
        hashes = fingerprint(np.pad(data, (0, PADDING)), offsets[:-1], np.diff(offsets))
        slots = (hashes >> self._shift).view(np.int64)
        indices = self._slots.take(slots)
        misses = np.arange(len(words))
        if len(self.words):
            misses = np.flatnonzero(pc.not_equal(self.words.take(indices), words))
        new_words = words.take(misses).dictionary_encode()
        indices[misses] = self._slots[slots[misses]] = (
            len(self.words) + new_words.indices.to_numpy()
        )
        self.words = pa.concat_arrays([self.words, new_words.dictionary])
        return indices.astype(np.int64), new_words.dictionary
