"""Word-level Wu-Manber multi-pattern search.

The scan inspects only the last block of words in each window. A shift table gives the distance the
window can safely advance. When the shift is zero, the suffix hash selects candidate patterns, a hash
of the first word filters them, and a byte comparison of every word verifies the match. To vectorise
the scan with NumPy, many windows advance through separate spans of the text in lockstep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    iter_chunk_slices,
    lengths_to_offsets,
    ranges,
    reduce_segments,
)
from forecourt.llm.words import WordBatch

WORDS_PER_SPAN = 128
MAX_COMPARED_WORDS = 1 << 20
_PREFIX_BITS = np.uint64(24)


class WuManber:
    """Matches patterns given as ranges of ``words``. The shortest sets the window size and maximum shift."""

    def __init__(
        self, words: WordBatch, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.words = words
        self.starts = starts
        self.lengths = lengths
        self.window = min(int(lengths.min()), 255)
        self.block = min(self.window, 2)
        self.table_bits = int(
            np.clip((8 * len(starts) * self.window).bit_length(), 10, 24)
        )

        self.shifts = np.full(
            1 << self.table_bits, self.window - self.block + 1, np.uint8
        )
        for block_end in range(self.block - 1, self.window):
            self.shifts[self._slots(words, starts + block_end)] = (
                self.window - 1 - block_end
            )

        keys = self._bucket_keys(words, starts)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def _block_hashes(self, words: WordBatch, block_ends: np.ndarray) -> np.ndarray:
        hashes = words.fingerprints(block_ends)
        for offset in range(1, self.block):
            hashes = hashes * GOLDEN_GAMMA + words.fingerprints(block_ends - offset)
        return hashes

    def _slots(self, words: WordBatch, block_ends: np.ndarray) -> np.ndarray:
        return (
            self._block_hashes(words, block_ends) >> np.uint64(64 - self.table_bits)
        ).view(np.int64)

    def _bucket_keys(self, words: WordBatch, window_starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (high bits) and prefix hash (low bits), so each bucket sorts by prefix."""
        suffix_hashes = self._block_hashes(words, window_starts + self.window - 1)
        return suffix_hashes << _PREFIX_BITS | words.fingerprints(window_starts) >> (
            np.uint64(64) - _PREFIX_BITS
        )

    def _stops(self, text: WordBatch) -> np.ndarray:
        """Return the start indices of the candidate windows, those with a shift of zero."""
        window_ends = np.arange(self.window - 1, len(text.starts), WORDS_PER_SPAN)
        span_ends = np.minimum(window_ends + WORDS_PER_SPAN, len(text.starts))
        candidate_ends = [window_ends[:0]]
        while len(window_ends):
            shifts = self.shifts[self._slots(text, window_ends)]
            candidate_ends.append(window_ends[shifts == 0])
            window_ends = window_ends + np.maximum(shifts, 1)
            window_ends, span_ends = (
                window_ends[window_ends < span_ends],
                span_ends[window_ends < span_ends],
            )
        return np.concatenate(candidate_ends) - (self.window - 1)

    def search(self, text: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in chunks of (start word indices, pattern indices). Matches never span texts."""
        window_starts = self._stops(text)
        keys = self._bucket_keys(text, window_starts)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        bucket_sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        for chunk in iter_chunk_slices(bucket_sizes, MAX_COMPARED_WORDS // self.window):
            starts = np.repeat(window_starts[chunk], bucket_sizes[chunk])
            pattern_indices = self.by_bucket[
                ranges(bucket_starts[chunk], bucket_sizes[chunk])
            ]
            text_ends = text.offsets[np.searchsorted(text.offsets, starts, "right")]
            in_bounds = starts + self.lengths[pattern_indices] <= text_ends
            starts = starts[in_bounds]
            pattern_indices = pattern_indices[in_bounds]
            if len(starts):
                lengths = self.lengths[pattern_indices]
                text_words = text.spelled(ranges(starts, lengths))
                pattern_words = self.words.spelled(
                    ranges(self.starts[pattern_indices], lengths)
                )
                is_equal = pc.equal(text_words, pattern_words).to_numpy(
                    zero_copy_only=False
                )
                is_match = reduce_segments(
                    np.logical_and, is_equal, lengths_to_offsets(lengths)
                )
                yield starts[is_match], pattern_indices[is_match]
