"""Hashed bag-of-subwords features: each word and its character n-grams, including word boundaries."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    reduce_segments,
    mark_run_starts,
)
from forecourt.llm.words import PUNCTUATION_TRANSLATION, SPACE, WordBatch

_OTHER, _DIGIT, _MARK, _LETTER = range(4)
_CHAR_CLASS_BY_CATEGORY = {"N": _DIGIT, "M": _MARK, "L": _LETTER}


@cache
def _build_char_class_table() -> np.ndarray:
    categories = (
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.fromiter(
        (_CHAR_CLASS_BY_CATEGORY.get(category, _OTHER) for category in categories),
        np.uint8,
    )


def split_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII spaces and punctuation, returning per-text offsets and the token bytes."""
    words = WordBatch.split(texts, PUNCTUATION_TRANSLATION)
    return words.offsets, words.spelled()


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes n-grams of ``shortest`` to ``longest`` characters into ``2 ** bits`` buckets.

    A word is a lowercased run of Unicode letters and marks, including digits if ``digits`` is true.
    """

    shortest: int
    longest: int
    bits: int
    digits: bool

    def of_tokens(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets and buckets of each token's subwords, and its letter count."""
        joined = (
            b" ".join([b"", *tokens.to_pylist(), b""]).decode(errors="replace").lower()
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_classes = _build_char_class_table()[code_points]
        in_word = np.append(
            char_classes >= (_DIGIT if self.digits else _MARK),
            np.zeros(self.longest, bool),
        )
        symbols = np.append(
            code_points, np.zeros(self.longest, np.uint64)
        ) * in_word + np.uint64(1)

        # One row per start position, with a column per n-gram length and a final column for the whole word.
        size = len(code_points)
        num_lengths = self.longest - self.shortest + 1
        buckets = np.zeros((size, num_lengths + 1), np.int32)
        valid = np.zeros((size, num_lengths + 1), bool)
        hashes = symbols[:size]
        is_contiguous = np.ones(size, bool)
        shift = np.uint64(64 - self.bits)
        trigram_hashes = np.zeros(size, np.uint64)
        for length in range(2, self.longest + 1):
            hashes = mix64(hashes * GOLDEN_GAMMA + symbols[length - 1 :][:size])
            is_contiguous &= (
                in_word[length - 2 :][:size]
                if length > 2
                else in_word[:size] | in_word[1:][:size]
            )
            if length == 3:
                trigram_hashes = hashes * is_contiguous
            if length >= self.shortest:
                buckets[:, length - self.shortest] = hashes >> shift
                valid[:, length - self.shortest] = is_contiguous
        word_boundaries = np.flatnonzero(~in_word[:size] & in_word[1:][:size])
        buckets[word_boundaries, -1] = (
            mix64(np.add.reduceat(trigram_hashes, word_boundaries)) >> shift
        )
        valid[word_boundaries, -1] = True

        token_boundaries = np.flatnonzero(code_points == SPACE)
        n_letters = np.diff(
            lengths_to_offsets(char_classes == _LETTER)[token_boundaries]
        )
        valid_idx = np.flatnonzero(valid)
        return (
            np.searchsorted(valid_idx, token_boundaries * (num_lengths + 1)),
            buckets.ravel()[valid_idx],
            n_letters,
        )

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (text index, bucket, relative frequency) arrays, sorted by text."""
        token_offsets, tokens = split_tokens(texts)
        encoded = tokens.dictionary_encode()
        offsets, buckets, _ = self.of_tokens(encoded.dictionary)
        token_ids = encoded.indices.to_numpy()
        counts = np.diff(offsets)[token_ids]
        n_subwords = reduce_segments(np.add, counts, token_offsets)
        keys = np.sort(
            lengths_to_segment_ids(n_subwords) << self.bits
            | buckets[ranges(offsets[token_ids], counts)]
        )
        run_starts = np.flatnonzero(mark_run_starts(keys))
        rows = keys[run_starts] >> self.bits
        freqs = np.diff(run_starts, append=len(keys)) / n_subwords[rows]
        return (
            rows,
            (keys[run_starts] & (1 << self.bits) - 1).astype(np.int32),
            freqs.astype(np.float32),
        )
