"""Compute shingle sets and MinHash signatures, and compare them within a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    from_bytes,
    from_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    mark_run_starts,
)
from forecourt.llm.words import WHITESPACE_TRANSLATION, WordBatch

# Probability that the signature check rejects a pair whose similarity is exactly at the threshold.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9
_SHINGLES_PER_PASS = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using MinHash LSH, with ``bands`` bands of ``rows`` hashes each.

    With the defaults, the probability that a pair shares no band is 3 in a million at a Jaccard
    similarity of exactly 0.8, and 2 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    rows: int = 6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold above 0 and at most 1: {self}"
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reaches(self, numerator, denominator):
        """Test ``numerator / denominator >= threshold`` exactly. Accepts scalars, arrays or columns."""
        return numerator * self.ratio.denominator >= denominator * self.ratio.numerator

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching hashes that two signatures must have.

        At the threshold, fewer matches have a binomial probability of at most ``SIGNATURE_FALSE_NEGATIVE_RATE``.
        """
        n_hashes = self.bands * self.rows
        cdf = Fraction(0)
        for n_matches in range(n_hashes):
            cdf += (
                math.comb(n_hashes, n_matches)
                * self.ratio**n_matches
                * (1 - self.ratio) ** (n_hashes - n_matches)
            )
            if cdf > SIGNATURE_FALSE_NEGATIVE_RATE:
                return n_matches
        return n_hashes

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and sorted 64-bit fingerprints of each text's distinct shingles.

        A text shorter than ``shingle_words`` yields a single shingle, and a text with no words yields none.
        """
        words = WordBatch.split(texts, WHITESPACE_TRANSLATION)
        fingerprints = words.fingerprints()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        row_ids = lengths_to_segment_ids(counts)
        starts = ranges(words.offsets[:-1], counts)
        text_ends = words.offsets[1:][row_ids]
        hashes = mix64(fingerprints[starts])
        for position in range(1, self.shingle_words):
            extended_hashes = mix64(
                hashes * GOLDEN_GAMMA
                + fingerprints.take(starts + position, mode="clip")
            )
            hashes = np.where(starts + position < text_ends, extended_hashes, hashes)
        hashes = hashes.view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        distinct_mask = mark_run_starts(row_ids, hashes)
        return lengths_to_offsets(distinct_mask)[offsets], hashes[distinct_mask]

    def minima(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash value under each multiply-add hash function."""
        n_hashes = self.bands * self.rows
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (2, n_hashes), np.uint64
        )
        multipliers |= np.uint64(1)
        minima = np.full(
            (n_hashes, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64
        )
        set_ids = lengths_to_segment_ids(np.diff(offsets))
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            chunk = slice(start, start + _SHINGLES_PER_PASS)
            values = shingles[chunk].view(np.uint64)
            set_starts = np.flatnonzero(mark_run_starts(set_ids[chunk]))
            hashed = np.empty_like(values)
            chunk_minima = np.empty((n_hashes, len(set_starts)), np.uint64)
            for multiplier, increment, out in zip(
                multipliers, increments, chunk_minima
            ):
                np.multiply(values, multiplier, out=hashed)
                hashed += increment
                np.minimum.reduceat(hashed, set_starts, out=out)
            chunk_set_ids = set_ids[chunk][set_starts]
            minima[:, chunk_set_ids] = np.minimum(
                minima[:, chunk_set_ids], chunk_minima
            )
        return np.ascontiguousarray(minima.T)

    def buckets(self, minima: np.ndarray) -> pa.ListArray:
        """Return one LSH bucket key per band for each set."""
        keys = mix64(minima).reshape(-1, self.rows).sum(axis=1).view(np.int64)
        return to_list_array(np.arange(len(minima) + 1) * self.bands, keys)

    def signatures(self, minima: np.ndarray) -> pa.LargeBinaryArray:
        """Return signatures with one byte per MinHash value. Collisions can only overestimate similarity."""
        return to_binary_array(
            np.arange(len(minima) + 1) * minima.shape[1], mix64(minima).astype(np.uint8)
        )

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return from_bytes(signatures)[1].reshape(-1, self.bands * self.rows)

    def agree(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a mask of the signature pairs whose sets may meet the similarity threshold."""
        return (self._matrix(left) == self._matrix(right)).sum(
            axis=1
        ) >= self.least_agreement

    def spanning_links(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of edges between components that connects all near duplicates across two blocks.

        Both blocks have ``component``, ``signature`` and ``shingles`` columns. Pairs already in the same
        component are skipped; the rest are filtered by set size, then signature, then exact Jaccard similarity.
        """
        left_offsets, left_values = from_list_array(left["shingles"])
        right_offsets, right_values = from_list_array(right["shingles"])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate([left_values, right_values]), return_inverse=True
        )
        left_shingle_ids, right_shingle_ids = np.split(shingle_ids, [len(left_values)])
        left_signatures = self._matrix(left["signature"])
        right_signatures = self._matrix(right["signature"])
        components = np.concatenate([left["component"], right["component"]])
        right_components = components[len(left) :]
        sizes = np.diff(right_offsets)
        in_left_set = np.zeros(len(unique_shingles), bool)

        for row, size in enumerate(np.diff(left_offsets)):
            passes_size_filter = self.reaches(
                np.minimum(sizes, size), np.maximum(sizes, size)
            )
            candidates = np.flatnonzero(
                passes_size_filter & (right_components != components[row])
            )
            n_matches = (right_signatures[candidates] == left_signatures[row]).sum(
                axis=1
            )
            candidates = candidates[n_matches >= self.least_agreement]
            if not len(candidates):
                continue
            row_shingle_ids = left_shingle_ids[
                left_offsets[row] : left_offsets[row + 1]
            ]
            in_left_set[row_shingle_ids] = True
            is_shared = in_left_set[
                right_shingle_ids[ranges(right_offsets[candidates], sizes[candidates])]
            ]
            in_left_set[row_shingle_ids] = False
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            neighbours = np.unique(
                right_components[
                    candidates[
                        self.reaches(overlap, size + sizes[candidates] - overlap)
                    ]
                ]
            )
            yield from (
                (int(components[row]), neighbour) for neighbour in neighbours.tolist()
            )
            components[np.isin(components, neighbours)] = components[row]
