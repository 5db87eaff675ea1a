"""One slice of an n-gram trie with Elias-Fano encoded levels (based on Pibiri and Venturini, 2017).

Level ``d`` has one node per distinct sequence of ``d + 1`` words, in sorted order. It stores:

- ``words``: each node's last word, as its id among the slice's ``common`` and ``rare`` keys, offset
  by the last value of the previous context. This makes the sequence monotonic, so a context's
  children can be found by a successor search relative to that offset.
- ``pointers``: the offset of each node's children in the next level.
- ``counts``: cumulative occurrence counts within this slice. For unigrams, ``frequencies`` holds
  the corpus-wide equivalent.
- ``probabilities`` and ``backoffs``: one byte per node, on a fixed logarithmic scale. With
  absolute discounting, P(word | context) = probability + backoff * P(word | shorter context).

Slice boundaries can fall anywhere in the corpus's sorted n-grams, even within a context. Only the first
and last node of each level can be shared with other slices, and smoothing uses their corpus-wide totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from forecourt.llm import elias_fano
from forecourt.llm.arrays import (
    to_binary_array,
    dense_ranks,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mark_run_starts,
)
from forecourt.llm.elias_fano import EliasFano

STEPS_PER_DECADE = 20
_DEQUANTISATION_TABLE = 10.0 ** (-np.arange(256) / STEPS_PER_DECADE)
# Codes for an unseen n-gram: zero probability of its own, and full backoff to the shorter context.
NO_PROBABILITY, FULL_BACKOFF = 255, 0
_DEQUANTISATION_TABLE[NO_PROBABILITY] = 0

# Common words have small keys; rare word keys start at this value.
MIN_RARE_KEY = 1 << 62

ContextTotals = Mapping[tuple[int, ...], tuple[int, int]]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        steps = np.rint(-STEPS_PER_DECADE * np.log10(probabilities))
    return np.where(
        probabilities > 0, steps.clip(0, NO_PROBABILITY - 1), NO_PROBABILITY
    ).astype(np.uint8)


def dequantise(codes: np.ndarray) -> np.ndarray:
    return _DEQUANTISATION_TABLE[codes]


def _compact_keys(grams: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Remap rare words to consecutive ids following the common keys.

    Returns the remapped n-grams, the first rare id and the original rare keys.
    """
    compacted = grams.flatten()
    rare_indices = np.flatnonzero(compacted >= MIN_RARE_KEY)
    rare_keys, rare_ranks = dense_ranks(compacted[rare_indices])
    compacted[rare_indices] = 0
    first_rare_id = int(compacted.max(initial=0)) + 1
    compacted[rare_indices] = first_rare_id + rare_ranks
    return compacted.reshape(grams.shape), first_rare_id, rare_keys


def _dense_encode_words(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct common and rare keys, and the n-grams as indices into their concatenation."""
    compacted, first_rare_id, rare_keys = _compact_keys(grams)
    is_present = np.zeros(first_rare_id + len(rare_keys), bool)
    is_present[compacted] = True
    keys = np.flatnonzero(is_present)
    dense_ids = np.zeros(len(is_present), np.int32)
    dense_ids[keys] = np.arange(len(keys))
    return (
        keys[keys < first_rare_id],
        rare_keys - MIN_RARE_KEY,
        dense_ids.take(compacted).astype(np.int64),
    )


def compute_sort_keys(grams: np.ndarray) -> np.ndarray:
    """Return one integer key per n-gram column, preserving lexicographic order and equality."""
    compacted, first_rare_id, rare_keys = _compact_keys(grams)
    keys = compacted[0]
    radix = first_rare_id + len(rare_keys)
    for word_ids in compacted[1:]:
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = dense_ranks(keys)[1]
        keys = keys * radix + word_ids
    return keys


def unseen(grams: np.ndarray) -> np.ndarray:
    """Return the result ``Trie.look_up`` would give for an empty trie."""
    defaults = np.array([0, *[FULL_BACKOFF, NO_PROBABILITY] * (len(grams) - 1)])
    return np.repeat(defaults[:, None], grams.shape[1], axis=1)


def write_parts(sink: pa.NativeFile, parts: Mapping[str, np.ndarray]) -> None:
    """Write named byte arrays as a single Arrow record that can be memory-mapped for zero-copy reads."""
    batch = pa.record_batch(
        {
            name: to_binary_array(np.array([0, len(data)]), data)
            for name, data in parts.items()
        }
    )
    with sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)


def read_parts(source: pa.NativeFile) -> dict[str, np.ndarray]:
    with source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {
        name: np.frombuffer(batch[name][0].as_buffer(), np.uint8)
        for name in batch.schema.names
    }


class Trie:
    """An n-gram trie that reads its levels in place from the byte arrays in ``parts``."""

    def __init__(self, parts: Mapping[str, np.ndarray]) -> None:
        self.parts = parts
        self.order = sum(name.startswith("words") for name in parts)
        self.common = EliasFano(parts["common"])
        self.rare = EliasFano(parts["rare"])
        self.words = [EliasFano(parts[f"words{level}"]) for level in range(self.order)]
        self.counts = [
            EliasFano(parts[f"counts{level}"]) for level in range(self.order)
        ]
        self.pointers = [
            EliasFano(parts[f"pointers{level}"]) for level in range(self.order - 1)
        ]

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray) -> Trie:
        """Build the trie structure, without probabilities, from sorted, distinct n-gram columns."""
        common_keys, rare_keys, word_ids = _dense_encode_words(grams)
        parts = {"common": common_keys, "rare": rare_keys}
        cumulative_counts = lengths_to_offsets(counts)
        context_offsets = np.array([0, len(counts)])
        for level in range(len(grams)):
            node_offsets = np.append(
                np.flatnonzero(mark_run_starts(*word_ids[: level + 1])), len(counts)
            )
            pointers = np.searchsorted(node_offsets, context_offsets)
            words = word_ids[level][node_offsets[:-1]] + 1
            bases = lengths_to_offsets(words[pointers[1:] - 1])[:-1]
            parts[f"words{level}"] = np.append(
                0, words + np.repeat(bases, np.diff(pointers))
            )
            parts[f"counts{level}"] = cumulative_counts[node_offsets]
            if level:
                parts[f"pointers{level - 1}"] = pointers
            context_offsets = node_offsets
        return cls({name: elias_fano.encode(values) for name, values in parts.items()})

    def walk(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the node of each distinct prefix (-1 if missing) and each n-gram's prefix index."""
        common_keys, rare_keys, word_ids = _dense_encode_words(grams)
        positions, in_vocab = map(
            np.concatenate,
            zip(self.common.successor(common_keys), self.rare.successor(rare_keys)),
        )
        positions[len(common_keys) :] += self.common.count
        sort_order = np.argsort(compute_sort_keys(word_ids))
        is_run_start = np.zeros(len(sort_order), bool)
        nodes = np.zeros(1, np.int64)
        sorted_prefix_ids = np.zeros(len(sort_order), np.int64)
        for level, level_word_ids in enumerate(word_ids.take(sort_order, axis=1)):
            is_run_start |= mark_run_starts(level_word_ids)
            contexts = nodes[sorted_prefix_ids[is_run_start]]
            words = level_word_ids[is_run_start]
            candidates = np.flatnonzero((contexts >= 0) & in_vocab[words])
            nodes = np.full(len(words), -1)
            nodes[candidates] = self._children(
                level, contexts[candidates], positions[words[candidates]] + 1
            )
            sorted_prefix_ids = np.cumsum(is_run_start) - 1
            prefix_ids = np.empty_like(sorted_prefix_ids)
            prefix_ids[sort_order] = sorted_prefix_ids
            yield nodes, prefix_ids

    def _children(
        self, level: int, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        base, end = 0, self.words[level].count - 1
        if level:
            is_run_start = mark_run_starts(contexts)
            pointers = self.pointers[level - 1]
            run_ids = np.cumsum(is_run_start) - 1
            base = self.words[level][pointers[contexts[is_run_start]]][run_ids]
            end = pointers[contexts[is_run_start] + 1][run_ids]
        positions, is_match = self.words[level].successor(base + words)
        return np.where(is_match & (positions <= end), positions - 1, -1)

    def _node(self, words: tuple[int, ...]) -> int:
        *_, (nodes, _) = self.walk(np.array(words, np.int64)[:, None])
        return nodes[0]

    def totals(self, context: tuple[int, ...]) -> tuple[int, int]:
        """Return the local occurrence count and number of distinct successors of a context in this slice."""
        bounds = self._node(context) + np.arange(2)
        level = len(context) - 1
        return (
            np.diff(self.counts[level][bounds]).item(),
            np.diff(self.pointers[level][bounds]).item(),
        )

    def smoothed(
        self, discount: float, shared_totals: ContextTotals
    ) -> dict[str, np.ndarray]:
        """Compute the quantised parts, using corpus-wide totals for contexts shared with other slices."""
        counts = [np.diff(level.decode()) for level in self.counts]
        successor_counts = [np.diff(level.decode()) for level in self.pointers]
        parents_by_level = [lengths_to_segment_ids(level) for level in successor_counts]
        for context, totals in shared_totals.items():
            level, node = len(context) - 1, self._node(context)
            counts[level][node], successor_counts[level][node] = totals

        parts = {"frequencies": elias_fano.encode(lengths_to_offsets(counts[0]))}
        for level, parents in enumerate(parents_by_level):
            discounted = np.maximum(counts[level + 1] - discount, 0)
            parts[f"probabilities{level + 1}"] = quantise(
                discounted / counts[level][parents]
            )
            parts[f"backoffs{level}"] = quantise(
                discount * successor_counts[level] / counts[level]
            )
        return parts

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's first-word count, then backoff and probability codes for each later word."""
        results = []
        for level, (nodes, prefix_ids) in enumerate(self.walk(grams)):
            if level:
                node_values = np.where(
                    nodes < 0,
                    NO_PROBABILITY,
                    self.parts[f"probabilities{level}"][nodes],
                )
            else:
                cumulative_counts = EliasFano(self.parts["frequencies"])
                node_values = (
                    cumulative_counts[nodes + 1]
                    - cumulative_counts[np.maximum(nodes, 0)]
                )
            results.append(node_values[prefix_ids])
            if level < self.order - 1:
                backoffs = np.where(
                    nodes < 0, FULL_BACKOFF, self.parts[f"backoffs{level}"][nodes]
                )
                results.append(backoffs[prefix_ids])
        return np.stack(results)
