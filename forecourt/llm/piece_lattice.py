"""SentencePiece vocabulary and the lattice of all possible segmentations of a text.

A lattice node is a byte of the normalised text, and an edge is a piece that starts there. Texts
are split at boundaries that no piece can span, so the lattice is a sequence of small independent
segments, and each distinct segment is computed only once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from forecourt.llm.arrays import (
    to_binary_array,
    from_bytes,
    lengths_to_offsets,
    ranges,
    mark_run_starts,
)
from forecourt.llm.frames import iter_array_chunks
from forecourt.llm.words import WordCache

SPACE_MARK = "▁"
# Penalty in nats, relative to the rarest piece, for an unknown character or a fallback byte.
FALLBACK_PENALTY = 10.0
# The backward pass is vectorised for this many nodes per segment. Longer segments are rare and finish in a loop.
MAX_IN_STEP = 128
_NODES_PER_STEP = 1 << 15


class PieceVocabulary:
    """A model's pieces as bytes, with the space marker replaced by a space, and their log weights.

    Unigram model scores are already log probabilities. Scores of other model types only rank the
    pieces, so they are converted to weights using Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        names = processor.id_to_piece(ids)
        scores = np.array(processor.get_score(ids))
        is_byte = np.array(processor.is_byte(ids))
        is_control = np.array(processor.is_control(ids))
        is_special = (
            is_byte | is_control | processor.is_unused(ids) | processor.is_unknown(ids)
        )
        normal_ids = np.flatnonzero(~is_special)

        piece_bytes = [
            b"" if control else name.replace(SPACE_MARK, " ").encode()
            for name, control in zip(names, is_control)
        ]
        piece_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self.byte_ids = np.zeros(256, np.int64) if is_byte.any() else None
        for piece_id in np.flatnonzero(is_byte):
            piece_bytes[piece_id] = bytes.fromhex(names[piece_id][3:5])
            self.byte_ids[piece_bytes[piece_id][0]] = piece_id
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        # Pieces whose leading space is the model's dummy prefix when they start a text.
        self._opens_text = np.zeros(len(ids), bool)
        if processor.normalize("a").startswith(SPACE_MARK):
            self._opens_text[normal_ids] = [
                names[piece_id].startswith(SPACE_MARK) for piece_id in normal_ids
            ]

        if np.array_equal(scores, np.rint(scores)):
            ranked_ids = normal_ids[np.argsort(-scores[normal_ids], kind="stable")]
            scores[ranked_ids] = -np.log(np.arange(len(ranked_ids)) + 1)
            scores[normal_ids] -= np.logaddexp.reduce(scores[normal_ids])
        self.weights = np.full(len(ids), scores[normal_ids].min() - FALLBACK_PENALTY)
        self.weights[normal_ids] = scores[normal_ids]
        self._index(
            {piece_bytes[piece_id]: piece_id for piece_id in normal_ids.tolist()}
        )

    def _index(self, pieces: dict[bytes, int]) -> None:
        """Build a bitmap trie with one bit per (state, byte); the ``i``-th set bit leads to state ``i``."""
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = np.zeros(len(prefixes) << 8, bool)
        transitions[
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        ] = True
        self._steps = np.packbits(transitions, bitorder="little").view("<u8")
        self._steps_before = lengths_to_offsets(np.bitwise_count(self._steps))
        self._completed = np.array([pieces.get(prefix, -1) for prefix in prefixes])
        # Whether a byte may follow another within one edge.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for prefix in prefixes:
            if len(prefix) > 1:
                self.joins[prefix[-2], prefix[-1]] = True

    def _follow(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte, returning 0 where there is no transition."""
        word_idx = states << 2 | data >> 6
        prefix_bits = self._steps.take(word_idx) << (63 - (data & 63))
        return (self._steps_before.take(word_idx) + np.bitwise_count(prefix_bits)) * (
            prefix_bits.view(np.int64) < 0
        )

    def normalise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the model's normalisation and return the offsets and bytes of the texts."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalised = [
            self.processor.normalize(raw.decode(errors="replace")) for raw in raw_texts
        ]
        return from_bytes(
            pa.array(
                [text.replace(SPACE_MARK, " ") for text in normalised],
                pa.large_string(),
            )
        )

    def edges(self, data: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Return the node, length and piece id of each edge within its node's ``remaining`` bytes, longest first."""
        matches = []
        node = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        length = 0
        while len(node):
            state = self._follow(state, data[node + length])
            length += 1
            piece = self._completed[state]
            terminal = np.flatnonzero(piece >= 0)
            matches.append(
                np.stack(
                    [node[terminal], np.full_like(terminal, length), piece[terminal]]
                )
            )
            active = np.flatnonzero((state > 0) & (remaining[node] > length))
            node, state = node[active], state[active]
        edges = np.concatenate(matches, axis=1)

        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.zeros(len(data), np.int64)
        char_widths[char_starts] = np.diff(char_starts, append=len(data))
        char_widths[edges[0][edges[1] == char_widths[edges[0]]]] = 0
        unknown = np.flatnonzero(char_widths)
        if self.byte_ids is None:
            fallback = [
                unknown,
                char_widths[unknown],
                np.full_like(unknown, self.processor.unk_id()),
            ]
        else:
            unknown = ranges(unknown, char_widths[unknown])
            fallback = [unknown, np.ones_like(unknown), self.byte_ids[data[unknown]]]
        edges = np.concatenate([edges, np.stack(fallback)], axis=1)
        return edges.take(
            np.argsort((edges[0] << 16) - edges[1], kind="stable"), axis=1
        )

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[str]:
        """Decode each id sequence to text. Out-of-vocabulary ids decode as the unknown piece."""
        in_vocab = (ids >= 0) & (ids < len(self.spellings))
        ids = np.where(in_vocab, ids, self.processor.unk_id()).astype(np.int32)
        starts, data = from_bytes(self.spellings.take(ids))
        raw_texts = to_binary_array(starts[offsets], data).to_pylist()
        first_piece_idx = np.searchsorted(starts, starts[offsets[:-1]], "right") - 1
        has_dummy_prefix = [
            bool(raw and self._opens_text[ids[idx]])
            for raw, idx in zip(raw_texts, first_piece_idx)
        ]
        return [
            raw[skip:].decode(errors="replace")
            for raw, skip in zip(raw_texts, has_dummy_prefix)
        ]


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of texts. A path's probability is the product of its edge probabilities.

    Text ``i`` starts at position ``text_offsets[i]``, and its segments start at ``link_offsets``.
    A position's outgoing edges run from ``first_edge[position]`` through the edge whose ``below`` is 0.
    """

    text_offsets: np.ndarray
    link_offsets: np.ndarray
    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    log_chance: np.ndarray
    # Total probability of the node's later edges, and log probability of all its other edges.
    below: np.ndarray
    log_others: np.ndarray


def _compute_backward_log_weights(
    edge_offsets: np.ndarray,
    weights: np.ndarray,
    target: np.ndarray,
    remaining: np.ndarray,
) -> np.ndarray:
    """Return the log weight of all paths from each node to its segment's end: the exact A* heuristic."""
    backward = np.zeros(len(edge_offsets))
    counts = np.diff(edge_offsets)
    batched_nodes = np.flatnonzero((counts > 0) & (remaining <= MAX_IN_STEP))
    batched_nodes = batched_nodes[
        np.argsort(remaining[batched_nodes].astype(np.int16), kind="stable")
    ]
    for batch in np.split(
        batched_nodes, np.flatnonzero(mark_run_starts(remaining[batched_nodes]))[1:]
    ):
        edges = ranges(edge_offsets[batch], counts[batch])
        scores = weights[edges] + backward[target[edges]]
        backward[batch] = np.logaddexp.reduceat(
            scores, lengths_to_offsets(counts[batch])[:-1]
        )

    scalar_nodes = np.flatnonzero((counts > 0) & (remaining > MAX_IN_STEP))
    log_sums, edge_offsets, weights, target = map(
        memoryview, (backward, edge_offsets, weights, target)
    )
    for node in memoryview(scalar_nodes[::-1]):
        scores = [
            weights[edge] + log_sums[target[edge]]
            for edge in range(edge_offsets[node], edge_offsets[node + 1])
        ]
        max_score = max(scores)
        log_sums[node] = max_score + math.log(
            sum([math.exp(score - max_score) for score in scores])
        )
    return backward


class _GrowableArray:
    """A dynamic array that over-allocates to amortise the cost of appending."""

    def __init__(self, kind: type) -> None:
        self._room = self.values = np.zeros(0, kind)

    def extend(self, new_values: np.ndarray) -> None:
        size = len(self.values) + len(new_values)
        if size > len(self._room):
            self._room = np.empty(2 * size, self._room.dtype)
            self._room[: len(self.values)] = self.values
        self._room[len(self.values) : size] = new_values
        self.values = self._room[:size]


class LatticeBuilder:
    """Builds lattices in which a path's weight is the product of its piece weights to the power ``alpha``."""

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        alpha: float,
        max_remembered_bytes: int = 1 << 20,
    ) -> None:
        self.vocabulary = vocabulary
        self.alpha = alpha
        self.max_remembered_bytes = max_remembered_bytes
        self._forget()

    def _forget(self) -> None:
        self._seen = WordCache(slot_bits=20)
        self._first_edge = _GrowableArray(np.int32)
        self._edges = [
            _GrowableArray(dtype)
            for dtype in (np.int32, np.int16, np.float32, np.float32, np.float32)
        ]

    def _weigh(self, segments: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the first edge index of each node in ``segments``, and the edge attribute columns."""
        offsets, data = from_bytes(segments)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        node, length, piece = self.vocabulary.edges(data, remaining)
        counts = np.bincount(node, minlength=len(data))
        edge_offsets = lengths_to_offsets(counts)

        target = np.where(length < remaining[node], node + length, len(data))
        weights = self.alpha * self.vocabulary.weights[piece]
        backward = _compute_backward_log_weights(
            edge_offsets, weights, target, remaining
        )
        log_prob = weights + backward[target] - backward[node]

        nodes = np.arange(len(data))
        prob = np.exp(log_prob).clip(1e-30)
        prefix_sum = np.zeros(len(node))
        suffix_sum = np.zeros(len(node))
        for rank in range(1, counts.max()):
            nodes = nodes[counts[nodes] > rank]
            forward_idx = edge_offsets[nodes] + rank
            reverse_idx = edge_offsets[nodes + 1] - 1 - rank
            prefix_sum[forward_idx] = (
                prefix_sum[forward_idx - 1] + prob[forward_idx - 1]
            )
            suffix_sum[reverse_idx] = (
                suffix_sum[reverse_idx + 1] + prob[reverse_idx + 1]
            )
        with np.errstate(divide="ignore"):
            return edge_offsets[:-1], [
                piece,
                length,
                log_prob,
                suffix_sum,
                np.log(prefix_sum + suffix_sum),
            ]

    def build(self, texts: pa.Array) -> Lattice:
        if len(self._first_edge.values) > self.max_remembered_bytes:
            self._forget()
        text_offsets, data = self.vocabulary.normalise(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.vocabulary.joins.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segment_ids, uncached = self._seen.number(
            to_binary_array(segment_offsets, data)
        )

        for chunk in iter_array_chunks(uncached, _NODES_PER_STEP):
            first_edge, columns = self._weigh(uncached[chunk])
            self._first_edge.extend(len(self._edges[0].values) + first_edge)
            for cached_column, new_values in zip(self._edges, columns):
                cached_column.extend(new_values)
        nodes = ranges(
            from_bytes(self._seen.words)[0][segment_ids], np.diff(segment_offsets)
        )
        edges = [cached_column.values for cached_column in self._edges]
        return Lattice(
            text_offsets, segment_offsets, self._first_edge.values.take(nodes), *edges
        )
