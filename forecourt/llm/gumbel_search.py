"""Sample lattice paths without replacement using A* search with Gumbel noise.

Adding Gumbel noise to every path's log probability and taking the top k samples k paths without
replacement (Kool et al., 2019). The noise is sampled top-down: each queue entry represents a set
of paths, and its priority is the maximum perturbed score in that set. Because the lattice
probabilities are exact, forward sampling finds an entry's best path without backtracking. The
entry's remaining paths are pushed back onto the queue, with one entry for each node at which they
first diverge from that path.

The search is vectorised across all texts in a lattice. Random numbers are hashes of a text's seed
and a position within it, so a text's samples do not depend on the other texts in the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    reduce_segments,
    mark_run_starts,
)
from forecourt.llm.piece_lattice import MAX_IN_STEP, Lattice

# Log probabilities are summed in fixed point at this resolution, so summation order cannot affect rounding.
_UNIT = 2.0**-30


@dataclass(frozen=True)
class SampledPaths:
    """One sampled path per text with paths remaining. Its positions and edges start at ``offsets[text]``."""

    found: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    edges: np.ndarray
    log_prob: np.ndarray
    perturbed: np.ndarray
    # Queue entries: for each step, the perturbed log mass of the paths that first diverge there.
    queued: np.ndarray
    # The position where this path diverged from an earlier one, and a mask of that node's visited edges.
    fork: np.ndarray
    used: np.ndarray


class GumbelSearch:
    def __init__(self, lattice: Lattice, seeds: np.ndarray) -> None:
        self.lattice = lattice
        self.seeds = mix64(seeds.view(np.uint64))
        self.starts = lattice.text_offsets[:-1]
        self.ends = lattice.text_offsets[1:]
        self.link_text = (
            np.searchsorted(lattice.text_offsets, lattice.link_offsets[:-1], "right")
            - 1
        )
        self.choices = np.arange(int(lattice.length.max(initial=0)) + 1)
        self.paths: list[SampledPaths] = []
        self._streams = 0

    def _new_stream(self) -> np.ndarray:
        """Return a new random stream key per text, offset so that positions are relative to the text's start."""
        self._streams += 1
        return (
            mix64(self.seeds + np.uint64(self._streams))
            - self.starts.view(np.uint64) * GOLDEN_GAMMA
        )

    @staticmethod
    def _uniform(stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        hashes = mix64(stream + positions.view(np.uint64) * GOLDEN_GAMMA)
        return ((hashes >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52

    def _gumbel(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return -np.log(-np.log(self._uniform(stream, positions)))

    def _sample_edges(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        tail_probs = self.lattice.below
        draws = self._uniform(stream, positions)
        edges = (
            self.lattice.first_edge[positions]
            .astype(np.int64)
            .clip(max=len(tail_probs) - 1)
        )
        pending = np.flatnonzero(draws < tail_probs[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] < tail_probs[edges[pending]]]
        return edges

    def _sample_onwards(
        self, path_edges: np.ndarray, resume_positions: np.ndarray
    ) -> None:
        """Sample forward from ``resume_positions`` in all lattice segments, filling ``path_edges`` in place."""
        lattice = self.lattice
        positions = np.maximum(
            lattice.link_offsets[:-1], resume_positions[self.link_text]
        )
        ends = lattice.link_offsets[1:]
        stream = self._new_stream()[self.link_text]
        for _ in range(MAX_IN_STEP):
            active = np.flatnonzero(positions < ends)
            if not len(active):
                return
            positions = positions[active]
            ends = ends[active]
            stream = stream[active]
            path_edges[positions] = edges = self._sample_edges(stream, positions)
            positions = positions + lattice.length[edges]

        for start, stop, segment_stream in zip(positions, ends, stream):
            edges = self._sample_edges(segment_stream, np.arange(start, stop))
            lengths, step = lattice.length[edges].tolist(), 0
            while step < len(lengths):
                path_edges[start + step] = edges[step]
                step += lengths[step]

    def _log_chances(self, positions: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Return the edge log probabilities at each position, with -inf for ``used`` and missing edges."""
        edges = self.lattice.first_edge[positions][:, None] + self.choices
        edges = edges.clip(max=len(self.lattice.below) - 1)
        last_choice = np.argmax(self.lattice.below[edges] == 0, axis=1)
        return np.where(
            (self.choices <= last_choice[:, None]) & ~used,
            self.lattice.log_chance[edges],
            -np.inf,
        )

    def _finish(
        self,
        path_edges: np.ndarray,
        perturbed: np.ndarray,
        fork: np.ndarray,
        used: np.ndarray,
    ) -> None:
        """Record the paths in ``path_edges`` and enqueue the alternatives that diverge at or after ``fork``."""
        positions = np.flatnonzero(path_edges >= 0)
        edges = path_edges[positions].astype(np.int64)
        offsets = np.searchsorted(positions, self.lattice.text_offsets)
        counts = np.diff(offsets)
        prefix_sums = lengths_to_offsets(
            (self.lattice.log_chance[edges] / _UNIT).astype(np.int64)
        )
        branch_log_probs = np.where(
            positions >= np.repeat(fork, counts),
            self.lattice.log_others[edges],
            -np.inf,
        )
        forked = used.any(axis=1)
        unused_log_probs = self._log_chances(fork[forked], used[forked])
        branch_log_probs[np.searchsorted(positions, fork[forked])] = (
            np.logaddexp.reduce(unused_log_probs, axis=1)
        )
        queued = (
            prefix_sums[:-1] - np.repeat(prefix_sums[offsets[:-1]], counts)
        ) * _UNIT + branch_log_probs
        queued += self._gumbel(np.repeat(self._new_stream(), counts), positions)
        log_prob = np.diff(prefix_sums[offsets]) * _UNIT
        found = perturbed > -np.inf
        self.paths.append(
            SampledPaths(
                found,
                offsets,
                positions,
                edges,
                log_prob,
                perturbed,
                queued,
                fork,
                used,
            )
        )

    def _best_queued(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the best queued score per sampled path and text, both raw and truncated at the path's score."""
        best_scores = np.stack(
            [
                reduce_segments(np.maximum, p.queued, p.offsets, -np.inf)
                for p in self.paths
            ]
        )
        return best_scores, -np.logaddexp(
            -best_scores, -np.stack([p.perturbed for p in self.paths])
        )

    def _pop(self) -> None:
        """Pop each text's highest-priority queue entry and expand it into its best path."""
        best_scores, priority = self._best_queued()
        parent_indices = priority.argmax(axis=0)
        perturbed = priority.max(axis=0)
        path_edges = np.full(len(self.lattice.first_edge), -1, np.int32)
        fork = self.ends.copy()
        used = np.zeros((len(self.ends), len(self.choices)), bool)
        for path_idx, parent in enumerate(self.paths):
            selected = (parent_indices == path_idx) & (perturbed > -np.inf)
            counts = np.diff(parent.offsets)
            target_scores = np.where(selected, best_scores[path_idx], np.nan)
            steps = np.flatnonzero(parent.queued == np.repeat(target_scores, counts))
            steps = steps[
                mark_run_starts(np.searchsorted(parent.offsets, steps, "right"))
            ]
            parent.queued[steps] = -np.inf
            fork[selected] = parent.places[steps]
            used[selected] = (
                parent.used[selected] & (fork == parent.fork)[selected, None]
            )
            used[
                selected, parent.edges[steps] - self.lattice.first_edge[fork[selected]]
            ] = True
            shared_prefix = ranges(
                parent.offsets[:-1][selected], steps - parent.offsets[:-1][selected]
            )
            path_edges[parent.places[shared_prefix]] = parent.edges[shared_prefix]

        active = np.flatnonzero(perturbed > -np.inf)
        noise = self._gumbel(
            self._new_stream()[active, None], self.starts[active, None] + self.choices
        )
        choice = np.argmax(
            self._log_chances(fork[active], used[active]) + noise, axis=1
        )
        used[active, choice] = True
        path_edges[fork[active]] = self.lattice.first_edge[fork[active]] + choice
        resume_positions = fork.copy()
        resume_positions[active] += self.lattice.length[path_edges[fork[active]]]
        self._sample_onwards(path_edges, resume_positions)
        self._finish(path_edges, perturbed, fork, used)

    def run(self, count: int) -> np.ndarray:
        """Fill ``paths`` with ``count`` samples and return the log inclusion probability of each.

        This is the probability of exceeding the highest perturbed score among the unsampled paths.
        """
        perturbed = self._gumbel(self._new_stream(), self.starts)
        path_edges = np.full(len(self.lattice.first_edge), -1, np.int32)
        self._sample_onwards(path_edges, self.starts)
        self._finish(
            path_edges,
            perturbed,
            self.starts,
            np.zeros((len(self.ends), len(self.choices)), bool),
        )
        for _ in range(count - 1):
            self._pop()
        margin = np.stack(
            [paths.log_prob for paths in self.paths]
        ) - self._best_queued()[1].max(axis=0)
        return np.where(
            margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
        )
