"""NumPy routines for nearest-neighbour search, each run by a task on one bounded block of points."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

POINTS_PER_LEAF = 1_024
QUERIES_PER_BLOCK = 2_048


def to_matrix(block: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([block[name].to_numpy() for name in columns])


def _find_balanced_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Find an axis and a cut point near its mean with at least ``min_leaf_size`` points on each side.

    Axes are tried in descending order of variance. Return None if there is no such split.
    """
    for axis in np.argsort(-points.var(0), kind="stable"):
        values, counts = np.unique(points[:, axis], return_counts=True)
        n_left = counts.cumsum()[:-1]
        cuts = values[:-1] / 2 + values[1:] / 2
        cuts = cuts[
            (n_left >= min_leaf_size)
            & (len(points) - n_left >= min_leaf_size)
            & (cuts < values[1:])
        ]
        if len(cuts):
            return int(axis), float(
                cuts[np.abs(cuts - points[:, axis].mean()).argmin()]
            )
    return None


class KDTree:
    """A k-d tree with ``min_leaf_size`` to ``max_leaf_size`` points per leaf, where possible."""

    def __init__(
        self, points: np.ndarray, min_leaf_size: int, max_leaf_size: int
    ) -> None:
        self.splits: dict[int, tuple[int, float, int]] = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > max_leaf_size and (
                split := _find_balanced_split(node_points, min_leaf_size)
            ):
                axis, cut = split
                left_child = 2 * len(self.splits) + 1
                self.splits[node] = (axis, cut, left_child)
                is_left = node_points[:, axis] <= cut
                stack += [
                    (left_child, node_points[is_left]),
                    (left_child + 1, node_points[~is_left]),
                ]

    def reached(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of points inside it or closer to it than their search radius."""
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, rows, sq_offsets = stack.pop()
            if not len(rows):
                continue
            if node not in self.splits:
                yield node, rows
                continue
            axis, cut, left_child = self.splits[node]
            offsets = points[rows, axis] - cut
            for child, is_outside in (
                (left_child, offsets > 0),
                (left_child + 1, offsets <= 0),
            ):
                child_sq_offsets = sq_offsets.copy()
                child_sq_offsets[is_outside, axis] = offsets[is_outside] ** 2
                in_radius = ~is_outside | (child_sq_offsets.sum(1) < sq_radii[rows])
                stack.append((child, rows[in_radius], child_sq_offsets[in_radius]))

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points it contains."""
        return self.reached(points, np.zeros(len(points)))


def find_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, count: int, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``count`` approximate nearest neighbours.

    All points are returned if there are fewer than ``count``. The squared distance to the furthest
    neighbour is at most ``slack`` times that of an exact search.
    """
    count = min(count, len(points))
    tree = KDTree(points, count, POINTS_PER_LEAF)
    indices_by_leaf = dict(tree.homes(points))
    neighbours = np.zeros((len(queries), count), dtype=np.int64)
    distances = np.full((len(queries), count), np.nan)
    query_leaves = np.empty(len(queries), dtype=np.int64)

    def search_leaf(leaf: int, query_indices: np.ndarray) -> None:
        """Select candidates from the leaf with a matrix product, then update the top k by exact distance."""
        point_indices = indices_by_leaf[leaf]
        origin = np.median(points[point_indices], axis=0)
        centred = points[point_indices] - origin
        for start in range(0, len(query_indices), QUERIES_PER_BLOCK):
            rows = query_indices[start : start + QUERIES_PER_BLOCK]
            approx_scores = (centred**2).sum(1) - 2 * (
                queries[rows] - origin
            ) @ centred.T
            candidates = point_indices[approx_scores.argpartition(count - 1)[:, :count]]
            exact_dists = ((queries[rows, None, :] - points[candidates]) ** 2).cumsum(
                2
            )[:, :, -1]
            candidates = np.hstack([neighbours[rows], candidates])
            exact_dists = np.hstack([distances[rows], exact_dists])
            order = np.lexsort((candidates, exact_dists))[:, :count]
            neighbours[rows] = np.take_along_axis(candidates, order, 1)
            distances[rows] = np.take_along_axis(exact_dists, order, 1)

    for leaf, rows in tree.homes(queries):
        query_leaves[rows] = leaf
        search_leaf(leaf, rows)
    for leaf, rows in tree.reached(queries, distances[:, -1] / slack):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    return neighbours, distances
