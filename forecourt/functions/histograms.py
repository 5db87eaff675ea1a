"""What a task does with one block of examples while boosted trees are grown.

A *block* is ``(bins, signs, weights, margins)``, each with a column per example: its bin in every
feature, its label as -1 or 1, its weight, and the sum of its leaf values so far in every model.
A tree's *splits* are ``(feature, last_left_bin)``, each by node. Node 1 is the root and the children
of n are 2n and 2n + 1. A node that is not split hands all its examples to the left.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _get_node_indices(bins: np.ndarray, splits: np.ndarray, level: int) -> np.ndarray:
    """Each example's node after ``level`` steps."""
    count = bins.shape[1]
    nodes = np.ones(count, np.intp)
    places = np.arange(count)
    starts = splits[0] * count
    last_left = splits[1].astype(bins.dtype)
    for _ in range(level):
        goes_right = bins.take(starts.take(nodes) + places) > last_left.take(nodes)
        nodes += nodes
        nodes += goes_right
    return nodes


def _compute_pseudo_residuals(
    signs: np.ndarray, margins: np.ndarray, unit: float | None
) -> np.ndarray:
    """The negative gradient of the log loss in whole units. A first tree has no unit and learns the labels."""
    if unit is None:
        return signs.astype(float)
    return np.rint(4 / unit * signs / (1 + np.exp(2 * signs * margins))) * unit


def bin_sums(
    block: Block,
    wanted: Sequence[tuple[np.ndarray, list[int]]],
    level: int,
    width: int,
    unit: float | None,
) -> list[np.ndarray]:
    """For each model's splits and ``wanted`` nodes, weights and weighted targets by node, feature and bin."""
    bins, signs, weights, margins = block
    found = []
    for (splits, nodes), margin in zip(wanted, margins):
        found.append(sums := np.zeros((len(nodes), 2, len(bins), width)))
        if not nodes:
            continue
        first_cell = np.full(2 << level, -1)
        first_cell[nodes] = np.arange(len(nodes)) * width
        starts = first_cell.take(_get_node_indices(bins, splits, level))
        inside = np.flatnonzero(starts >= 0)
        starts = starts.take(inside)
        weight = weights.take(inside).astype(float)
        amounts = weight, weight * _compute_pseudo_residuals(
            signs.take(inside), margin.take(inside), unit
        )
        for feature, own in enumerate(bins):
            cells = starts + own.take(inside)
            for kind, amount in enumerate(amounts):
                sums[:, kind, feature] = np.bincount(
                    cells, amount, len(nodes) * width
                ).reshape(-1, width)
    return found


def add_trees(
    block: Block,
    trees: Sequence[tuple[np.ndarray, int, np.ndarray]],
    unit: float | None,
) -> tuple[Block, list[np.ndarray]]:
    """The block once each model has gained a tree, given as splits, depth and values by node.

    With it come, for each tree, the examples and their weighted squared targets by deepest node.
    """
    bins, signs, weights, margins = block
    moved, spreads = [], []
    for (splits, depth, values), margin in zip(trees, margins):
        nodes = _get_node_indices(bins, splits, depth)
        squares = weights * _compute_pseudo_residuals(signs, margin, unit) ** 2
        spreads.append(
            np.array(
                [np.bincount(nodes, amount, len(values)) for amount in (None, squares)]
            )
        )
        moved.append(margin + values.take(nodes))
    return (bins, signs, weights, np.array(moved)), spreads


def added(these: Sequence[np.ndarray], those: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [one + other for one, other in zip(these, those)]
