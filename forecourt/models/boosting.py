"""Gradient-boosted trees that scale to large training sets.

MLlib caches several objects per example and model, and scans them once per level of each tree. To
avoid that cost, large datasets are packed into blocks. Tasks build histograms by node, feature and
bin for all depths in one pass, and the driver selects splits from the merged histograms. Thresholds,
gains and leaf values match MLlib's, so both paths produce the same trees apart from tie-breaking.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import histograms
from forecourt.models.binning import find_split_thresholds, pack
from forecourt.models.inputs import training_vectors
from forecourt.session import (
    get_checkpoint_dir,
    run_concurrently,
    create_small_dataframe,
)
from forecourt.sources.folders import scratch_folder

# Up to this row count, Python task startup overhead outweighs the savings from packing.
MAX_UNPACKED_ROWS = 250_000
SUMS_PER_MERGE = 64

_TREES_SCHEMA = "_1 int, _2 string, _3 double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# Pickle these functions by value so workers do not need this package, even in streaming queries.
cloudpickle.register_pickle_by_value(histograms)


class _Tree:
    """A regression tree grown level by level. Its nodes are numbered as in ``histograms``."""

    def __init__(self, depth: int, width: int) -> None:
        self.depth = depth
        self.splits = np.array([[0], [width - 1]]).repeat(1 << depth, axis=1)
        self.gains: dict[int, float] = {}
        self.totals: dict[int, np.ndarray] = {}
        self.spreads = np.zeros((2, 2 << depth))
        # Histogram subtraction: aggregate only the lower-weight sibling and derive the other from the parent.
        self.wanted = [1]
        self._parents: dict[int, np.ndarray] = {}

    def grow(self, node_histograms: np.ndarray) -> None:
        """Add a level, given the ``bin_sums`` of the nodes in ``self.wanted``."""
        level_sums = dict(zip(self.wanted, node_histograms))
        level_sums |= {
            node ^ 1: self._parents[node // 2] - sums
            for node, sums in level_sums.items()
            if node > 1
        }
        self.wanted = []
        for node, sums in level_sums.items():
            self._split(node, sums)
        self._parents = level_sums if self.wanted else {}

    def _split(self, node: int, sums: np.ndarray) -> None:
        """Apply the split with the largest positive variance reduction, if any, taking the first on ties."""
        left = sums.cumsum(axis=2)
        right = left[:, :, -1:] - left
        self.totals[node] = left[:, 0, -1].copy()
        with np.errstate(invalid="ignore"):
            gains = np.nan_to_num(
                left[0] * right[0] * (left[1] / left[0] - right[1] / right[0]) ** 2
            )
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if node >> self.depth or gains[feature, split_bin] <= 0:
            return
        self.splits[:, node] = feature, split_bin
        self.gains[node] = float(gains[feature, split_bin] / self.totals[node][0] ** 2)
        children = 2 * node, 2 * node + 1
        for child, child_sums in zip(children, (left, right)):
            self.totals[child] = child_sums[:, feature, split_bin].copy()
        if not children[0] >> self.depth:
            self.wanted.append(min(children, key=lambda child: self.totals[child][0]))

    def _deepest(self, node: int) -> slice:
        """Return the slice of node indices at maximum depth that the subtree of ``node`` covers."""
        remaining_depth = self.depth + 1 - node.bit_length()
        return slice(node << remaining_depth, (node + 1) << remaining_depth)

    def values(self) -> np.ndarray:
        """Return the leaf prediction (mean target) for each node index at maximum depth."""
        values = np.zeros(2 << self.depth)
        for node in self.totals.keys() - self.gains.keys():
            values[self._deepest(node)] = self.totals[node][1] / self.totals[node][0]
        return values

    def records(
        self, borders: Sequence[np.ndarray], node: int = 1, start_id: int = 0
    ) -> list[tuple]:
        """Serialise the subtree at ``node`` as MLlib node records, with preorder ids from ``start_id``."""
        weight, target_sum = self.totals[node].tolist()
        count, sum_squares = self.spreads[:, self._deepest(node)].sum(axis=1).tolist()
        node_fields = (
            start_id,
            target_sum / weight,
            (sum_squares - target_sum**2 / weight) / weight,
            [weight, target_sum, sum_squares],
            int(count),
        )
        if node not in self.gains:
            return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]
        left = self.records(borders, 2 * node, start_id + 1)
        right = self.records(borders, 2 * node + 1, start_id + 1 + len(left))
        feature, split_bin = self.splits[:, node].tolist()
        split = feature, [float(borders[feature][split_bin])], -1
        return [
            (
                *node_fields,
                self.gains[node],
                start_id + 1,
                start_id + 1 + len(left),
                split,
            ),
            *left,
            *right,
        ]


def _total(sums: RDD[list[np.ndarray]]) -> list[np.ndarray]:
    reduce_depth = math.ceil(math.log(sums.getNumPartitions() + 1, SUMS_PER_MERGE))
    return sums.treeReduce(histograms.added, reduce_depth)


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted tree trainer that minimises log loss and treats every feature as continuous."""

    rounds: int = 10
    max_depth: int = 5
    step: float = 0.1
    seed: int = 1

    def fit(
        self, df: DataFrame, features: Sequence[str]
    ) -> GBTClassificationModel | None:
        """Fit on distinct rows with a 0/1 ``label`` and integer ``weight``. Return None for empty input."""
        return self.fit_depths(df, features, [self.max_depth])[0]

    def fit_depths(
        self, df: DataFrame, features: Sequence[str], depths: Sequence[int]
    ) -> list[GBTClassificationModel | None]:
        """Fit one model for each value in ``depths``, overriding ``max_depth``."""
        spark = df.sparkSession
        count, weight = df.agg(F.count("*"), F.sum("weight")).first()
        if not count:
            return [None] * len(depths)
        if count <= MAX_UNPACKED_ROWS:
            vectors = training_vectors(df, count, features, "label", "weight")
            estimators = [GBTClassifier(**self._settings(depth)) for depth in depths]
            return run_concurrently(
                spark, *[partial(estimator.fit, vectors) for estimator in estimators]
            )
        borders = find_split_thresholds(df, count, weight, features, self.seed)
        blocks = pack(df, count, features, borders, len(depths))
        ensembles = zip(*self._grow(blocks, weight, depths, max(map(len, borders)) + 1))
        return run_concurrently(
            spark, *[partial(self._model, spark, trees, borders) for trees in ensembles]
        )

    def _settings(self, depth: int) -> dict:
        boosting_params = {
            "maxIter": self.rounds,
            "maxDepth": depth,
            "stepSize": self.step,
        }
        return boosting_params | {"seed": self.seed, "weightCol": "weight"}

    def _tree_weights(self) -> list[float]:
        return [1.0] + [self.step] * (self.rounds - 1)

    def _grow(
        self,
        blocks: RDD[histograms.Block],
        weight: int,
        depths: Sequence[int],
        width: int,
    ) -> list[list[_Tree]]:
        """Train and return the trees for each boosting round, one per value in ``depths``."""
        # Targets are at most 4, so sums of multiples of this unit are exact regardless of partitioning.
        exact_unit = 2.0 ** (math.ceil(math.log2(4 * weight)) - 53)
        trees_by_round = []
        cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        try:
            for tree_weight in self._tree_weights():
                unit = exact_unit if trees_by_round else None
                trees_by_round.append(
                    trees := [_Tree(depth, width) for depth in depths]
                )
                level = 0
                while any(tree.wanted for tree in trees):
                    histogram_requests = [(tree.splits, tree.wanted) for tree in trees]
                    build_histograms = partial(
                        histograms.bin_sums,
                        wanted=histogram_requests,
                        level=level,
                        width=width,
                        unit=unit,
                    )
                    for tree, node_histograms in zip(
                        trees, _total(blocks.map(build_histograms))
                    ):
                        tree.grow(node_histograms)
                    level += 1
                fitted_trees = [
                    (tree.splits, tree.depth, tree_weight * tree.values())
                    for tree in trees
                ]
                updated_rdd = blocks.map(
                    partial(histograms.add_trees, trees=fitted_trees, unit=unit)
                )
                cached_rdds.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK))
                for tree, leaf_stats in zip(trees, _total(updated_rdd.values())):
                    tree.spreads = leaf_stats
                cached_rdds.pop(0).unpersist()
                blocks = updated_rdd.keys()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return trees_by_round

    def _model(
        self, spark: SparkSession, trees: Sequence[_Tree], borders: Sequence[np.ndarray]
    ) -> GBTClassificationModel:
        """Build an MLlib model by saving and loading the trees, as PySpark cannot construct one directly."""
        depth = trees[0].depth

        def build_metadata(class_name: str, params: dict, **extra_metadata: int) -> str:
            identifiers = {
                "class": f"org.apache.spark.ml.{class_name}",
                "uid": f"trees_{uuid.uuid4().hex[:12]}",
            }
            param_maps = {
                "paramMap": params,
                "defaultParamMap": {"impurity": "variance"},
            }
            provenance = {
                "timestamp": time.time_ns() // 1_000_000,
                "sparkVersion": spark.version,
            }
            return json.dumps(identifiers | param_maps | provenance | extra_metadata)

        extra_metadata = {"numFeatures": len(borders), "numTrees": len(trees)}
        model_metadata = build_metadata(
            "classification.GBTClassificationModel",
            self._settings(depth),
            **extra_metadata,
        )
        trees_metadata = [
            (
                tree_id,
                build_metadata(
                    "regression.DecisionTreeRegressionModel", {"maxDepth": depth}
                ),
                weight,
            )
            for tree_id, weight in enumerate(self._tree_weights())
        ]
        nodes = [
            (tree_id, record)
            for tree_id, tree in enumerate(trees)
            for record in tree.records(borders)
        ]
        with scratch_folder(spark, get_checkpoint_dir(spark)) as folder:
            create_small_dataframe(spark, [(model_metadata,)], "value string").coalesce(
                1
            ).write.text(f"{folder}/metadata")
            create_small_dataframe(spark, trees_metadata, _TREES_SCHEMA).coalesce(
                1
            ).write.parquet(f"{folder}/treesMetadata")
            create_small_dataframe(spark, nodes, _NODES_SCHEMA).coalesce(
                1
            ).write.parquet(f"{folder}/data")
            return GBTClassificationModel.load(folder)
