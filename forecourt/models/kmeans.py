"""Segmentation with k-means clustering.

Models are fitted on *points*: distinct feature combinations, each weighted by its row count. This is
equivalent to clustering every row, but a fleet buyer becomes a single point, and any number of sales
at list prices reduces to a few hundred points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from forecourt.layout import Layout
from forecourt.models.centres import Centres
from forecourt.models.inputs import repartition_deterministically, training_vectors
from forecourt.operators.encoding import union_with_source
from forecourt.session import (
    cached,
    materialise,
    run_concurrently,
    create_small_dataframe,
)

NUM_SEGMENTS = 7
SEED = 1
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
INIT_STEPS = 2
NUM_RESTARTS = 5

# Feature names never start with an underscore, so this cannot collide with one.
_WEIGHT = "_weight"


class TrainingPoints:
    """The materialised distinct feature combinations of ``df``, with an optional ``weight`` column.

    ``fit`` keeps the best of ``starts`` runs with different seeds.
    """

    def __init__(
        self, df: DataFrame, layout: Layout, weight: str | None = None, starts: int = 1
    ) -> None:
        point_weight = F.sum(weight) if weight else count("*")
        self.layout, self.starts = layout, starts
        self.rows = materialise(
            df.groupBy(*layout.features).agg(point_weight.alias(_WEIGHT))
        )
        self.count = self.rows.count()

    def _fit_all(self, trials: Sequence[tuple[int, int]]) -> list[KMeansModel]:
        """Fit one model per (k, seed) pair concurrently."""
        vectors = self._vectors

        def fit_trial(k: int, seed: int) -> KMeansModel:
            # MLlib would pick the block solver, which fails when initialisation finds fewer than k points.
            estimator = KMeans(
                k=k,
                seed=seed,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
                weightCol=_WEIGHT,
                solver="row",
            )
            model = estimator.setInitSteps(INIT_STEPS).fit(vectors)
            if len(model.clusterCenters()) < min(k, self.count):
                # A few extreme outliers can dominate sampling in an init step, yielding too few centres.
                model = estimator.setInitSteps(k + INIT_STEPS).fit(vectors)
            return model

        return run_concurrently(
            self.rows.sparkSession, *[partial(fit_trial, *trial) for trial in trials]
        )

    @cached_property
    def _vectors(self) -> DataFrame:
        return training_vectors(self.rows, self.count, self.layout.features, _WEIGHT)

    def fit(self, k: int = NUM_SEGMENTS, seed: int = SEED) -> KMeansModel | None:
        """Fit ``k`` centres, capped at the number of points. Return None if there are no points."""
        if not self.count:
            return None
        return min(
            self._fit_all([(k, seed + n) for n in range(self.starts)]),
            key=_training_cost,
        )

    def fit_each(self, k_values: Sequence[int]) -> dict[int, KMeansModel]:
        """Fit a model for each of ``k_values``, which must be in ascending order.

        A model that is no better than one with fewer centres has reached a poor local optimum, and is
        retried with different seeds.
        """
        if not self.count:
            return {}
        models = dict(zip(k_values, self._fit_all([(k, SEED) for k in k_values])))
        costs = [_training_cost(model) for model in models.values()]
        retry_k_values = [
            k
            for i, k in enumerate(k_values)
            if i and costs[i] >= min(costs[:i]) and costs[i] > 0
        ]
        retries = [
            (k, SEED + n) for k in retry_k_values for n in range(1, NUM_RESTARTS)
        ]
        for (k, _), model in zip(retries, self._fit_all(retries)):
            models[k] = min(models[k], model, key=_training_cost)
        return models

    def refine(self, centres: Centres) -> tuple[Centres, int]:
        """Run Lloyd's algorithm from ``centres``; return the final centres and the iteration count.

        Segment IDs are preserved, which MLlib cannot do because it does not accept initial centres.
        """
        with cached(repartition_deterministically(self.rows, self.count)) as points:
            for iteration in range(1, MAX_ITERATIONS + 1):
                means = _segment_means(points, centres) if centres.points else {}
                converged = all(
                    math.dist(mean, centres.points[s]) <= TOLERANCE
                    for s, mean in means.items()
                )
                centres = Centres(self.layout, {**centres.points, **means})
                if converged:
                    break
        return centres, iteration

    def report(self, centres: Centres) -> DataFrame:
        """Return each centre with its cluster size (``members``) and sum of squared distances (``cost``)."""
        cluster_stats = cluster_cost_by_group(
            centres.assign(self.rows), ["segment"], _WEIGHT
        )
        table = centres.to_table(self.rows.sparkSession).join(
            cluster_stats, "segment", "left"
        )
        filled = table.fillna({"members": 0, "cost": 0.0})
        return filled.select("segment", "members", "cost", *self.layout.features)

    def total_weight(self) -> int:
        return self.rows.agg(F.sum(_WEIGHT)).first()[0] or 0


def _training_cost(model: KMeansModel) -> float:
    return model.summary.trainingCost


def _segment_means(points: DataFrame, centres: Centres) -> dict[int, tuple[float, ...]]:
    """Compute the weighted mean of the points nearest to each centre, omitting empty segments.

    Each task pre-aggregates its points into one row per segment. This uses NumPy because a query
    with inlined centres would need to be recompiled and warmed up on every iteration.
    """
    segments = sorted(centres.points)
    features = centres.layout.features
    centre_matrix = np.array([centres.points[segment] for segment in segments])
    sum_columns = ["weight", *[f"sum_{n}" for n in range(len(features))]]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(sum_columns), len(segments)))
        for batch in batches:
            columns, weight = [batch[name].to_numpy() for name in features], batch[
                _WEIGHT
            ].to_numpy()
            nearest = sum(
                (column - centre_matrix[:, [n]]) ** 2
                for n, column in enumerate(columns)
            ).argmin(0)
            totals += [
                np.bincount(nearest, weight * column, len(segments))
                for column in (1, *columns)
            ]
        yield pa.record_batch([segments, *totals], ["segment", *sum_columns])

    schema = ", ".join(["segment bigint", *[f"{name} double" for name in sum_columns]])
    segment_totals = (
        points.mapInArrow(aggregate_partition, schema)
        .groupBy("segment")
        .sum(*sum_columns)
        .collect()
    )
    return {
        segment: tuple(x / weight for x in sums)
        for segment, weight, *sums in segment_totals
        if weight
    }


def cluster_cost_by_group(
    assigned: DataFrame, group_columns: Sequence[str], weight: str
) -> DataFrame:
    """Aggregate segment-assigned rows into ``members`` and ``cost`` per group, weighted by ``weight``."""
    return assigned.groupBy(*group_columns).agg(
        expr(f"sum({weight}) AS members"), expr(f"sum({weight} * sq_distance) AS cost")
    )


def sweep_segment_counts(
    training: TrainingPoints, held_out: TrainingPoints, k_values: Sequence[int]
) -> DataFrame:
    """Compute the training and holdout cost for each of ``k_values``, for use with the elbow method."""
    spark = training.rows.sparkSession
    all_points = union_with_source(
        {"training": training.rows, "held_out": held_out.rows}
    )

    def evaluate_model(k: int, model: KMeansModel) -> tuple:
        centres = Centres.from_model(model, training.layout)
        metrics = {
            split: stats
            for split, *stats in cluster_cost_by_group(
                centres.assign(all_points), ["source"], _WEIGHT
            ).collect()
        }
        sizes, costs = zip(
            *[metrics.get(split, (0, 0.0)) for split in ("training", "held_out")]
        )
        return k, len(centres.points), *sizes, *costs

    results = run_concurrently(
        spark,
        *[partial(evaluate_model, *fit) for fit in training.fit_each(k_values).items()],
    )
    return create_small_dataframe(
        spark,
        results,
        "k int, centres int, training_rows bigint, held_out_rows bigint,"
        " training_cost double, held_out_cost double",
    )
