"""Calibrate each scorer's ratings to purchase probabilities using exact isotonic regression.

A *calibration map* has one row per step of a scorer's fitted function: ``scorer``, the step's lower
bound ``from_score``, and its probability ``chance``. The first step starts at negative infinity.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, when

from forecourt.operators.ordered import with_previous
from forecourt.operators.skew import lookup_join
from forecourt.session import ship_package

_STEPS_SCHEMA = "scorer string, score double, pairs double, positives double"


def _pool_adjacent_violators(steps: np.ndarray) -> np.ndarray:
    """Merge adjacent (score, pairs, positives) columns until the positive rate is strictly increasing."""
    violations = np.diff(steps[2] / steps[1], prepend=-1) <= 0
    steps = np.vstack(
        [
            steps[0][~violations],
            np.add.reduceat(steps[1:], np.flatnonzero(~violations), axis=1),
        ]
    )
    pooled: list[list[float]] = []
    for score, pairs, positives in steps.T.tolist():
        while pooled and pooled[-1][2] / pooled[-1][1] >= positives / pairs:
            score, prev_pairs, prev_positives = pooled.pop()
            pairs = pairs + prev_pairs
            positives = positives + prev_positives
        pooled.append([score, pairs, positives])
    return np.array(pooled).T


def _pool_sorted_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each scorer's pooled steps from Arrow batches sorted by scorer and score."""

    def iter_scorer_runs() -> Iterator[tuple[str, np.ndarray]]:
        for batch in batches:
            scorers = pc.run_end_encode(batch["scorer"])
            values = np.stack(
                [column.to_numpy() for column in batch.columns[1:]]
            ).astype(float)
            yield from zip(
                scorers.values.to_pylist(),
                np.split(values, scorers.run_ends.to_numpy(), axis=1),
            )

    for scorer, runs in itertools.groupby(iter_scorer_runs(), lambda run: run[0]):
        steps = np.zeros((3, 0))
        for _, new_steps in runs:
            steps = _pool_adjacent_violators(np.hstack([steps, new_steps]))
        yield pa.record_batch(
            [[scorer] * steps.shape[1], *steps],
            ["scorer", "score", "pairs", "positives"],
        )


def fit_isotonic_calibration(counts: DataFrame) -> DataFrame:
    """Fit a least-squares calibration map from ``pairs`` and ``positives`` per ``scorer`` and ``score``.

    Adjacent violators can be pooled in any order, so scores are range-partitioned and pooled in
    parallel. Only the few remaining steps are shuffled by scorer for the final merge.
    """
    ship_package(counts.sparkSession)
    partitioned = counts.select(
        "scorer", "score", "pairs", "positives"
    ).repartitionByRange("scorer", "score")
    local_steps = partitioned.sortWithinPartitions("scorer", "score").mapInArrow(
        _pool_sorted_batches, _STEPS_SCHEMA
    )
    by_scorer = local_steps.repartition("scorer")
    steps = by_scorer.sortWithinPartitions("scorer", "score").mapInArrow(
        _pool_sorted_batches, _STEPS_SCHEMA
    )
    is_first = expr("score = min(score) OVER (PARTITION BY scorer)")
    from_score = when(is_first, -math.inf).otherwise(col("score")).alias("from_score")
    return steps.select("scorer", from_score, expr("positives / pairs AS chance"))


def apply_calibration(scores: DataFrame, calibration_map: DataFrame) -> DataFrame:
    """Add the calibrated probability ``chance``, or null for an unknown scorer.

    Rows must be unique by ``scorer`` and ``score``, and scores must be finite.
    """
    steps = calibration_map.withColumnRenamed("from_score", "score")
    joined = scores.withColumn("_asked", lit(True)).join(
        steps, ["scorer", "score"], "full"
    )
    forward_filled = with_previous(
        joined, "scorer", "score", "chance", "_earlier"
    ).filter("_asked")
    return forward_filled.select(
        *scores.columns, coalesce("chance", "_earlier").alias("chance")
    )


def with_calibrated_probabilities(
    ratings: DataFrame, probabilities: DataFrame
) -> DataFrame:
    """Add ``chance`` to each rating using a skew-aware left join on scorer and score."""
    probabilities = probabilities.select("score", "scorer", "chance")
    joined = lookup_join(
        ratings, probabilities, ["score", "scorer"], "left", spread=spark_partition_id()
    )
    return joined.select(*ratings.columns, "chance")
