"""Feature binning for boosting: examples are packed into blocks using one byte per feature."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from forecourt.functions.histograms import Block
from forecourt.models.inputs import (
    MAX_ROWS_PER_PARTITION,
    partition_by_row_hash,
    with_row_hash,
)
from forecourt.session import materialise

NUM_BINS = 32
ROWS_FOR_BORDERS = 10_000
BATCHES_PER_BLOCK = 6


def _sample_rows(df: DataFrame, count: int, fraction: float, seed: int) -> DataFrame:
    """Reproduce the sample that MLlib's trees draw after ``repartition_deterministically``.

    Only row hashes are shuffled. The JVM sampler is required because Python's samplers select
    different rows, which would change the split thresholds.
    """
    spark, df = df.sparkSession, with_row_hash(df)
    hashes_jdf = partition_by_row_hash(df, count).select("_order")._jdf
    seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sampled_jrdd = hashes_jdf.javaRDD().sample(False, fraction, seed)
    sampled_hashes = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_jrdd, hashes_jdf.schema()), spark
    )
    return df.join(broadcast(materialise(sampled_hashes)), "_order", "left_semi")


def _borders(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return midpoint thresholds for quantile bins. Zero is assigned the remainder of ``expected_weight``."""
    is_nonzero = values != 0
    values = values[is_nonzero]
    weights = weights[is_nonzero]
    if (zero_weight := expected_weight - weights.sum()) > 100 * np.finfo(
        float
    ).eps * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    unique_values, inverse = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) <= NUM_BINS:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum()
    thresholds = []
    target = stride = expected_weight / NUM_BINS
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target) < abs(next_weight - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


def find_split_thresholds(
    df: DataFrame, count: int, weight: int, features: Sequence[str], seed: int
) -> list[np.ndarray]:
    """Compute each feature's split thresholds as MLlib would for ``count`` rows with total ``weight``."""
    fraction = min(ROWS_FOR_BORDERS / count, 1.0)
    sample = (_sample_rows(df, count, fraction, seed) if fraction < 1 else df).toArrow()
    weights = sample["weight"].to_numpy().astype(float)
    return [
        _borders(sample[name].to_numpy(), weights, fraction * weight)
        for name in features
    ]


def pack(
    df: DataFrame,
    count: int,
    features: Sequence[str],
    borders: Sequence[np.ndarray],
    n_models: int,
) -> RDD[Block]:
    """Bin all ``count`` rows and pack them into blocks with margins initialised to 0.

    The data is distributed evenly, with a partition count that is a multiple of the default parallelism.
    """
    dtypes = np.min_scalar_type(max(map(len, borders))), np.int8, np.int64

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = [
                np.searchsorted(thresholds, batch[name].to_numpy())
                for name, thresholds in zip(features, borders)
            ]
            columns = (
                bins,
                2 * batch["label"].to_numpy() - 1,
                batch["weight"].to_numpy(),
            )
            packed = [
                [np.array(values).astype(dtype).tobytes()]
                for values, dtype in zip(columns, dtypes)
            ]
            yield pa.record_batch(packed, ["bins", "signs", "weights"])

    def to_blocks(batches: Iterator[Row]) -> Iterator[Block]:
        while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
            bins, (signs,), (weights,) = (
                np.hstack(
                    [
                        np.frombuffer(row[i], dtype).reshape(-1, len(row.signs))
                        for row in chunk
                    ]
                )
                for i, dtype in enumerate(dtypes)
            )
            weights = weights.astype(np.min_scalar_type(weights.max()))
            yield bins, signs, weights, np.zeros((n_models, len(signs)))

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * math.ceil(count / MAX_ROWS_PER_PARTITION / parallelism)
    binned_df = df.select(*features, "label", "weight").mapInArrow(
        to_bins, "bins binary, signs binary, weights binary"
    )
    return binned_df.repartition(n_partitions).rdd.mapPartitions(to_blocks)
