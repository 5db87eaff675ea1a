"""Fitting a small model to a bounded sample of labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from forecourt.functions.sql_text import map_literal
from forecourt.llm.frames import map_batches

Model = TypeVar("Model")

MAX_CLASSES = 10_000
# Per-row overhead added to the text size, so the byte budget also limits the row count.
ROW_BYTES = 256
_HASH_RANGE = 1 << 40


def fit_on_sample(
    examples: DataFrame,
    max_bytes: int,
    train: Callable[[pa.Array, np.ndarray, dict[str, float]], Model],
) -> Model:
    """Run ``train`` in a single task on a stratified sample of about ``max_bytes`` from ``examples``.

    The byte budget is split evenly across labels, so rare classes are kept in full. Whole texts are
    sampled by hash and deduplicated per label, making the sample independent of row order and
    partitioning. ``train`` receives the texts, their label indices, and the sampling rate of each
    label in sorted label order. Rows with a null ``label`` or ``text`` are dropped.
    """
    examples = examples.select(
        col("label").cast("string"), col("text").cast("string")
    ).dropna()
    label_sizes = (
        examples.groupBy("label")
        .agg(F.sum(octet_length("text") + ROW_BYTES))
        .take(MAX_CLASSES + 1)
    )
    if len(label_sizes) > MAX_CLASSES:
        raise ValueError(
            f"the label column has over {MAX_CLASSES} values, so it holds no classes"
        )
    sampling_rates = {
        label: min(1.0, max_bytes / len(label_sizes) / size)
        for label, size in sorted(label_sizes)
    }

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        label_to_index = {label: index for index, label in enumerate(sampling_rates)}
        texts = [pa.array([], pa.large_binary())]
        labels = []
        for batch in batches:
            texts.append(batch["text"].cast(pa.large_binary()))
            labels += [label_to_index[label] for label in batch["label"].to_pylist()]
        yield (
            [
                pickle.dumps(
                    train(
                        pa.concat_arrays(texts), np.array(labels, int), sampling_rates
                    )
                )
            ],
        )

    rate = expr(map_literal(sampling_rates))[col("label")] if sampling_rates else lit(0)
    sample_df = examples.filter(
        pmod(xxhash64("text"), lit(_HASH_RANGE)) < rate * _HASH_RANGE
    ).distinct()
    sorted_df = sample_df.repartition(1).sortWithinPartitions(xxhash64("text"), "label")
    # Spark launches no task for an empty sample, so fall back to fitting on the driver.
    model_rows = map_batches(
        sorted_df, fit_partition, "model binary"
    ).collect() or next(fit_partition(iter([])))
    return pickle.loads(model_rows[0][0])
