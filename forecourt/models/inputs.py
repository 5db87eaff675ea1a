"""Prepare weighted feature rows for model training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from forecourt.functions.sql_text import literal, quoted
from forecourt.session import materialise

MAX_ROWS_PER_PARTITION = 2_000_000
MIN_ROWS_PER_TASK = 2_500


def _feature_vector(features: Sequence[str]) -> Column:
    values = expr(f"array({', '.join(map(quoted, features))})")
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(features)}}
    )


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the feature columns into the MLlib vector ``features``, with its size in the metadata."""
    return df.select("*", _feature_vector(features))


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add ``_order``, a hash of the whole row."""
    return df.withColumn("_order", xxhash64("*"))


def partition_by_row_hash(df: DataFrame, count: int) -> DataFrame:
    """Repartition ``df``, which has ``count`` rows, and sort each partition by ``_order``.

    Training runs dozens of short stages. Scaling the partition count with the square root of the row
    count balances scheduling overhead against task duration, up to ``MAX_ROWS_PER_PARTITION``.
    """
    num_partitions = max(
        math.sqrt(count / MIN_ROWS_PER_TASK), count / MAX_ROWS_PER_PARTITION, 1
    )
    return df.repartition(math.ceil(num_partitions), "_order").sortWithinPartitions(
        "_order"
    )


def repartition_deterministically(df: DataFrame, count: int) -> DataFrame:
    """Partition and sort the ``count`` distinct rows of ``df`` based only on their contents.

    MLlib samples by position, so this is required for a seeded fit to be reproducible across file
    layouts and cluster sizes.
    """
    return partition_by_row_hash(with_row_hash(df), count).drop("_order")


def training_vectors(
    df: DataFrame, count: int, features: Sequence[str], *keep: str
) -> DataFrame:
    """Return the ``features`` vector and ``keep`` columns, deterministically partitioned.

    The result is materialised because MLlib reads it repeatedly.
    """
    return materialise(
        repartition_deterministically(df, count).select(
            _feature_vector(features), *keep
        )
    )


@dataclass(frozen=True)
class Standardiser:
    """Z-score scaler holding each feature's mean and sample standard deviation (0 if constant)."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], weight: str = "1"
    ) -> Standardiser:
        """Compute feature means and standard deviations, using ``weight`` as a frequency weight.

        Squared deviations are summed in a second pass to avoid precision loss with large encoded values.
        """
        columns = list(map(quoted, features))
        total_weight, *stats = df.selectExpr(
            f"sum({weight})",
            *[
                f"struct(sum({weight} * {x}) / sum({weight}), min({x}) < max({x}))"
                for x in columns
            ],
        ).first()
        if total_weight is None:
            return cls({name: (0.0, 0.0) for name in features})
        sums_of_squares = df.selectExpr(
            *[
                f"sum({weight} * pow({x} - {literal(mean)}, 2))"
                for x, (mean, _) in zip(columns, stats)
            ]
        ).first()
        return cls(
            {
                name: (
                    mean,
                    math.sqrt(sum_sq / (total_weight - 1)) if has_variance else 0.0,
                )
                for name, (mean, has_variance), sum_sq in zip(
                    features, stats, sums_of_squares
                )
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score, or 0 if the feature is constant."""
        return df.withColumns(
            {
                name: expr(
                    f"({quoted(name)} - {literal(mean)}) / {literal(sd)}"
                    if sd
                    else "0D"
                )
                for name, (mean, sd) in self.moments.items()
            }
        )
