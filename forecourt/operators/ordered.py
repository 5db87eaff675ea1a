"""Order-dependent operations within groups that avoid sorting a whole group in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
)

from forecourt.functions.sql_text import quoted
from forecourt.operators.skew import HotKeys
from forecourt.session import materialise, shuffle_partitions

MAX_RANGES = 8_192


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str = "row_seq"
) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Tied rows must be exact duplicates.

    Map-side aggregation means a hot key shuffles only one row per task. Aggregating each column
    separately lets Spark use a hash aggregate for numeric tables.
    """
    latest_values = [
        expr(f"max_by({quoted(name)}, {quoted(order_col)}) AS {quoted(name)}")
        for name in df.columns
        if name not in (*key_cols, order_col)
    ]
    return df.groupBy(*key_cols).agg(F.max(order_col).alias(order_col), *latest_values)


def latest_per_customer(df: DataFrame) -> DataFrame:
    """Return the latest row for each customer, dropping rows with a null customer ID."""
    return latest_per_key(df.filter("customer_id IS NOT NULL"), ["customer_id"])


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based rank in ``place``.

    A large group is never shuffled in full to one task. Spark limits each group to ``count`` rows per
    map task before the shuffle. If ``count`` exceeds the threshold for that optimisation, the limit
    is first applied to hash buckets within each group.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(col("place") <= count)

    spark = df.sparkSession
    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df, *group_cols, pmod(F.hash(*df.columns), lit(shuffle_partitions(spark)))
        )
    return take_top_n(df, *group_cols)


def _with_range_bucket(
    df: DataFrame, order_col: str, reference_df: DataFrame
) -> DataFrame:
    """Add ``_range``, an ascending bucket index for ``order_col`` based on the quantiles of ``reference_df``."""
    num_buckets = min(2 * shuffle_partitions(df.sparkSession), MAX_RANGES)
    quantiles = reference_df.approxQuantile(
        order_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_bucket"
    ).transform(df)
    return bucketed.withColumn("_range", col("_bucket").cast("int")).drop("_bucket")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Mapping[str, tuple[str, str]],
    descending: bool = False,
    small_groups: bool = False,
) -> DataFrame:
    """Add running sums and totals within each group, for groups of any size.

    ``sum_cols`` maps each input column to the output names of its running sum and group total.
    ``order_col`` must be numeric, non-null and unique within a group. Null group keys are treated
    like any other value.

    Rows are split into evenly sized range buckets on ``order_col``. Each bucket is summed in its own
    task and then offset by the sum of the preceding buckets, which needs only one row per bucket to
    compute. Set ``small_groups`` to use a plain window when all groups are known to be small.
    """
    df = materialise(df)
    direction = desc if descending else asc
    if small_groups:
        full_window = Window.partitionBy(*group_cols)
        for name, (running_col, total_col) in sum_cols.items():
            cumulative = F.sum(name).over(full_window.orderBy(direction(order_col)))
            df = df.withColumns(
                {running_col: cumulative, total_col: F.sum(name).over(full_window)}
            )
        return df

    bucketed = _with_range_bucket(df, order_col, df).withColumn(
        "_part", struct(*group_cols, "_range")
    )

    group_window = Window.partitionBy(*[f"_part.{name}" for name in group_cols])
    preceding_window = group_window.orderBy(direction("_part._range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy("_part")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            "_part",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in sum_cols
            ],
            *[
                F.sum(name).over(group_window).alias(total_col)
                for name, (_, total_col) in sum_cols.items()
            ],
        )
    )

    cumulative = (
        Window.partitionBy("_part")
        .orderBy(direction(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return bucketed.join(offsets, "_part").select(
        *df.columns,
        *[
            (F.sum(name).over(cumulative) + coalesce(f"_before_{name}", lit(0))).alias(
                running_col
            )
            for name, (running_col, _) in sum_cols.items()
        ],
        *[total_col for _, total_col in sum_cols.values()],
    )


def with_previous(
    df: DataFrame, key_col: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` from preceding rows with the same key.

    ``key_col`` must be non-null; ``order_col`` must be numeric, non-null and unique within a key.
    Hot keys are split into range buckets on ``order_col``, and the last value from the preceding
    buckets is carried forward into each bucket.
    """

    def get_previous_non_null(
        column: str, partition_cols: Sequence[str], sort_col: str
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(preceding_window)

    df = materialise(df)
    hot_keys = HotKeys.find(df, key_col)
    if not hot_keys:
        return df.withColumn(
            output_col, get_previous_non_null(value_col, [key_col], order_col)
        )

    is_hot = hot_keys.ways_column() > 1
    bucketed = _with_range_bucket(df, order_col, df.filter(is_hot))
    carried_forward = (
        bucketed.filter(is_hot)
        .groupBy(key_col, "_range")
        .agg(
            max_by(value_col, when(col(value_col).isNotNull(), col(order_col))).alias(
                "_end"
            )
        )
        .select(
            key_col,
            "_range",
            get_previous_non_null("_end", [key_col], "_range").alias("_handed_on"),
        )
    )
    previous_in_bucket = get_previous_non_null(
        value_col, [key_col, "_range"], order_col
    )
    return (
        bucketed.withColumn("_range", when(is_hot, col("_range")).otherwise(0))
        .join(carried_forward, [key_col, "_range"], "left")
        .select(
            *df.columns, coalesce(previous_in_bucket, "_handed_on").alias(output_col)
        )
    )
