"""Salted and broadcast joins that keep partitions balanced when join keys are skewed.

Adaptive query execution only splits a skewed partition when both sides come directly from a shuffle.
Most joins here have an aggregate on one side, so hot keys are detected and salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    element_at,
    explode,
    expr,
    grouping,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from forecourt.session import materialise_and_sum, shuffle_partitions

PROBE_FRACTION = 0.01
MIN_ROWS_PER_SALT = 2_000
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_ROWS = 200_000
BLOCKS_PER_TASK = 4
FANOUT_THRESHOLD = 3


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` with too many rows for one task, and the number of salts for each."""

    key: str
    ways: Mapping[Any, int]

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys from a sample of the key column.

        Sampling error only affects partitioning, never the join result. Any key outside the
        ``MAX_HOT_KEYS`` most frequent accounts for less than 0.1% of the rows.
        """
        sample = df.select(key).sample(PROBE_FRACTION, seed=1)
        counts = sample.rollup(key).agg(
            grouping(key).alias("total"), F.count("*").alias("rows")
        )
        min_count = MIN_ROWS_PER_SALT * PROBE_FRACTION
        frequent = counts.filter(col("rows") > min_count)
        top_counts = frequent.orderBy(desc("total"), desc("rows")).take(
            MAX_HOT_KEYS + 1
        )
        if not top_counts:
            return cls(key, {})
        half_partition_rows = (
            top_counts[0].rows / shuffle_partitions(df.sparkSession) / 2
        )
        target = max(half_partition_rows, min_count)
        return cls(
            key,
            {
                r[key]: math.ceil(r.rows / target)
                for r in top_counts[1:]
                if r.rows > target
            },
        )

    def __bool__(self) -> bool:
        return bool(self.ways)

    def ways_column(self) -> Column:
        """Return the number of salts for each row's key, or 1 if the key is not hot."""
        key = col(self.key)
        salts_by_key = {
            value: count for value, count in self.ways.items() if value is not None
        }
        salts = when(key.isNull(), self.ways.get(None, 1))
        if salts_by_key:
            pos = array_position(lit(list(salts_by_key)), key).cast("int")
            salts = salts.when(
                key.isin(*salts_by_key),
                element_at(lit(list(salts_by_key.values())), pos),
            )
        return salts.otherwise(1)

    def scatter(
        self, df: DataFrame, spread: Column | str, salt_column: str
    ) -> DataFrame:
        """Assign each row one of its key's salts by hashing ``spread``."""
        return df.withColumn(salt_column, pmod(F.hash(spread), self.ways_column()))

    def replicate(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return df.withColumn(
            salt_column, explode(sequence(lit(0), self.ways_column() - 1))
        )


@dataclass(frozen=True)
class SaltGrid:
    """Salt counts for both sides of an inner join, splitting each hot key into a grid of blocks."""

    left: HotKeys
    right: HotKeys
    # Whether the join has high fan-out (many more output rows than input rows).
    multiplies: bool = False

    @classmethod
    def find(cls, left: DataFrame, right: DataFrame, key: str) -> SaltGrid:
        """Size the grid by each key's cost (input plus output rows), counting both sides in one aggregation.

        Sampling is not enough: a key with few rows on either side can produce most of the output.
        """
        keys = left.select(key, lit(True).alias("_left")).union(
            right.select(key, lit(False))
        )
        counts = keys.groupBy(key).agg(
            expr("count_if(_left) AS _l"), expr("count_if(NOT _left) AS _r")
        )
        output_rows = when(col(key).isNull(), 0).otherwise(expr("double(_l) * _r"))
        cost = output_rows + expr("_l + _r")
        # Low-cost keys share one group. The struct distinguishes a null key from that group and the total.
        tagged = counts.withColumn(
            "_heavy", when(cost > MIN_ROWS_PER_SALT, struct(key))
        )
        totals = tagged.rollup("_heavy").agg(
            F.sum("_l"), F.sum("_r"), F.sum(cost).alias("_work")
        )
        top_costs = (
            totals.filter("_work > 0").orderBy(desc("_work")).take(MAX_HOT_KEYS + 2)
        )
        _, total_left, total_right, total_cost = (
            top_costs[0] if top_costs else (None, 0, 0, 0)
        )

        target = max(
            total_cost / shuffle_partitions(left.sparkSession) / BLOCKS_PER_TASK,
            MIN_ROWS_PER_SALT,
        )
        left_salts, right_salts = {}, {}
        for (value,), n_left, n_right, key_cost in (
            row for row in top_costs if row[0] is not None
        ):
            # Square blocks minimise row replication.
            blocks = math.ceil(key_cost / target)
            left_salts[value] = min(
                max(round(math.sqrt(blocks * n_left / max(n_right, 1))), 1), blocks
            )
            right_salts[value] = math.ceil(blocks / left_salts[value])
        hot = [
            HotKeys(key, {v: n for v, n in salts.items() if n > 1})
            for salts in (left_salts, right_salts)
        ]
        return cls(
            *hot,
            multiplies=bool(left_salts)
            and total_cost > FANOUT_THRESHOLD * (total_left + total_right),
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_left: Column | str,
    spread_right: Column | str | None = None,
    hot: HotKeys | SaltGrid | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot values of ``on[0]`` to distribute them across tasks.

    ``spread_left`` must vary among a key's left rows and be deterministic across task retries.
    Pass ``spread_right`` if the right side can also have duplicate keys; high fan-out keys are then
    salted on both sides with a ``SaltGrid``, which is only valid for an inner join. Pass the grid or
    the left side's hot keys as ``hot`` if they are already known or cheaper to compute upstream.
    """
    if spread_right is not None and how != "inner":
        raise ValueError("only an inner join can be spread on both sides")
    join_keys, key = list(on), on[0]
    if isinstance(hot, SaltGrid):
        grid = hot
    elif spread_right is None:
        grid = SaltGrid(
            HotKeys.find(left, key) if hot is None else hot, HotKeys(key, {})
        )
    else:
        grid = (
            SaltGrid.find(left, right, key)
            if hot is None
            else SaltGrid(hot, HotKeys.find(right, key))
        )

    if grid.left:
        left = grid.left.scatter(left, spread_left, "_left_salt")
        right = grid.left.replicate(right, "_left_salt")
        join_keys.append("_left_salt")
    if grid.right:
        right = grid.right.scatter(right, spread_right, "_right_salt")
        left = grid.right.replicate(left, "_right_salt")
        join_keys.append("_right_salt")
    if grid.multiplies:
        # Spark coalesces partitions by input size, which underestimates the cost of a high fan-out join.
        partitions = shuffle_partitions(left.sparkSession)
        left = left.repartition(partitions, *join_keys)
        right = right.repartition(partitions, *join_keys)
    return left.join(right, join_keys, how).drop("_left_salt", "_right_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    df, row_count = materialise_and_sum(df, lit(1))
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread: Column | str,
    max_rows: int | None = None,
    weight: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join to a typically small lookup table on a low-cardinality key, such as a segment.

    The lookup table is materialised and counted, weighting each row by ``weight`` if given. Uses a
    broadcast join if the count is at most ``max_rows``, and falls back to a salted join otherwise.
    """
    lookup, row_count = materialise_and_sum(
        lookup, lit(1) if weight is None else weight
    )
    if row_count <= (MAX_BROADCAST_ROWS if max_rows is None else max_rows):
        return df.join(broadcast(lookup), list(on), how)
    row_struct = struct(*lookup.columns) if how == "inner" else None
    return salted_join(
        df, lookup, on, how, spread_left=spread, spread_right=row_struct, hot=hot
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition on ``join_keys``."""
    return [left[key].eqNullSafe(right[key]) for key in join_keys]
