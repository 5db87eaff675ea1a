"""Streaming jobs that match leads to sales and scores to buyers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from forecourt.functions.dates import MICROS_PER_HOUR
from forecourt.models.centres import Centres
from forecourt.operators.affinity import latest_segments, segment_links
from forecourt.operators.labelling import label_scores, sale_counts
from forecourt.operators.metrics import confusion_counts, with_confusion_rates
from forecourt.operators.outcomes import (
    CONVERSION_WINDOW_MICROS,
    match_conversions,
    build_event_timeline,
)
from forecourt.operators.skew import salted_join
from forecourt.session import materialise
from forecourt.sources.stored import StoredTable
from forecourt.streaming.runner import RunningStream, append_idempotently, start

_DAY_MICROS = 24 * MICROS_PER_HOUR
_CONVERSION_WINDOW_DAYS = CONVERSION_WINDOW_MICROS // _DAY_MICROS


def _day_filter(days: Iterable[int]) -> Column:
    return expr(f"day IN ({', '.join(map(str, sorted(days))) or 'NULL'})")


def track_links(
    leads: DataFrame,
    sales: DataFrame,
    lead_centres: Centres,
    sale_centres: Centres,
    output: str,
    every: str | None = None,
) -> RunningStream:
    """Maintain each customer's latest segments in ``customers`` and buyers per segment pair in ``links``.

    When a customer changes segment, the old pair's count is decremented and the new pair's is
    incremented. Pairs with no buyers are dropped.
    """
    spark = leads.sparkSession
    latest = latest_segments(lead_centres.place(leads), sale_centres.place(sales))
    customers = StoredTable(
        spark, f"{output}/customers", ["customer_id"], latest.schema
    )
    links = StoredTable(spark, f"{output}/links", schema=segment_links(latest).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialise(batch_df)
        if not links.holds(batch_id):
            retractions = segment_links(customers.rows_for(batch_df)).withColumn(
                "buyers", -col("buyers")
            )
            deltas = segment_links(batch_df).union(retractions)
            pairs = links.read().union(deltas).groupBy("lead_segment", "sale_segment")
            links.replace(
                pairs.agg(F.sum("buyers").alias("buyers")).filter("buyers > 0"),
                batch_id,
            )
        customers.upsert(batch_df, batch_id)

    return start(latest, customers, process_batch, every, lambda _: links.read())


def track_conversions(
    leads: DataFrame, sales: DataFrame, output: str, every: str | None = None
) -> RunningStream:
    """Maintain each lead's first sale within 30 days in ``conversions``, regardless of arrival order.

    A stream-stream join would keep all history in state and pair each of a customer's leads with
    each of their sales. Instead, ``events`` is partitioned by day. Each micro-batch reads only the
    partitions within 30 days of its events and recomputes conversions only for its own customers.
    """
    spark = leads.sparkSession
    epoch_day = expr(f"(at - pmod(at, {_DAY_MICROS})) DIV {_DAY_MICROS}")
    event_stream = build_event_timeline(leads, sales).withColumn("day", epoch_day)
    events = StoredTable(
        spark, f"{output}/events", schema=event_stream.schema, partition_by=["day"]
    )
    schema = "lead_seq bigint, customer_id string, sale_seq bigint, wait_seconds bigint"
    conversions = StoredTable(spark, f"{output}/conversions", ["lead_seq"], schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(
            events, batch_df.distinct().hint("rebalance", "day"), batch_id
        )
        # An event can affect leads from the previous 30 days, and each of those needs its next 30 days of sales.
        batch_days = [day for (day,) in batch_df.select("day").distinct().collect()]
        lead_days = {
            day - offset
            for day in batch_days
            for offset in range(_CONVERSION_WINDOW_DAYS + 1)
        }
        scan_days = lead_days | {
            day + offset
            for day in batch_days
            for offset in range(_CONVERSION_WINDOW_DAYS + 1)
        }
        in_window = _day_filter(scan_days) & (
            col("lead_seq").isNull() | _day_filter(lead_days)
        )
        history = salted_join(
            events.read().filter(in_window),
            batch_df.select("customer_id").distinct(),
            ["customer_id"],
            "left_semi",
            spread_left=struct("lead_seq", "sale_seq"),
        )
        conversions.upsert(match_conversions(materialise(history)), batch_id)

    return start(event_stream, conversions, process_batch, every)


def track_confusion(
    scores: DataFrame, sales: DataFrame, output: str, every: str | None = None
) -> RunningStream:
    """Maintain each scorer's confusion matrix in ``confusion``, using static ``sales`` as ground truth."""
    buyers = materialise(sale_counts(sales).select("customer_id"))
    schema = "scorer string, tp bigint, fp bigint, fn bigint, tn bigint"
    table = StoredTable(scores.sparkSession, f"{output}/confusion", ["scorer"], schema)
    agg_exprs = [F.sum(name).alias(name) for name in ("tp", "fp", "fn", "tn")]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.accumulate(
            confusion_counts(label_scores(batch_df, buyers), ["scorer"]),
            agg_exprs,
            batch_id,
        )

    return start(scores, table, process_batch, every, with_confusion_rates)
