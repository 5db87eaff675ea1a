"""Determine lead outcomes by matching leads to subsequent sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, unix_micros

from forecourt.functions.cells import customer_id
from forecourt.functions.dates import MICROS_PER_HOUR, to_utc_week_start
from forecourt.operators.ordered import with_previous
from forecourt.operators.skew import salted_join

CONVERSION_WINDOW_MICROS = 720 * MICROS_PER_HOUR


def build_event_timeline(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Union leads and sales that have an ID and a timestamp into events, with ``at`` in epoch microseconds."""
    lead_events = leads.select(
        customer_id(),
        unix_micros("captured_at").alias("at"),
        col("row_seq").alias("lead_seq"),
    )
    sale_events = sales.select(
        customer_id(),
        unix_micros("booked_at").alias("at"),
        col("row_seq").alias("sale_seq"),
    )
    return lead_events.unionByName(sale_events, allowMissingColumns=True).dropna(
        subset=["customer_id", "at"]
    )


def match_conversions(
    events: DataFrame, window_micros: int = CONVERSION_WINDOW_MICROS
) -> DataFrame:
    """Match each lead from ``build_event_timeline`` to the customer's next sale within ``window_micros``.

    This is a forward as-of join. The next sale is backfilled over each customer's distinct
    timestamps, so the cost is O(leads + sales) rather than O(leads * sales).
    """
    timestamps = events.groupBy("customer_id", "at").agg(
        F.min("sale_seq").alias("sale_seq")
    )
    reverse_timeline = timestamps.selectExpr(
        "customer_id",
        "at",
        "-at AS countdown",
        "IF(sale_seq IS NULL, NULL, struct(at, sale_seq)) AS sale",
    )
    next_sales = (
        with_previous(
            reverse_timeline, "customer_id", "countdown", "sale", "later_sale"
        )
        .selectExpr("customer_id", "at", "coalesce(sale, later_sale) AS sale")
        .filter(col("sale.at") - col("at") <= window_micros)
    )
    leads = events.filter("lead_seq IS NOT NULL").drop("sale_seq")
    return salted_join(
        leads, next_sales, ["customer_id", "at"], spread_left="lead_seq"
    ).selectExpr(
        "lead_seq",
        "customer_id",
        "sale.sale_seq",
        "(sale.at - at) DIV 1000000 AS wait_seconds",
    )


def weekly_backtest(scored_customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare predictions with sales booked at or after lead capture, grouped by capture week."""
    last_booked = sales.groupBy(customer_id()).agg(
        F.max("booked_at").alias("last_booked")
    )
    outcomes = scored_customers.join(last_booked, "customer_id", "left").withColumn(
        "bought", expr("coalesce(last_booked >= captured_at, false)")
    )
    return outcomes.groupBy(to_utc_week_start("captured_at").alias("week_start")).agg(
        count("*").alias("customers"),
        count_if("bought").alias("buyers"),
        expr("count_if(bought AND prediction = 1) AS tp"),
        expr("count_if(NOT bought AND prediction = 1) AS fp"),
        avg("probability").alias("mean_probability"),
    )
