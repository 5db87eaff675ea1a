"""Streaming jobs for sales, handling late, out-of-order and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from forecourt.functions.sql_text import quoted
from forecourt.models.centres import Centres
from forecourt.operators.encoding import decode, to_features
from forecourt.operators.ordered import latest_per_customer
from forecourt.sources.stored import StoredTable
from forecourt.streaming.runner import RunningStream, deduplicate_stream, start


def track_customers(
    sales: DataFrame, centres: Centres, output: str, every: str | None = None
) -> RunningStream:
    """Upsert the segment and item of each customer's latest sale into ``customer_segments``."""
    latest_sales = latest_per_customer(to_features(sales, centres.layout))
    segments = decode(centres.assign(latest_sales), centres.layout).select(
        "customer_id",
        col("row_seq").alias("sale_seq"),
        col("segment").alias("sale_segment"),
        *centres.layout.features,
    )
    table = StoredTable(
        sales.sparkSession,
        f"{output}/customer_segments",
        ["customer_id"],
        segments.schema,
    )
    return start(segments, table, table.upsert, every)


def track_catalog(
    sales: DataFrame, centres: Centres, output: str, every: str | None = None
) -> RunningStream:
    """Maintain the sale count and first and last booking times per segment and item in ``catalog``."""
    layout = centres.layout
    key_cols = ["sale_segment", *layout.features]
    agg_exprs = [
        F.sum("sale_rows").alias("sale_rows"),
        F.min("first_booked").alias("first_booked"),
        F.max("last_booked").alias("last_booked"),
    ]
    unique_sales = deduplicate_stream(
        to_features(sales, layout, ["row_seq", "booked_at"]).drop("customer_id")
    )
    entries = decode(centres.assign(unique_sales), layout).selectExpr(
        "segment AS sale_segment",
        *map(quoted, layout.features),
        "1L AS sale_rows",
        "booked_at AS first_booked",
        "booked_at AS last_booked",
    )
    table = StoredTable(
        sales.sparkSession, f"{output}/catalog", key_cols, entries.schema
    )
    return start(
        entries,
        table,
        lambda batch_df, batch_id: table.accumulate(batch_df, agg_exprs, batch_id),
        every,
    )


def track_centres(
    sales: DataFrame, initial_centres: Centres, output: str, every: str | None = None
) -> RunningStream:
    """Maintain each segment's centre in ``centres`` as the running mean of its assigned sales.

    Each sale is assigned to the nearest centre as of the start of its micro-batch and is never
    reassigned. The table also stores each centre's ``members`` count and feature sums, so the next
    batch can update the means incrementally.
    """
    layout = initial_centres.layout
    sum_cols = {name: f"sum_{name}" for name in layout.features}
    total_cols = ["members", *sum_cols.values()]
    table = StoredTable(sales.sparkSession, f"{output}/centres")
    if not table.exists():
        initial_totals = {"members": lit(0).cast("bigint")} | dict.fromkeys(
            sum_cols.values(), lit(0.0)
        )
        table.replace(
            initial_centres.to_table(sales.sparkSession)
            .withColumns(initial_totals)
            .coalesce(1)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = table.read()
        assigned = (
            Centres.from_table(current, layout)
            .assign(batch_df)
            .withColumnsRenamed(sum_cols)
        )
        combined = current.unionByName(
            assigned.withColumn("members", lit(1)), allowMissingColumns=True
        )
        updated = combined.groupBy("segment").agg(
            *[
                coalesce(
                    try_divide(F.sum(sum_col), F.sum("members")), F.max(name)
                ).alias(name)
                for name, sum_col in sum_cols.items()
            ],
            *[F.sum(total_col).alias(total_col) for total_col in total_cols],
        )
        table.replace(updated, batch_id)

    def summarise_centres(centres: DataFrame) -> DataFrame:
        sale_rows = centres.agg(F.sum("members")).scalar().alias("sale_rows")
        return centres.select("segment", "members", sale_rows, *layout.features)

    unique_sales = deduplicate_stream(to_features(sales, layout).drop("customer_id"))
    return start(unique_sales, table, process_batch, every, summarise_centres)
