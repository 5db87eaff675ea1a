"""Derive offers for each lead segment from the items of its linked sale segments.

*Assigned* leads and sales are the output of ``Centres.place``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from forecourt.functions.splits import is_sale_held_out
from forecourt.layout import Layout
from forecourt.models.centres import Centres
from forecourt.operators.encoding import decode
from forecourt.operators.ordered import latest_per_key
from forecourt.operators.skew import lookup_join


def latest_segments(assigned_leads: DataFrame, assigned_sales: DataFrame) -> DataFrame:
    """Return the sequence number and segment of each customer's latest sale and lead, or null if absent.

    This uses a union and a single aggregation instead of a join, so it also works on two streams.
    """
    sales = assigned_sales.selectExpr(
        "customer_id", "row_seq AS sale_seq", "segment AS sale_segment"
    )
    leads = assigned_leads.selectExpr(
        "customer_id", "row_seq AS lead_seq", "segment AS lead_segment"
    )
    return (
        sales.unionByName(leads, allowMissingColumns=True)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("max(sale_seq) AS sale_seq"),
            expr("max_by(sale_segment, sale_seq) AS sale_segment"),
            expr("max(lead_seq) AS lead_seq"),
            expr("max_by(lead_segment, lead_seq) AS lead_segment"),
        )
    )


def segment_links(customers: DataFrame) -> DataFrame:
    """Count ``buyers`` per (lead segment, sale segment) pair in the output of ``latest_segments``."""
    matched_customers = customers.filter(
        "lead_segment IS NOT NULL AND sale_segment IS NOT NULL"
    )
    return matched_customers.groupBy("lead_segment", "sale_segment").agg(
        count("*").alias("buyers")
    )


def segment_catalog(assigned_sales: DataFrame, layout: Layout) -> DataFrame:
    """Return the distinct items of each sale segment, with the ``row_seq`` of their latest sale."""
    items = decode(assigned_sales, layout).withColumnRenamed("segment", "sale_segment")
    return items.groupBy("sale_segment", *layout.features).agg(
        F.max("row_seq").alias("last_seq")
    )


def held_out_catalog(sales: DataFrame, centres: Centres) -> DataFrame:
    """Build the offer catalog from held-out sales, which are never used for training."""
    return segment_catalog(
        centres.place(sales.filter(is_sale_held_out())), centres.layout
    )


def latest_item_per_segment(catalog: DataFrame) -> DataFrame:
    """Filter the catalog to the most recently sold item in each sale segment."""
    return latest_per_key(catalog, ["sale_segment"], "last_seq").select(
        *catalog.columns
    )


def segment_offers(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each ``lead_segment`` with the distinct items of its linked sale segments."""
    segment_pairs = links.select("lead_segment", "sale_segment")
    item_columns = [
        name for name in catalog.columns if name not in ("sale_segment", "last_seq")
    ]
    joined = lookup_join(
        catalog, segment_pairs, ["sale_segment"], spread=struct(*item_columns)
    )
    return joined.select("lead_segment", *item_columns).distinct()
