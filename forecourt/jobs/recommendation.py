"""Recommend cars to new leads using segments learned from the lead and sale files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from forecourt.functions.splits import is_lead_held_out, is_sale_held_out
from forecourt.jobs.loading import ingest
from forecourt.jobs.segmentation import Segmentation
from forecourt.models.kmeans import NUM_RESTARTS, NUM_SEGMENTS, TrainingPoints
from forecourt.operators import affinity
from forecourt.operators.labelling import with_sale_count
from forecourt.operators.offers import offer_sets
from forecourt.session import run_concurrently
from forecourt.sources.stored import store


def run_recommendation(
    spark: SparkSession,
    folder: str,
    output: str,
    line_breaks: bool = True,
    segments: int = NUM_SEGMENTS,
    refit: bool = False,
) -> DataFrame:
    """Recommend cars to each new lead from the sale segments purchased by buyers in its lead segment.

    Writes ``inputs``, ``features``, ``lead_model``, ``sale_model``, ``lead_centres``, ``sale_centres``,
    ``links``, ``catalog`` and ``offers``, which holds one set of items per lead. Returns the offers
    exploded to one row per item. Previously saved models with the same segment count and
    features are reused unless ``refit`` is set.
    """
    past_leads, past_sales, new_leads = ingest(spark, folder, output, line_breaks)

    def segment_buyers() -> tuple[DataFrame, Segmentation]:
        leads = past_leads.features(f"{output}/features/past_leads")
        buyers = with_sale_count(
            leads.filter(~is_lead_held_out()), past_sales.rows
        ).filter("sale_rows > 0")
        points = TrainingPoints(buyers, past_leads.layout, "sale_rows")
        return leads, Segmentation.learn(
            points, f"{output}/lead_model", segments, refit
        )

    def segment_sales() -> tuple[DataFrame, Segmentation]:
        sales = past_sales.features(f"{output}/features/past_sales")
        points = TrainingPoints(
            sales.filter(~is_sale_held_out()), past_sales.layout, starts=NUM_RESTARTS
        )
        return sales, Segmentation.learn(
            points, f"{output}/sale_model", segments, refit
        )

    (leads, lead_model), (sales, sale_model) = run_concurrently(
        spark, segment_buyers, segment_sales
    )
    customers = affinity.latest_segments(
        lead_model.centres.assign(leads), sale_model.centres.assign(sales)
    )
    items = affinity.segment_catalog(
        sale_model.centres.assign(sales.filter(is_sale_held_out())), past_sales.layout
    )
    links, catalog, *_ = run_concurrently(
        spark,
        partial(store, affinity.segment_links(customers), f"{output}/links"),
        partial(store, items, f"{output}/catalog"),
        partial(lead_model.store_report, f"{output}/lead_centres"),
        partial(sale_model.store_report, f"{output}/sale_centres"),
    )
    lead_offers = offer_sets(
        lead_model.centres.place(new_leads.rows),
        affinity.segment_offers(links, catalog),
    )
    return store(lead_offers, f"{output}/offers").select("customer_id", inline("items"))
