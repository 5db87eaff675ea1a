"""Plans that link the preset lead and sale segments and generate offers from those links."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.dealer_offers import generate_dealer_offers
from forecourt.jobs.offer_book import OfferStore
from forecourt.models.next_car import next_cars
from forecourt.operators import affinity, lookalikes, offers
from forecourt.session import materialise, resolve_output_folder, run_concurrently
from forecourt.sources.stored import store
from forecourt.sources.tables import Tables


def _customers(tables: Tables) -> DataFrame:
    leads = tables.lead_presets.place(tables.past_leads)
    return affinity.latest_segments(leads, tables.sale_presets.place(tables.past_sales))


def _segment_links(tables: Tables) -> DataFrame:
    return affinity.segment_links(_customers(tables))


def _held_out_catalog(tables: Tables) -> DataFrame:
    return affinity.held_out_catalog(tables.past_sales, tables.sale_presets)


def _popular_items(tables: Tables) -> DataFrame:
    return offers.popular_items(
        tables.lead_presets.place(tables.past_leads), tables.past_sales
    )


def _segmented_new_leads(tables: Tables) -> DataFrame:
    return tables.lead_presets.place(tables.new_leads)


def latest_item_offers(tables: Tables) -> DataFrame:
    """Return the offers for each lead segment, using only the latest item of each sale segment."""
    return affinity.segment_offers(
        _segment_links(tables),
        affinity.latest_item_per_segment(_held_out_catalog(tables)),
    )


def segment_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct cars on offer in each sale segment."""
    return _held_out_catalog(Tables(spark, folder))


def customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segments of each buyer's latest sale and latest lead."""
    return _customers(Tables(spark, folder)).filter("sale_seq IS NOT NULL")


def segment_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Map each lead segment to the sale segments of its buyers' latest purchases."""
    return _segment_links(Tables(spark, folder))


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Offer each new lead all cars in the sale segments linked to its segment."""
    tables = Tables(spark, folder)
    return offers.recommend(
        _segmented_new_leads(tables),
        affinity.segment_offers(_segment_links(tables), _held_out_catalog(tables)),
    )


def recommend_last_item(spark: SparkSession, folder: str) -> DataFrame:
    """Offer each new lead the most recently sold car in each sale segment linked to its segment."""
    tables = Tables(spark, folder)
    return offers.recommend(_segmented_new_leads(tables), latest_item_offers(tables))


def top_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five cars for each new lead, ranked by buyer count within its segment."""
    tables = Tables(spark, folder)
    return offers.ranked_offers(_segmented_new_leads(tables), _popular_items(tables))


def offer_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the three offer strategies against the new leads' subsequent purchases."""
    tables = Tables(spark, folder)
    links, catalog, popular_items, evaluator = run_concurrently(
        spark,
        lambda: materialise(_segment_links(tables)),
        lambda: materialise(_held_out_catalog(tables)),
        lambda: materialise(_popular_items(tables)),
        lambda: offers.OfferEvaluator(_segmented_new_leads(tables), tables.new_sales),
    )
    latest_items = affinity.latest_item_per_segment(catalog)
    strategy_metrics = run_concurrently(
        spark,
        partial(
            evaluator.judge,
            "recommend",
            affinity.segment_offers(links, catalog),
            pooled=True,
        ),
        partial(
            evaluator.judge,
            "recommend_last_item",
            affinity.segment_offers(links, latest_items),
            pooled=True,
        ),
        partial(evaluator.judge, "top_offers", popular_items, pooled=False),
    )
    return reduce(DataFrame.union, strategy_metrics)


def refresh_offers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh each lead segment's stored offers from the feeds and return the changes."""
    tables = Tables(spark, folder)
    offer_store = OfferStore(
        spark,
        resolve_output_folder(spark, output),
        tables.lead_presets,
        tables.sale_presets,
    )
    offer_store.start(tables.past_leads, tables.past_sales)
    return offer_store.refresh(tables.new_leads, tables.new_sales)


def item_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast how many new leads will choose each car, for stock planning."""
    tables = Tables(spark, folder)
    segmented_past_leads = tables.lead_presets.place(tables.past_leads)
    return offers.demand_forecast(
        segmented_past_leads, tables.past_sales, _segmented_new_leads(tables)
    )


def lookalike_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five past buyers most similar to each new lead, with each buyer's latest car."""
    tables = Tables(spark, folder)
    return lookalikes.lookalike_buyers(
        tables.past_leads, tables.past_sales, tables.new_leads
    )


def next_car_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store each past buyer's five most likely next cars, based on purchase history."""
    return store(
        next_cars(Tables(spark, folder).past_sales),
        f"{resolve_output_folder(spark, output)}/next_cars",
    )


def dealer_sales_offers_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refit the sale centres on dealer sale files with any column count and generate offers per lead segment."""
    tables = Tables(spark, folder)
    presets = tables.lead_presets, tables.sale_presets
    return generate_dealer_offers(
        tables.sale_uploads,
        tables.past_leads,
        *presets,
        resolve_output_folder(spark, output),
    )
