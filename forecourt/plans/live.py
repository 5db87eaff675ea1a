"""Plans that process the feeds with Structured Streaming.

Each plan processes the files that have arrived since its last run with the same ``output``, then stops.
To keep a query running, start it from ``forecourt.streaming`` with ``every``.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.propensity import MODEL_NAME
from forecourt.models.buyer import learn_buyers
from forecourt.plans.recommendation import latest_item_offers
from forecourt.session import resolve_output_folder
from forecourt.sources.saved_models import load_or_fit
from forecourt.sources.tables import Tables
from forecourt.streaming import leads, matching, sales
from forecourt.streaming.retraining import ModelRetrainer


def stream_score_leads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score incoming leads with a buyer model that is trained and saved only once."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    fit_model = partial(learn_buyers, tables.past_leads, tables.past_sales)
    load_or_fit(spark, GBTClassificationModel, f"{output}/{MODEL_NAME}", fit_model)
    return leads.score(
        tables.feed("new_leads"), f"{output}/{MODEL_NAME}", output
    ).finish()


def stream_recommend(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Send shortlisted offers to incoming leads, deduplicating against offers already sent."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    feed = tables.feed("new_leads")
    return leads.send_offers(
        feed, tables.lead_presets, latest_item_offers(tables), output
    ).finish()


def stream_daily_segment_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count incoming leads per day and segment, updating earlier days for late-arriving leads."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    return leads.count_by_day(
        tables.feed("new_leads"), tables.lead_presets, output
    ).finish()


def stream_customer_segment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each customer's current sale segment, handling out-of-order and duplicate sales."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    return sales.track_customers(
        tables.feed("new_sales"), tables.sale_presets, output
    ).finish()


def stream_segment_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a catalog of the cars sold in each sale segment, deduplicating redelivered sales."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    return sales.track_catalog(
        tables.feed("new_sales"), tables.sale_presets, output
    ).finish()


def stream_sale_centres(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the sale segment centres incrementally from incoming sales, without a full refit."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    return sales.track_centres(
        tables.feed("new_sales"), tables.sale_presets, output
    ).finish()


def stream_segment_affinity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the affinity between lead and sale segments incrementally from both feeds."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    feeds = tables.feed("new_leads"), tables.feed("new_sales")
    return matching.track_links(
        *feeds, tables.lead_presets, tables.sale_presets, output
    ).finish()


def stream_lead_conversions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join the lead and sale streams to find leads that convert within 30 days."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    feeds = tables.feed("new_leads"), tables.feed("new_sales")
    return matching.track_conversions(*feeds, output).finish()


def stream_confusion_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain running precision and recall for each scorer as its scores arrive."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    return matching.track_confusion(
        tables.feed("outside_scores"), tables.past_sales, output
    ).finish()


def stream_retrain_buyer_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Retrain the buyer model as sales arrive, promoting a new version for scoring if it performs better."""
    tables = Tables(spark, folder)
    retrainer = ModelRetrainer(
        tables.past_leads, tables.past_sales, resolve_output_folder(spark, output)
    )
    return retrainer.start(tables.feed("new_leads"), tables.feed("new_sales")).finish()
