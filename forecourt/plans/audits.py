"""Plans for data profiling and data quality audits before model training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from forecourt.functions.labels import (
    decode_label_combination,
    encode_label_combination,
)
from forecourt.jobs import loading, merging
from forecourt.layout import LEADS, SALES, Layout
from forecourt.operators import quality, sketches
from forecourt.operators.encoding import union_with_source, to_features, to_items
from forecourt.session import resolve_output_folder
from forecourt.sources import uploads
from forecourt.sources.tables import Tables

NUM_QUANTILE_BINS = 32

_MODEL_INPUTS = {"past_leads": LEADS, "new_leads": LEADS, "past_sales": SALES}


def _audit_model_inputs(
    tables: Tables, audit: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    return union_with_source(
        {
            name: audit(tables.read(name), layout)
            for name, layout in _MODEL_INPUTS.items()
        }
    )


def upload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each dealer file was accepted and how many of its lines were dropped."""
    tables = Tables(spark, folder)
    return union_with_source(
        {
            "lead_uploads": uploads.audit_uploads(
                tables.lead_uploads, uploads.is_lead_header
            ),
            "sale_uploads": uploads.audit_uploads(
                tables.sale_uploads, uploads.is_sale_header
            ),
        }
    )


def quarantine_bad_numbers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write valid and rejected leads and sales separately, and return every invalid numeric cell."""
    tables = Tables(spark, folder)
    layouts = _MODEL_INPUTS | {"new_sales": SALES}
    inputs = {name: (tables.read(name), layout) for name, layout in layouts.items()}
    return loading.quarantine_invalid_numbers(
        inputs, resolve_output_folder(spark, output)
    )


def unknown_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report category labels that are silently encoded as zero or as another column's code."""
    return _audit_model_inputs(Tables(spark, folder), quality.unknown_labels)


def number_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each numeric column: missing and invalid counts, and summary statistics of valid values."""
    return _audit_model_inputs(Tables(spark, folder), quality.number_profile)


def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how duplicate leads, high-volume buyers and unmatched sales affect lead-to-sale join fan-out."""
    tables = Tables(spark, folder)
    return quality.join_fanout(tables.past_leads, tables.past_sales)


def lead_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between past and new leads to help decide when to retrain."""
    tables = Tables(spark, folder)
    past = to_features(tables.past_leads, LEADS)
    new = to_features(tables.new_leads, LEADS)
    return quality.feature_drift(past, new, LEADS)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cut points that split each feature of the past leads into 32 equal-frequency bins."""
    features = to_features(Tables(spark, folder).past_leads, LEADS)
    quantiles = sketches.approx_quantiles(features, LEADS, NUM_QUANTILE_BINS)
    return quantiles.withColumnRenamed("rows", "lead_rows")


def item_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate past sales into units sold, revenue and distinct buyers per item."""
    items = to_items(Tables(spark, folder).past_sales, keep=())
    # The distinct count shuffles a row per item and buyer, so pack model and colour into one number.
    totals = items.groupBy(
        "price", encode_label_combination(SALES.codes).alias("car")
    ).agg(
        count("*").alias("sale_rows"),
        count_distinct("customer_id").alias("buyers"),
    )
    # Price is constant per item, so derive revenue from the count to avoid shuffling a partial sum.
    revenue = (col("price") * col("sale_rows")).alias("revenue")
    return totals.select(
        *decode_label_combination("car", SALES.codes),
        "price",
        "sale_rows",
        revenue,
        "buyers",
    )


def heavy_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fleet and trade accounts with at least 0.1% of past sales each."""
    return sketches.heavy_buyers(Tables(spark, folder).past_sales)


def approx_buyer_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per model and colour from sketches updated incrementally with new sales."""
    tables = Tables(spark, folder)
    return merging.merge_reach(
        tables.past_sales, tables.new_sales, resolve_output_folder(spark, output)
    )
