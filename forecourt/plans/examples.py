"""Plans that join leads to sales, label them and split them into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions import splits
from forecourt.jobs import merging
from forecourt.layout import LEADS
from forecourt.operators import labelling, segments
from forecourt.operators.encoding import union_with_source, to_features
from forecourt.operators.ordered import latest_per_customer
from forecourt.session import resolve_output_folder, run_concurrently
from forecourt.sources.quarantine import quarantine
from forecourt.sources.stored import store
from forecourt.sources.tables import Tables


def join_leads_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Join past leads to their sales, with all values encoded."""
    tables = Tables(spark, folder)
    return labelling.join_leads_sales(tables.past_leads, tables.past_sales)


def converted_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded past leads that converted, with one row per lead and sale."""
    tables = Tables(spark, folder)
    return labelling.converted_leads(tables.past_leads, tables.past_sales)


def unconverted_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct encoded past leads with no matching sale."""
    tables = Tables(spark, folder)
    return labelling.unconverted_leads(tables.past_leads, tables.past_sales)


def label_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct valid past lead with its label and sample weight (its example count)."""
    tables = Tables(spark, folder)
    return labelling.weighted_examples(tables.past_leads, tables.past_sales)


def training_set(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the training set: one positive per lead-sale pair, one negative per distinct unconverted lead."""
    tables, output = Tables(spark, folder), resolve_output_folder(spark, output)
    leads = tables.past_leads
    sales = tables.past_sales
    examples, _ = run_concurrently(
        spark,
        lambda: store(labelling.training_set(leads, sales), f"{output}/examples"),
        lambda: quarantine(leads, LEADS, f"{output}/quarantine"),
    )
    return examples


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 80/20 split of past leads by customer and of past sales by row."""
    tables = Tables(spark, folder)
    buckets = union_with_source(
        {
            "past_leads": tables.past_leads.select(
                "row_seq", splits.lead_bucket().alias("bucket")
            ),
            "past_sales": tables.past_sales.select(
                "row_seq", splits.sale_bucket().alias("bucket")
            ),
        }
    )
    return buckets.withColumn("held_out", splits.is_held_out(buckets.bucket))


def random_row_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the examples randomly by row, so a buyer may appear in both the training and test sets."""
    tables = Tables(spark, folder)
    examples = labelling.training_set(tables.past_leads, tables.past_sales)
    held_out = splits.is_sampled(
        "lead_seq", "sale_seq", chance=1 - splits.TRAINING_PERCENT / 100
    )
    return examples.select(
        "lead_seq", "sale_seq", "customer_id", "label", held_out.alias("held_out")
    )


def conversion_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Compute conversion rates by campaign response, gender, relationship status, job level and income."""
    tables = Tables(spark, folder)
    attributes = to_features(tables.past_leads, LEADS).select(
        "customer_id", "row_seq", *LEADS.labels
    )
    customers = labelling.with_bought_flag(
        latest_per_customer(attributes), tables.past_sales
    )
    return segments.conversion_by_attribute(customers)


def refresh_labels(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the lead and sale feeds into a persisted table of conversion labels for retraining."""
    tables = Tables(spark, folder)
    return merging.merge_labels(
        tables.past_leads,
        tables.past_sales,
        tables.new_leads,
        tables.new_sales,
        resolve_output_folder(spark, output),
    )
