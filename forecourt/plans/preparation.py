"""Plans that ingest raw files, build encoded tables and features, and upsert new records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import loading, merging
from forecourt.layout import LEADS, SALES, sale_layout_of
from forecourt.operators import encoding
from forecourt.session import resolve_output_folder
from forecourt.sources.quarantine import quarantine
from forecourt.sources.tables import Tables


def read_leads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse dealer lead files into named string columns, quarantining invalid input."""
    files = Tables(spark, folder).lead_uploads
    return loading.import_lead_uploads(files, resolve_output_folder(spark, output))


def read_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse dealer sale files into one row per line and numeric column, quarantining invalid input."""
    files = Tables(spark, folder).sale_uploads
    return loading.import_sale_uploads(files, resolve_output_folder(spark, output))


def encode_lead_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the five categorical columns of every past lead as string codes."""
    encoded = encoding.encode_labels(Tables(spark, folder).past_leads, LEADS)
    return encoded.select("row_seq", *LEADS.labels)


def encode_sale_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the model and colour of every past sale as string codes."""
    encoded = encoding.encode_labels(Tables(spark, folder).past_sales, SALES)
    return encoded.select("row_seq", *SALES.labels)


def replace_na(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID, name and numeric columns of every past lead, with ``NA`` replaced by ``0``."""
    return encoding.replace_na(Tables(spark, folder).past_leads, LEADS).drop(
        *LEADS.labels
    )


def lead_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the 18 features of every valid past lead, quarantining leads with invalid numeric values."""
    leads = Tables(spark, folder).past_leads
    quarantine(leads, LEADS, f"{resolve_output_folder(spark, output)}/quarantine")
    return encoding.to_features(leads, LEADS)


def sale_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the model, colour and numeric features of every valid past sale, quarantining invalid sales."""
    sales = Tables(spark, folder).past_sales
    layout = sale_layout_of(sales.columns)
    quarantine(sales, layout, f"{resolve_output_folder(spark, output)}/quarantine")
    return encoding.to_features(sales, layout)


def decode_sale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the features of every valid past sale into the corresponding item."""
    sales = Tables(spark, folder).past_sales
    return encoding.to_items(sales, sale_layout_of(sales.columns))


def upsert_leads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the lead feed into a persisted table of each customer's latest features."""
    tables = Tables(spark, folder)
    return merging.merge_leads(
        tables.past_leads, tables.new_leads, resolve_output_folder(spark, output)
    )


def upsert_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert new sales and corrections into a persisted table of each order's latest version."""
    tables = Tables(spark, folder)
    return merging.merge_sales(
        tables.past_sales, tables.new_sales, resolve_output_folder(spark, output)
    )
