"""Streaming jobs for lead ingestion, scoring, daily counts and offer assignment."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from forecourt.functions.cells import all_numeric_or_missing
from forecourt.functions.dates import to_utc_date
from forecourt.jobs.propensity import lead_scores
from forecourt.layout import LEADS
from forecourt.models.centres import Centres
from forecourt.operators.encoding import to_features
from forecourt.operators.skew import HotKeys, lookup_join
from forecourt.session import cached, shuffle_partitions
from forecourt.sources import uploads
from forecourt.sources.quarantine import filter_rows_with_bad_numbers
from forecourt.sources.saved_models import load_model
from forecourt.sources.stored import StoredTable
from forecourt.streaming.runner import (
    RunningStream,
    append_idempotently,
    deduplicate_stream,
    start,
)

RESPONDED = float(LEADS.codes["campaign_response"]["yes"])


def load_uploads(
    files: DataFrame,
    get_empty_files: Callable[[], DataFrame],
    output: str,
    every: str | None = None,
) -> RunningStream:
    """Append valid leads from incoming files to ``leads`` and rejected lines to ``quarantine``.

    A zero-byte file triggers a micro-batch but produces no rows, so each batch calls
    ``get_empty_files`` and quarantines any that have not been recorded yet.
    """

    def parse_lines(df: DataFrame) -> DataFrame:
        return uploads.with_lead_cells(
            uploads.parse_upload_lines(df, uploads.is_lead_header)
        )

    def extract_features(df: DataFrame) -> DataFrame:
        return to_features(df.filter("reason IS NULL"), LEADS, ["file_name", "line_no"])

    def select_rejected(df: DataFrame) -> DataFrame:
        invalid_lines = df.filter(
            col("reason").isNotNull() | ~all_numeric_or_missing(LEADS.numbers)
        )
        return invalid_lines.selectExpr(
            "file_name", "line_no", "coalesce(reason, 'bad_number') AS reason", "line"
        )

    lines = parse_lines(files)
    leads = StoredTable(
        files.sparkSession, f"{output}/leads", schema=extract_features(lines).schema
    )
    quarantine = StoredTable(
        files.sparkSession, f"{output}/quarantine", schema=select_rejected(lines).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_empty_files = get_empty_files().join(
            quarantine.read().filter("reason = 'empty'"), "file_name", "left_anti"
        )
        # Each task reads only a few tiny uploads, so coalesce to avoid writing many small files.
        with cached(batch_df.coalesce(shuffle_partitions(files.sparkSession))) as df:
            append_idempotently(
                quarantine,
                select_rejected(df).union(
                    select_rejected(parse_lines(new_empty_files))
                ),
                batch_id,
            )
            leads.append(extract_features(df), batch_id)

    return start(lines, leads, process_batch, every)


def load_dropped_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest the lead files that dealers have uploaded to ``folder`` since the last run."""
    files = uploads.watch_uploads(spark, folder)
    return load_uploads(
        files, partial(uploads.empty_uploads, spark, folder), output
    ).finish()


def score(
    leads: DataFrame, model_path: str, output: str, every: str | None = None
) -> RunningStream:
    """Append the saved model's scores for valid leads to ``scores`` and invalid leads to ``quarantine``."""
    spark = leads.sparkSession
    model = load_model(spark, GBTClassificationModel, model_path)
    score_leads = partial(lead_scores, model, keep=["captured_at"])
    scores = StoredTable(spark, f"{output}/scores", schema=score_leads(leads).schema)
    quarantine = StoredTable(spark, f"{output}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(
            quarantine, filter_rows_with_bad_numbers(batch_df, LEADS), batch_id
        )
        scores.append(score_leads(batch_df), batch_id)

    return start(leads, scores, process_batch, every)


def count_by_day(
    leads: DataFrame, centres: Centres, output: str, every: str | None = None
) -> RunningStream:
    """Maintain ``daily_counts`` of leads per UTC day and segment. Late leads update their capture day."""
    counts = (
        centres.place(leads, keep=["captured_at"])
        .groupBy(to_utc_date("captured_at").alias("capture_day"), "segment")
        .agg(
            count("*").alias("lead_rows"),
            count_if(col("campaign_response") == RESPONDED).alias("responders"),
            avg("sq_distance").alias("mean_sq_distance"),
        )
    )
    key_cols = ["capture_day", "segment"]
    table = StoredTable(
        leads.sparkSession, f"{output}/daily_counts", key_cols, counts.schema
    )
    return start(counts, table, table.upsert, every)


def send_offers(
    leads: DataFrame,
    centres: Centres,
    offers: DataFrame,
    output: str,
    every: str | None = None,
) -> RunningStream:
    """Join leads to ``offers`` by segment and append new customer-offer pairs to ``sent_offers``."""
    segmented_leads = centres.place(leads, keep=()).filter("customer_id IS NOT NULL")
    customers = segmented_leads.selectExpr("customer_id", "segment AS lead_segment")
    # A stream cannot be sampled for skew in advance, so treat every segment as a hot key.
    hot_keys = HotKeys(
        "lead_segment",
        dict.fromkeys(centres.points, shuffle_partitions(leads.sparkSession)),
    )
    eligible_offers = lookup_join(
        customers, offers, ["lead_segment"], spread="customer_id", hot=hot_keys
    )
    unsent_offers = deduplicate_stream(eligible_offers.drop("lead_segment"))
    table = StoredTable(
        leads.sparkSession, f"{output}/sent_offers", schema=unsent_offers.schema
    )
    return start(unsent_offers, table, table.append, every)
