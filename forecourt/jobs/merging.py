"""Incrementally merge the lead and sale feeds into stored tables.

Each job initialises its table from historical rows on its first run in an output folder. Later
runs read only the feed and the stored table. Merges take a maximum per key, so they are
order-independent and idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_union_agg, lit, max_by, struct, when

from forecourt.functions.cells import customer_id, is_missing, all_numeric_or_missing
from forecourt.layout import LEADS, SALES
from forecourt.operators.encoding import union_with_source, to_features, to_items
from forecourt.operators.ordered import latest_per_key
from forecourt.operators.sketches import reach_estimates, reach_sketches
from forecourt.session import run_concurrently
from forecourt.sources.stored import StoredTable


@dataclass(frozen=True)
class _UpsertSpec:
    """Upsert configuration for one record type, keeping the latest version of each ``key``."""

    name: str
    key: str
    time: str
    values: Sequence[str]

    def _starting_rows(self, past: DataFrame) -> DataFrame:
        latest = latest_per_key(
            past.select(self.key, "row_seq", *self.values), [self.key]
        )
        initial_values = when(lit(False), struct(*self.values)).alias("start")
        source = lit(f"past_{self.name}").alias("source")
        return latest.select(
            "*", source, lit(None).cast("timestamp").alias(self.time), initial_values
        )

    def merge(self, past: DataFrame, feed: DataFrame, output: str) -> DataFrame:
        """Upsert the feed into the table. Stored feed rows keep their key's initial values in ``start``."""
        table = StoredTable(past.sparkSession, f"{output}/{self.name}", [self.key])
        if not table.exists():
            table.replace(self._starting_rows(past))

        is_new = col("source") == f"new_{self.name}"
        values = struct(*self.values)
        version = struct("source", "row_seq", self.time, *self.values)
        updates = feed.withColumn("source", lit(f"new_{self.name}"))
        candidates = table.rows_for(feed).unionByName(updates, allowMissingColumns=True)
        latest = candidates.groupBy(self.key).agg(
            max_by(version, struct(is_new, self.time, "row_seq")).alias("version"),
            F.max(when(is_new, col("start")).otherwise(values)).alias("start"),
        )
        table.upsert(latest.select(self.key, "version.*", "start"))

        outcome = (
            when(~is_new | (col("start") == values), "unchanged")
            .when(col("start").isNull(), "inserted")
            .otherwise("updated")
        )
        return table.read().select(
            self.key, "source", "row_seq", outcome.alias("outcome"), *self.values
        )


_LEAD_UPSERT_SPEC = _UpsertSpec("leads", "customer_id", "captured_at", LEADS.features)
_SALE_UPSERT_SPEC = _UpsertSpec(
    "sales", "sale_ref", "booked_at", ["customer_id", *SALES.features]
)


def merge_leads(past: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Upsert each customer's most recently captured features into the ``leads`` table."""
    has_id = customer_id().isNotNull()
    merge = partial(
        _LEAD_UPSERT_SPEC.merge,
        to_features(past.filter(has_id), LEADS),
        to_features(feed.filter(has_id), LEADS, ["row_seq", "captured_at"]),
        output,
    )
    is_invalid = ~(has_id & all_numeric_or_missing(LEADS.numbers))
    quarantine = partial(
        _quarantine_rejected_rows,
        past.filter(is_invalid),
        feed.filter(is_invalid),
        output,
        "leads",
    )
    return run_concurrently(past.sparkSession, merge, quarantine)[0]


def merge_sales(past: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Upsert the most recently booked version of each order into the ``sales`` table."""
    has_sale_ref = ~is_missing("sale_ref")
    merge = partial(
        _SALE_UPSERT_SPEC.merge,
        to_items(past.filter(has_sale_ref), keep=["row_seq", "sale_ref"]),
        to_items(feed.filter(has_sale_ref), keep=["row_seq", "sale_ref", "booked_at"]),
        output,
    )
    is_invalid = ~(has_sale_ref & all_numeric_or_missing(SALES.numbers))
    quarantine = partial(
        _quarantine_rejected_rows,
        past.filter(is_invalid),
        feed.filter(is_invalid),
        output,
        "sales",
    )
    return run_concurrently(past.sparkSession, merge, quarantine)[0]


def _quarantine_rejected_rows(
    past: DataFrame, feed: DataFrame, output: str, name: str
) -> None:
    """Add rejected rows to ``quarantine``, retaining those from earlier feeds."""
    past_quarantine = StoredTable(past.sparkSession, f"{output}/quarantine/past_{name}")
    if not past_quarantine.exists():
        past_quarantine.replace(past)
    StoredTable(
        past.sparkSession, f"{output}/quarantine/new_{name}", ["row_seq"]
    ).upsert(feed.distinct())


def merge_labels(
    past_leads: DataFrame,
    past_sales: DataFrame,
    leads: DataFrame,
    sales: DataFrame,
    output: str,
) -> DataFrame:
    """Update each customer's purchase label in the ``labels`` table, alongside their initial label.

    Buyers without a lead are stored but not returned, to handle leads that arrive after their sale.
    """
    flag_aggs = [F.max(name).alias(name) for name in ("has_lead", "label")]

    def aggregate_customer_flags(
        lead_rows: DataFrame, sale_rows: DataFrame
    ) -> DataFrame:
        ids = union_with_source(
            {
                "lead": lead_rows.select(customer_id()),
                "sale": sale_rows.select(customer_id()),
            }
        )
        flagged = ids.filter("customer_id IS NOT NULL").selectExpr(
            "customer_id",
            "source = 'lead' AS has_lead",
            "double(source = 'sale') AS label",
        )
        return flagged.groupBy("customer_id").agg(*flag_aggs)

    table = StoredTable(leads.sparkSession, f"{output}/labels", ["customer_id"])
    if not table.exists():
        past_flags = aggregate_customer_flags(past_leads, past_sales)
        table.replace(
            past_flags.selectExpr("*", "IF(has_lead, label, NULL) AS label_before")
        )
    updates = aggregate_customer_flags(leads, sales).selectExpr(
        "*", "double(NULL) AS label_before"
    )
    table.accumulate(updates, [*flag_aggs, F.max("label_before").alias("label_before")])
    return (
        table.read().filter("has_lead").select("customer_id", "label_before", "label")
    )


def merge_reach(past: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Merge HyperLogLog sketches per model and colour into ``reach``, and return distinct buyer estimates."""
    table = StoredTable(past.sparkSession, f"{output}/reach", ["model", "colour"])
    if not table.exists():
        table.replace(reach_sketches(past))
    table.accumulate(reach_sketches(feed), [hll_union_agg("sketch").alias("sketch")])
    return reach_estimates(table.read())
