"""Incrementally update each lead segment's offers from the feeds, without rescanning historical tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from forecourt.models.centres import Centres
from forecourt.operators.affinity import (
    held_out_catalog,
    latest_segments,
    segment_links,
    segment_offers,
)
from forecourt.operators.encoding import union_with_source
from forecourt.session import run_concurrently
from forecourt.sources.stored import StoredTable

_LATEST_SEGMENT_AGGS = (
    "max_by(lead_segment, lead_seen) AS lead_segment",
    "max_by(sale_segment, sale_seen) AS sale_segment",
    "max(lead_seen) AS lead_seen",
    "max(sale_seen) AS sale_seen",
)


class OfferStore:
    """Persisted ``customers``, ``catalog`` and ``offers`` tables for fixed lead and sale segments."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lead_centres: Centres,
        sale_centres: Centres,
    ) -> None:
        self._spark = spark
        self._of_leads = lead_centres
        self._of_sales = sale_centres
        self.customers = StoredTable(spark, f"{output}/customers", ["customer_id"])
        self.catalog = StoredTable(
            spark, f"{output}/catalog", ["sale_segment", *sale_centres.layout.features]
        )
        self.offers = StoredTable(spark, f"{output}/offers")
        self.starting_offers = StoredTable(spark, f"{output}/starting_offers")

    def start(self, leads: DataFrame, sales: DataFrame) -> None:
        """Run the initial load from the historical tables, unless a previous run completed it."""
        if not self.starting_offers.exists():
            run_concurrently(
                self._spark,
                partial(
                    self.customers.replace,
                    self._customers(leads, sales, from_feed=False),
                ),
                partial(self.catalog.replace, self._items(sales)),
            )
            self.starting_offers.replace(self._current_offers())

    def refresh(self, leads: DataFrame, sales: DataFrame) -> DataFrame:
        """Upsert the feeds and mark each offer as added, removed or kept since the initial load."""
        customers = self._customers(leads, sales, from_feed=True)
        run_concurrently(
            self._spark,
            partial(
                self.customers.accumulate,
                customers,
                list(map(expr, _LATEST_SEGMENT_AGGS)),
            ),
            partial(self.catalog.upsert, self._items(sales)),
        )
        current_offers = self.offers.replace(self._current_offers())
        combined = union_with_source(
            {"removed": self.starting_offers.read(), "added": current_offers}, "status"
        )
        return combined.groupBy(*current_offers.columns).agg(
            expr("IF(count(*) = 2, 'kept', max(status)) AS status")
        )

    def _customers(
        self, leads: DataFrame, sales: DataFrame, from_feed: bool
    ) -> DataFrame:
        """Return each customer's latest segments, with ordering keys that sort feed rows after historical rows."""
        latest = latest_segments(
            self._of_leads.place(leads), self._of_sales.place(sales)
        )
        return latest.withColumn("from_feed", lit(from_feed)).selectExpr(
            "customer_id",
            "lead_segment",
            "sale_segment",
            "IF(lead_seq IS NULL, NULL, struct(from_feed, lead_seq)) AS lead_seen",
            "IF(sale_seq IS NULL, NULL, struct(from_feed, sale_seq)) AS sale_seen",
        )

    def _items(self, sales: DataFrame) -> DataFrame:
        return held_out_catalog(sales, self._of_sales).drop("last_seq")

    def _current_offers(self) -> DataFrame:
        return segment_offers(segment_links(self.customers.read()), self.catalog.read())
