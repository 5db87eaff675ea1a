"""Generate offers for leads and evaluate them against subsequent purchases.

*Offers* are rows of ``lead_segment`` plus the item columns. A customer with multiple lead rows may
belong to multiple segments and receives the offers from all of them, deduplicated by item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
)

from forecourt.layout import SALES
from forecourt.operators.encoding import decode, to_features
from forecourt.operators.ordered import latest_per_customer, top_per_group
from forecourt.operators.skew import lookup_join, salted_join
from forecourt.session import materialise, shuffle_partitions

TOP_OFFERS = 5
MAX_BROADCAST_ITEMS = 1_000_000


def _item_columns(offers: DataFrame) -> list[str]:
    return [name for name in offers.columns if name != "lead_segment"]


def all_segments(segmented_leads: DataFrame) -> DataFrame:
    """Collect each customer's sorted set of ``segments``, whose size is bounded by the number of clusters."""
    by_customer = segmented_leads.filter("customer_id IS NOT NULL").groupBy(
        "customer_id"
    )
    return by_customer.agg(sort_array(collect_set("segment")).alias("segments"))


def last_segment(segmented_leads: DataFrame) -> DataFrame:
    """Return each customer's ``lead_segment``, taken from their latest row."""
    latest = latest_per_customer(
        segmented_leads.select("customer_id", "row_seq", "segment")
    )
    return latest.selectExpr("customer_id", "segment AS lead_segment")


def _repartition_customers(customers: DataFrame) -> DataFrame:
    """Repartition customers to preserve parallelism: the input is small, but each row fans out to many items."""
    return customers.repartition(
        shuffle_partitions(customers.sparkSession), F.hash("customer_id")
    )


def _join_distinct_offers(
    audience: DataFrame, offers: DataFrame, spread: str
) -> DataFrame:
    """Join each row of ``audience`` to the distinct items offered in its ``segments``.

    An item is kept only for the first segment that offers it. This row-level filter avoids shuffling
    the result, by far the largest table here, to deduplicate it.
    """
    item_cols = _item_columns(offers)
    segment_offers = (
        offers.groupBy(*item_cols)
        .agg(collect_set("lead_segment").alias("_offered_in"))
        .withColumn("lead_segment", explode("_offered_in"))
    )
    memberships = audience.select(
        "*", posexplode("segments").alias("_earlier", "lead_segment")
    )
    return (
        lookup_join(memberships, segment_offers, ["lead_segment"], spread=spread)
        .filter(
            "_earlier = 0 OR NOT arrays_overlap(slice(segments, 1, _earlier), _offered_in)"
        )
        .select(*audience.columns, *item_cols)
    )


def recommend(segmented_leads: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per customer and item offered in any of their segments."""
    return _join_distinct_offers(
        _repartition_customers(all_segments(segmented_leads)), offers, "customer_id"
    ).drop("segments")


def offer_sets(segmented_leads: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the same offers as ``recommend``, as one row per customer with an ``items`` array.

    The array is built once per combination of segments and then joined to the matching customers.
    """
    customers = materialise(all_segments(segmented_leads))
    cohort_key = array_join("segments", ",").alias("_cohort")
    items = sort_array(collect_list(struct(*_item_columns(offers)))).alias("items")
    cohort_items = (
        _join_distinct_offers(
            customers.select("segments").distinct(), offers, "segments"
        )
        .groupBy(cohort_key)
        .agg(items)
    )
    memberships = _repartition_customers(customers).select("customer_id", cohort_key)
    return lookup_join(
        memberships,
        cohort_items,
        ["_cohort"],
        spread="customer_id",
        max_rows=MAX_BROADCAST_ITEMS,
        weight=size("items"),
    ).drop("_cohort")


def _purchases(sales: DataFrame) -> DataFrame:
    """Return the distinct customer-item pairs from valid sales."""
    items = decode(to_features(sales, SALES, keep=()), SALES)
    return items.filter("customer_id IS NOT NULL").distinct()


def _join_customers(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Join purchases to customers with salting.

    A trader can be a hot key even after deduplication if prices vary between sales.
    """
    item = struct(*SALES.features)
    return salted_join(
        materialise(purchases), customers, ["customer_id"], spread_left=item
    )


def popular_items(
    segmented_leads: DataFrame, sales: DataFrame, count: int = TOP_OFFERS
) -> DataFrame:
    """Return each lead segment's top ``count`` items by distinct ``buyers``, with the rank in ``place``."""
    purchases = _join_customers(_purchases(sales), last_segment(segmented_leads))
    buyer_counts = purchases.groupBy("lead_segment", *SALES.features).agg(
        F.count("*").alias("buyers")
    )
    order_by = [desc("buyers"), *map(asc_nulls_last, SALES.features)]
    return top_per_group(buyer_counts, ["lead_segment"], order_by, count)


def ranked_offers(segmented_leads: DataFrame, top_items: DataFrame) -> DataFrame:
    """Return the ``popular_items`` of each customer's latest segment."""
    offers = lookup_join(
        last_segment(segmented_leads), top_items, ["lead_segment"], spread="customer_id"
    )
    return offers.select(
        "customer_id", "place", "lead_segment", *SALES.features, "buyers"
    )


def call_list(candidates: DataFrame, top_items: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most likely buyers per ``lead_segment``, with the segment's most popular item."""
    candidates = materialise(
        candidates.select("lead_segment", "customer_id", "probability")
    )
    top_candidates = top_per_group(
        candidates, ["lead_segment"], [desc("probability"), "customer_id"], count
    )
    segment_sizes = candidates.groupBy("lead_segment").agg(
        F.count("*").alias("candidates")
    )
    best_offers = top_items.filter("place = 1").select("lead_segment", *SALES.features)
    joined = top_candidates.join(segment_sizes, "lead_segment").join(
        best_offers, "lead_segment", "left"
    )
    return joined.select(
        "lead_segment",
        "place",
        "customer_id",
        "probability",
        "candidates",
        *SALES.features,
    )


class OfferEvaluator:
    """Evaluate offer strategies on customers who have both a lead and a valid subsequent sale."""

    def __init__(self, segmented_leads: DataFrame, sales: DataFrame) -> None:
        customers = segmented_leads.groupBy("customer_id").agg(
            expr("sort_array(collect_set(segment)) AS all_segments"),
            expr("array(max_by(segment, row_seq)) AS last_segment"),
        )
        self._purchases = materialise(_join_customers(_purchases(sales), customers))

    def judge(self, method: str, offers: DataFrame, pooled: bool) -> DataFrame:
        """Evaluate ``offers``, returning one row of counts, precision and recall.

        Customers receive offers from all their segments if ``pooled``, otherwise from their latest.
        Offers are counted per combination of segments rather than expanded for each customer.
        """
        offers = materialise(offers.select("lead_segment", *SALES.features))
        segments = col("all_segments" if pooled else "last_segment").alias("segments")
        # Serialise the item to JSON to get a single null-safe join key.
        item_key = to_json(struct(*SALES.features)).alias("item")
        purchases = self._purchases.select("customer_id", segments, item_key)
        item_segments = offers.groupBy(item_key).agg(
            collect_set("lead_segment").alias("offered_in")
        )
        cohorts = materialise(
            lookup_join(
                purchases, item_segments, ["item"], "left", spread="customer_id"
            )
            .groupBy("customer_id", "segments")
            .agg(
                expr("count(*) AS purchases"),
                expr("count_if(arrays_overlap(segments, offered_in)) AS hits"),
            )
            .groupBy("segments")
            .agg(
                expr("count(*) AS customers"),
                expr("sum(purchases) AS purchases"),
                expr("sum(hits) AS hits"),
                expr("count_if(hits > 0) AS customers_hit"),
            )
        )
        offer_counts = _join_distinct_offers(cohorts, offers, "segments").selectExpr(
            "customers AS offers"
        )
        count_cols = ["customers", "purchases", "offers", "hits", "customers_hit"]
        totals = cohorts.unionByName(offer_counts, allowMissingColumns=True).selectExpr(
            *[f"coalesce(sum({name}), 0L) AS {name}" for name in count_cols]
        )
        return totals.select(
            lit(method).alias("method"),
            *count_cols,
            try_divide("hits", "offers").alias("precision"),
            try_divide("hits", "purchases").alias("recall"),
        )


def demand_forecast(
    past_leads: DataFrame, sales: DataFrame, new_leads: DataFrame
) -> DataFrame:
    """Forecast buyers and revenue per item by applying each segment's past purchase rates to its new leads."""
    latest_purchases = decode(latest_per_customer(to_features(sales, SALES)), SALES)
    customers = last_segment(past_leads).join(latest_purchases, "customer_id", "left")
    has_purchase = col("row_seq").isNotNull().alias("chose")
    item_counts = materialise(
        customers.groupBy("lead_segment", has_purchase, *SALES.features).count()
    )
    past_sizes = item_counts.groupBy("lead_segment").agg(
        F.sum("count").alias("past_ids")
    )
    new_sizes = (
        last_segment(new_leads)
        .groupBy("lead_segment")
        .agg(F.count("*").alias("new_ids"))
    )
    segment_sizes = past_sizes.join(new_sizes, "lead_segment", "left")
    return (
        lookup_join(
            item_counts.filter("chose"),
            segment_sizes,
            ["lead_segment"],
            spread=struct(*SALES.features),
        )
        .groupBy(*SALES.features)
        .agg(
            expr("sum(count) AS past_buyers"),
            expr("sum(count / past_ids * coalesce(new_ids, 0)) AS expected_buyers"),
        )
        .withColumn("expected_revenue", expr("expected_buyers * price + 0D"))
    )
