"""Recommend each buyer's next car based on loyalty to the attributes of past purchases.

A *preference* (the ``taste`` column) is a combination of item attribute values, such as a model in
one colour. Each sale votes for the most popular items of every preference it matches. Votes are
weighted by the item's share of the preference and by the *loyalty* of all buyers to that kind of
preference. Every sale also votes for the most popular items overall. An item's score is the sum of
its votes, or 0 if it has none, so buyers are never cross-joined with the full catalog.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    desc,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
)

from forecourt.layout import SALES
from forecourt.operators.encoding import to_items
from forecourt.operators.ordered import top_per_group
from forecourt.operators.skew import HotKeys, lookup_join
from forecourt.session import materialise, materialise_and_sum

NUM_RECOMMENDATIONS = 5
# The first kind of preference has no attributes, so it matches every buyer.
PREFERENCE_ATTRIBUTES = (
    (),
    ("model",),
    ("colour",),
    ("model", "colour"),
    ("model", "price"),
    tuple(SALES.features),
)
# Target number of (buyer, item) pairs per task. Each votes for at most a few dozen items.
ROWS_PER_TASK = 50_000

# Votes are integer multiples of this unit, so summation order cannot affect tie-breaking.
_VOTE_UNIT = 1e-6


def _preference_keys() -> Column:
    """Explode a row into its preferences, each with a ``kind`` and a JSON key of its kind and values."""
    kinds = [lit(kind).alias("kind") for kind in range(len(PREFERENCE_ATTRIBUTES))]
    json_keys = [
        to_json(struct(kind, *names)).alias("taste")
        for kind, names in zip(kinds, PREFERENCE_ATTRIBUTES)
    ]
    return inline(array(*map(struct, kinds, json_keys)))


def _make_per_buyer_runner(
    bought: DataFrame,
) -> Callable[[Callable[[DataFrame], DataFrame]], DataFrame]:
    """Return a runner for transforms that explode ``bought`` and then aggregate it per buyer.

    Rows are pre-partitioned by buyer, in partitions small enough that the exploded rows need no
    shuffle or spill. Hot keys (buyers with too many items for one task) are left for Spark to distribute.
    """
    bought, row_count = materialise_and_sum(bought, lit(1))
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        bought.sparkSession.sparkContext.defaultParallelism,
    )
    hot_keys = HotKeys.find(bought, "customer_id")
    is_hot = hot_keys.ways_column() > 1
    subsets = [bought.filter(~is_hot).repartition(num_partitions, "customer_id")]
    subsets += [bought.filter(is_hot)] if hot_keys else []
    return lambda transform: reduce(DataFrame.union, map(transform, subsets))


def _preference_match_rates(bought: DataFrame, tastes: DataFrame) -> DataFrame:
    """Return the sum and count of per-buyer match rates for each kind of preference.

    A buyer's match rate is the probability that two of their purchases share a preference.
    """
    preferences = lookup_join(bought, tastes, ["item"], spread="customer_id")
    preferences = preferences.select(
        "customer_id", "sales", posexplode("tastes").alias("kind", "taste")
    )
    preferences = preferences.groupBy("customer_id", "kind", "taste").agg(
        F.sum("sales").alias("sales")
    )
    total_pairs = "double(sum(sales)) * (sum(sales) - 1)"
    match_rate = expr(
        f"try_divide(sum(double(sales) * (sales - 1)), {total_pairs}) AS own"
    )
    buyer_rates = preferences.groupBy("customer_id", "kind").agg(match_rate)
    return buyer_rates.groupBy("kind").agg(
        F.sum("own").alias("own"), F.count("own").alias("buyers")
    )


def _loyalty_weights(match_rates: DataFrame, sizes: DataFrame) -> list[float]:
    """Return a weight from 0 to 1 per kind: how far the mean buyer match rate exceeds the random baseline."""
    observed_rates = dict(
        match_rates.groupBy("kind")
        .agg(expr("try_divide(sum(own), sum(buyers))"))
        .collect()
    )
    baseline_rates = dict(
        sizes.groupBy("kind")
        .agg(expr("sum(pow(size, 2)) / pow(sum(size), 2)"))
        .collect()
    )
    weights = [1.0] + [0.0] * (len(PREFERENCE_ATTRIBUTES) - 1)
    for kind, baseline in baseline_rates.items():
        if observed_rates[kind] is not None and baseline < 1:
            weights[kind] = round(
                max(observed_rates[kind] - baseline, 0) / (1 - baseline), 4
            )
    return weights


def _item_to_item_votes(
    item_preferences: DataFrame, sizes: DataFrame, weights: list[float], count: int
) -> DataFrame:
    """Return each item's candidate ``offers`` and their ``votes`` per sale, summed over its preferences."""
    vote = get(lit(weights), "kind") * col("buyers") / col("size") / _VOTE_UNIT
    top_items = top_per_group(
        item_preferences, ["taste"], [desc("buyers"), "item"], count
    )
    candidates = (
        top_items.join(sizes, ["kind", "taste"])
        .select("taste", col("item").alias("offer"), ceil(vote).alias("vote"))
        .filter("vote > 0")
    )
    votes = lookup_join(item_preferences, candidates, ["taste"], spread="item")
    vote_totals = votes.groupBy("item", "offer").agg(expr("int(sum(vote)) AS vote"))
    votes_by_item = vote_totals.groupBy("item").agg(
        expr("collect_list(struct(offer, vote)) AS ballot")
    )
    return votes_by_item.selectExpr(
        "item", "ballot.offer AS offers", "ballot.vote AS votes"
    )


def _top_offers(bought: DataFrame, ballots: DataFrame, count: int) -> DataFrame:
    votes = lookup_join(bought, ballots, ["item"], spread="customer_id")
    votes = votes.select(
        "customer_id", "sales", "votes", posexplode("offers").alias("at", "item")
    )
    score = expr("sum(sales * votes[at])") * _VOTE_UNIT
    scored = votes.groupBy("customer_id", "item").agg(score.alias("score"))
    top_items = top_per_group(scored, ["customer_id"], [desc("score"), "item"], count)
    return top_items.join(
        bought.groupBy("customer_id").agg(F.sum("sales").alias("sale_rows")),
        "customer_id",
    )


def next_cars(sales: DataFrame, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each buyer's top ``count`` items with rank (``place``), ``score`` and the buyer's ``sale_rows``."""
    sold_items = to_items(sales, keep=()).filter("customer_id IS NOT NULL")
    bought = materialise(
        sold_items.groupBy("customer_id", *SALES.features).agg(
            F.count("*").alias("sales")
        )
    )

    # Assign each item a surrogate ID that increases in tie-breaking order.
    popularity = bought.groupBy(*SALES.features).agg(F.count("*").alias("buyers"))
    sorted_items = popularity.orderBy(*map(asc_nulls_last, SALES.features))
    items = materialise(sorted_items.withColumn("item", monotonically_increasing_id()))
    join_key = to_json(struct(*SALES.features)).alias("name")
    keyed_purchases = bought.select("customer_id", "sales", join_key)
    purchases_with_ids = lookup_join(
        keyed_purchases, items.select(join_key, "item"), ["name"], spread="customer_id"
    )
    run_per_buyer = _make_per_buyer_runner(purchases_with_ids.drop("name"))

    # Within each kind, identify a preference by its lowest item ID.
    item_preferences = items.select("item", "buyers", _preference_keys())
    sizes = item_preferences.groupBy("kind", "taste").agg(
        expr("sum(buyers) AS size"), expr("min(item) AS first")
    )
    preference_ids = lookup_join(
        item_preferences, sizes.select("taste", "first"), ["taste"], spread="item"
    )
    ids_by_kind = expr("sort_array(collect_list(struct(kind, first))).first AS tastes")
    preferences_by_item = preference_ids.groupBy("item").agg(ids_by_kind)

    weights = _loyalty_weights(
        run_per_buyer(partial(_preference_match_rates, tastes=preferences_by_item)),
        sizes,
    )
    top_items = run_per_buyer(
        partial(
            _top_offers,
            ballots=_item_to_item_votes(item_preferences, sizes, weights, count),
            count=count,
        )
    )
    offers = lookup_join(top_items, items, ["item"], spread="customer_id")
    return offers.select("customer_id", "place", "sale_rows", *SALES.features, "score")
