"""Approximate aggregations based on bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    spark_partition_id,
)

from forecourt.functions.cells import customer_id
from forecourt.functions.sql_text import array_literal, literal
from forecourt.layout import Layout
from forecourt.operators.encoding import to_items
from forecourt.operators.metrics import BinaryMetrics
from forecourt.operators.skew import lookup_join
from forecourt.session import materialise

# Cap the number of partial sketches, since a single task merges them for each group.
MAX_PARTIAL_SUMMARIES = 8_192

NUM_SCORE_BOUNDARIES = 999
BOUNDARY_ACCURACY = 10_000
# Each group's bin boundaries take 8 kB.
MAX_BROADCAST_GROUPS = 2_000

QUANTILE_ACCURACY = 1_000
HEAVY_HITTER_ONE_IN = 1_000

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def approx_areas(scores: DataFrame, by: str) -> DataFrame:
    """Approximate each group's PR AUC and ROC AUC by binning its scores into at most 2,000 ``ranges``.

    Bin boundaries are quantiles of the scores of the group's positives, and a score equal to a
    boundary gets its own bin. Every other bin holds about 0.1% of the positives, which bounds the
    error of both areas regardless of class imbalance or ties.
    """
    scores = scores.select(by, "score", "label")
    probs = array_literal(
        i / (NUM_SCORE_BOUNDARIES - 1) for i in range(NUM_SCORE_BOUNDARIES)
    )
    quantiles = expr(
        f"array_distinct(percentile_approx(score, {probs}, {BOUNDARY_ACCURACY})) AS borders"
    )
    boundaries = (
        scores.filter("label = 1")
        .coalesce(MAX_PARTIAL_SUMMARIES)
        .groupBy(by)
        .agg(quantiles)
    )
    partition_id = spark_partition_id()
    df = lookup_join(
        scores,
        boundaries,
        [by],
        "left",
        spread=partition_id,
        max_rows=MAX_BROADCAST_GROUPS,
    )

    # Count the boundaries at or below the score with an unrolled binary search.
    df = df.withColumn("passed", lit(0))
    for bit in reversed(range(NUM_SCORE_BOUNDARIES.bit_length())):
        candidate = f"passed + {1 << bit}"
        step_sql = f"IF(get(borders, {candidate} - 1) <= score, {candidate}, passed)"
        df = df.withColumn("passed", expr(step_sql))
    binned = df.withColumn(
        "range", expr("2 * passed - IF(get(borders, passed - 1) = score, 1, 0)")
    )

    areas = BinaryMetrics(binned, [by], "range", few_scores=True).areas()
    num_bins = col("thresholds").cast("int").alias("ranges")
    return areas.select(by, "positives", "negatives", num_bins, "area_pr", "area_roc")


def approx_quantiles(df: DataFrame, layout: Layout, num_bins: int) -> DataFrame:
    """Estimate each feature's cut points for ``num_bins`` equal-frequency bins, within 0.1% rank error."""
    probs = array_literal(i / num_bins for i in range(1, num_bins))
    values = df.select(posexplode(array(*layout.features)).alias("position", "value"))
    quantiles = (
        values.coalesce(MAX_PARTIAL_SUMMARIES)
        .groupBy("position")
        .agg(
            count("*").alias("rows"),
            expr(f"percentile_approx(value, {probs}, {QUANTILE_ACCURACY}) AS cuts"),
        )
    )
    return quantiles.select("*", posexplode("cuts").alias("at", "cut_value")).select(
        get(lit(layout.features), "position").alias("feature"),
        (col("at") + 1).alias("cut"),
        "rows",
        "cut_value",
    )


def heavy_buyers(sales: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN) -> DataFrame:
    """Find customers who account for at least ``1 / one_in`` of the sales with a customer ID.

    A frequent-items sketch yields at most ``one_in`` candidates with no false negatives. A second
    scan counts those candidates, so the counts are exact and other customer IDs are never shuffled.
    """
    ids = sales.select(customer_id()).filter("customer_id IS NOT NULL")
    frequent_items = ids.coalesce(MAX_PARTIAL_SUMMARIES).freqItems(
        ["customer_id"], 1 / one_in
    )
    candidates_sql = ", ".join(["NULL", *map(literal, frequent_items.first()[0])])
    candidate_id = expr(
        f"IF(customer_id IN ({candidates_sql}), customer_id, NULL) AS customer_id"
    )
    counts = materialise(ids.groupBy(candidate_id).agg(count("*").alias("sale_rows")))
    return (
        counts.withColumn("total_rows", counts.agg(F.sum("sale_rows")).scalar())
        .filter("customer_id IS NOT NULL")
        .filter(col("sale_rows") * one_in >= col("total_rows"))
    )


def reach_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the buyers of each model and colour from valid sales."""
    items = (
        to_items(sales, keep=())
        .filter("customer_id IS NOT NULL")
        .coalesce(MAX_PARTIAL_SUMMARIES)
    )
    grouped = items.fillna("(unknown)", ["model", "colour"]).groupBy("model", "colour")
    return grouped.agg(hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"))


def reach_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``buyers`` per model and colour, with subtotals labelled ``(all)``."""
    buyers = hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
    return (
        sketches.cube("model", "colour")
        .agg(buyers)
        .fillna("(all)", ["model", "colour"])
    )
