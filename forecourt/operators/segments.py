"""Segment profiling and evaluation. *Segmented* rows are the output of ``Centres.place``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    mode,
    try_divide,
)

from forecourt.functions.distance import sq_distance
from forecourt.functions.labels import decode_attribute
from forecourt.functions.splits import is_lead_held_out
from forecourt.functions.sql_text import quoted
from forecourt.layout import LEADS, Layout
from forecourt.models.centres import Centres
from forecourt.operators.encoding import decode
from forecourt.operators.labelling import weighted_buyers
from forecourt.operators.ordered import running_totals, with_previous
from forecourt.operators.skew import lookup_join
from forecourt.session import create_small_dataframe

OUTLIER_PERCENTILE = 99


def held_out_buyers(leads: DataFrame, sales: DataFrame, centres: Centres) -> DataFrame:
    """Return valid held-out leads that converted, with their sale count, segment and decoded categories."""
    buyers = centres.assign(weighted_buyers(leads.filter(is_lead_held_out()), sales))
    return decode(buyers, LEADS).select(
        "row_seq",
        "customer_id",
        col("weight").alias("sale_rows"),
        "segment",
        *LEADS.labels,
    )


def segment_profiles(customers: DataFrame) -> DataFrame:
    """Compute each segment's size, conversion rate and attribute means and modes.

    ``customers`` must be segmented and have a ``bought`` column.
    """
    profiles = customers.groupBy("segment").agg(
        count("*").alias("customers"),
        count_if("bought").alias("buyers"),
        expr("count_if(bought) / count(*) AS buy_rate"),
        *[
            avg(name).alias(f"mean_{name}")
            for name in ("age", "site_time", "vehicles_owned")
        ],
        # Categorical features have low cardinality, so the mode's aggregation buffers stay small.
        *[mode(name, deterministic=True).alias(name) for name in LEADS.labels],
    )
    return decode(profiles, LEADS)


def conversion_by_attribute(customers: DataFrame) -> DataFrame:
    """Compute conversion rate and lift for each categorical feature value from the ``bought`` column."""
    values = customers.unpivot("bought", LEADS.labels, "feature", "value")
    counts = values.groupBy("feature", "value").agg(
        count("*").alias("customers"), count_if("bought").alias("buyers")
    )
    feature_window = Window.partitionBy("feature")
    overall_rate = F.sum("buyers").over(feature_window) / F.sum("customers").over(
        feature_window
    )
    buy_rate = col("buyers") / col("customers")
    return counts.select(
        "feature",
        col("value").cast("bigint").alias("code"),
        decode_attribute("feature", "value", LEADS.codes).alias("label_text"),
        "customers",
        "buyers",
        buy_rate.alias("buy_rate"),
        try_divide(buy_rate, overall_rate).alias("lift"),
    )


def silhouettes(df: DataFrame, layout: Layout) -> DataFrame:
    """Compute each segment's exact mean silhouette score using squared Euclidean distance.

    A row's mean squared distance to a segment's rows equals its squared distance to their centroid
    plus their variance, so no pairwise distances are needed. The first pass computes each segment's
    centroid and variance, and the second scores the rows.
    """
    columns = list(map(quoted, layout.features))
    stats = (
        df.groupBy("segment")
        .agg(
            count("*").alias("members"),
            expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS mean"),
            expr(f"{' + '.join(f'var_pop({name})' for name in columns)} AS variance"),
        )
        .collect()
    )
    if len(stats) < 2:
        unscored = [(row.segment, row.members, None) for row in stats]
        return create_small_dataframe(
            df.sparkSession,
            unscored,
            "segment bigint, members bigint, silhouette double",
        )

    distances = [sq_distance(layout.features, row.mean) + row.variance for row in stats]
    intra_cluster = " ".join(
        f"WHEN {row.segment} THEN to_{i} * {row.members} / {row.members - 1}"
        for i, row in enumerate(stats)
        if row.members > 1
    )
    inter_cluster = ", ".join(
        f"IF(segment = {row.segment}, NULL, to_{i})" for i, row in enumerate(stats)
    )
    return (
        df.select(
            "segment",
            *[distance.alias(f"to_{i}") for i, distance in enumerate(distances)],
        )
        .selectExpr(
            "segment",
            (
                f"CASE segment {intra_cluster} END AS a"
                if intra_cluster
                else "double(NULL) AS a"
            ),
            f"least({inter_cluster}) AS b",
        )
        .groupBy("segment")
        .agg(
            count("*").alias("members"),
            expr("avg(coalesce(try_divide(b - a, greatest(a, b)), 0D)) AS silhouette"),
        )
    )


def segment_outliers(
    past: DataFrame, new: DataFrame, percentile: int = OUTLIER_PERCENTILE
) -> DataFrame:
    """Return the segmented ``new`` rows whose distance to the centre exceeds their segment's cutoff.

    The cutoff is the exact ``percentile`` of the segment's distances in ``past``. If a segment has
    no past rows, all its new rows are returned with a null cutoff.
    """
    distance_counts = past.groupBy("segment", "sq_distance").agg(
        count("*").alias("members")
    )
    cutoffs = (
        running_totals(
            distance_counts,
            ["segment"],
            "sq_distance",
            {"members": ("within", "total")},
        )
        .filter(col("within") * 100 >= col("total") * percentile)
        .groupBy("segment")
        .agg(F.min("sq_distance").alias("cutoff"))
    )
    with_cutoffs = lookup_join(new, cutoffs, ["segment"], "left", spread="row_seq")
    outliers = with_cutoffs.filter("cutoff IS NULL OR sq_distance > cutoff")
    return outliers.select("row_seq", "customer_id", "segment", "sq_distance", "cutoff")


def segment_transitions(segmented_sales: DataFrame) -> DataFrame:
    """Count segment transitions between a customer's consecutive sales, and distinct customers for each."""
    sales = segmented_sales.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id", "row_seq", "segment AS to_segment"
    )
    transitions = (
        with_previous(sales, "customer_id", "row_seq", "to_segment", "from_segment")
        .filter("from_segment IS NOT NULL")
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("moves"), count_distinct("customer_id").alias("customers")
        )
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("share", col("moves") / total_outgoing)
