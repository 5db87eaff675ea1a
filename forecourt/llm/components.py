"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from forecourt.llm.frames import stored


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Find each node's minimum smaller neighbour (``least``) and whether the node is a star leaf (``settled``)."""
    endpoints = edges.select("node", "parent").union(
        edges.select("parent", lit(None).cast("long"))
    )
    is_star_leaf = (F.min("parent") == F.max("parent")) & (
        count("parent") == count("*")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("least"), is_star_leaf.alias("settled")
    )
    return stored(nodes.filter(col("least").isNotNull()))


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        least.select(col("node").alias("parent"), "least"), "parent", "left"
    )
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        edges.join(least, "node")
        .select(node.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to a smaller one to its ``component``, the minimum reachable node ID.

    ``input_edges`` has two integer columns. Direction, duplicates, self-loops and edges with a null
    endpoint are ignored. The minimum node of each component is omitted from the result.

    Each node's minimum neighbour is computed with partial aggregation and joined back from a materialised
    table, so Spark can split a high-degree node's edges across tasks. Adjacency lists are never collected.
    """
    src, dst = (col(name).cast("long") for name in ("one", "other"))
    edge_cols = [greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")]
    edges = stored(
        input_edges.toDF("one", "other").filter(src != dst).select(*edge_cols)
    )
    step, next_step = _large_star, _small_star
    while (
        not (min_parents := _find_min_parents(edges)).filter(~col("settled")).isEmpty()
    ):
        edges = stored(step(edges, min_parents))
        step, next_step = next_step, step
    return min_parents.select("node", col("least").alias("component"))
