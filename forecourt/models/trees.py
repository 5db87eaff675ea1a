"""Buyer model explainability: tree export, feature importances and per-lead feature contributions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession

from forecourt.functions.labels import decode_attribute
from forecourt.functions.sql_text import array_literal, literal
from forecourt.layout import LEADS
from forecourt.models.inputs import with_feature_vector
from forecourt.operators.encoding import select_with_optimiser_barrier
from forecourt.session import create_small_dataframe

ROOT = 1


@dataclass(frozen=True)
class Node:
    """A decision tree node. Node n has children 2n (values at or below the threshold) and 2n + 1.

    ``value`` is the tree's contribution to the ensemble's sum, averaged over the node's examples.
    """

    tree: int
    number: int
    value: float
    feature: str | None
    split_value: float | None


def read_nodes(
    spark: SparkSession, model: GBTClassificationModel, model_path: str
) -> list[Node]:
    """Read the nodes of ``model`` from its saved copy at ``model_path``, each tree in pre-order.

    PySpark has no accessor for nodes, but the saved model stores them as Parquet.
    """
    rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    records = {(row.treeID, row.id): row for row in rows}
    return [
        node
        for tree_id, weight in enumerate(model.treeWeights)
        for node in _traverse_tree(records, tree_id, weight, 0, ROOT)
    ]


def _traverse_tree(
    records: Mapping[tuple[int, int], Row],
    tree_id: int,
    weight: float,
    record_id: int,
    node_number: int,
) -> Iterator[Node]:
    record = records[tree_id, record_id]
    value = record.prediction * weight
    if record.leftChild < 0:
        yield Node(tree_id, node_number, value, None, None)
        return
    split = record["split"]
    feature = LEADS.features[split.featureIndex]
    yield Node(tree_id, node_number, value, feature, split.leftCategoriesOrThreshold[0])
    yield from _traverse_tree(
        records, tree_id, weight, record.leftChild, 2 * node_number
    )
    yield from _traverse_tree(
        records, tree_id, weight, record.rightChild, 2 * node_number + 1
    )


def node_table(spark: SparkSession, nodes: Sequence[Node]) -> DataFrame:
    """Export the trees for external scoring: predict a purchase if a lead's leaf values sum to more than 0."""
    rows = [
        (n.tree, n.number, n.feature, n.split_value, None if n.feature else n.value)
        for n in nodes
    ]
    schema = "tree int, node int, feature string, split_value double, leaf_value double"
    return create_small_dataframe(spark, rows, schema)


def importance_table(
    spark: SparkSession, model: GBTClassificationModel | None, nodes: Sequence[Node]
) -> DataFrame:
    """Return each feature's split count, importance (share of total gain) and rank by importance."""
    importances = [] if model is None else model.featureImportances.toArray().tolist()
    ranked = sorted(
        zip(LEADS.features, importances), key=lambda pair: (-pair[1], pair[0])
    )
    split_counts = Counter(node.feature for node in nodes)
    rows = [
        (name, split_counts[name], importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, splits int, importance double, place int"
    )


def _leaf_contributions_sql(tree: Sequence[Node]) -> str:
    """Build a nested SQL array of decision path contributions to the log-odds, by leaf and feature."""
    nodes_by_number = {node.number: node for node in tree}
    leaf_arrays = []
    for node in tree:
        if node.feature is None:
            contributions = dict.fromkeys(LEADS.features, 0.0)
            while node.number != ROOT:
                parent = nodes_by_number[node.number // 2]
                contributions[parent.feature] += 2 * (node.value - parent.value)
                node = parent
            leaf_arrays.append(array_literal(contributions.values()))
    return f"array({', '.join(leaf_arrays)})"


def _with_leaf_indices(
    model: GBTClassificationModel | None, leads: DataFrame
) -> DataFrame:
    """Add ``leaves``: the left-to-right index of the leaf that the lead reaches in each tree."""
    if model is None:
        return leads.limit(0)
    predictions = model.transform(
        with_feature_vector(leads, LEADS.features), {model.leafCol: "leaves"}
    )
    return predictions.select(*leads.columns, vector_to_array("leaves").alias("leaves"))


def explain_scores(
    model: GBTClassificationModel | None, nodes: Sequence[Node], leads: DataFrame
) -> DataFrame:
    """Return one row per lead and feature with a non-zero contribution to the lead's score.

    Each split on a decision path changes the expected log-odds, and that change is attributed to the
    split's feature. A lead's ``contribution`` values and ``base_log_odds`` therefore sum to the
    log-odds of its ``probability``. ``place`` ranks the lead's features by absolute contribution.
    """
    trees = [
        list(tree_nodes) for _, tree_nodes in groupby(nodes, key=lambda node: node.tree)
    ]
    base_log_odds = literal(sum(2 * tree[0].value for tree in trees))
    contribution_exprs = {
        f"credit_{n}": f"{_leaf_contributions_sql(tree)}[int(leaves[{n}])]"
        for n, tree in enumerate(trees)
    }
    contributions = _with_leaf_indices(model, leads).selectExpr(
        "row_seq",
        "customer_id",
        f"array({', '.join(LEADS.features)}) AS attributes",
        *[f"{expr} AS {name}" for name, expr in contribution_exprs.items()],
    )
    sum_over_trees = " + ".join(["0D", *[f"{name}[at]" for name in contribution_exprs]])
    ranked = (
        select_with_optimiser_barrier(contributions)
        .selectExpr(
            "*", f"transform(attributes, (value, at) -> {sum_over_trees}) AS effects"
        )
        .drop(*contribution_exprs)
        .selectExpr(
            "*",
            f"1 / (1 + exp(-aggregate(effects, {base_log_odds}, (total, effect) -> total + effect))) AS probability",
            "sort_array(transform(effects, (effect, at) -> struct(-abs(effect), at AS at))).at AS ranking",
        )
    )
    return (
        select_with_optimiser_barrier(ranked)
        .selectExpr("*", "posexplode(ranking) AS (stronger, at)")
        .selectExpr(
            "row_seq",
            "customer_id",
            "probability",
            f"{base_log_odds} AS base_log_odds",
            "stronger + 1 AS place",
            f"{array_literal(LEADS.features)}[at] AS feature",
            "attributes[at] AS value",
            "effects[at] AS contribution",
            "IF(effects[at] > 0, 'raised', 'lowered') AS direction",
        )
        .filter("contribution <> 0")
        .withColumn("label_text", decode_attribute("feature", "value", LEADS.codes))
    )
