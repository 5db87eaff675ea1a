"""The buyer model: a gradient-boosted tree classifier that predicts whether a lead will buy.

*Examples* are rows of ``labelling.weighted_examples``. If there are no training examples, the
model is None, and functions that use it return an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt.functions.splits import lead_bucket, is_lead_held_out
from forecourt.functions.sql_text import literal
from forecourt.layout import LEADS
from forecourt.models.boosting import GradientBoosting
from forecourt.models.inputs import with_feature_vector
from forecourt.operators.encoding import union_with_source
from forecourt.operators.labelling import weighted_examples
from forecourt.operators.metrics import BinaryMetrics
from forecourt.session import materialise, run_concurrently, create_small_dataframe


def build_examples_with_split(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Build weighted examples with a ``held_out`` flag marking the train/holdout split."""
    return weighted_examples(leads, sales).withColumn("held_out", is_lead_held_out())


def materialise_split_examples(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Materialise the output of ``build_examples_with_split`` for reuse in training and evaluation."""
    return materialise(build_examples_with_split(leads, sales))


def _select_training_examples(examples: DataFrame) -> DataFrame:
    return examples.filter("NOT held_out").select(
        "lead_seq", "label", "weight", *LEADS.features
    )


def fit_classifier(
    examples: DataFrame, boosting: GradientBoosting = GradientBoosting()
) -> GBTClassificationModel | None:
    """Fit the model on the training split of ``materialise_split_examples``."""
    return boosting.fit(_select_training_examples(examples), LEADS.features)


def learn_buyers(leads: DataFrame, sales: DataFrame) -> GBTClassificationModel | None:
    """Fit the model on raw leads and sales, excluding held-out customers."""
    return fit_classifier(
        materialise_split_examples(leads.filter(~is_lead_held_out()), sales)
    )


def with_scores(model: GBTClassificationModel | None, df: DataFrame) -> DataFrame:
    """Add the purchase ``probability`` and the class ``prediction`` to feature rows."""
    if model is None:
        return df.limit(0).selectExpr("*", "0D AS probability", "0D AS prediction")
    scored = model.transform(with_feature_vector(df, LEADS.features))
    probabilities = scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
    return probabilities.selectExpr("*", "double(probability > 0.5) AS prediction")


def compute_losses_by_round(
    model: GBTClassificationModel | None, examples: DataFrame
) -> DataFrame:
    """Compute log loss and error rate per split after each boosting round, in a single pass."""
    if model is None:
        staged = examples.limit(0).selectExpr("*", "0 AS tree", "0D AS log_odds")
    else:
        df = with_feature_vector(examples, LEADS.features)
        terms = []
        log_odds = []
        for tree_index, (tree, weight) in enumerate(
            zip(model.trees, model.treeWeights)
        ):
            df = tree.transform(df, {tree.predictionCol: f"tree_{tree_index}"})
            terms.append(f"tree_{tree_index} * {literal(weight)}")
            log_odds.append(f"2 * ({' + '.join(terms)})")
        staged = df.selectExpr(
            "held_out",
            "label",
            "weight",
            f"posexplode(array({', '.join(log_odds)})) AS (tree, log_odds)",
        )
    negative_margin = "(1 - 2 * label) * log_odds"
    return staged.groupBy((col("tree") + 1).alias("rounds"), "held_out").agg(
        expr("sum(weight) AS examples"),
        expr(f"sum(weight * log1p(exp({negative_margin}))) / sum(weight) AS log_loss"),
        expr(
            "sum(IF(double(log_odds > 0) = label, 0, weight)) / sum(weight) AS error_rate"
        ),
    )


def with_folds(examples: DataFrame, num_folds: int) -> DataFrame:
    """Return the training split with a cross-validation ``fold`` assigned to each example.

    Folds are derived from the customer's split bucket, so all of a buyer's examples share one fold.
    """
    return examples.filter("NOT held_out").withColumn("fold", lead_bucket() % num_folds)


def cross_validate_depths(
    examples: DataFrame, depths: Sequence[int]
) -> tuple[DataFrame, int]:
    """Return the ROC AUC for each depth on each fold of ``with_folds``, and the best depth.

    The best depth has the highest mean AUC; ties go to the shallower one.
    """
    spark = examples.sparkSession
    fold_sizes = examples.groupBy("fold").agg(
        expr("sum(IF(label = 1, weight, 0))"), expr("sum(IF(label = 0, weight, 0))")
    )
    class_counts = {fold: counts for fold, *counts in fold_sizes.collect()}
    trials = [
        (depth, fold)
        for depth in sorted(depths, reverse=True)
        for fold in sorted(class_counts)
    ]

    def score_fold(fold: int) -> DataFrame:
        validation = examples.filter(col("fold") == fold)
        training = examples.filter(col("fold") != fold)
        models = GradientBoosting().fit_depths(
            _select_training_examples(training), LEADS.features, depths
        )
        scored = union_with_source(
            {
                depth: with_scores(model, validation)
                for depth, model in zip(depths, models)
            },
            "max_depth",
        )
        return scored.select("max_depth", "fold", "probability", "label", "weight")

    aucs: dict[tuple[int, int], float] = {}
    if trials:
        scored = run_concurrently(
            spark, *[partial(score_fold, fold) for fold in class_counts]
        )
        predictions = reduce(DataFrame.union, scored)
        metrics = BinaryMetrics(
            predictions, ["max_depth", "fold"], "probability", "weight"
        ).ranking_area()
        aucs = {(r.max_depth, r.fold): r.area_roc for r in metrics.dropna().collect()}

    def mean_auc(depth: int) -> float:
        fold_aucs = [
            auc
            for (trial_depth, _), auc in sorted(aucs.items())
            if trial_depth == depth
        ]
        return sum(fold_aucs) / len(fold_aucs) if fold_aucs else 0.0

    best_depth = max(sorted(depths), key=mean_auc)
    report = create_small_dataframe(
        spark,
        [
            (d, fold, *class_counts[fold], aucs.get((d, fold)), d == best_depth)
            for d, fold in sorted(trials)
        ],
        "max_depth int, fold int, positives bigint, negatives bigint, area_roc double, chosen boolean",
    )
    return report, best_depth
