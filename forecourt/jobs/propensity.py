"""Train, evaluate, save and apply the buyer propensity model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.loading import ingest
from forecourt.layout import LEADS
from forecourt.models import buyer
from forecourt.models.trees import Node, read_nodes
from forecourt.operators.encoding import to_features
from forecourt.operators.metrics import BinaryMetrics
from forecourt.session import run_concurrently, spooled
from forecourt.sources.quarantine import quarantine
from forecourt.sources.saved_models import load_model, load_or_fit, save_model
from forecourt.sources.stored import store

MODEL_NAME = "buyer_model"


def lead_scores(
    model: GBTClassificationModel | None, leads: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_seq``, customer ID, the ``keep`` columns, ``probability`` and ``prediction`` per valid lead."""
    scored = buyer.with_scores(model, to_features(leads, LEADS, ["row_seq", *keep]))
    return scored.select("row_seq", "customer_id", *keep, "probability", "prediction")


def run_propensity(
    spark: SparkSession,
    folder: str,
    output: str,
    line_breaks: bool = True,
    refit: bool = False,
) -> DataFrame:
    """Train the buyer model from the CSV inputs, evaluate it on held-out data and score new leads.

    Writes ``inputs``, ``buyer_model``, ``report``, ``pr_curve``, ``roc_curve`` and ``scores``, and
    returns the report. A previously saved model is reused unless ``refit`` is set.
    """
    past_leads, sales, new_leads = ingest(spark, folder, output, line_breaks)
    examples = buyer.materialise_split_examples(past_leads.rows, sales.rows)
    fit = partial(buyer.fit_classifier, examples)
    model = load_or_fit(
        spark, GBTClassificationModel, f"{output}/{MODEL_NAME}", fit, refit
    )

    def evaluate_model() -> DataFrame:
        scored = buyer.with_scores(model, examples.filter("held_out"))
        metrics = BinaryMetrics(
            scored, ["held_out"], "prediction", "weight", few_scores=True
        )
        report = metrics.by_threshold().join(metrics.areas(), "held_out")
        count_cols = ["threshold", "tp", "fp", "positives", "negatives"]
        tables = {
            "report": report.select(
                *count_cols, "precision", "recall", "f1", "f2", "area_pr", "area_roc"
            ),
            "pr_curve": metrics.pr_curve().drop("held_out"),
            "roc_curve": metrics.roc_curve().drop("held_out"),
        }
        writes = [partial(store, df, f"{output}/{name}") for name, df in tables.items()]
        return run_concurrently(spark, *writes)[0]

    write_scores = partial(
        store, lead_scores(model, new_leads.rows), f"{output}/scores"
    )
    return run_concurrently(spark, evaluate_model, write_scores)[0]


def score_leads(
    past_leads: DataFrame, sales: DataFrame, new_leads: DataFrame, output: str
) -> DataFrame:
    """Fit, save and reload the model, then write its predictions for new leads to ``scores``."""
    spark = past_leads.sparkSession
    path = f"{output}/{MODEL_NAME}"
    model, _ = run_concurrently(
        spark,
        partial(buyer.learn_buyers, past_leads, sales),
        partial(quarantine, new_leads, LEADS, f"{output}/quarantine"),
    )
    if model is not None:
        save_model(spark, model, path)
        model = load_model(spark, GBTClassificationModel, path)
    return store(lead_scores(model, new_leads), f"{output}/scores")


def save_model_and_get_nodes(
    spark: SparkSession, model: GBTClassificationModel | None, output: str
) -> list[Node]:
    """Save the model as ``buyer_model`` and return its tree nodes."""
    return (
        []
        if model is None
        else read_nodes(
            spark, model, save_model(spark, model, f"{output}/{MODEL_NAME}")
        )
    )


def publish_model(leads: DataFrame, sales: DataFrame, output: str) -> list[Node]:
    """Fit and save the model, then verify that the reloaded model scores every example identically."""
    spark = leads.sparkSession
    examples = buyer.materialise_split_examples(leads, sales)
    model = buyer.fit_classifier(examples)
    nodes = save_model_and_get_nodes(spark, model, output)
    if model is not None:
        reloaded = load_model(spark, GBTClassificationModel, f"{output}/{MODEL_NAME}")
        fitted_scores = buyer.with_scores(model, examples).selectExpr(
            *LEADS.features, "probability AS fitted"
        )
        if (
            mismatch_count := buyer.with_scores(reloaded, fitted_scores)
            .filter("probability <> fitted")
            .count()
        ):
            raise RuntimeError(
                f"the saved model scores {mismatch_count} examples differently"
            )
    return nodes


def tune_depth(
    leads: DataFrame,
    sales: DataFrame,
    output: str,
    depths: Sequence[int] = (3, 5, 7),
    num_folds: int = 4,
) -> DataFrame:
    """Cross-validate ``depths``, then refit on all training examples with the best depth and save the model."""
    examples = buyer.build_examples_with_split(leads, sales)
    with spooled(buyer.with_folds(examples, num_folds)) as cv_examples:
        report, best_depth = buyer.cross_validate_depths(cv_examples, depths)
        model = buyer.fit_classifier(
            cv_examples, buyer.GradientBoosting(max_depth=best_depth)
        )
    if model is not None:
        save_model(leads.sparkSession, model, f"{output}/{MODEL_NAME}")
    return report
