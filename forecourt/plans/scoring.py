"""Plans that train and inspect buyer models and use them to score new leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.splits import is_lead_held_out
from forecourt.jobs import propensity
from forecourt.layout import LEADS
from forecourt.models import buyer, car_choice, odds, trees
from forecourt.operators import labelling, offers, outcomes
from forecourt.operators.encoding import union_with_source, to_features
from forecourt.operators.ordered import latest_per_customer
from forecourt.session import materialise, resolve_output_folder, run_concurrently
from forecourt.sources.commits import CommitLog
from forecourt.sources.csv_files import write_csv
from forecourt.sources.tables import Tables

CALLS_PER_SEGMENT = 100


def fit_buyer_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save the buyer model, and return its tree nodes so other systems can apply it."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    nodes = propensity.publish_model(tables.past_leads, tables.past_sales, output)
    return trees.node_table(spark, nodes)


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buyer model's score and the true label for each held-out example."""
    tables = Tables(spark, folder)
    model = buyer.learn_buyers(tables.past_leads, tables.past_sales)
    held_out = labelling.training_set(
        tables.past_leads.filter(is_lead_held_out()), tables.past_sales
    )
    return buyer.with_scores(model, held_out).drop(*LEADS.features)


def score_new_leads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score each valid new lead with the saved buyer model and store its purchase probability."""
    tables = Tables(spark, folder)
    output = resolve_output_folder(spark, output)
    return propensity.score_leads(
        tables.past_leads, tables.past_sales, tables.new_leads, output
    )


def explain_lead_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the feature contributions to each new lead's score."""
    tables = Tables(spark, folder)
    model = buyer.learn_buyers(tables.past_leads, tables.past_sales)
    nodes = propensity.save_model_and_get_nodes(
        spark, model, resolve_output_folder(spark, output)
    )
    return trees.explain_scores(model, nodes, to_features(tables.new_leads, LEADS))


def buyer_feature_importance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the buyer model's feature importances."""
    tables = Tables(spark, folder)
    model = buyer.learn_buyers(tables.past_leads, tables.past_sales)
    nodes = propensity.save_model_and_get_nodes(
        spark, model, resolve_output_folder(spark, output)
    )
    return trees.importance_table(spark, model, nodes)


def boosting_round_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute training and held-out loss per boosting round to detect underfitting or overfitting."""
    tables = Tables(spark, folder)
    examples = buyer.materialise_split_examples(tables.past_leads, tables.past_sales)
    return buyer.compute_losses_by_round(buyer.fit_classifier(examples), examples)


def tune_buyer_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Tune tree depth by cross-validation grouped by customer, and save a model with the best depth."""
    tables = Tables(spark, folder)
    return propensity.tune_depth(
        tables.past_leads, tables.past_sales, resolve_output_folder(spark, output)
    )


def backtest_buyer_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predictions for new leads with their subsequent purchases, by week."""
    tables = Tables(spark, folder)
    model = buyer.learn_buyers(tables.past_leads, tables.past_sales)
    customers = latest_per_customer(
        to_features(tables.new_leads, LEADS, ["row_seq", "captured_at"])
    )
    return outcomes.weekly_backtest(
        buyer.with_scores(model, customers), tables.new_sales
    )


def buyer_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute purchase odds ratios per attribute as an interpretable baseline for the buyer model."""
    tables = Tables(spark, folder)
    training_leads = tables.past_leads.filter(~is_lead_held_out())
    return odds.odds_ratios(
        materialise(labelling.weighted_examples(training_leads, tables.past_sales))
    )


def priority_call_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the 100 highest-scoring leads per segment to CSV, each with a recommended car."""
    tables = Tables(spark, folder)
    leads = tables.past_leads
    sales = tables.past_sales
    presets = tables.lead_presets
    model, popular_items = run_concurrently(
        spark,
        lambda: buyer.learn_buyers(leads, sales),
        lambda: materialise(offers.popular_items(presets.place(leads), sales, 1)),
    )
    customers = labelling.with_bought_flag(
        latest_per_customer(presets.place(tables.new_leads)), sales
    )
    candidates = customers.filter("NOT bought").withColumnRenamed(
        "segment", "lead_segment"
    )
    calls = offers.call_list(
        buyer.with_scores(model, candidates), popular_items, CALLS_PER_SEGMENT
    )
    # One partition is safe with at most 100 rows per segment, and consumers want a single file.
    sorted_calls = materialise(
        calls.repartition(1).sortWithinPartitions("lead_segment", "place")
    )
    with CommitLog(
        spark, f"{resolve_output_folder(spark, output)}/call_list"
    ).begin() as version_path:
        write_csv(sorted_calls, version_path)
    return sorted_calls


def predict_car_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the most likely car model for each new lead and each held-out buyer."""
    tables = Tables(spark, folder)
    examples = materialise(
        car_choice.build_choice_examples(tables.past_leads, tables.past_sales)
    )
    model = car_choice.fit_choice_model(examples.filter(~is_lead_held_out()))
    new_leads = latest_per_customer(to_features(tables.new_leads, LEADS)).drop(
        "row_seq"
    )
    customers = union_with_source(
        {
            "past_leads": examples.filter(is_lead_held_out()),
            "new_leads": new_leads.selectExpr("*", "string(NULL) AS bought_model"),
        }
    )
    return car_choice.with_predicted_choice(model, customers).drop(*LEADS.features)
