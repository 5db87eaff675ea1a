from functools import partial

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import GBTClassificationModel

from forecourt.jobs import propensity
from forecourt.layout import LEADS
from forecourt.models import buyer, trees
from forecourt.plans import scoring
from forecourt.session import run_concurrently
from forecourt.sources.commits import CommitLog
from forecourt.sources.saved_models import load_model
from forecourt.sources.stored import StoredTable
from forecourt.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    data_folder,
    lead,
    to_matrix,
    ranking_area,
    read_table,
    sale,
    select,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.together

EXAMPLES_SQL = """SELECT e.*, bucket, held_out FROM examples e
JOIN sides ON source = 'past_leads' AND row_seq = lead_seq ORDER BY lead_seq, sale_seq"""


def leaf_values(nodes, rows):
    """Evaluate the exported trees as an external system would, returning one row of leaf values per tree."""
    nodes_by_key = {(node.tree, node.node): node for node in nodes}

    def evaluate_subtree(tree, node_id):
        node = nodes_by_key[tree, node_id]
        if node.feature is None:
            return np.full(len(rows), node.leaf_value)
        goes_left = rows[node.feature].to_numpy() <= node.split_value
        return np.where(
            goes_left,
            evaluate_subtree(tree, 2 * node_id),
            evaluate_subtree(tree, 2 * node_id + 1),
        )

    return np.array([evaluate_subtree(tree, 1) for tree in range(10)])


def chance(leaf_sum):
    return 1 / (1 + np.exp(-2 * leaf_sum))


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return str(tmp_path_factory.mktemp("outputs"))


@pytest.fixture(scope="module")
def results(spark, medium, outputs):
    """Return each plan's result on the medium dataset. Plans run concurrently and train their own models."""
    runs = {
        "tuning": partial(scoring.tune_buyer_model, output=f"{outputs}/tuning"),
        "trees": scoring.fit_buyer_model,
        "held_out": scoring.score_holdout,
        "scores": partial(scoring.score_new_leads, output=f"{outputs}/scores"),
        "losses": scoring.boosting_round_losses,
        "importance": scoring.buyer_feature_importance,
        "explanations": scoring.explain_lead_scores,
        "backtest": scoring.backtest_buyer_model,
        "calls": partial(scoring.priority_call_list, output=f"{outputs}/calls"),
    }
    return dict(
        zip(
            runs,
            run_concurrently(
                spark, *[partial(run, spark, medium) for run in runs.values()]
            ),
        )
    )


@pytest.fixture(scope="module")
def nodes(results):
    return results["trees"].collect()


@pytest.fixture(scope="module")
def examples(medium):
    return select(medium, EXAMPLES_SQL)


@pytest.fixture(scope="module")
def new_leads(medium, nodes):
    rows = select(
        medium, "FROM lead_vectors WHERE source = 'new_leads' ORDER BY row_seq"
    )
    return rows.append_column("probability", [chance(leaf_values(nodes, rows).sum(0))])


def test_exports_ten_full_binary_trees_with_max_depth_five(nodes):
    node_keys = {(node.tree, node.node) for node in nodes}
    assert {tree for tree, _ in node_keys} == set(range(10)) and max(
        n for _, n in node_keys
    ) <= 63
    for node in nodes:
        is_internal = node.feature is not None
        assert (
            (node.split_value is not None) == is_internal == (node.leaf_value is None)
        )
        assert all(
            ((node.tree, 2 * node.node + side) in node_keys) == is_internal
            for side in (0, 1)
        )


def test_holdout_scores_match_exported_trees_and_exceed_min_auc(
    results, nodes, examples
):
    held_out = examples.filter(pc.field("held_out"))
    keys = ["lead_seq", "sale_seq", "customer_id", "label"]
    probability = chance(leaf_values(nodes, held_out).sum(0))
    expected = held_out.select(keys).append_column("probability", [probability])
    expected = expected.append_column("prediction", [(probability > 0.5).astype(float)])
    assert_same_rows(results["held_out"], expected)
    assert ranking_area(probability, held_out["label"]) > 0.72
    assert ranking_area(probability > 0.5, held_out["label"]) > 0.65


def test_new_leads_are_scored_or_quarantined(
    spark, medium, results, outputs, new_leads
):
    scores_df = results["scores"].drop("prediction")
    assert_same_rows(
        scores_df, new_leads.select(["row_seq", "customer_id", "probability"])
    )
    quarantined_count = (
        StoredTable(spark, f"{outputs}/scores/quarantine").read().count()
    )
    assert quarantined_count == len(read_table(medium, "new_leads")) - len(new_leads)
    later_buyers = read_table(medium, "new_sales")["customer_id"].drop_null()
    assert (
        ranking_area(
            new_leads["probability"], pc.is_in(new_leads["customer_id"], later_buyers)
        )
        > 0.68
    )


def test_round_losses_match_staged_predictions(results, nodes, examples):
    rows = results["losses"].collect()
    losses = {(row.rounds, row.held_out): row[2:] for row in rows}
    assert len(losses) == 20
    for held_out in (False, True):
        split = examples.filter(pc.field("held_out") == held_out)
        bought = split["label"].to_numpy() == 1
        for rounds, probability in enumerate(
            chance(leaf_values(nodes, split).cumsum(0)), start=1
        ):
            log_loss = -np.log(np.where(bought, probability, 1 - probability)).mean()
            error_rate = ((probability > 0.5) != bought).mean()
            assert losses[rounds, held_out] == pytest.approx(
                (len(split), log_loss, error_rate)
            )
    assert losses[10, False][1] < losses[1, False][1] and losses[10, True][1] < 0.65


def test_importance_favours_predictive_features(results, nodes):
    rows = results["importance"].orderBy("place").collect()
    assert [row.place for row in rows] == list(range(1, 19))
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert all(
        row.splits == sum(node.feature == row.feature for node in nodes) for row in rows
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    predictive_features = {
        "campaign_response",
        "site_time",
        "site_visits",
        "family_income",
        "vehicles_owned",
    }
    assert (
        sum(row.importance for row in rows if row.feature in predictive_features) > 0.45
    )


def test_feature_contributions_sum_to_each_score(results, new_leads):
    rows = (
        results["explanations"].toArrow().to_pandas().sort_values(["row_seq", "place"])
    )
    by_lead = rows.groupby("row_seq")
    log_odds = by_lead.contribution.sum() + by_lead.base_log_odds.first()
    np.testing.assert_allclose(chance(log_odds / 2), new_leads["probability"])
    np.testing.assert_allclose(by_lead.probability.first(), new_leads["probability"])
    assert (rows.contribution.abs().groupby(rows.row_seq).diff().dropna() <= 0).all()
    response_contributions = (
        rows[rows.feature == "campaign_response"]
        .groupby("label_text")
        .contribution.mean()
    )
    assert response_contributions["yes"] > 0 > response_contributions["No"]


def test_explanations_include_only_the_predictive_feature(spark, tmp_path):
    past_leads = [lead(n, str(n), age=str(20 + n % 2 * 40)) for n in range(40)]
    past_sales = [sale(n, str(n)) for n in range(1, 40, 2)]
    folder = write_tables(
        tmp_path, past_leads=past_leads, past_sales=past_sales, new_leads=past_leads[:2]
    )
    explanations_df = scoring.explain_lead_scores(spark, folder)
    assert collect_sorted_tuples(
        explanations_df, "row_seq", "feature", "value", "direction"
    ) == [
        (0, "age", 20.0, "lowered"),
        (1, "age", 60.0, "raised"),
    ]


def test_backtest_counts_only_sales_at_or_after_lead_capture(
    medium, results, new_leads
):
    customers = select(
        medium,
        """SELECT row_seq, date_trunc('week', make_timestamp(epoch_us(captured_at)))::DATE AS week,
            EXISTS (
                FROM sale_keys s WHERE s.customer_id = l.customer_id AND booked_at >= captured_at
            ) AS bought
        FROM last_leads l WHERE source = 'new_leads'""",
    ).join(new_leads.select(["row_seq", "probability"]), "row_seq")
    weeks = results["backtest"].collect()
    assert sum(week.customers for week in weeks) == len(customers)
    for week in weeks:
        cohort = customers.filter(
            [day == week.week_start for day in customers["week"].to_pylist()]
        )
        bought, probability = (
            cohort["bought"].to_numpy(),
            cohort["probability"].to_numpy(),
        )
        tp_fp_counts = [(probability[mask] > 0.5).sum() for mask in (bought, ~bought)]
        assert week[1:] == pytest.approx(
            (len(cohort), bought.sum(), *tp_fp_counts, probability.mean())
        )
    total, buyers, tp, fp = np.array([week[1:5] for week in weeks]).sum(0)
    assert tp / buyers - fp / (total - buyers) >= 0.25


def test_call_list_contains_top_scoring_non_buyers_per_segment(
    spark, medium, results, outputs, new_leads
):
    candidates = select(
        medium,
        """SELECT segment AS lead_segment, row_seq, customer_id, model, colour, price,
            count(*) OVER (PARTITION BY segment) AS candidates
        FROM (FROM last_leads ANTI JOIN buyer_ids USING (customer_id) WHERE source = 'new_leads')
        LEFT JOIN (FROM ranked_offers WHERE place = 1) USING (customer_id)""",
    ).join(new_leads.select(["row_seq", "probability"]), "row_seq")
    ranked = candidates.to_pandas().sort_values(
        ["probability", "customer_id"], ascending=[False, True]
    )
    ranked["place"] = ranked.groupby("lead_segment").cumcount().astype("int32") + 1

    calls_df = results["calls"]
    expected = candidates.from_pandas(
        ranked[ranked.place <= 100][calls_df.columns], preserve_index=False
    )
    assert_same_rows(calls_df, expected)
    csv_path = CommitLog(spark, f"{outputs}/calls/call_list").current()[-1]
    assert_same_rows(
        spark.read.csv(csv_path, calls_df.schema, header=True, enforceSchema=False),
        calls_df,
    )


def test_tuning_cross_validates_every_depth_and_saves_best_model(
    spark, results, outputs, examples
):
    report = results["tuning"].toArrow().to_pandas()
    training = examples.filter(~pc.field("held_out")).to_pandas()
    assert len(report) == 12
    for row in report.itertuples():
        labels = training.label[training.bucket % 4 == row.fold]
        assert (row.positives, row.negatives) == (labels.sum(), (1 - labels).sum())
    mean_auc = report.groupby("max_depth").area_roc.mean()
    assert (
        report.chosen == (report.max_depth == mean_auc.idxmax())
    ).all() and mean_auc.max() > 0.72
    saved_model = load_model(
        spark, GBTClassificationModel, f"{outputs}/tuning/{propensity.MODEL_NAME}"
    )
    assert saved_model.getMaxDepth() == mean_auc.idxmax()


def test_tuning_with_single_fold_has_null_auc_and_selects_smallest_depth(
    spark, tmp_path
):
    folder = write_tables(tmp_path, past_leads=[lead(1, None), lead(2, None, age="2")])
    assert collect_sorted_tuples(scoring.tune_buyer_model(spark, folder)) == [
        (depth, 0, 0, 2, None, depth == 3) for depth in (3, 5, 7)
    ]


def test_fit_is_independent_of_partitioning_and_holdout_labels(
    spark, medium, nodes, output
):
    tables = Tables(spark, medium)
    examples_df = buyer.materialise_split_examples(
        tables.past_leads.repartition(5), tables.past_sales
    )
    flipped_df = examples_df.selectExpr(
        "* EXCEPT (label)", "IF(held_out, 1 - label, label) AS label"
    )
    refitted_nodes = propensity.save_model_and_get_nodes(
        spark, buyer.fit_classifier(flipped_df.repartition(3)), output
    )
    assert trees.node_table(spark, refitted_nodes).collect() == nodes


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_odds_ratios_match_newtons_method_solution(spark, folders, tables):
    folder = folders[tables]
    training = select(folder, EXAMPLES_SQL).filter(~pc.field("held_out"))
    features = to_matrix(training, LEADS.features)
    labels = training["label"].to_numpy()
    design = np.column_stack(
        [(features - features.mean(0)) / features.std(0, ddof=1), np.ones(len(labels))]
    )
    penalty = np.diag([0.01] * 18 + [0])
    weights = np.zeros(19)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - labels) / len(labels) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design / len(labels) + penalty, gradient
        )
    expected = dict(zip([*LEADS.features, "intercept"], np.exp(weights)))
    assert dict(scoring.buyer_odds_ratios(spark, folder).collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_constant_feature_has_odds_ratio_of_one(spark, tmp_path):
    past_leads = [lead(n, str(n), age=str(n), site_time="0.1") for n in range(30)]
    folder = write_tables(
        tmp_path,
        past_leads=past_leads,
        past_sales=[sale(n, str(n)) for n in range(15, 30)],
    )
    ratios = dict(scoring.buyer_odds_ratios(spark, folder).collect())
    assert ratios["site_time"] == 1 and ratios["age"] > 1


def test_car_predictions_beat_majority_class_baseline(spark):
    folder = data_folder("sf0.1")
    ground_truth = select(
        folder,
        """SELECT customer_id, arg_max(model, s.row_seq) AS bought_model, bool_or(held_out) AS held_out
        FROM sold_items s JOIN last_leads l USING (customer_id)
        WHERE s.source = 'past_sales' AND l.source = 'past_leads' AND model IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    predictions = scoring.predict_car_model(spark, folder).toArrow().to_pandas()
    held_out = predictions[predictions.source == "past_leads"].merge(
        ground_truth[ground_truth.held_out], how="outer"
    )
    assert len(held_out) == ground_truth.held_out.sum() and held_out.notna().all(
        axis=None
    )
    majority_class = ground_truth.bought_model[~ground_truth.held_out].mode()[0]
    accuracy_gain = (held_out.bought_model == held_out.predicted_model).mean() - (
        held_out.bought_model == majority_class
    ).mean()
    assert accuracy_gain >= 0.02 and predictions.probability.between(1 / 3, 1).all()


def test_training_succeeds_with_single_buyer(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        past_leads=[lead(1, "1")],
        past_sales=[sale(1, "1")],
        new_leads=[lead(1, "n")],
    )
    assert collect_sorted_tuples(scoring.predict_car_model(spark, folder)) == [
        ("new_leads", "n", None, "sports", 1.0)
    ]
    assert collect_sorted_tuples(
        scoring.score_new_leads(spark, folder), "prediction"
    ) == [(1.0,)]
    assert scoring.buyer_odds_ratios(spark, folder).isEmpty()
    assert set(
        collect_sorted_tuples(
            scoring.buyer_feature_importance(spark, folder), "splits", "importance"
        )
    ) == {(0, 0.0)}


@pytest.mark.parametrize(
    "plan",
    [
        scoring.fit_buyer_model,
        scoring.score_holdout,
        scoring.score_new_leads,
        scoring.explain_lead_scores,
        scoring.buyer_feature_importance,
        scoring.boosting_round_losses,
        scoring.tune_buyer_model,
        scoring.backtest_buyer_model,
        scoring.buyer_odds_ratios,
        scoring.priority_call_list,
        scoring.predict_car_model,
    ],
)
def test_returns_no_rows_without_valid_training_data(spark, tmp_path, plan):
    folder = write_tables(
        tmp_path, past_leads=[lead(1, "a", age="?")], new_leads=[lead(1, "n")]
    )
    assert plan(spark, folder).collect() == []
