from fractions import Fraction

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from forecourt.functions.rates import fraction_sort_key
from forecourt.operators.metrics import BinaryMetrics
from forecourt.session import create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.together

PAIRS_SCHEMA = "score double, label double, weight bigint"


@pytest.fixture(scope="module")
def worked(spark):
    score_and_labels = create_small_dataframe(
        spark,
        [(1.0, 1.0, 3), (1.0, 0.0, 1), (0.0, 1.0, 2), (0.0, 0.0, 4)],
        PAIRS_SCHEMA,
    )
    return BinaryMetrics(score_and_labels, weight="weight")


def test_metrics_by_threshold(worked):
    low, high = collect_sorted_tuples(worked.by_threshold())
    assert high == pytest.approx((1.0, 3, 1, 0.75, 0.6, 2 / 3, 0.625))
    assert low == pytest.approx((0.0, 5, 5, 0.5, 1.0, 2 / 3, 5 / 6))


def test_pr_and_roc_curves_include_endpoints(worked):
    assert collect_sorted_tuples(worked.pr_curve()) == [
        (0, None, 0, 0.75),
        (1, 1, 0.6, 0.75),
        (2, 0, 1, 0.5),
    ]
    assert collect_sorted_tuples(worked.roc_curve()) == [
        (0, None, 0, 0),
        (1, 1, 0.2, 0.6),
        (2, 0, 1, 1),
        (3, None, 1, 1),
    ]
    assert collect_sorted_tuples(worked.areas(), "area_pr", "area_roc")[
        0
    ] == pytest.approx((0.7, 0.7))


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_auc_with_single_class(spark, label):
    metrics = BinaryMetrics(
        create_small_dataframe(spark, [(0.2, label, 1), (0.7, label, 1)], PAIRS_SCHEMA)
    )
    assert collect_sorted_tuples(metrics.areas(), "area_pr", "area_roc") == [
        (label, label)
    ]
    assert collect_sorted_tuples(metrics.ranking_area(), "area_roc") == [(None,)]
    assert metrics.roc_interval().isEmpty()


def test_empty_input_produces_no_auc(spark):
    assert (
        BinaryMetrics(create_small_dataframe(spark, [], PAIRS_SCHEMA)).areas().isEmpty()
    )


def test_auc_matches_mllib_and_weights_match_repeated_rows(spark):
    weighted = spark.range(3_000).selectExpr(
        "pmod(hash(id), 700) / 700D AS score",
        "double(pmod(hash(id, 1), 100) / 100D < score) AS label",
        "1 + id % 3 AS weight",
    )
    repeated = weighted.selectExpr("score", "label", "explode(sequence(1, weight))")
    auc = BinaryMetrics(repeated).areas()
    assert_same_rows(BinaryMetrics(weighted, weight="weight").areas(), auc)
    for column, metric in (("area_pr", "areaUnderPR"), ("area_roc", "areaUnderROC")):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", metricName=metric, numBins=0
        )
        assert auc.first()[column] == pytest.approx(
            evaluator.evaluate(repeated), abs=1e-12
        )


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    base = 10**15
    fractions = [(base - n, base - n + 1) for n in (2, 0, 3, 1)] + [
        (0, 5),
        (1, 3),
        (7, 7),
    ]
    assert (base - 2) / (base - 1) == base / (base + 1)
    df = create_small_dataframe(spark, fractions, "part bigint, whole bigint")
    ordered = [
        tuple(row) for row in df.orderBy(fraction_sort_key("part", "whole")).collect()
    ]
    assert ordered == sorted(fractions, key=lambda pair: Fraction(*pair))
