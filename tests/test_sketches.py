import numpy as np
import pytest

from forecourt.layout import LEADS
from forecourt.operators.metrics import BinaryMetrics
from forecourt.operators.sketches import approx_areas, heavy_buyers
from forecourt.plans import audits, evaluation
from tests.support import select, collect_sorted_tuples

pytestmark = pytest.mark.together


def assert_close_areas(estimated, exact):
    estimated, exact = (
        table.sort_by("scorer").to_pandas() for table in (estimated, exact)
    )
    exact_match_cols = ["scorer", "positives", "negatives"]
    auc_cols = ["area_pr", "area_roc"]
    assert estimated[exact_match_cols].equals(exact[exact_match_cols])
    assert estimated.ranges.between(1, 2_000).all()
    np.testing.assert_allclose(estimated[auc_cols], exact[auc_cols], atol=0.01)


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_approx_auc_is_within_tolerance(spark, folders, tables):
    folder = folders[tables]
    estimated = evaluation.approx_curve_areas(spark, folder).toArrow()
    assert_close_areas(estimated, select(folder, "FROM areas"))


def test_approx_auc_handles_rare_positives_and_tied_scores(spark):
    scores_df = spark.range(60_000).selectExpr("""stack(3,
            'rare', double(id), double(id > 59960 AND id % 4 = 0),
            'tied', double(IF(id > 59990, id, id % 2)), double(id % 3 = 0 AND id <= 59990),
            'even', double(id), double(pmod(hash(id), 60000) < id)
        ) AS (scorer, score, label)""")
    exact = BinaryMetrics(scores_df, ["scorer"]).areas()
    assert_close_areas(approx_areas(scores_df, "scorer").toArrow(), exact.toArrow())


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_approx_quantiles_are_input_values_within_rank_error(spark, folders, tables):
    folder = folders[tables]
    leads = select(folder, "FROM lead_vectors WHERE source = 'past_leads'")
    quantiles = audits.approx_feature_quantiles(spark, folder).collect()
    assert len(quantiles) == (31 * len(LEADS.features) if len(leads) else 0)
    for feature, quantile_index, count, value in quantiles:
        values = leads[feature].to_numpy()
        assert count == len(values) and value in values
        assert (values < value).sum() <= (quantile_index / 32 + 0.002) * count + 1
        assert (values <= value).sum() >= (quantile_index / 32 - 0.002) * count - 1


def test_heavy_buyers_returns_only_buyers_meeting_frequency_threshold(spark):
    customer_id_expr = (
        "IF(id % 1000 = 0, 'just', IF(id % 1000 = 1 AND id > 1, 'nearly', string(id)))"
    )
    sales = spark.range(200_000).selectExpr(f"{customer_id_expr} AS customer_id")
    assert collect_sorted_tuples(heavy_buyers(sales)) == [("just", 200, 200_000)]


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_approx_distinct_buyer_count_is_within_tolerance_per_group(
    spark, folders, tables
):
    folder = folders[tables]
    exact = select(
        folder,
        """SELECT coalesce(m, '(all)'), coalesce(c, '(all)'), count(DISTINCT customer_id)
        FROM (SELECT *, coalesce(model, '(unknown)') m, coalesce(colour, '(unknown)') c FROM sold_items)
        WHERE customer_id IS NOT NULL GROUP BY CUBE (m, c) HAVING count(*) > 0 ORDER BY ALL""",
    )
    estimated = collect_sorted_tuples(audits.approx_buyer_reach(spark, folder))
    for (*group, estimated_count), row in zip(
        estimated, exact.to_pylist(), strict=True
    ):
        *expected_group, exact_count = row.values()
        assert group == expected_group and abs(estimated_count - exact_count) <= max(
            0.05 * exact_count, 2
        )
