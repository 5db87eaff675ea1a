import numpy as np
import pytest

from forecourt.models.chances import apply_calibration, fit_isotonic_calibration
from forecourt.plans.evaluation import calibrate_scores_job
from forecourt.session import create_small_dataframe
from forecourt.sources.stored import StoredTable
from tests.support import select, collect_sorted_tuples

pytestmark = pytest.mark.together

COUNTS_SQL = """
SELECT scorer, score, count(*) FILTER (NOT held_out) AS training_pairs,
    count(*) FILTER (held_out) AS held_out_pairs,
    count(*) FILTER (held_out AND label = 1) AS held_out_positives,
    count(*) FILTER (NOT held_out AND label = 1) AS positives
FROM (SELECT *, ('0x' || left(md5('1:' || customer_id), 8))::BIGINT % 100 >= 80 AS held_out FROM rated)
GROUP BY ALL ORDER BY scorer, score
"""


def reference_isotonic_regression(pair_counts, positive_counts):
    """Fit an isotonic regression by extending each step to where its cumulative mean is lowest."""
    probabilities = []
    while len(probabilities) < len(pair_counts):
        means = (
            positive_counts[len(probabilities) :].cumsum()
            / pair_counts[len(probabilities) :].cumsum()
        )
        probabilities += [means.min()] * (len(means) - means[::-1].argmin())
    return np.array(probabilities)


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_calibrated_probabilities_match_reference_isotonic_regression(
    spark, folders, output, tables
):
    actual = (
        calibrate_scores_job(spark, folders[tables], output)
        .orderBy("scorer", "score")
        .toPandas()
    )
    counts = select(folders[tables], COUNTS_SQL).to_pandas()
    assert actual.iloc[:, :5].values.tolist() == counts.iloc[:, :5].values.tolist()
    for _, scorer_counts in counts.groupby("scorer"):
        training = scorer_counts[scorer_counts.training_pairs > 0]
        expected = np.nan
        if len(training):
            probabilities = reference_isotonic_regression(
                training.training_pairs.to_numpy(), training.positives.to_numpy()
            )
            expected = probabilities[
                np.maximum(
                    np.searchsorted(training.score, scorer_counts.score, "right") - 1, 0
                )
            ]
        np.testing.assert_allclose(actual.chance[scorer_counts.index], expected)

    calibrated = StoredTable(spark, f"{output}/chances").read().toPandas()
    assert len(calibrated) == counts.training_pairs.sum() + counts.held_out_pairs.sum()
    assert calibrated.chance[~calibrated.held_out].sum() == pytest.approx(
        counts.positives.sum()
    )


def test_calibration_pools_across_partitions_and_applies_to_new_scores(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [("a", float(n), 100, n) for n in range(100)] + [
        ("a", 100.0, 1_000_000, 0),
        ("a", 101.0, 1, 1),
    ]
    calibration_map = fit_isotonic_calibration(
        create_small_dataframe(
            session, rows, "scorer string, score double, pairs long, positives long"
        )
    )
    new_scores_df = create_small_dataframe(
        session,
        [("a", -5.0), ("a", 50.5), ("a", 999.0), ("b", 1.0)],
        "scorer string, score double",
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            apply_calibration(new_scores_df, calibration_map)
        )
    ] == [0.0, 4_950 / 1_009_900, 1.0, None]
