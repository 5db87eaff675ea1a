"""Calibrate ratings so they are comparable across scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.splits import is_lead_held_out
from forecourt.models.chances import (
    apply_calibration,
    fit_isotonic_calibration,
    with_calibrated_probabilities,
)
from forecourt.operators.labelling import label_scores
from forecourt.session import materialise
from forecourt.sources.stored import store


def calibrate_scorers(ratings: DataFrame, sales: DataFrame, output: str) -> DataFrame:
    """Fit an isotonic calibration per scorer on the training set and apply it to every rating.

    Writes the calibration to ``chance_map`` and each rating's probability to ``chances``. Also writes and
    returns ``score_chances``: each distinct score with its pair counts per split and calibrated probability.
    """
    labelled_scores = label_scores(ratings, sales).withColumn(
        "held_out", is_lead_held_out()
    )
    counts = materialise(
        labelled_scores.groupBy("scorer", "score").agg(
            expr("count_if(NOT held_out) AS training_pairs"),
            expr("count_if(held_out) AS held_out_pairs"),
            expr("count_if(held_out AND label = 1) AS held_out_positives"),
            expr("count_if(NOT held_out AND label = 1) AS positives"),
        )
    )
    training_counts = counts.withColumnRenamed("training_pairs", "pairs").filter(
        "pairs > 0"
    )
    calibration = store(
        fit_isotonic_calibration(training_counts), f"{output}/chance_map"
    )
    score_probabilities = store(
        apply_calibration(counts.drop("positives"), calibration),
        f"{output}/score_chances",
    )
    store(
        with_calibrated_probabilities(labelled_scores, score_probabilities),
        f"{output}/chances",
    )
    return score_probabilities
