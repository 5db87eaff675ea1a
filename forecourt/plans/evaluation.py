"""Plans that evaluate external scorers against actual purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.calibration import calibrate_scorers
from forecourt.operators import sketches
from forecourt.operators.labelling import label_scores, filter_valid_scores
from forecourt.operators.metrics import BinaryMetrics, calibration
from forecourt.operators.offers import last_segment
from forecourt.session import resolve_output_folder
from forecourt.sources.tables import Tables


def _load_labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return label_scores(tables.outside_scores, tables.past_sales)


def _build_scorer_metrics(spark: SparkSession, folder: str) -> BinaryMetrics:
    return BinaryMetrics(_load_labelled_scores(spark, folder), ["scorer"])


def thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scorer's distinct scores as candidate thresholds."""
    scores = filter_valid_scores(Tables(spark, folder).outside_scores)
    return scores.selectExpr("scorer", "score AS threshold").distinct()


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's precision, recall, F1 and F2 at every threshold."""
    return _build_scorer_metrics(spark, folder).by_threshold()


def precision_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's precision at every threshold, treating scores at or above it as positive."""
    return threshold_metrics(spark, folder).select("scorer", "threshold", "precision")


def recall_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's recall at every threshold, treating scores at or above it as positive."""
    return threshold_metrics(spark, folder).select("scorer", "threshold", "recall")


def f_measure_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's confusion counts and F-measure (beta 1 and 2) at every threshold."""
    return _build_scorer_metrics(spark, folder).f_measures((1, 2))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full precision-recall curve for each scorer."""
    return _build_scorer_metrics(spark, folder).pr_curve()


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC curve for each scorer."""
    return _build_scorer_metrics(spark, folder).roc_curve()


def curve_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact areas under each scorer's precision-recall and ROC curves."""
    return _build_scorer_metrics(spark, folder).areas()


def area_under_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under each scorer's precision-recall curve."""
    return curve_areas(spark, folder).select("scorer", "area_pr")


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under each scorer's ROC curve."""
    return curve_areas(spark, folder).select("scorer", "area_roc")


def approx_curve_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each scorer's PR AUC and ROC AUC to within 0.01, using at most 2,000 score bins."""
    return sketches.approx_areas(_load_labelled_scores(spark, folder), "scorer")


def best_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the thresholds that maximise each scorer's F1 and F2, with their confusion counts."""
    return _build_scorer_metrics(spark, folder).best_thresholds()


def gains_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's cumulative gains (buyers reached) by score decile."""
    return _build_scorer_metrics(spark, folder).gains_by_decile()


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each scorer's scores are calibrated as purchase probabilities."""
    return calibration(_load_labelled_scores(spark, folder), ["scorer"])


def roc_area_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% confidence interval for each scorer's ROC AUC, so scorers can be compared fairly."""
    return _build_scorer_metrics(spark, folder).roc_interval()


def roc_area_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's ROC AUC per lead segment."""
    tables = Tables(spark, folder)
    segments = last_segment(tables.lead_presets.place(tables.past_leads))
    labelled_scores = label_scores(tables.outside_scores, tables.past_sales, segments)
    return BinaryMetrics(labelled_scores, ["scorer", "lead_segment"]).ranking_area()


def calibrate_scores_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Calibrate each scorer's scores to comparable purchase probabilities, preserving their order."""
    tables = Tables(spark, folder)
    return calibrate_scorers(
        tables.outside_scores, tables.past_sales, resolve_output_folder(spark, output)
    )
