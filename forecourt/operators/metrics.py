"""Exact binary classification metrics that scale to any number of distinct scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from forecourt.functions.rates import fraction_sort_key, f_measure, safe_divide
from forecourt.operators.ordered import running_totals

Z_95 = 1.96

# DeLong placement values: the fraction of negatives scoring below a positive, and of positives
# scoring above a negative.
_POSITIVE_PLACEMENT = "try_divide(negatives - fp + neg / 2, negatives)"
_NEGATIVE_PLACEMENT = "try_divide(tp - pos / 2, positives)"

# Probability that a positive outscores a negative, counting ties as half. Null if a class is missing.
_ROC_AUC_SQL = (
    "try_divide(sum(neg * (tp - pos / 2)), double(max(positives)) * max(negatives))"
)


class BinaryMetrics:
    """Compute curves, AUCs and thresholds for ``predictions``, separately for each group in ``by``.

    All metrics derive from ``sweep``, which has one row per group and distinct score
    (``threshold``): the counts at that score (``pos``, ``neg``), the cumulative counts at or above
    it (``tp``, ``fp``), the score's descending rank (``point``), and the group totals
    (``positives``, ``negatives``, ``thresholds``). The previous curve point can be derived from the
    row itself, so no metric needs adjacent rows. Set ``few_scores`` to skip range partitioning when
    each group's distinct scores are known to fit in a single task.
    """

    def __init__(
        self,
        predictions: DataFrame,
        by: Sequence[str] = (),
        score: str = "score",
        weight: str | None = None,
        few_scores: bool = False,
    ) -> None:
        self.by = list(by)
        row_weight = col(weight) if weight else lit(1)
        is_positive = col("label") > 0.5
        counts = predictions.groupBy(
            *by, col(score).cast("double").alias("threshold")
        ).agg(
            F.sum(when(is_positive, row_weight).otherwise(0)).alias("pos"),
            F.sum(when(is_positive, 0).otherwise(row_weight)).alias("neg"),
            lit(1).alias("step"),
        )
        sum_cols = {
            "pos": ("tp", "positives"),
            "neg": ("fp", "negatives"),
            "step": ("point", "thresholds"),
        }
        totals = running_totals(
            counts, by, "threshold", sum_cols, descending=True, small_groups=few_scores
        )
        self.sweep = totals.withColumns(
            {
                "fn": expr("positives - tp"),
                "tn": expr("negatives - fp"),
                "precision": expr("tp / (tp + fp)"),
                "recall": safe_divide("tp", "positives"),
            }
        )

    def _per_group(self, *agg_exprs: str) -> DataFrame:
        totals = [F.max(name).alias(name) for name in ("positives", "negatives")]
        aggregated = self.sweep.groupBy(*self.by).agg(*totals, *map(expr, agg_exprs))
        return aggregated.filter("positives IS NOT NULL")

    def _points(self, *point_specs: tuple[str, str]) -> DataFrame:
        """For each sweep row, emit a curve point per ``(condition, fields)`` SQL pair whose condition is true."""
        points_sql = ", ".join(
            f"IF({condition}, struct({fields}), NULL)"
            for condition, fields in point_specs
        )
        curve = self.sweep.select(*self.by, expr(f"inline(array({points_sql}))"))
        return curve.filter("point IS NOT NULL")

    @staticmethod
    def _f_measure(beta: Column | float) -> Column:
        return f_measure(col("tp"), col("fp"), col("fn"), beta)

    def by_threshold(self) -> DataFrame:
        """Return precision, recall, F1 and F2 using each distinct score as the threshold."""
        metrics = self.sweep.withColumns(
            {"f1": self._f_measure(1), "f2": self._f_measure(2)}
        )
        return metrics.select(
            *self.by, "threshold", "tp", "fp", "precision", "recall", "f1", "f2"
        )

    def f_measures(self, betas: Sequence[float]) -> DataFrame:
        """Return the F-measure at each threshold for each of ``betas``."""
        exploded = self.sweep.withColumn("beta", explode(lit(list(betas))))
        f_score = self._f_measure(col("beta")).alias("f_measure")
        return exploded.select(
            *self.by, "beta", "threshold", "tp", "fp", "fn", "tn", f_score
        )

    def best_thresholds(self, betas: Sequence[int] = (1, 2)) -> DataFrame:
        """Return the threshold that maximises the F-measure for each integer beta, taking the highest on ties."""
        candidates = self.f_measures(betas).withColumn(
            "whole", expr("tp + fp + beta * beta * (tp + fn)")
        )
        sort_key = struct(fraction_sort_key("tp", "whole"), "threshold")
        best = max_by(
            struct("threshold", "tp", "fp", "fn", "tn", "f_measure"), sort_key
        )
        best_per_beta = candidates.groupBy(*self.by, "beta").agg(best.alias("best"))
        return best_per_beta.select(*self.by, "beta", "best.*")

    def pr_curve(self) -> DataFrame:
        """Return the precision-recall curve, with points numbered by descending threshold from recall 0."""
        return self._points(
            (
                "point = 1",
                "0L AS point, double(NULL) AS threshold, 0D AS recall, precision",
            ),
            ("true", "point, threshold, recall, precision"),
        )

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve, with points numbered by descending threshold from (0, 0) to (1, 1)."""
        fpr = "coalesce(try_divide(fp, negatives), 0D)"
        null_threshold = "double(NULL) AS threshold"
        return self._points(
            ("point = 1", f"0L AS point, {null_threshold}, 0D AS fpr, 0D AS tpr"),
            ("true", f"point, threshold, {fpr} AS fpr, recall AS tpr"),
            (
                "point = thresholds",
                f"point + 1 AS point, {null_threshold}, 1D AS fpr, 1D AS tpr",
            ),
        )

    def areas(self) -> DataFrame:
        """Return trapezoidal PR and ROC AUC. Both are 0 with no positives and 1 with no negatives."""
        previous_precision = (
            "coalesce(try_divide(tp - pos, tp - pos + fp - neg), precision)"
        )
        pr_auc = f"try_divide(sum(pos * (precision + {previous_precision}) / 2), max(positives))"
        return self._per_group(
            "max(thresholds) AS thresholds",
            f"coalesce({pr_auc}, 0D) AS area_pr",
            f"coalesce({_ROC_AUC_SQL}, double(max(negatives) = 0)) AS area_roc",
        )

    def ranking_area(self) -> DataFrame:
        """Return ROC AUC, or null for single-class groups, where it is undefined."""
        return self._per_group(f"{_ROC_AUC_SQL} AS area_roc")

    def roc_interval(self, z: float = Z_95) -> DataFrame:
        """Return ROC AUC with its DeLong standard error and confidence interval.

        Groups with fewer than two examples of either class are omitted.
        """
        moments = self._per_group(
            f"{_ROC_AUC_SQL} AS area_roc",
            f"try_divide(sum(pos * pow({_POSITIVE_PLACEMENT}, 2)), max(positives)) AS pos_square",
            f"try_divide(sum(neg * pow({_NEGATIVE_PLACEMENT}, 2)), max(negatives)) AS neg_square",
        )
        variance = expr(
            "greatest(pos_square - pow(area_roc, 2), 0D) / (positives - 1)"
            " + greatest(neg_square - pow(area_roc, 2), 0D) / (negatives - 1)"
        )
        auc = col("area_roc")
        std_error = sqrt(variance)
        return moments.filter("positives >= 2 AND negatives >= 2").select(
            *self.by,
            auc,
            std_error.alias("std_error"),
            greatest(auc - z * std_error, lit(0.0)).alias("ci_low"),
            least(auc + z * std_error, lit(1.0)).alias("ci_high"),
        )

    def gains_by_decile(self) -> DataFrame:
        """Return cumulative gain and per-decile lift by descending score. Tied scores share a decile."""
        decile = expr(
            "int(1 + 10 * (tp + fp - pos - neg) DIV (positives + negatives)) AS decile"
        )
        base_rate = "max(positives) / max(positives + negatives)"
        return self.sweep.groupBy(*self.by, decile).agg(
            expr("sum(pos + neg) AS pairs"),
            expr("sum(pos) AS positives"),
            expr("min(threshold) AS min_score"),
            expr("try_divide(max(tp), max(positives)) AS gain"),
            expr(f"try_divide(sum(pos) / sum(pos + neg), {base_rate}) AS lift"),
        )


def calibration(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare mean score with conversion rate in ten bins over [0, 1]. Out-of-range scores go in bin -1."""
    score_bin = expr(
        "IF(score BETWEEN 0 AND 1, int(least(floor(10 * score), 9)), -1) AS bin"
    )
    return predictions.groupBy(*by, score_bin).agg(
        count("*").alias("pairs"),
        expr("count_if(label = 1) AS positives"),
        avg("score").alias("mean_score"),
        avg("label").alias("buy_rate"),
        expr("avg((score - label) * (score - label)) AS brier"),
    )


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, treating scores above ``threshold`` as predicted sales."""
    predicted_positive = col("score") > threshold
    actual_positive = col("label") == 1
    return predictions.groupBy(*by).agg(
        count_if(predicted_positive & actual_positive).alias("tp"),
        count_if(predicted_positive & ~actual_positive).alias("fp"),
        count_if(~predicted_positive & actual_positive).alias("fn"),
        count_if(~predicted_positive & ~actual_positive).alias("tn"),
    )


def with_confusion_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to the output of ``confusion_counts``."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return counts.withColumns(
        {
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": f_measure(tp, fp, fn, 1),
        }
    )
