"""Segment buyers and sales with k-means clustering."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forecourt.functions.splits import is_lead_held_out, is_sale_held_out
from forecourt.layout import LEADS, sale_layout_of
from forecourt.models.centres import Centres
from forecourt.models.kmeans import NUM_RESTARTS, NUM_SEGMENTS, TrainingPoints
from forecourt.operators.affinity import held_out_catalog
from forecourt.operators.encoding import rename_numeric_columns, to_features
from forecourt.operators.labelling import weighted_buyers
from forecourt.operators.segments import held_out_buyers
from forecourt.session import run_concurrently
from forecourt.sources.saved_models import load_or_fit
from forecourt.sources.stored import store


def build_buyer_points(
    leads: DataFrame, sales: DataFrame, held_out: bool = False
) -> TrainingPoints:
    """Build points from the valid converted leads in the training or held-out split, weighted by sale count."""
    return TrainingPoints(
        weighted_buyers(leads.filter(is_lead_held_out() == held_out), sales),
        LEADS,
        "weight",
    )


def build_sale_points(sales: DataFrame) -> TrainingPoints:
    """Build points from the valid training sales, including all numeric columns as features.

    K-means initialisation ignores weights, which are highly skewed here, so fitting uses multiple restarts.
    """
    sales = rename_numeric_columns(sales)
    layout = sale_layout_of(sales.columns)
    train_df = to_features(sales.filter(~is_sale_held_out()), layout, keep=())
    return TrainingPoints(train_df, layout, starts=NUM_RESTARTS)


@dataclass(frozen=True)
class Segmentation:
    """Cluster centres and the training points they were fitted on."""

    points: TrainingPoints
    centres: Centres

    @classmethod
    def learn(
        cls, points: TrainingPoints, model_path: str, segments: int, refit: bool
    ) -> Segmentation:
        """Fit and save a model, or reuse one with the same segment count and features unless ``refit`` is set."""
        fit = partial(points.fit, segments)
        settings = f"{segments} segments of {points.layout.features}"
        model = load_or_fit(
            points.rows.sparkSession, KMeansModel, model_path, fit, refit, settings
        )
        return cls(points, Centres.from_model(model, points.layout))

    def store_report(self, path: str) -> DataFrame:
        """Write each centre with its cluster size and cost. The table can be reused as preset centres."""
        total_weight = (
            lit(self.points.total_weight()).cast("bigint").alias("training_rows")
        )
        report = self.points.report(self.centres)
        return store(
            report.select(
                "segment",
                "members",
                "cost",
                total_weight,
                *self.centres.layout.features,
            ),
            path,
        )


def segment_leads(
    leads: DataFrame,
    sales: DataFrame,
    output: str,
    segments: int = NUM_SEGMENTS,
    refit: bool = False,
) -> DataFrame:
    """Write ``lead_model``, ``lead_centres`` and ``held_out_buyers``; return the centres."""
    segmentation = Segmentation.learn(
        build_buyer_points(leads, sales), f"{output}/lead_model", segments, refit
    )
    report, _ = run_concurrently(
        leads.sparkSession,
        partial(segmentation.store_report, f"{output}/lead_centres"),
        lambda: store(
            held_out_buyers(leads, sales, segmentation.centres),
            f"{output}/held_out_buyers",
        ),
    )
    return report


def segment_sales(
    sales: DataFrame, output: str, segments: int = NUM_SEGMENTS, refit: bool = False
) -> DataFrame:
    """Write ``sale_model``, ``sale_centres`` and the held-out ``catalog``; return the centres."""
    segmentation = Segmentation.learn(
        build_sale_points(sales), f"{output}/sale_model", segments, refit
    )
    report, _ = run_concurrently(
        sales.sparkSession,
        partial(segmentation.store_report, f"{output}/sale_centres"),
        lambda: store(
            held_out_catalog(rename_numeric_columns(sales), segmentation.centres),
            f"{output}/catalog",
        ),
    )
    return report
