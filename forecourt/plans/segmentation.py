"""Plans that cluster buyers and sales, assign rows to segments and evaluate the clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.functions.splits import is_lead_held_out, is_sale_held_out
from forecourt.jobs.segmentation import (
    build_buyer_points,
    build_sale_points,
    segment_leads,
    segment_sales,
)
from forecourt.layout import LEADS, SALES
from forecourt.models.centres import Centres
from forecourt.models.inputs import Standardiser
from forecourt.models.kmeans import (
    TrainingPoints,
    cluster_cost_by_group,
    sweep_segment_counts,
)
from forecourt.operators import labelling, segments
from forecourt.operators.encoding import (
    select_with_optimiser_barrier,
    decode,
    union_with_source,
    to_features,
)
from forecourt.operators.ordered import latest_per_customer
from forecourt.session import materialise, resolve_output_folder, run_concurrently
from forecourt.sources.tables import Tables

SEGMENT_COUNTS = range(2, 13)


def _fit_centres(points: TrainingPoints) -> Centres:
    return Centres.from_model(points.fit(), points.layout)


def _refine_presets(points: TrainingPoints, presets: Centres) -> DataFrame:
    centres, iterations = points.refine(presets)
    report = points.report(centres).withColumn("rounds", lit(iterations))
    return report.select(
        "segment", "members", "cost", "rounds", *centres.layout.features
    )


def lead_segmentation_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster past buyers into seven segments, save the model and assign the held-out buyers."""
    tables = Tables(spark, folder)
    return segment_leads(
        tables.past_leads, tables.past_sales, resolve_output_folder(spark, output)
    )


def sale_segmentation_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster past sales into seven segments, save the model and list each segment's held-out items."""
    return segment_sales(
        Tables(spark, folder).past_sales, resolve_output_folder(spark, output)
    )


def fit_lead_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Fit seven cluster centres on the training buyers and return them in the ``lead_presets`` schema."""
    tables = Tables(spark, folder)
    return _fit_centres(
        build_buyer_points(tables.past_leads, tables.past_sales)
    ).to_table(spark)


def fit_sale_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Fit seven cluster centres on the training sales and return them in the ``sale_presets`` schema."""
    return _fit_centres(build_sale_points(Tables(spark, folder).past_sales)).to_table(
        spark
    )


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted lead and sale centres in long format, one row per kind, segment and feature."""
    fitted_centres = run_concurrently(
        spark,
        lambda: fit_lead_segments(spark, folder),
        lambda: fit_sale_segments(spark, folder),
    )
    unpivoted = [
        centres.unpivot("segment", None, "feature", "value")
        for centres in fitted_centres
    ]
    return union_with_source(dict(zip(("lead", "sale"), unpivoted)), "kind")


def assign_lead_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid past and new lead to its nearest preset segment."""
    tables = Tables(spark, folder)
    leads = union_with_source(
        {
            "past_leads": tables.past_leads,
            "new_leads": tables.new_leads.drop("captured_at"),
        }
    )
    return tables.lead_presets.place(leads, ["source", "row_seq"]).drop(*LEADS.features)


def assign_sale_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid past sale to its nearest preset segment and decode it to an item."""
    tables = Tables(spark, folder)
    return decode(tables.sale_presets.place(tables.past_sales), SALES)


def decode_lead_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the held-out buyers with their preset segment and their features decoded to labels."""
    tables = Tables(spark, folder)
    return segments.held_out_buyers(
        tables.past_leads, tables.past_sales, tables.lead_presets
    )


def cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the presets' clustering cost for buyers and sales on the training and held-out splits."""
    tables = Tables(spark, folder)
    buyers = tables.lead_presets.assign(
        labelling.weighted_buyers(tables.past_leads, tables.past_sales)
    )
    sales = tables.sale_presets.place(tables.past_sales)
    group_cols = ["held_out", "segment"]
    costs = {
        "lead": cluster_cost_by_group(
            buyers.withColumn("held_out", is_lead_held_out()), group_cols, "weight"
        ),
        "sale": cluster_cost_by_group(
            sales.withColumn("held_out", is_sale_held_out()), group_cols, "1"
        ),
    }
    return union_with_source(costs, "kind")


def refine_lead_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the lead presets to the training buyers, keeping their segment numbers."""
    tables = Tables(spark, folder)
    return _refine_presets(
        build_buyer_points(tables.past_leads, tables.past_sales), tables.lead_presets
    )


def refine_sale_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the sale presets to the training sales, keeping their segment numbers."""
    tables = Tables(spark, folder)
    sales = tables.past_sales.select("row_seq", *tables.sale_presets.layout.cells)
    return _refine_presets(build_sale_points(sales), tables.sale_presets)


def segment_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the clustering cost for 2 to 12 buyer segments to validate the choice of seven."""
    tables = Tables(spark, folder)
    leads = tables.past_leads
    sales = tables.past_sales
    training, held_out = run_concurrently(
        spark,
        lambda: build_buyer_points(leads, sales),
        lambda: build_buyer_points(leads, sales, held_out=True),
    )
    return sweep_segment_counts(training, held_out, SEGMENT_COUNTS)


def scaled_lead_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment leads on standardised features so the large job and income codes do not dominate."""
    tables = Tables(spark, folder)
    leads_with_counts = labelling.with_sale_count(tables.past_leads, tables.past_sales)
    leads = materialise(to_features(leads_with_counts, LEADS, ["row_seq", "sale_rows"]))
    scaled = select_with_optimiser_barrier(
        Standardiser.fit(leads, LEADS.features).apply(leads)
    )
    centres = _fit_centres(
        TrainingPoints(scaled.filter("sale_rows > 0"), LEADS, "sale_rows")
    )
    return centres.assign(scaled).select(
        "row_seq", "customer_id", "sale_rows", "segment", "sq_distance"
    )


def lead_segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the silhouette score of each preset lead segment."""
    tables = Tables(spark, folder)
    return segments.silhouettes(tables.lead_presets.place(tables.past_leads), LEADS)


def lead_segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each preset lead segment by size, purchase rate and typical attributes."""
    tables = Tables(spark, folder)
    customers = latest_per_customer(tables.lead_presets.place(tables.past_leads))
    return segments.segment_profiles(
        labelling.with_bought_flag(customers, tables.past_sales)
    )


def segment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find new leads that are outliers relative to their segment's past leads; its offers may not suit them."""
    tables = Tables(spark, folder)
    presets = tables.lead_presets
    return segments.segment_outliers(
        presets.place(tables.past_leads), presets.place(tables.new_leads)
    )


def sale_segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sale segment transitions between repeat buyers' consecutive purchases."""
    tables = Tables(spark, folder)
    return segments.segment_transitions(tables.sale_presets.place(tables.past_sales))
