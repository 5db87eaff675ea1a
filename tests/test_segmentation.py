import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from forecourt.jobs.segmentation import segment_sales
from forecourt.layout import LEADS, SALES
from forecourt.models.centres import Centres
from forecourt.models.kmeans import TrainingPoints
from forecourt.plans import segmentation
from forecourt.session import create_small_dataframe
from forecourt.sources.commits import CommitLog
from forecourt.sources.saved_models import load_model
from forecourt.sources.stored import StoredTable
from forecourt.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    lead,
    to_matrix,
    read_table,
    sale,
    select,
    sq_distances,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.together

SALE_FEATURES_SCHEMA = "model double, colour double, price double"


def buyer_rows(folder, held_out=False):
    query = f"""FROM examples JOIN sides ON source = 'past_leads' AND row_seq = lead_seq
    WHERE label = 1 AND held_out = {held_out}"""
    return to_matrix(select(folder, query), LEADS.features)


def sale_rows(folder):
    query = """FROM sale_vectors JOIN sides USING (source, row_seq)
    WHERE source = 'past_sales' AND NOT held_out"""
    return to_matrix(select(folder, query), SALES.features)


def sum_of_squared_deviations(points):
    return ((points - points.mean(0)) ** 2).sum()


def assert_report_matches_rows(report, points, layout):
    distances = sq_distances(points, to_matrix(report, layout.features))
    nearest = distances.argmin(1)
    assert (
        report["members"].to_pylist()
        == np.bincount(nearest, minlength=len(report)).tolist()
    )
    np.testing.assert_allclose(
        report["cost"], np.bincount(nearest, distances.min(1), len(report)), atol=1e-6
    )


def test_distance_ties_resolve_to_lowest_segment_id(table):
    centres = Centres(SALES, {9: (1.0, 1000.0, 19_000.0), 4: (1.0, 1000.0, 21_000.0)})
    sales = table("past_sales", [sale(1, "a"), sale(2, "a", price="19999")])
    assert collect_sorted_tuples(
        centres.place(sales), "row_seq", "segment", "sq_distance"
    ) == [(1, 4, 1e6), (2, 9, 999**2)]
    assert collect_sorted_tuples(
        Centres(SALES, {-3: (0.0, -1.0, 0.0)}).place(sales), "segment"
    ) == [(-3,), (-3,)]
    assert Centres(SALES, {}).place(sales).isEmpty()


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_lead_segmentation_fits_buyers_and_saves_outputs(
    spark, folders, output, tables
):
    folder = folders[tables]
    report = (
        segmentation.lead_segmentation_job(spark, folder, output)
        .toArrow()
        .sort_by("segment")
    )
    points = buyer_rows(folder)
    assert report["segment"].to_pylist() == list(range(7))
    assert set(report["training_rows"].to_pylist()) == {len(points)}
    assert_report_matches_rows(report, points, LEADS)
    assert sum(report["cost"].to_pylist()) < sum_of_squared_deviations(points) / 20

    centres = to_matrix(report, LEADS.features)
    saved_model = load_model(spark, KMeansModel, f"{output}/lead_model")
    np.testing.assert_array_equal(saved_model.clusterCenters(), centres)
    segment_counts_df = (
        StoredTable(spark, f"{output}/held_out_buyers")
        .read()
        .groupBy("segment")
        .sum("sale_rows")
    )
    expected = np.unique(
        sq_distances(buyer_rows(folder, True), centres).argmin(1), return_counts=True
    )
    assert collect_sorted_tuples(segment_counts_df) == list(zip(*expected))


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_sale_segmentation_fits_well_regardless_of_partitioning(
    spark, folders, output, tables
):
    folder = folders[tables]
    report = (
        segmentation.sale_segmentation_job(spark, folder).toArrow().sort_by("segment")
    )
    points = sale_rows(folder)
    assert_report_matches_rows(report, points, SALES)
    assert (
        len(report) == 7
        and sum(report["cost"].to_pylist()) < sum_of_squared_deviations(points) / 10
    )
    assert_same_rows(
        segment_sales(Tables(spark, folder).past_sales.repartition(5), output), report
    )


def test_fitted_centres_match_in_wide_and_long_format(spark, awkward):
    long_values = {
        row[:3]: row.value
        for row in segmentation.cluster_centers(spark, awkward).collect()
    }
    wide_plans = {
        "lead": segmentation.fit_lead_segments,
        "sale": segmentation.fit_sale_segments,
    }
    assert long_values == {
        (kind, row.segment, feature): value
        for kind, plan in wide_plans.items()
        for row in plan(spark, awkward).collect()
        for feature, value in list(row.asDict().items())[1:]
    }


def test_extra_numeric_sale_columns_become_features(spark, table, output):
    sales = table("past_sales", [sale(n, "a") for n in range(40)])
    report = segment_sales(
        sales.selectExpr("*", "string(row_seq % 2 * 5) AS seats"), output
    )
    assert collect_sorted_tuples(report, "seats", "cost") == [(0.0, 0.0), (5.0, 0.0)]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{output}/catalog").read(), "model", "seats"
    ) == [
        ("sports", 0.0),
        ("sports", 5.0),
    ]


def test_numeric_sale_column_names_are_normalised_without_collisions(
    spark, table, output
):
    raw_names = [
        "Weight",
        "Cost",
        "Segment",
        "features",
        "_order",
        "Sq. distance",
        "verdict",
    ]
    sales = table("past_sales", [sale(n, "a") for n in range(40)])
    report = segment_sales(
        sales.selectExpr("*", *[f"string(row_seq % 2) AS `{n}`" for n in raw_names]),
        output,
    )
    normalised_names = [
        "weight",
        "cost_value",
        "segment_value",
        "features",
        "order",
        "sq_distance_value",
        "verdict_value",
    ]
    assert report.columns == [
        "segment",
        "members",
        "cost",
        "training_rows",
        *SALES.features,
        *normalised_names,
    ]
    assert collect_sorted_tuples(report, "cost", *normalised_names) == [
        (0.0, *[0.0] * 7),
        (0.0, *[1.0] * 7),
    ]
    assert Centres.from_sale_table(report).layout.numbers == [
        "price",
        *normalised_names,
    ]


def test_saved_model_is_reused_only_for_same_k_and_features(spark, table, output):
    sales = table("past_sales", [sale(n, "a", price=str(n)) for n in range(40)])
    runs = [
        (sales, 7),
        (sales, 3),
        (sales, 3),
        (sales.withColumnRenamed("price", "seats"), 3),
    ]
    assert [segment_sales(df, output, k).count() for df, k in runs] == [7, 3, 3, 3]
    assert CommitLog(spark, f"{output}/sale_model").count() == 3


def test_fitted_sale_centres_equal_means_of_well_separated_clusters(spark, tmp_path):
    sales = [sale(n, "a", price=str(n % 7 * 1_000_000 + n)) for n in range(140)]
    folder = write_tables(tmp_path, past_sales=sales)
    prices = sale_rows(folder)[:, 2]
    means = [
        (1.0, 1000.0, prices[prices // 1_000_000 == cluster].mean())
        for cluster in range(7)
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(
            segmentation.fit_sale_segments(spark, folder), *SALES.features
        ),
        means,
    )


def test_segment_assignment_is_exact_with_hundreds_of_centres(spark, small):
    leads = select(
        small, "FROM lead_vectors WHERE source = 'past_leads' ORDER BY row_seq"
    )
    points = to_matrix(leads, LEADS.features)
    centre_points = np.vstack([points[:290], points[:10]]) + 0.1
    centres = Centres(LEADS, dict(enumerate(map(tuple, centre_points.tolist()))))
    assignments = (
        centres.place(Tables(spark, small).past_leads).toArrow().sort_by("row_seq")
    )
    distances = ((points[:, None] - centre_points) ** 2).cumsum(2)[:, :, -1]
    assert assignments["segment"].to_pylist() == distances.argmin(1).tolist()
    assert assignments["sq_distance"].to_pylist() == distances.min(1).tolist()


@pytest.mark.parametrize("distinct", [1, 3, 7, 9])
def test_centre_count_is_min_of_k_and_distinct_points(spark, distinct):
    df = create_small_dataframe(
        spark, [(0.0, 0.0, 100.0**n) for n in range(distinct)] * 3, SALE_FEATURES_SCHEMA
    )
    centres = Centres.from_model(TrainingPoints(df, SALES).fit(), SALES)
    assert len(set(centres.points.values())) == min(distinct, 7)


@pytest.mark.parametrize(
    ("plan", "rows_of", "presets", "layout"),
    [
        (segmentation.refine_lead_centres, buyer_rows, "lead_presets", LEADS),
        (segmentation.refine_sale_centres, sale_rows, "sale_presets", SALES),
    ],
    ids=["leads", "sales"],
)
@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_refinement_matches_lloyds_algorithm_on_all_rows(
    spark, folders, tables, plan, rows_of, presets, layout
):
    folder = folders[tables]
    points = rows_of(folder)
    centres = to_matrix(read_table(folder, presets).sort_by("segment"), layout.features)
    for iteration in range(1, 21):
        nearest = sq_distances(points, centres).argmin(1)
        previous_centres = centres.copy()
        for segment in set(nearest):
            centres[segment] = points[nearest == segment].mean(0)
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= 1e-4:
            break
    report = plan(spark, folder).toArrow().sort_by("segment")
    assert set(report["rounds"].to_pylist()) == {iteration}
    np.testing.assert_allclose(to_matrix(report, layout.features), centres)
    assert_report_matches_rows(report, points, layout)


def test_training_cost_decreases_with_more_segments(spark, small):
    sweep = {
        row.k: row for row in segmentation.segment_count_sweep(spark, small).collect()
    }
    training = buyer_rows(small)
    held_out = buyer_rows(small, True)
    assert sorted(sweep) == list(range(2, 13))
    for k, row in sweep.items():
        assert row[1:4] == (k, len(training), len(held_out))
        assert row.training_cost < sum_of_squared_deviations(training) / (
            20 if k >= 7 else 1
        )
    assert sweep[12].training_cost < sweep[7].training_cost

    centres_k7 = to_matrix(
        segmentation.fit_lead_segments(spark, small).toArrow(), LEADS.features
    )
    costs = [
        sq_distances(split, centres_k7).min(1).sum() for split in (training, held_out)
    ]
    assert sweep[7][4:] == pytest.approx(costs)


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_scaled_segments_fit_standardised_buyer_features(spark, folders, tables):
    folder = folders[tables]
    leads = select(
        folder,
        """SELECT * REPLACE (coalesce(sale_rows, 0) AS sale_rows)
        FROM lead_vectors LEFT JOIN buyer_ids USING (customer_id)
        WHERE source = 'past_leads' ORDER BY row_seq""",
    )
    assignments = (
        segmentation.scaled_lead_segments(spark, folder).toArrow().sort_by("row_seq")
    )
    keys = ["row_seq", "customer_id", "sale_rows"]
    assert_same_rows(assignments.select(keys), leads.select(keys))
    features = to_matrix(leads, LEADS.features)
    weights = leads["sale_rows"].to_numpy()
    scaled = (features - features.mean(0)) / features.std(0, ddof=1)
    cost = assignments["sq_distance"].to_numpy() @ weights
    segments = assignments["segment"].to_numpy()
    within_cluster_sse = sum(
        sum_of_squared_deviations(np.repeat(scaled, weights * (segments == s), 0))
        for s in range(7)
    )
    assert within_cluster_sse <= cost * (1 + 1e-9) and cost == pytest.approx(
        within_cluster_sse, rel=0.01
    )
    assert cost < 0.75 * sum_of_squared_deviations(np.repeat(scaled, weights, 0))


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_silhouette_matches_pairwise_computation(spark, folders, tables):
    folder = folders[tables]
    leads = select(
        folder,
        "FROM lead_vectors JOIN nearest_presets USING (source, row_seq) WHERE source = 'past_leads'",
    )
    features = to_matrix(leads, LEADS.features)
    segments = leads["segment"].to_numpy()
    distances = sq_distances(features, features)
    expected = []
    for segment in sorted(set(segments)):
        member_distances = distances[segments == segment]
        a = member_distances[:, segments == segment].sum(1) / (
            len(member_distances) - 1
        )
        b = np.min(
            [
                member_distances[:, segments == other].mean(1)
                for other in set(segments) - {segment}
            ],
            0,
        )
        expected.append(
            (segment, len(member_distances), ((b - a) / np.maximum(a, b)).mean())
        )
    np.testing.assert_allclose(
        collect_sorted_tuples(segmentation.lead_segment_silhouette(spark, folder)),
        expected,
    )


@pytest.mark.parametrize(
    ("ages", "expected"),
    [
        (["20", "21"], [(0, 2, None)]),
        (["20", "60"], [(0, 1, 0.0), (2, 1, 0.0)]),
        (["20", "20", "60"], [(0, 2, 1.0), (2, 1, 0.0)]),
    ],
)
def test_silhouette_handles_singletons_and_single_segment(
    spark, tmp_path, ages, expected
):
    folder = write_tables(
        tmp_path, past_leads=[lead(n, None, age=age) for n, age in enumerate(ages)]
    )
    assert (
        collect_sorted_tuples(segmentation.lead_segment_silhouette(spark, folder))
        == expected
    )


@pytest.mark.parametrize(
    "plan",
    [
        segmentation.lead_segmentation_job,
        segmentation.sale_segmentation_job,
        segmentation.cluster_centers,
        segmentation.segment_count_sweep,
        segmentation.scaled_lead_segments,
        segmentation.lead_segment_silhouette,
    ],
)
def test_empty_tables_produce_no_segments(spark, empty, plan):
    assert plan(spark, empty).collect() == []
