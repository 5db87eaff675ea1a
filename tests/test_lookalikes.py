import numpy as np
import pytest

from forecourt.functions import neighbours
from forecourt.layout import LEADS, SALES
from forecourt.operators import lookalikes
from forecourt.plans.recommendation import lookalike_buyers
from forecourt.sources.tables import Tables
from tests.support import (
    lead,
    to_matrix,
    sale,
    select,
    sq_distances,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.together

LATEST_VECTORS_SQL = (
    "SELECT v.* FROM lead_vectors v JOIN last_leads USING (source, row_seq)"
)


def assert_within_approximation_factor(actual, folder, factor):
    leads = select(folder, f"{LATEST_VECTORS_SQL} WHERE source = 'new_leads'").sort_by(
        "customer_id"
    )
    buyers = select(
        folder,
        f"""SELECT l.*, model, colour, price FROM ({LATEST_VECTORS_SQL}) l JOIN last_sales s USING (customer_id)
        WHERE l.source = 'past_leads' AND s.source = 'past_sales'""",
    )
    lead_ids, buyer_ids = (
        np.array(table["customer_id"].to_pylist()) for table in (leads, buyers)
    )
    distances = sq_distances(
        to_matrix(leads, LEADS.features), to_matrix(buyers, LEADS.features)
    )
    distances[lead_ids[:, None] == buyer_ids] = np.inf

    sort_keys = [
        (name, "ascending") for name in ("customer_id", "sq_distance", "buyer_id")
    ]
    actual = actual.toArrow().sort_by(sort_keys)
    assert actual["customer_id"].to_pylist() == np.repeat(lead_ids, 5).tolist()
    assert actual["place"].to_pylist() == [1, 2, 3, 4, 5] * len(leads)
    index_by_buyer = {buyer_id: i for i, buyer_id in enumerate(buyer_ids)}
    neighbour_indices = np.array(
        [index_by_buyer[buyer_id] for buyer_id in actual["buyer_id"].to_pylist()]
    ).reshape(-1, 5)
    assert all(len(set(row)) == 5 for row in neighbour_indices)
    items = buyers.select(SALES.features).take(neighbour_indices.ravel())
    assert actual.select(SALES.features).to_pylist() == items.to_pylist()
    actual_distances = actual["sq_distance"].to_numpy().reshape(-1, 5)
    np.testing.assert_allclose(
        actual_distances, np.take_along_axis(distances, neighbour_indices, 1)
    )
    assert (
        actual_distances[:, 4] <= factor * np.sort(distances)[:, 4] * (1 + 1e-9)
    ).all()


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_returns_five_buyers_per_lead_within_approximation_factor(
    spark, folders, tables
):
    folder = folders[tables]
    assert_within_approximation_factor(
        lookalike_buyers(spark, folder), folder, lookalikes.APPROXIMATION_FACTOR
    )


@pytest.mark.alone
@pytest.mark.parametrize("slack", [1.0, 1.5])
def test_approximation_bound_holds_across_index_cells_and_regions(
    spark, medium, monkeypatch, slack
):
    monkeypatch.setattr(lookalikes, "MAX_SAMPLE", 100)
    tables = Tables(spark, medium)
    actual = lookalikes.lookalike_buyers(
        tables.past_leads,
        tables.past_sales,
        tables.new_leads,
        slack=slack,
        buyers_per_cell=150,
    )
    assert_within_approximation_factor(actual, medium, slack)


@pytest.mark.alone
@pytest.mark.parametrize("max_sample", [500_000, 40])
def test_index_cell_sizes_stay_bounded_when_sample_is_capped(
    spark, monkeypatch, max_sample
):
    monkeypatch.setattr(lookalikes, "MAX_SAMPLE", max_sample)
    features = [
        f"double(hash(id, {n})) AS {name}" for n, name in enumerate(LEADS.features)
    ]
    buyers = spark.range(30_000).selectExpr("string(id) AS buyer_id", *features)
    sizes = [
        size
        for _, size in lookalikes.SpatialIndex(buyers, 5, 320)
        .buyers.groupBy("cell")
        .count()
        .collect()
    ]
    assert sum(sizes) == 30_000 and 5 < min(sizes) and max(sizes) < 2 * 320


def test_breaks_ties_by_buyer_id_and_excludes_self_matches(spark, tmp_path):
    ids = [f"b{n:03d}" for n in range(300)]
    past_leads = [lead(n, buyer_id) for n, buyer_id in enumerate(ids)]
    sales = [sale(n, buyer_id) for n, buyer_id in enumerate(ids)]
    folder = write_tables(
        tmp_path, past_leads=past_leads, past_sales=sales, new_leads=[lead(1, "b001")]
    )
    assert collect_sorted_tuples(
        lookalike_buyers(spark, folder), "place", "buyer_id"
    ) == list(enumerate(["b000", "b002", "b003", "b004", "b005"], start=1))


@pytest.mark.parametrize("buyers", [0, 2])
def test_returns_all_buyers_when_fewer_than_five(spark, tmp_path, buyers):
    past_leads = [lead(n, str(n), age=str(n)) for n in range(buyers)]
    sales = [sale(n, str(n)) for n in range(buyers)]
    folder = write_tables(
        tmp_path, past_leads=past_leads, past_sales=sales, new_leads=[lead(1, "n")]
    )
    assert lookalike_buyers(spark, folder).count() == buyers


@pytest.mark.alone
def test_local_knn_is_exact_when_approximation_factor_is_one(monkeypatch):
    monkeypatch.setattr(neighbours, "POINTS_PER_LEAF", 4)
    rng = np.random.default_rng(1)
    points = rng.integers(0, 6, (800, 4)).astype(float)
    queries = rng.normal(3, 3, (200, 4))
    indices, distances = neighbours.find_nearest_neighbours(
        queries, points, 6, slack=1.0
    )
    np.testing.assert_allclose(distances, np.sort(sq_distances(queries, points))[:, :6])
    assert all(len(set(row)) == 6 for row in indices)
