import pytest
from pyspark.sql.functions import inline, size

from forecourt.operators import affinity, offers
from forecourt.session import setting, create_small_dataframe
from tests.support import get_query_plan, collect_sorted_tuples

pytestmark = pytest.mark.together

SEGMENTED_SCHEMA = "row_seq bigint, customer_id string, segment bigint"
SPORTS = ("sports", "red", 2e4)
SALOON = ("200S", None, 25e3)
ELECTRIC = ("Next Gen", "Blue", 3e4)


@pytest.fixture(scope="module")
def links(spark):
    leads = create_small_dataframe(
        spark,
        [(1, "c1", 0), (2, "c2", 0), (3, "c3", 1), (4, "c4", 3)],
        SEGMENTED_SCHEMA,
    )
    sales = create_small_dataframe(
        spark,
        [(1, "c1", 2), (2, "c1", 0), (3, "c2", 1), (4, "c3", 3), (5, "c4", 1)],
        SEGMENTED_SCHEMA,
    )
    return affinity.segment_links(affinity.latest_segments(leads, sales))


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        (0, *SPORTS, 1),
        (0, *SALOON, 2),
        (1, *ELECTRIC, 5),
        (2, "sports", "white", 15e3, 4),
    ]
    schema = "sale_segment bigint, model string, colour string, price double, last_seq bigint"
    return create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="module")
def new_leads(spark):
    """Segmented leads: n2 links only to a segment with no items, n3 has no links, and n4 is in two segments."""
    rows = [
        (1, "n1", 0),
        (2, "n2", 1),
        (3, "n3", 2),
        (4, "n4", 3),
        (5, "n4", 0),
        (6, None, 0),
    ]
    return create_small_dataframe(spark, rows, SEGMENTED_SCHEMA)


def collect_offers(df):
    return sorted(collect_sorted_tuples(df), key=repr)


def expected_offers_for_both_customers(*items):
    return sorted(
        [(customer, *item) for customer in ("n1", "n4") for item in items], key=repr
    )


def test_segment_links_use_only_latest_sale_per_customer(links):
    assert collect_sorted_tuples(links) == [(0, 0, 1), (0, 1, 1), (1, 3, 1), (3, 1, 1)]


def test_recommend_returns_each_linked_item_once_per_customer(
    links, catalog, new_leads
):
    offers_df = offers.recommend(new_leads, affinity.segment_offers(links, catalog))
    assert collect_offers(offers_df) == expected_offers_for_both_customers(
        SPORTS, SALOON, ELECTRIC
    )


def test_shortlist_contains_latest_item_per_segment(links, catalog, new_leads):
    offers_df = offers.recommend(
        new_leads,
        affinity.segment_offers(links, affinity.latest_item_per_segment(catalog)),
    )
    assert collect_offers(offers_df) == expected_offers_for_both_customers(
        SALOON, ELECTRIC
    )


def test_offer_sets_returns_one_row_per_customer(links, catalog, new_leads):
    offer_sets_df = offers.offer_sets(
        new_leads, affinity.segment_offers(links, catalog)
    )
    assert (
        offer_sets_df.columns == ["customer_id", "items"] and offer_sets_df.count() == 2
    )
    assert collect_offers(
        offer_sets_df.select("customer_id", inline("items"))
    ) == expected_offers_for_both_customers(SPORTS, SALOON, ELECTRIC)


@pytest.mark.alone
@pytest.mark.parametrize("limit", [1_000_000, 10_000])
def test_offer_sets_are_complete_with_and_without_broadcast(
    spark, new_leads, monkeypatch, limit
):
    monkeypatch.setattr(offers, "MAX_BROADCAST_ITEMS", limit)
    segment_offers_df = spark.range(12_006).selectExpr(
        "IF(id < 6, 0L, 3L) AS lead_segment", "double(id) AS price"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        offer_sets_df = offers.offer_sets(new_leads, segment_offers_df)
        assert ("Broadcast" in get_query_plan(offer_sets_df)) == (limit > 12_012)
    assert collect_sorted_tuples(
        offer_sets_df.select("customer_id", size("items"))
    ) == [("n1", 6), ("n4", 12_006)]
