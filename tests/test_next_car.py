import re

import pytest

from forecourt.layout import SALES
from forecourt.models.next_car import next_cars
from forecourt.operators import skew
from forecourt.plans.recommendation import next_car_job
from forecourt.session import setting
from forecourt.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    get_query_plan,
    sale,
    select,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.together


def test_offers_are_deterministic_and_beat_popularity_baseline(spark, medium):
    result = next_car_job(spark, medium)
    assert_same_rows(next_cars(Tables(spark, medium).past_sales.repartition(5)), result)

    sales = select(medium, "FROM sold_items WHERE customer_id IS NOT NULL").to_pandas()
    past_sales = sales[sales.source == "past_sales"]
    offers = result.toPandas().sort_values(
        ["customer_id", "score", *SALES.features],
        ascending=[True, False, True, True, True],
    )
    assert offers.place.tolist() == [1, 2, 3, 4, 5] * past_sales.customer_id.nunique()
    assert (
        offers.groupby("customer_id").sale_rows.max().to_dict()
        == past_sales.groupby("customer_id").size().to_dict()
    )

    repeat_sales = sales[
        (sales.source == "new_sales") & sales.customer_id.isin(past_sales.customer_id)
    ]
    buyer_counts = past_sales.groupby(
        SALES.features, dropna=False, as_index=False
    ).customer_id.nunique()
    popular_items = buyer_counts.nlargest(5, "customer_id")[SALES.features]
    hit_count = repeat_sales.merge(
        offers, on=["customer_id", *SALES.features]
    ).customer_id.nunique()
    assert hit_count >= 1.3 * repeat_sales.merge(popular_items).customer_id.nunique()


def test_recommends_all_items_when_catalog_is_small(table):
    sales = [
        sale(1, "a"),
        sale(2, "b", colour=None),
        sale(3, None, price="1"),
        sale(4, "c", price="x"),
    ]
    assert collect_sorted_tuples(
        next_cars(table("past_sales", sales)), "customer_id", "place", "colour"
    ) == [
        ("a", 1, "red"),
        ("a", 2, None),
        ("b", 1, "red"),
        ("b", 2, None),
    ]


def test_empty_sales_produce_no_offers(spark, empty):
    assert next_car_job(spark, empty).isEmpty()


def make_varied_sales(buyer_ids):
    colours = list(SALES.codes["colour"])
    return [
        sale(n, buyer_id, colour=colours[n // 2 % 6], price=str(n // 3 % 17))
        for n, buyer_id in enumerate(buyer_ids)
    ]


@pytest.mark.alone
def test_score_aggregation_does_not_shuffle(spark, table):
    sales = table("past_sales", make_varied_sales([str(n // 4) for n in range(200)]))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_query_plan(next_cars(sales))
    assert set(re.findall(r"Exchange hashpartitioning\((.*?)#\d+L?, \d+\)", plan)) == {
        "customer_id"
    }
    assert "Exchange" not in plan.partition("Generate")[0]


@pytest.mark.alone
def test_offers_are_unchanged_with_hot_key_and_catalog_too_large_to_broadcast(
    table, monkeypatch
):
    sales = table(
        "past_sales",
        make_varied_sales(["fleet"] * 90 + [str(n // 4) for n in range(200)]),
    )
    expected = next_cars(sales).toArrow()
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    hot_keys = {"customer_id": {"fleet": 3}}
    monkeypatch.setattr(
        skew.HotKeys, "find", lambda df, key: skew.HotKeys(key, hot_keys.get(key, {}))
    )
    assert_same_rows(next_cars(sales), expected)
