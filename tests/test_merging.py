"""Tests that merge results are unaffected by batching, ordering, duplicate delivery or interruption."""

from functools import partial

import pytest

from forecourt.cli import get_plans
from forecourt.plans.audits import approx_buyer_reach
from forecourt.plans.preparation import upsert_leads
from forecourt.plans.sql import get_plan_sql
from forecourt.sources.stored import StoredTable
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    hours_after_start,
    lead,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.together


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Write two overlapping, out-of-order batches and return their paths.

    The first has the historical tables and the later feed rows; the second has only the earlier feed rows.
    """
    tables = make_edge_case_tables()
    feeds = ("new_leads", "new_sales")
    first_batch = tables | {name: tables[name][50:] for name in feeds}
    second_batch = {name: tables[name][:70] for name in feeds}
    return [
        write_tables(tmp_path_factory.mktemp("delivery"), **batch)
        for batch in (first_batch, second_batch)
    ]


@pytest.mark.parametrize(
    ("name", "table_name"),
    [
        ("upsert_leads", "leads"),
        ("upsert_sales", "sales"),
        ("refresh_labels", "labels"),
        ("refresh_offers", "offers"),
    ],
)
def test_incremental_merge_matches_full_merge(
    spark, awkward, deliveries, interrupted, output, name, table_name
):
    merge = partial(get_plans()[name], spark, output=output)
    merge(deliveries[0])
    with interrupted.at(f"{output}/{table_name}"):
        merge(deliveries[1])
    assert_same_rows(merge(deliveries[1]), run_sql(awkward, get_plan_sql(name)))


def test_reach_sketches_merge_incrementally(spark, awkward, deliveries, output):
    *_, merged = [approx_buyer_reach(spark, folder, output) for folder in deliveries]
    assert_same_rows(merged, approx_buyer_reach(spark, awkward))


def test_late_arriving_record_does_not_overwrite_newer_record(spark, tmp_path, output):
    past_leads = [lead(1, "a"), lead(2, "b"), lead(3, "b", age="?"), lead(4, None)]
    new_leads = [
        lead(1, "a", age="30", captured_at=hours_after_start(5)),
        lead(2, "a", age="20", captured_at=hours_after_start(1)),
        lead(3, "b", age="1.0", captured_at=None),
        lead(4, "c", captured_at=hours_after_start(1)),
        lead(5, "c", age="old", captured_at=hours_after_start(2)),
    ]
    merged = upsert_leads(
        spark,
        write_tables(tmp_path, past_leads=past_leads, new_leads=new_leads),
        output,
    )
    assert collect_sorted_tuples(
        merged, "customer_id", "row_seq", "outcome", "age"
    ) == [
        ("a", 1, "updated", 30.0),
        ("b", 3, "unchanged", 1.0),
        ("c", 4, "inserted", 1.0),
    ]
    for source, rejected in (("past_leads", [(3,), (4,)]), ("new_leads", [(5,)])):
        assert (
            collect_sorted_tuples(
                StoredTable(spark, f"{output}/quarantine/{source}").read(), "row_seq"
            )
            == rejected
        )
