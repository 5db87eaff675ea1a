"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest

from forecourt.cli import get_plans
from forecourt.session import setting
from tests.support import get_query_plan, shuffled_columns

pytestmark = pytest.mark.together

JIT_LIMIT = 8_000


@pytest.fixture
def plan(spark, small):
    """Yield a function that explains a plan, with AQE and auto-broadcast disabled to simulate large tables."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield lambda name, mode="simple": get_query_plan(
            get_plans()[name](spark, small), mode
        )


@pytest.mark.parametrize(
    "name",
    [
        "assign_lead_segments",
        "assign_sale_segments",
        "train_test_split",
        "upload_audit",
    ],
)
def test_row_level_plans_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "assign_lead_segments",
        "join_leads_sales",
        "label_leads",
        "decode_lead_features",
        "scaled_lead_segments",
        "lead_segment_silhouette",
        "explain_lead_scores",
    ],
)
def test_codegen_methods_stay_under_jit_limit(plan, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize(
    "name", ["unconverted_leads", "score_calibration", "join_fanout_audit"]
)
def test_buyer_lookup_prunes_sales_scan_to_customer_id(plan, name):
    read_schemas = re.findall(
        r"past_sales.parquet\].*?ReadSchema: (\S+)", plan(name, "formatted"), re.DOTALL
    )
    assert read_schemas == ["struct<customer_id:string>"]


def test_latest_leads_and_sales_are_combined_in_one_shuffle(plan):
    assert plan("customer_segment").count("Exchange") == 1


def test_recommend_has_no_shuffle_after_broadcast_join(plan):
    post_join_plan, _ = plan("recommend").split("BroadcastHashJoin")
    assert "Exchange" not in post_join_plan


def test_join_leads_sales_packs_lead_columns_before_shuffle(plan):
    shuffles = shuffled_columns(plan("join_leads_sales", "formatted"))
    assert (
        len(shuffles) == 2
        and ["lead_seq", "customer_id", "_line", "_cells"] in shuffles
    )


def test_item_sales_summary_scans_once_without_shuffling_labels(plan):
    summary_plan = plan("item_sales_summary", "formatted")
    buyer_shuffle_cols, item_shuffle_cols = shuffled_columns(summary_plan)
    assert "customer_id" in buyer_shuffle_cols and not {"model", "colour"} & {
        *buyer_shuffle_cols,
        *item_shuffle_cols,
    }
    assert summary_plan.count(") Scan parquet") == 1


def test_count_is_only_aggregate_shuffled_per_item_and_buyer(plan):
    buyer_shuffle_cols, _ = shuffled_columns(plan("item_sales_summary", "formatted"))
    keys = buyer_shuffle_cols[:3]
    aggregates = buyer_shuffle_cols[3:]
    assert "customer_id" in keys and aggregates == ["count"]
