"""Check that skew handling distributes hot keys across tasks without changing results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, last, spark_partition_id

from forecourt.operators.ordered import (
    latest_per_key,
    running_totals,
    top_per_group,
    with_previous,
)
from forecourt.operators.skew import HotKeys, lookup_join, salted_join
from forecourt.plans.examples import join_leads_sales
from forecourt.session import setting
from tests.support import (
    assert_same_rows,
    lead,
    get_query_plan,
    sale,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_query_plans import JIT_LIMIT

ROWS = 90_000


@pytest.fixture(autouse=True)
def shuffles_as_on_a_cluster(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame: a third of the rows share one hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 5000) END AS key"
    return spark.range(ROWS).selectExpr("id", key_expr)


def largest_task_share(df):
    partition_sizes = (
        df.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
    )
    counts = partition_sizes.field("counts").to_numpy()
    return counts.max() / counts.sum()


def test_only_frequent_keys_are_detected_as_hot(spark, skewed):
    assert set(HotKeys.find(skewed, "key").ways) == {"hot", None}
    assert not HotKeys.find(skewed, "id")
    assert not HotKeys.find(skewed.limit(0), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, skewed, how):
    right = spark.range(3000).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS value"
    )
    salted_df = salted_join(skewed, right, ["key"], how, spread_left="id")
    unsalted_df = skewed.join(right, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert largest_task_share(salted_df) < 0.2 < largest_task_share(unsalted_df)


def test_two_sided_salting_emits_each_matching_pair_once(spark):
    left = spark.range(9_000).selectExpr(
        "id AS l", "IF(id < 4000, 0, IF(id < 8990, 1, 2)) AS key"
    )
    right = spark.range(9_000).selectExpr(
        "id AS r", "IF(id < 4000, 0, IF(id < 8990, 2, 1)) AS key"
    )
    assert 0 in HotKeys.find(left, "key").ways and 0 in HotKeys.find(right, "key").ways
    salted_df = salted_join(left, right, ["key"], spread_left="l", spread_right="r")
    checksum_exprs = "count(*)", "bit_xor(xxhash64(l, r))"
    assert (
        salted_df.selectExpr(*checksum_exprs).first()
        == left.join(right, "key").selectExpr(*checksum_exprs).first()
    )


@pytest.mark.parametrize(
    "on_left, on_right", [(4_000, 4_000), (60, 30_000), (900, 900)]
)
def test_salted_join_balances_key_with_few_rows_but_high_fanout(
    spark, on_left, on_right
):
    left = spark.range(200_000).selectExpr(
        "id AS l", f"IF(id < {on_left}, 0, id) AS key"
    )
    right = spark.range(200_000).selectExpr(
        "id AS r", f"IF(id < {on_right}, 0, id) AS key"
    )
    joined_df = salted_join(left, right, ["key"], spread_left="l", spread_right="r")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == on_left * on_right + 200_000 - max(on_left, on_right)
    assert max(partition_sizes) < 3 * sum(partition_sizes) / 32


def join_leads_sales_with_ids(spark, folder, lead_customer_ids, sale_customer_ids):
    leads = [lead(seq, customer) for seq, customer in enumerate(lead_customer_ids)]
    sales = [sale(seq, customer) for seq, customer in enumerate(sale_customer_ids)]
    return join_leads_sales(
        spark, write_tables(folder, past_leads=leads, past_sales=sales)
    )


def test_packed_lead_join_with_two_sided_salting_stays_under_jit_limit(spark, tmp_path):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join_leads_sales_with_ids(
            spark, tmp_path, "a" * 3_000 + "b", "a" + "b" * 3_000
        )
        plan = get_query_plan(joined_df, "codegen")
    assert all(column in plan for column in ("_line", "_left_salt", "_right_salt"))
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < JIT_LIMIT
    assert joined_df.count() == 6_000


def test_lead_columns_are_not_packed_for_high_fanout_join(spark, tmp_path):
    joined_df = join_leads_sales_with_ids(spark, tmp_path, "a" * 100, "a" * 100)
    assert "_line#" not in get_query_plan(joined_df)
    assert joined_df.count() == 10_000


def test_outer_join_rejects_two_sided_salting(skewed):
    with pytest.raises(ValueError, match="inner"):
        salted_join(
            skewed, skewed, ["key"], "left", spread_left="id", spread_right="id"
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_broadcasts_only_within_row_limit(spark, skewed, how):
    right = spark.range(10).selectExpr(
        "IF(id < 2, 'hot', string(id)) AS key", "id AS value"
    )
    within_limit_df = lookup_join(skewed, right, ["key"], how, spread="id", max_rows=10)
    over_limit_df = lookup_join(skewed, right, ["key"], how, spread="id", max_rows=9)
    assert "BroadcastHashJoin" in get_query_plan(
        within_limit_df
    ) and "Broadcast" not in get_query_plan(over_limit_df)
    assert_same_rows(within_limit_df, over_limit_df)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_sum_without_partition_skew(skewed, descending):
    df = skewed.selectExpr("key", "0.5D + id * 1e-13 AS at", "id % 7 AS amount")
    totals_df = running_totals(
        df, ["key"], "at", {"amount": ("so_far", "total")}, descending
    )
    key_window = Window.partitionBy("key")
    running_sum = F.sum("amount").over(
        key_window.orderBy(desc("at") if descending else asc("at"))
    )
    assert_same_rows(
        totals_df,
        df.withColumns(
            {"so_far": running_sum, "total": F.sum("amount").over(key_window)}
        ),
    )
    assert largest_task_share(totals_df) < 0.15


def test_previous_value_is_carried_across_all_null_ranges(skewed):
    value_expr = "IF(id BETWEEN 20000 AND 50000 OR id % 4 = 0, NULL, id) AS value"
    df = skewed.filter("key IS NOT NULL").selectExpr("*", value_expr)
    result_df = with_previous(df, "key", "id", "value", "previous")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        result_df, df.withColumn("previous", last("value", True).over(preceding_window))
    )
    assert largest_task_share(result_df) < 0.15


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed.filter("key = 'hot'"), ["key"], [desc("id")], 2)
    assert collect_sorted_tuples(top_df, "place", "id") == [
        (1, ROWS - 3),
        (2, ROWS - 6),
    ]
    assert "row_number(), 2, Partial" in get_query_plan(top_df)


def test_top_per_group_supports_large_limits(skewed):
    top_df = top_per_group(skewed.filter("key = 'hot'"), ["key"], ["id"], 2_000)
    assert collect_sorted_tuples(top_df, "place", "id") == [
        (n + 1, 3 * n) for n in range(2_000)
    ]


def test_latest_per_key_preserves_nulls(spark):
    df = spark.range(4).selectExpr(
        "id DIV 2 AS key", "id AS row_seq", "nullif(id, 1) AS value"
    )
    assert collect_sorted_tuples(latest_per_key(df, ["key"])) == [
        (0, 1, None),
        (1, 3, 3),
    ]
