import math

import pytest
from pyspark.sql.functions import desc, lit

from forecourt.functions.splits import is_sampled
from forecourt.layout import LEADS, SALES
from forecourt.operators import labelling
from forecourt.operators.encoding import CELL_SEPARATOR, encode
from forecourt.plans.examples import random_row_split
from forecourt.plans.sql import get_plan_sql
from tests.support import assert_same_rows, lead, run_sql, sale, collect_sorted_tuples

pytestmark = pytest.mark.together


def test_positives_repeat_per_sale_and_negatives_are_deduplicated(table):
    leads = table(
        "past_leads", [lead(1, "A"), lead(2, "B"), lead(3, "B"), lead(4, "C")]
    )
    sales = table("past_sales", [sale(7, "A"), sale(8, "A", price="?"), sale(9, "Z")])
    examples = labelling.training_set(leads, sales)
    assert collect_sorted_tuples(examples, "lead_seq", "sale_seq", "label") == [
        (1, 7, 1.0),
        (1, 8, 1.0),
        (2, None, 0.0),
        (4, None, 0.0),
    ]
    weighted = labelling.weighted_examples(leads, sales)
    assert collect_sorted_tuples(weighted, "lead_seq", "label", "weight") == [
        (1, 1.0, 2),
        (2, 0.0, 1),
        (4, 0.0, 1),
    ]


def test_join_keys_match_as_exact_strings_except_for_na(table):
    ids = ["NA", "007", " 5", "", None]
    leads = table(
        "past_leads", [lead(seq, customer_id) for seq, customer_id in enumerate(ids)]
    )
    sales = table(
        "past_sales", [sale(n, c) for n, c in enumerate(["0", "7", "5", "", None])]
    )
    assert collect_sorted_tuples(
        labelling.converted_leads(leads, sales), "lead_seq", "customer_id"
    ) == [(0, "0")]
    assert collect_sorted_tuples(
        labelling.unconverted_leads(leads, sales), "lead_seq"
    ) == [(1,), (2,), (3,)]


def test_join_leads_sales_matches_inner_join_on_edge_case_values(table):
    # Synthetic values, most of them deliberately malformed.
    texts = [
        None,
        "",
        "NA",
        " NA",
        'a,"b"\\',
        "\r\n\x00",
        "名",
        CELL_SEPARATOR,
        f"1{CELL_SEPARATOR}2",
    ]
    overrides = [
        {name: text}
        for text in texts
        for name in ("first_name", "gender", "age", "vehicles_owned")
    ]
    overrides += [dict.fromkeys(LEADS.cells[1:], text) for text in texts]
    ids = ["a", "a", "NA", "0", "", None]
    leads = table(
        "past_leads",
        [lead(seq, c, **fields) for seq, fields in enumerate(overrides) for c in ids],
    )
    sales = table("past_sales", [sale(seq, c) for seq, c in enumerate(ids)])

    joined = labelling.join_leads_sales(leads, sales)
    left = encode(leads, LEADS).withColumnRenamed("row_seq", "lead_seq")
    right = encode(sales, SALES).withColumnRenamed("row_seq", "sale_seq")
    assert_same_rows(joined, left.join(right, "customer_id").select(joined.columns))
    assert joined.count() == 8 * len(overrides)


def test_join_preserves_non_utf8_bytes(table):
    # Synthetic name, deliberately encoded as Latin-1 so that it is invalid UTF-8.
    name = "René".encode("latin-1")
    leads = table("past_leads", [lead(1, "a")]).withColumn(
        "first_name", lit(name).cast("string")
    )
    joined = labelling.join_leads_sales(leads, table("past_sales", [sale(2, "a")]))
    assert collect_sorted_tuples(
        joined.selectExpr("binary(first_name)", "middle_name")
    ) == [(name, "B")]


def test_negatives_are_deduplicated_on_encoded_strings(table):
    variants = [
        {},
        {"gender": " Male"},
        {"age": "1.0"},
        {"age": "NA"},
        {"age": "0"},
        {"age": None},
    ]
    leads = table(
        "past_leads", [lead(seq, "a", **fields) for seq, fields in enumerate(variants)]
    )
    negatives = labelling.unconverted_leads(leads, table("past_sales", []))
    assert collect_sorted_tuples(negatives, "lead_seq") == [(0,), (2,), (3,), (5,)]


def test_random_split_keeps_all_examples_and_holds_out_20_percent(spark, medium):
    split = random_row_split(spark, medium).toArrow()
    keys = ["lead_seq", "sale_seq", "customer_id", "label"]
    assert_same_rows(
        split.select(keys), run_sql(medium, get_plan_sql("training_set")).select(keys)
    )
    pdf = split.to_pandas()
    top_customer_pdf = pdf[pdf.customer_id == pdf.customer_id.mode()[0]]
    for subset in (pdf, pdf[pdf.label == 0], pdf[pdf.label == 1], top_customer_pdf):
        assert abs(subset.held_out.sum() - len(subset) / 5) <= 2 * math.sqrt(
            len(subset)
        )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    def collect_sample(df, seed):
        return collect_sorted_tuples(df.where(is_sampled("id", chance=0.2, seed=seed)))

    df = spark.range(500)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(3).orderBy(desc("id")), 1)
        != collect_sample(df, 2)
    )
