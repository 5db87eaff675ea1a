import itertools
import math
import re

import pytest

from forecourt.functions.cells import all_numeric_or_missing
from forecourt.layout import LEADS, SALES, sale_layout_of
from forecourt.operators.encoding import decode, encode, to_features, to_items
from forecourt.plans.audits import item_sales_summary
from forecourt.plans.sql import get_plan_sql
from forecourt.session import setting
from tests.awkward import BAD_NUMBERS, EDGE_CASE_NUMBERS
from tests.support import (
    assert_same_rows,
    lead,
    run_sql,
    sale,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.together

PADDING = "".join(map(chr, range(0x21)))
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number_in(cell):
    if cell in (None, "", "NA"):
        return 0.0
    text = cell.strip(PADDING)
    return (
        float(text) if DECIMAL.fullmatch(text) and math.isfinite(float(text)) else None
    )


@pytest.mark.parametrize(
    ("column", "cell", "feature"),
    [
        ("job_level", "Director", 1000.0),
        ("campaign_response", "\t yes \x00", 10.0),
        ("campaign_response", "Yes", 0.0),
        ("campaign_response", "yes\N{NO-BREAK SPACE}", 0.0),
        ("job_level", "Male", 1.0),
        ("gender", None, 0.0),
        ("age", "NA", 0.0),
        ("age", None, 0.0),
    ],
)
def test_column_value_affects_only_its_own_feature(table, column, cell, feature):
    leads = table("past_leads", [lead(1, "a"), lead(2, "a", **{column: cell})])
    baseline, changed = sorted(to_features(leads, LEADS).collect())
    assert changed.asDict() == baseline.asDict() | {"row_seq": 2, column: feature}


@pytest.mark.alone
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_matches_decimal_grammar(spark, table, ansi):
    short_strings = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("10.e-+ dNA", repeat=n)
    ]
    prices = (
        short_strings
        + EDGE_CASE_NUMBERS
        + BAD_NUMBERS
        + ["1" * 400, "1e-999", "-1e308", "-Infinity"]
    )
    sales = table(
        "past_sales", [sale(seq, "a", price=price) for seq, price in enumerate(prices)]
    )
    expected = [
        (seq, n) for seq, n in enumerate(map(number_in, prices)) if n is not None
    ]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert (
            collect_sorted_tuples(to_features(sales, SALES), "row_seq", "price")
            == expected
        )
        assert collect_sorted_tuples(
            sales.filter(all_numeric_or_missing(["price"])), "row_seq"
        ) == [row[:1] for row in expected]


def test_negative_zero_is_normalised(table):
    features = to_features(table("past_sales", [sale(1, "a", price="-0")]), SALES)
    assert math.copysign(1, features.first().price) == 1


def test_encode_keeps_codes_as_strings_and_replaces_only_exact_na(table):
    row = lead(
        1,
        "NA",
        first_name="NA",
        middle_name="",
        job_level="Director",
        gender="NA",
        age=" NA",
    )
    encoded = encode(table("past_leads", [row]), LEADS)
    columns = "customer_id", "first_name", "middle_name", "job_level", "gender", "age"
    assert collect_sorted_tuples(encoded, *columns) == [
        ("0", "0", None, "01000", "0", " NA")
    ]


def test_encoded_and_raw_inputs_produce_same_features(spark, awkward):
    leads = spark.read.parquet(f"{awkward}/past_leads.parquet")
    assert_same_rows(
        to_features(encode(leads, LEADS), LEADS.encoded()), to_features(leads, LEADS)
    )


def test_decode_restores_every_label_in_each_column(table):
    labels = [
        (column, label) for column, codes in LEADS.codes.items() for label in codes
    ]
    leads = table(
        "past_leads",
        [lead(n, "a", **{c: f" {text}"}) for n, (c, text) in enumerate(labels)],
    )
    decoded = sorted(decode(to_features(leads, LEADS), LEADS).collect())
    assert [
        (column, row[column]) for row, (column, _) in zip(decoded, labels)
    ] == labels


def test_sales_support_any_number_of_numeric_columns(table):
    sales = table("past_sales", [sale(1, "a"), sale(2, "b")])
    wide_sales = sales.selectExpr("*", "IF(row_seq = 1, '1.6', 'n/a') AS litres")
    narrow_sales = sales.drop("price").limit(1)
    assert collect_sorted_tuples(
        to_items(wide_sales, sale_layout_of(wide_sales.columns))
    ) == [(1, "a", "sports", "red", 2e4, 1.6)]
    assert collect_sorted_tuples(
        to_items(narrow_sales, sale_layout_of(narrow_sales.columns))
    ) == [(1, "a", "sports", "red")]


def test_summary_groups_by_model_and_colour_and_merges_unknown_labels(spark, tmp_path):
    # Synthetic sales with deliberate edge cases in labels, prices and IDs.
    labels = [*SALES.dictionary, " sports", "Van", "", None]
    prices = ["17000", "17000.00", "0.1", "-0", None, "?"]
    ids = ["a", "a", "NA", "0", "", None]
    rows = enumerate(itertools.product(ids, labels, labels, prices))
    sales = [
        sale(seq, buyer_id, model=m, colour=c, price=p)
        for seq, (buyer_id, m, c, p) in rows
    ]
    folder = write_tables(tmp_path, past_sales=sales)
    summary = item_sales_summary(spark, folder)
    assert_same_rows(summary, run_sql(folder, get_plan_sql("item_sales_summary")))
    # In the model column, "yellow" encodes to the same feature value as "sports".
    assert ("sports", "Blue", 17_000.0, 36, 612_000.0, 2) in collect_sorted_tuples(
        summary
    )


def test_duplicate_and_anonymous_sales_count_towards_units_and_revenue(spark, tmp_path):
    # Synthetic sales: one heavily duplicated fleet row, and an item whose sales all lack a customer ID.
    fleet_sales = [
        sale(1, "fleet", model="sports", colour="red", price="19999.99")
    ] * 1_000
    anonymous_sales = [
        sale(2, buyer_id, model=None, colour=None, price="0.5")
        for buyer_id in (None, None, "")
    ]
    folder = write_tables(tmp_path, past_sales=fleet_sales + anonymous_sales)
    assert collect_sorted_tuples(item_sales_summary(spark, folder)) == [
        (None, None, 0.5, 3, 1.5, 0),
        ("sports", "red", 19_999.99, 1_000, pytest.approx(19_999_990, rel=1e-12), 1),
    ]
