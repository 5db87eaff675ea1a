"""Data quality checks to run on leads and sales before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    stddev_samp,
    when,
)

from forecourt.functions.cells import (
    all_decimal,
    all_finite,
    customer_id,
    is_missing,
    all_numeric_or_missing,
    to_number,
)
from forecourt.functions.labels import trim_cell
from forecourt.functions.sql_text import map_literal
from forecourt.layout import Layout
from forecourt.operators.encoding import union_with_source
from forecourt.operators.ordered import running_totals


def bad_cells(rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``row_seq``, ``column_name`` and raw text of every invalid numeric cell."""
    cells = rows.unpivot("row_seq", layout.numbers, "column_name", "cell")
    return cells.filter(~all_numeric_or_missing(["cell"]))


def unknown_labels(rows: DataFrame, layout: Layout) -> DataFrame:
    """Count occurrences of each category label that is not valid for its column.

    ``problem`` is ``missing``, ``misplaced`` (another column's label, silently encoded with that
    column's code) or ``unknown`` (silently encoded as 0).
    """
    column_by_label = {
        label: column for column, codes in layout.codes.items() for label in codes
    }
    expected_column = expr(f"{map_literal(column_by_label)}[label_text]")
    problem = (
        when(is_missing("label_text"), "missing")
        .when(expected_column.isNotNull(), "misplaced")
        .otherwise("unknown")
    )
    total_rows = rows.agg(count("*")).scalar()
    # Aggregate by raw value first so that only distinct values are trimmed and looked up.
    grouped_cells = rows.unpivot([], layout.labels, "column_name", "cell").groupBy(
        "column_name", "cell"
    )
    return (
        grouped_cells.count()
        .withColumn("label_text", nullif(trim_cell("cell"), lit("")))
        .filter(~expected_column.eqNullSafe(col("column_name")))
        .groupBy("column_name", "label_text", problem.alias("problem"))
        .agg(F.sum("count").alias("cells"))
        .withColumn("share", col("cells") / total_rows)
    )


def number_profile(rows: DataFrame, layout: Layout) -> DataFrame:
    """Profile each numeric column: missing and invalid counts, and summary statistics of valid values."""
    cells = rows.select(posexplode(array(*layout.numbers)).alias("position", "cell"))
    parsed = cells.withColumns(
        {"missing": is_missing("cell"), "number": to_number("cell")}
    )
    is_valid_number = ~col("missing") & all_finite(["number"]) & all_decimal(["cell"])
    values = parsed.withColumn("value", when(is_valid_number, col("number")))
    return values.groupBy(
        get(lit(layout.numbers), "position").alias("column_name")
    ).agg(
        count_if("missing").alias("missing_cells"),
        (count("*") - count_if("missing") - count("value")).alias("bad_cells"),
        count("value").alias("number_cells"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_dev"),
    )


def join_fanout(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Count customers by their lead and sale row counts to measure fan-out without running the join."""
    ids = union_with_source(
        {"lead": leads.select(customer_id()), "sale": sales.select(customer_id())}
    )
    return (
        ids.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("count_if(source = 'lead') AS lead_rows"),
            expr("count_if(source = 'sale') AS sale_rows"),
        )
        .groupBy("lead_rows", "sale_rows")
        .agg(
            count("*").alias("customers"),
            expr("lead_rows * sale_rows * count(*) AS joined_rows"),
            F.min("customer_id").alias("first_customer_id"),
        )
    )


def feature_drift(past: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Compute each feature's mean in both tables and the exact two-sample Kolmogorov-Smirnov statistic."""
    values = union_with_source(
        {"past": past.select(*layout.features), "new": new.select(*layout.features)}
    )
    counts = (
        values.select(
            (col("source") == "new").alias("is_new"),
            posexplode(array(*layout.features)).alias("position", "value"),
        )
        .groupBy("position", "value")
        .agg(expr("count_if(NOT is_new) AS past"), expr("count_if(is_new) AS new"))
    )
    total_columns = {
        "past": ("past_so_far", "past_rows"),
        "new": ("new_so_far", "new_rows"),
    }
    return (
        running_totals(counts, ["position"], "value", total_columns)
        .filter("past_rows > 0 AND new_rows > 0")
        .groupBy(get(lit(layout.features), "position").alias("feature"))
        .agg(
            expr("sum(value * past) / max(past_rows) AS past_mean"),
            expr("sum(value * new) / max(new_rows) AS new_mean"),
            expr(
                "max(abs(past_so_far / past_rows - new_so_far / new_rows)) AS max_gap"
            ),
        )
    )
