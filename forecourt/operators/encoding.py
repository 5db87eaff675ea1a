"""Encode raw string columns as label codes and features, and decode features back to labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    is_valid_utf8,
    lit,
    split,
    struct,
    substring_index,
    when,
)

from forecourt.functions.cells import (
    all_decimal,
    all_finite,
    customer_id,
    replace_na_with_zero,
    to_number,
)
from forecourt.functions.labels import (
    decode_label,
    encode_label,
    encode_label_as_feature,
)
from forecourt.layout import SALES, Layout, normalise_numeric_headers, sale_layout_of

CELL_SEPARATOR = "\N{UNIT SEPARATOR}"


def rename_numeric_columns(sales: DataFrame) -> DataFrame:
    """Rename the numeric columns of ``sales`` with ``normalise_numeric_headers`` to avoid name collisions."""
    numeric_cols = sale_layout_of(sales.columns).numbers
    rename_map = dict(zip(numeric_cols, normalise_numeric_headers(numeric_cols)))
    return sales.toDF(*[rename_map.get(name, name) for name in sales.columns])


def encode_labels(df: DataFrame, layout: Layout) -> DataFrame:
    """Replace the values in each label column with their codes, as strings."""
    return df.withColumns(
        {name: encode_label(name, layout.dictionary) for name in layout.labels}
    )


def replace_na(df: DataFrame, layout: Layout) -> DataFrame:
    """Replace exact ``NA`` values with ``0`` in all non-label columns, including IDs and names."""
    non_label_cols = [name for name in layout.cells if name not in layout.labels]
    return df.withColumns({name: replace_na_with_zero(name) for name in non_label_cols})


def encode(df: DataFrame, layout: Layout) -> DataFrame:
    """Encode the labels and replace ``NA``. All values remain strings and no rows are dropped."""
    return replace_na(encode_labels(df, layout), layout)


def pack_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack ``columns`` into one delimited string, which is cheaper to shuffle and sort.

    Spark uses 16 bytes per row for even the shortest string, and most values are one or two digits.
    Rows that would not round-trip, because a value contains the separator or invalid UTF-8, fall
    back to an array.
    """
    line = col("_line")
    is_splittable = col("_splits")
    values = [coalesce(name, lit("")) for name in columns]
    no_extra_separator = substring_index(line, CELL_SEPARATOR, len(columns)) == line
    return (
        df.withColumn("_line", concat_ws(CELL_SEPARATOR, *values))
        .withColumn("_splits", no_extra_separator & is_valid_utf8(line))
        .withColumns(
            {
                "_line": when(is_splittable, line),
                "_cells": when(~is_splittable, array(*columns)),
            }
        )
        .drop("_splits", *columns)
    )


def unpack_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse ``pack_cells``. Nulls may become empty strings, which ``replace_na`` converts back to null."""
    split_df = df.withColumn(
        "_cells", coalesce("_cells", split("_line", CELL_SEPARATOR))
    )
    unpacked_cols = {name: get("_cells", index) for index, name in enumerate(columns)}
    return split_df.withColumns(unpacked_cols).drop("_line", "_cells")


def select_with_optimiser_barrier(
    df: DataFrame, columns: Sequence[str] = ("*",), where: Column | None = None
) -> DataFrame:
    """Select and filter ``df`` while preventing Catalyst from inlining its expressions downstream.

    Catalyst otherwise copies an expression into every filter on it, infers a constraint from the
    filter for each combination of aliases, and fuses all steps into one generated method that is
    too large to JIT-compile. For leads, the last alone makes a scan six times slower. The barrier
    also blocks predicate pushdown, so filter by ID or side before parsing.
    """
    row_array = array(struct(*columns))
    return df.select(inline(row_array if where is None else when(where, row_array)))


def to_features(
    df: DataFrame, layout: Layout, keep: Sequence[str] = ("row_seq",)
) -> DataFrame:
    """Return the ``keep`` columns, customer ID and features of each valid row.

    A row is valid if it has no malformed or non-finite numbers. Missing numbers and unknown labels
    are replaced with 0, and no values are scaled or clipped.
    """
    label_cols = [
        encode_label_as_feature(name, layout.dictionary).alias(name)
        for name in layout.labels
    ]
    encoded = select_with_optimiser_barrier(
        df.select(*keep, customer_id(), *label_cols, *layout.numbers)
    )
    numeric_cols = {name: to_number(name) for name in layout.numbers}
    parsed = encoded.withColumns(
        numeric_cols | {"_decimal": all_decimal(layout.numbers)}
    )
    is_valid = col("_decimal") & all_finite(layout.numbers)
    return select_with_optimiser_barrier(
        parsed, [*keep, "customer_id", *layout.features], is_valid
    )


def decode(df: DataFrame, layout: Layout) -> DataFrame:
    """Decode each label feature using that column's code mapping. Unknown codes become null."""
    return df.withColumns(
        {name: decode_label(name, layout.codes[name]) for name in layout.labels}
    )


def to_items(
    sales: DataFrame, layout: Layout = SALES, keep: Sequence[str] = ("row_seq",)
) -> DataFrame:
    """Convert valid sales to *items*: the decoded model and colour, followed by the numeric columns."""
    return decode(to_features(sales, layout, keep), layout)


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union the tables by name, prepending a column that identifies each row's source table."""
    tagged = [
        df.select(lit(source).alias(source_col), "*") for source, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged)
