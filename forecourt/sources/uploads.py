"""Parse and validate raw dealer CSV uploads, given as rows of ``file_name`` and ``body``.

Each file is validated against its own header, and malformed lines are flagged with a ``reason``
instead of failing the job. Nothing here shuffles, so it works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from forecourt.functions.csv_text import (
    extract_field,
    split_fields,
    split_lines,
    strip_byte_order_mark,
)
from forecourt.layout import CUSTOMER_HEADER, LEADS, SALE_HEADERS
from forecourt.operators.encoding import select_with_optimiser_barrier
from forecourt.session import create_small_dataframe
from forecourt.sources.folders import ArrowFolder
from forecourt.sources.tables import MAX_BYTES_PER_BATCH

HeaderRule = Callable[[Column], Column]


def is_lead_header(fields: Column) -> Column:
    return fields == lit(list(LEADS.headers.values()))


def is_sale_header(fields: Column) -> Column:
    return (get(fields, 0) == CUSTOMER_HEADER) & (
        array_size(fields) >= len(SALE_HEADERS)
    )


def watch_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``file_name`` and ``body`` for the non-empty files in ``folder`` (see ``empty_uploads``)."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .load(folder)
    )
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "string(content) AS body"
    )


def empty_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and ``body`` for zero-byte files in ``folder``, which Spark's readers skip."""
    file_names = ArrowFolder.at(spark, folder).empty_files()
    return create_small_dataframe(
        spark, [(name, "") for name in file_names], "file_name string, body string"
    )


def _parse_files(uploads: DataFrame, is_valid_header: HeaderRule) -> DataFrame:
    """Parse each file into its ``lines``, header line number, header fields and ``status``."""
    lines = split_lines(strip_byte_order_mark(col("body")))
    first_line = col("first_line")
    status = (
        when(first_line.isNull(), "empty")
        .when(is_valid_header(col("header")), "ok")
        .otherwise("bad_header")
    )
    return select_with_optimiser_barrier(
        uploads.select("file_name", lines.alias("lines"))
        .withColumn("first_line", get(array_remove("lines", ""), 0))
        .withColumns(
            {
                "header": split_fields(first_line),
                "header_no": array_position("lines", first_line),
            }
        )
        .withColumn("status", status)
    )


def parse_upload_lines(uploads: DataFrame, is_valid_header: HeaderRule) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``line``, ``header``, ``fields`` and ``reason`` for each line.

    ``reason`` is null for a valid line, ``broken_quotes`` or ``wrong_width`` for a malformed line,
    and ``bad_header`` for every line of a rejected file. An empty file produces one row with the
    reason ``empty``.
    """
    lines = (
        _parse_files(uploads, is_valid_header)
        .select(
            "file_name",
            "status",
            "header",
            "header_no",
            posexplode("lines").alias("at", "line"),
        )
        .withColumn("line_no", col("at").cast("bigint") + 1)
        .filter(
            "CASE status WHEN 'ok' THEN line <> '' AND line_no > header_no"
            " WHEN 'empty' THEN line_no = 1 ELSE line <> '' END"
        )
        .select("file_name", "line_no", "line", "status", "header")
        .withColumn("fields", split_fields(col("line")))
    )
    reason = (
        when(col("status") != "ok", col("status"))
        .when(col("fields").isNull(), "broken_quotes")
        .when(array_size("fields") != array_size("header"), "wrong_width")
    )
    return (
        select_with_optimiser_barrier(lines).withColumn("reason", reason).drop("status")
    )


def with_lead_cells(lines: DataFrame) -> DataFrame:
    """Expand ``fields`` from ``parse_upload_lines`` into the 21 lead columns, keeping the raw values."""
    columns = {
        name: extract_field("fields", index) for index, name in enumerate(LEADS.cells)
    }
    return lines.withColumns(columns).drop("header", "fields")


def with_sale_cells(lines: DataFrame) -> DataFrame:
    """Unpivot ``fields`` from ``parse_upload_lines`` into four fixed columns and one measure per row.

    Numeric columns vary between files, so each line produces one row per measure, numbered from 1.
    A rejected line, or one with no measures, produces a single row with ``measure_no`` 0.
    """
    num_fixed = len(SALE_HEADERS)
    count_expr = f"array_size(fields) - {num_fixed}"
    measure_numbers = expr(
        f"IF(reason IS NULL AND {count_expr} > 0, sequence(1, {count_expr}), array(0))"
    )
    index_expr = f"nullif(measure_no, 0) + {num_fixed - 1}"
    columns = {
        name: extract_field("fields", index) for index, name in enumerate(SALE_HEADERS)
    }
    columns |= {
        "measure_name": extract_field("header", index_expr),
        "measure_value": extract_field("fields", index_expr),
    }
    return (
        lines.withColumn("measure_no", explode(measure_numbers))
        .withColumns(columns)
        .drop("header", "fields")
    )


def audit_uploads(uploads: DataFrame, is_valid_header: HeaderRule) -> DataFrame:
    """Return each file's status and its total, valid and rejected data line counts."""
    num_columns = array_size("header")
    well_formed_lines = F.filter(
        "lines", lambda line: array_size(split_fields(line)) == num_columns
    )
    data_line_count = greatest(array_size(array_remove("lines", "")) - 1, lit(0))
    valid_line_count = when(
        col("status") == "ok", array_size(well_formed_lines) - 1
    ).otherwise(0)
    line_counts = _parse_files(uploads, is_valid_header).select(
        "file_name",
        "status",
        data_line_count.cast("bigint").alias("data_lines"),
        valid_line_count.cast("bigint").alias("kept_lines"),
    )
    return line_counts.withColumn("lost_lines", col("data_lines") - col("kept_lines"))
