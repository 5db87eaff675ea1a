"""Read and write lead and sale tables as CSV files with a header row.

Every cell is read as a string and survives a round trip unchanged. A file may start with a ``row_seq``
column; otherwise, rows are numbered by file path and then by position within the file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    dense_rank,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from forecourt.functions.csv_text import BYTE_ORDER_MARK
from forecourt.layout import (
    CUSTOMER_HEADER,
    LEADS,
    SALE_HEADERS,
    Layout,
    normalise_numeric_headers,
)
from forecourt.operators.skew import lookup_join
from forecourt.session import materialise, setting
from forecourt.sources.folders import entry_sizes, is_folder

ROWS_PER_FILE = 1_000_000
# Matches the default of spark.sql.files.maxPartitionBytes.
MAX_WHOLE_FILE_BYTES = 128 << 20
_ROW_NUMBER_BITS = 38
_LINE_END_OR_BOM_ERROR = (
    "a cell has a line end or byte-order mark that may not belong to it"
)

# Matches a line whose quotes all enclose whole cells, so it cannot end inside a quoted cell.
_BALANCED_QUOTES_PATTERN = r'^(?:[^"]*+(?<![^,])(?:"[^"]*+")++(?![^,]))*+[^"]*+\z'

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would then be stripped from quoted cells.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class HeaderError(ValueError):
    """Raised when a CSV file does not start with the expected header."""


def write_csv(
    df: DataFrame,
    path: str,
    layout: Layout | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``df`` to the new folder ``path``, using ``row_seq`` and the headers of ``layout`` if given."""
    if layout is not None:
        df = df.select("row_seq", *layout.cells).toDF(
            "row_seq", *layout.headers.values()
        )
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def case_sensitive_headers(spark: SparkSession) -> AbstractContextManager[None]:
    """Make CSV header validation case-sensitive for the duration of the block."""
    return setting(spark, "spark.sql.caseSensitive", "true")


def folders_of_small_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the folders in ``paths`` where no file exceeds the per-task limit or the average bytes per core."""
    sizes_by_path = {
        path: entry_sizes(spark, path) for path in paths if is_folder(spark, path)
    }
    bytes_per_core = (
        sum(map(sum, sizes_by_path.values())) / spark.sparkContext.defaultParallelism
    )
    return [
        path
        for path, sizes in sizes_by_path.items()
        if max(sizes, default=0) <= min(bytes_per_core, MAX_WHOLE_FILE_BYTES)
    ]


def is_file_read_error(error: Exception) -> bool:
    """Return whether ``error`` was caused by an unreadable input file."""
    return "FAILED_READ_FILE" in str(error) or _LINE_END_OR_BOM_ERROR in str(error)


def read_lead_csv(
    spark: SparkSession, path: str, line_breaks: bool = True, whole_files: bool = False
) -> DataFrame:
    """Read ``row_seq`` and the 21 data columns from the lead files under ``path``.

    Large files are split across tasks, unless an initial scan finds a multiline cell in them.
    Disable ``line_breaks`` to skip that scan if no cell contains a line break.

    With ``whole_files``, no file is split and the scan is skipped. Files with mixed line endings,
    whitespace-only lines or a bare CR or LF in a cell may be rejected and must then be read without it.
    """
    header = _read_first_header(spark, path)
    if _cell_headers(header) != list(LEADS.headers.values()):
        raise HeaderError(f"{path} does not have the lead header: {header}")
    return _read_with_header_check(
        spark, path, header, LEADS.cells, line_breaks, whole_files
    )


def read_sale_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read ``row_seq`` and the data columns from the sale files under ``path``.

    The first four columns are id, order, model and colour, with the last three matched by position.
    Any additional columns are numeric and are named after their headers.
    """
    header = _read_first_header(spark, path)
    cells = _cell_headers(header)
    if len(cells) < len(SALE_HEADERS) or cells[0] != CUSTOMER_HEADER:
        raise HeaderError(f"{path} does not have a sale header: {header}")
    return _read_with_header_check(
        spark,
        path,
        header,
        [*SALE_HEADERS, *normalise_numeric_headers(cells[len(SALE_HEADERS) :])],
        line_breaks,
    )


def files_digest(spark: SparkSession, path: str) -> str:
    """Hash the file metadata under ``path`` to detect added, removed or rewritten files without reading them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def _read_first_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def _cell_headers(header: list[str]) -> list[str]:
    return header[1:] if header[:1] == ["row_seq"] else header


def _read_with_header_check(
    spark: SparkSession,
    path: str,
    header: list[str],
    cells: Sequence[str],
    line_breaks: bool,
    whole_files: bool = False,
) -> DataFrame:
    """Read CSV files. Each task validates its file's header against ``header`` and fails on malformed rows."""
    schema = StructType(
        [StructField(h, LongType() if h == "row_seq" else StringType()) for h in header]
    )
    has_row_seq = header[0] == "row_seq"
    file_path = col("_metadata.file_path")

    def scan(file_filter: Column, multi_line: bool) -> DataFrame:
        reader = spark.read.options(
            **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", multiLine=multi_line
        )
        df = reader.schema(schema).csv(path).filter(file_filter)
        if has_row_seq:
            return df.toDF("row_seq", *cells)
        position_cols = (
            file_path,
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        return df.select(*position_cols, "*").toDF(
            "_file", "_split", "_position", *cells
        )

    if whole_files:
        df = _validate_line_ends_and_bom(scan(lit(True), True), cells)
    else:
        multiline_files = _files_with_open_lines(spark, path) if line_breaks else []
        df = scan(~file_path.isin(multiline_files), False)
        if multiline_files:
            df = df.union(scan(file_path.isin(multiline_files), True))
    return df if has_row_seq else _with_row_seq(df).select("row_seq", *cells)


def _validate_line_ends_and_bom(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Read whole, a file has one kind of line end and one byte-order mark. Others would end up in cells.

    Inside a row, only CRLF is sure to have been quoted, since it would have ended the row in any file.
    """
    first_col, *middle_cols, last_col = cells
    invalid_boundary = concat_ws("", first_col, last_col).rlike(
        f"[\r\n{BYTE_ORDER_MARK}]"
    )
    middle_text = concat_ws(",", *middle_cols)
    invalid_middle = (
        middle_text.contains("\r") | middle_text.contains("\n")
    ) & ~middle_text.contains("\r\n")
    # In a filter or an earlier column, Catalyst would duplicate this check for each combination of column aliases.
    return df.withColumn(
        last_col,
        when(
            invalid_boundary | invalid_middle, raise_error(_LINE_END_OR_BOM_ERROR)
        ).otherwise(col(last_col)),
    )


def _files_with_open_lines(spark: SparkSession, path: str) -> list[str]:
    line = col("value")
    unbalanced_lines = spark.read.text(path).filter(
        line.contains('"') & ~line.rlike(_BALANCED_QUOTES_PATTERN)
    )
    return [
        file_path
        for (file_path,) in unbalanced_lines.select("_metadata.file_path")
        .distinct()
        .collect()
    ]


def _with_row_seq(df: DataFrame) -> DataFrame:
    """Add ``row_seq``, with the file's rank in the high bits and the row's index in the file in the low bits.

    The result does not depend on how files are split. The windows process only one row per split, so
    their input is bounded by the number of files plus read tasks.
    """
    with case_sensitive_headers(df.sparkSession):
        df = materialise(df)
    split_aggs = count("*").alias("_rows"), F.min("_position").alias("_first")
    splits = df.groupBy("_file", "_split").agg(*split_aggs)
    file_rank = dense_rank().over(Window.orderBy("_file")).cast("bigint")
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy("_file").orderBy("_split")
    ) - col("_rows")
    offset = shiftleft(file_rank, _ROW_NUMBER_BITS) + preceding_rows - col("_first")
    split_offsets = splits.select("_file", "_split", offset.alias("_shift"))
    joined_df = lookup_join(
        df, split_offsets, ["_file", "_split"], "left", spread="_position"
    )
    return joined_df.withColumn("row_seq", col("_shift") + col("_position"))
