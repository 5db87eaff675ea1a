"""Ingest leads and sales into stored tables and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.functions.cells import all_numeric_or_missing
from forecourt.layout import LEADS, SALE_HEADERS, Layout, sale_layout_of
from forecourt.operators.encoding import encode, union_with_source, to_features
from forecourt.operators.quality import bad_cells
from forecourt.session import run_concurrently
from forecourt.sources import uploads
from forecourt.sources.csv_files import (
    case_sensitive_headers,
    files_digest,
    folders_of_small_files,
    is_file_read_error,
    read_lead_csv,
    read_sale_csv,
)
from forecourt.sources.folders import is_folder
from forecourt.sources.quarantine import ValidatedTable, write_partitioned_by_validity
from forecourt.sources.stored import StoredTable, store


def _resolve_csv_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the CSV folder ``<name>`` if it exists, otherwise of the file ``<name>.csv``."""
    path = f"{folder}/{name}"
    return path if is_folder(spark, path) else f"{path}.csv"


def load_leads(
    spark: SparkSession, folder: str, output: str, line_breaks: bool = True
) -> DataFrame:
    """Load the CSV inputs ``past_leads`` and ``new_leads`` into one encoded table, ``leads``.

    Files too small to need splitting are read whole in a single pass. If that read fails, nothing has
    been written, and the load is retried with the reader that pre-scans the files for line breaks.
    """
    paths = {
        name: _resolve_csv_path(spark, folder, name)
        for name in ("past_leads", "new_leads")
    }

    def load(unsplit_paths: Collection[str] = ()) -> DataFrame:
        dfs = {
            name: read_lead_csv(spark, path, line_breaks, path in unsplit_paths)
            for name, path in paths.items()
        }
        with case_sensitive_headers(spark):
            return store(encode(union_with_source(dfs), LEADS), f"{output}/leads")

    if line_breaks and (
        small_file_folders := folders_of_small_files(spark, paths.values())
    ):
        try:
            return load(unsplit_paths=small_file_folders)
        except (Py4JJavaError, PySparkException) as error:
            if not is_file_read_error(error):
                raise
    return load()


def load_sales(
    spark: SparkSession, folder: str, output: str, line_breaks: bool = True
) -> DataFrame:
    """Load the CSV input ``past_sales`` into the encoded table ``sales``."""
    sales = read_sale_csv(
        spark, _resolve_csv_path(spark, folder, "past_sales"), line_breaks
    )
    with case_sensitive_headers(spark):
        return store(encode(sales, sale_layout_of(sales.columns)), f"{output}/sales")


@dataclass(frozen=True)
class IngestedInput:
    """An ingested CSV input, with its valid and rejected ``rows`` and its source file digest, ``origin``."""

    rows: DataFrame
    layout: Layout
    origin: str

    def features(self, path: str) -> DataFrame:
        """Return the valid rows as numeric features, cached under ``path`` until the source files change."""
        table = StoredTable(self.rows.sparkSession, path)
        if table.is_from(self.origin):
            return table.read()
        return table.replace(to_features(self.rows, self.layout), origin=self.origin)


def ingest(
    spark: SparkSession, folder: str, output: str, line_breaks: bool = True
) -> list[IngestedInput]:
    """Parse ``past_leads``, ``past_sales`` and ``new_leads`` into ``inputs/<name>``.

    Rows with invalid numbers are quarantined. Inputs unchanged since a previous run are not read again.
    """

    def load(
        name: str,
        read_csv: Callable[..., DataFrame],
        get_layout: Callable[[list[str]], Layout],
    ) -> IngestedInput:
        source_path = _resolve_csv_path(spark, folder, name)
        table_path = f"{output}/inputs/{name}"
        table = StoredTable(spark, table_path)
        digest = files_digest(spark, source_path)
        if table.is_from(digest):
            df = ValidatedTable(table.read()).all
        else:
            parsed = read_csv(spark, source_path, line_breaks)
            df = write_partitioned_by_validity(
                parsed,
                all_numeric_or_missing(get_layout(parsed.columns).numbers),
                table_path,
                digest,
            ).all
        return IngestedInput(df, get_layout(df.columns), digest)

    with case_sensitive_headers(spark):
        return run_concurrently(
            spark,
            partial(load, "past_leads", read_lead_csv, lambda _: LEADS),
            partial(load, "past_sales", read_sale_csv, sale_layout_of),
            partial(load, "new_leads", read_lead_csv, lambda _: LEADS),
        )


def _store_and_filter_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write ``parse_upload_lines`` output partitioned by validity, and return the valid lines.

    Only rejected lines keep their raw text.
    """
    is_valid = col("reason").isNull()
    return write_partitioned_by_validity(
        lines.withColumn("line", when(~is_valid, col("line"))), is_valid, path
    ).valid


def import_lead_uploads(files: DataFrame, output: str) -> DataFrame:
    """Write the lines of dealer lead files to ``lead_lines``, and return the valid ones."""
    lines = uploads.with_lead_cells(
        uploads.parse_upload_lines(files, uploads.is_lead_header)
    )
    valid_lines = _store_and_filter_lines(lines, f"{output}/lead_lines")
    return valid_lines.select("file_name", "line_no", *LEADS.cells)


def import_sale_uploads(files: DataFrame, output: str) -> DataFrame:
    """Write the lines of dealer sale files to ``sale_lines``, and return the valid ones."""
    lines = uploads.with_sale_cells(
        uploads.parse_upload_lines(files, uploads.is_sale_header)
    )
    valid_lines = _store_and_filter_lines(lines, f"{output}/sale_lines")
    return valid_lines.select(
        "file_name",
        "line_no",
        "measure_no",
        *SALE_HEADERS,
        "measure_name",
        "measure_value",
    )


def quarantine_invalid_numbers(
    tables: Mapping[str, tuple[DataFrame, Layout]], output: str
) -> DataFrame:
    """Write each table partitioned by validity, and return the cells that failed numeric validation."""

    def validate_table(name: str) -> DataFrame:
        df, layout = tables[name]
        result = write_partitioned_by_validity(
            df, all_numeric_or_missing(layout.numbers), f"{output}/{name}"
        )
        stored_count = result.all.count()
        expected_count = df.count()
        if stored_count != expected_count:
            raise RuntimeError(
                f"{name} has {expected_count} rows, but {stored_count} are valid or rejected"
            )
        return bad_cells(result.rejected, layout)

    spark = next(iter(tables.values()))[0].sparkSession
    invalid_cells = run_concurrently(
        spark, *[partial(validate_table, name) for name in tables]
    )
    return union_with_source(dict(zip(tables, invalid_cells))).distinct()
