"""Helpers for building small test tables and comparing results. All people, ids and orders are synthetic."""

from __future__ import annotations

import contextlib
import io
import os
import re
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from forecourt.layout import LEADS, SALES
from forecourt.plans.sql import with_shared_ctes
from forecourt.sources.folders import create_file

START = datetime(2025, 1, 6, tzinfo=UTC)
_TIME = pa.timestamp("us", "UTC")
_STDOUT_LOCK = threading.Lock()


def _rows_schema(
    string_columns: Sequence[str], *extra_fields: tuple[str, pa.DataType]
) -> pa.Schema:
    return pa.schema(
        [
            ("row_seq", pa.int64()),
            *[(name, pa.string()) for name in string_columns],
            *extra_fields,
        ]
    )


def _presets_schema(features: Sequence[str]) -> pa.Schema:
    return pa.schema(
        [("segment", pa.int64()), *[(name, pa.float64()) for name in features]]
    )


_UPLOADS_SCHEMA = pa.schema([("file_name", pa.string()), ("body", pa.string())])
SCHEMAS = {
    "past_leads": _rows_schema(LEADS.cells),
    "new_leads": _rows_schema(LEADS.cells, ("captured_at", _TIME)),
    "past_sales": _rows_schema(SALES.cells),
    "new_sales": _rows_schema(SALES.cells, ("booked_at", _TIME)),
    "outside_scores": pa.schema(
        [("customer_id", pa.string()), ("scorer", pa.string()), ("score", pa.float64())]
    ),
    "lead_uploads": _UPLOADS_SCHEMA,
    "sale_uploads": _UPLOADS_SCHEMA,
    "lead_presets": _presets_schema(LEADS.features),
    "sale_presets": _presets_schema(SALES.features),
}


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def hours_after_start(count: float) -> datetime:
    return START + timedelta(hours=count)


def lead(row_seq: int, customer_id: str | None, **overrides) -> dict:
    """Build a lead record from valid defaults and the given ``overrides``."""
    labels = {name: next(iter(codes)) for name, codes in LEADS.codes.items()}
    defaults = (
        dict.fromkeys(LEADS.numbers, "1")
        | labels
        | {"first_name": "Ada", "middle_name": "B"}
    )
    return defaults | {"row_seq": row_seq, "customer_id": customer_id} | overrides


def sale(row_seq: int, customer_id: str | None, **overrides) -> dict:
    """Build a sale record from valid defaults and the given ``overrides``."""
    defaults = {
        "sale_ref": f"SO-{row_seq}",
        "model": "sports",
        "colour": "red",
        "price": "20000",
    }
    return defaults | {"row_seq": row_seq, "customer_id": customer_id} | overrides


def preset(segment: int, features: Sequence[str], **overrides: float) -> dict:
    return {"segment": segment} | dict.fromkeys(features, 0.0) | overrides


# Leads fall into segments 0 to 2 by age, and sales into segments 0 to 3 by price.
PRESETS = {
    "lead_presets": [preset(n, LEADS.features, age=20.0 * (n + 1)) for n in range(3)],
    "sale_presets": [
        preset(n, SALES.features, price=10_000.0 * (n + 1)) for n in range(4)
    ],
}


def append_table_file(
    folder: Path | str, name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append ``rows`` to the table ``name`` as a new Parquet file."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(list(rows), SCHEMAS[name])
    )
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Readers skip names that start with an underscore, so they never see a partially written file.
    pq.write_table(table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(folder: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write all input tables. Omitted tables are empty, except presets, which default to ``PRESETS``."""
    for name in SCHEMAS:
        append_table_file(folder, name, tables.get(name, PRESETS.get(name, [])))
    return str(folder)


def read_table(folder: str, name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{name}.parquet")


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_fields = sorted(
        floats_last, key=lambda field: field.name not in ("price", "threshold")
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(_TIME)
            expected_col = expected_col.cast(_TIME)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def ranking_area(scores: Sequence[float], labels: Sequence[float]) -> float:
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores, is_positive = np.asarray(scores), np.asarray(labels) == 1
    negative_scores = np.sort(scores[~is_positive])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[is_positive], s)
        for s in ("left", "right")
    )
    return float((num_below + num_at_or_below).mean() / 2 / len(negative_scores))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``explain``. Uses a lock because all threads share stdout."""
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def shuffled_columns(plan: str) -> list[list[str]]:
    """Return the input columns of each shuffle in a formatted query plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [re.findall(r"(\w+)#\d+", columns) for columns in inputs]


def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def sq_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between ``points`` and ``other_points``."""
    return np.stack([((points - other) ** 2).sum(1) for other in other_points], axis=1)


def select(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query that may reference the shared CTEs and return the result."""
    return run_sql(folder, with_shared_ctes(query))


class SimulatedInterruption(Exception):
    """Raised to simulate a job interruption."""


class CommitFaultInjector:
    """Test double for the commit marker writer that interrupts jobs when they commit selected tables."""

    def __init__(self) -> None:
        self._commits_first: dict[str, bool] = {}

    def __call__(self, spark: SparkSession, marker_path: str, text: str) -> None:
        table_path = marker_path.rpartition("/_commits/")[0]
        if self._commits_first.get(table_path, True):
            create_file(spark, marker_path, text)
        if table_path in self._commits_first:
            raise SimulatedInterruption(f"stopped at {table_path}")

    @contextlib.contextmanager
    def at(self, table_path: str, committed: bool = False) -> Iterator[None]:
        """Require a write to ``table_path`` and interrupt it just before commit, or after if ``committed``."""
        self._commits_first[table_path] = committed
        with pytest.raises(
            (SimulatedInterruption, StreamingQueryException), match="stopped at"
        ):
            yield
        del self._commits_first[table_path]
