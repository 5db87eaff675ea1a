"""Quarantine invalid rows unchanged so that data owners can fix them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from forecourt.functions.cells import all_numeric_or_missing
from forecourt.layout import Layout
from forecourt.sources.stored import StoredTable, store


def filter_rows_with_bad_numbers(rows: DataFrame, layout: Layout) -> DataFrame:
    return rows.filter(~all_numeric_or_missing(layout.numbers))


def quarantine(rows: DataFrame, layout: Layout, path: str) -> DataFrame:
    """Store the rows with invalid numeric values as the table at ``path``."""
    return store(filter_rows_with_bad_numbers(rows, layout), path)


@dataclass(frozen=True)
class ValidatedTable:
    """A stored table partitioned into valid and rejected rows."""

    stored: DataFrame

    @property
    def all(self) -> DataFrame:
        return self.stored.drop("verdict")

    @property
    def valid(self) -> DataFrame:
        return self.stored.filter("verdict = 'valid'").drop("verdict")

    @property
    def rejected(self) -> DataFrame:
        return self.stored.filter("verdict = 'rejected'").drop("verdict")


def write_partitioned_by_validity(
    rows: DataFrame, is_valid: Column, path: str, origin: str | None = None
) -> ValidatedTable:
    """Write ``rows`` in one pass to the ``verdict=valid`` and ``verdict=rejected`` partitions."""
    validated_df = rows.withColumn(
        "verdict", when(is_valid, "valid").otherwise("rejected")
    )
    table = StoredTable(rows.sparkSession, path, partition_by=["verdict"])
    return ValidatedTable(table.replace(validated_df, origin=origin))
