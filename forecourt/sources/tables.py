"""Batch and streaming readers for a folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forecourt.layout import LEADS
from forecourt.models.centres import Centres
from forecourt.operators.encoding import rename_numeric_columns
from forecourt.sources.folders import is_folder

MAX_BYTES_PER_BATCH = 64 << 30


class Tables:
    """Reader for the ``<name>.parquet`` tables in ``folder``, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def feed(self, name: str) -> DataFrame:
        """Read the table as a stream, including files added later."""
        reader = self.spark.readStream.schema(self.read(name).schema)
        path = f"{self.folder}/{name}.parquet"
        if not is_folder(self.spark, path):
            # The streaming file source accepts a single file only through a glob pattern.
            path = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)

    @cached_property
    def past_leads(self) -> DataFrame:
        return self.read("past_leads")

    @cached_property
    def new_leads(self) -> DataFrame:
        return self.read("new_leads")

    @cached_property
    def past_sales(self) -> DataFrame:
        return rename_numeric_columns(self.read("past_sales"))

    @cached_property
    def new_sales(self) -> DataFrame:
        return rename_numeric_columns(self.read("new_sales"))

    @cached_property
    def outside_scores(self) -> DataFrame:
        return self.read("outside_scores")

    @cached_property
    def lead_uploads(self) -> DataFrame:
        return self.read("lead_uploads")

    @cached_property
    def sale_uploads(self) -> DataFrame:
        return self.read("sale_uploads")

    @cached_property
    def lead_presets(self) -> Centres:
        return Centres.from_table(self.read("lead_presets"), LEADS)

    @cached_property
    def sale_presets(self) -> Centres:
        return Centres.from_sale_table(self.read("sale_presets"))
