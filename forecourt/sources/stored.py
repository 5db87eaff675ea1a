"""Parquet tables that jobs can replace, append to and upsert into safely."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forecourt.operators.ordered import latest_per_key
from forecourt.operators.skew import broadcast_if_small, null_safe_join_condition
from forecourt.session import cached, create_small_dataframe
from forecourt.sources.commits import CommitLog

MIN_FOLDED = 8


class StoredTable:
    """A Parquet table at ``path``, backed by a commit log.

    A table with a ``key`` supports upserts; one without supports appends. The key and schema are
    stored in the commit metadata, so readers need only the path. Writes can record a streaming
    ``batch`` ID to detect replayed batches. If ``schema`` is given, a table that has never been
    written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.commits = CommitLog(spark, path)
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def key(self) -> list[str]:
        return self._key or self.commits.latest().notes.get("key", [])

    def exists(self) -> bool:
        return self.commits.count() > 0

    def holds(self, batch: int) -> bool:
        """Return whether this batch or a later one was committed. Micro-batches arrive in order."""
        last_batch_id = self.commits.latest().notes.get("batch")
        return last_batch_id is not None and batch <= last_batch_id

    def is_from(self, origin: str) -> bool:
        """Return whether the latest commit was written by ``replace`` with this ``origin``."""
        return self.commits.latest().notes.get("origin") == origin

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._combined(self._parts())

    def rows_for(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``.

        A small key set is broadcast, so unmatched rows are not shuffled.
        """
        key = self.key
        keys_df = broadcast_if_small(rows.select(*key).distinct())
        matched = [
            part.join(
                keys_df, null_safe_join_condition(part, keys_df, key), "left_semi"
            )
            for part in self._parts()
        ]
        return self._combined(matched)

    def replace(
        self, rows: DataFrame, batch: int | None = None, origin: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        self._write(rows, {}, batch, origin)
        return self.read()

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        self._add(rows, batch)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Insert ``rows``, replacing stored rows with the same key. ``rows`` must be unique by key."""
        if not self.key:
            raise ValueError("a table without a key takes appends, not upserts")
        self._add(rows, batch)

    def accumulate(
        self, rows: DataFrame, agg_exprs: Sequence[Column], batch: int | None = None
    ) -> None:
        """Aggregate ``rows`` with matching stored rows by key using ``agg_exprs``, and upsert the result."""
        with cached(rows.groupBy(*self.key).agg(*agg_exprs)) as incoming:
            combined = (
                incoming.unionByName(self.rows_for(incoming))
                if self.exists()
                else incoming
            )
            self.upsert(combined.groupBy(*self.key).agg(*agg_exprs), batch)

    def _parts(self) -> list[DataFrame]:
        commit = self.commits.latest()
        if commit.folders:
            schema = StructType.fromJson(commit.notes["schema"])
            paths = [f"{self.commits.path}/{name}" for name in commit.folders]
            return [self.spark.read.schema(schema).parquet(path) for path in paths]
        if self._schema is None:
            raise FileNotFoundError(
                f"no table has been stored under {self.commits.path}"
            )
        return [create_small_dataframe(self.spark, [], self._schema)]

    def _combined(self, parts: Sequence[DataFrame]) -> DataFrame:
        """Union consecutive parts. For a keyed table, take each key's row from its latest part."""
        base, *deltas = parts
        if not deltas or not (key := self.key):
            return reduce(DataFrame.union, parts)
        upserts = [
            part.withColumn("_part", lit(index)) for index, part in enumerate(deltas)
        ]
        latest = latest_per_key(reduce(DataFrame.union, upserts), key, "_part").drop(
            "_part"
        )
        return base.join(
            latest, null_safe_join_condition(base, latest, key), "left_anti"
        ).unionByName(latest)

    def _write(
        self,
        rows: DataFrame,
        keep: Mapping[str, int],
        batch: int | None,
        origin: str | None = None,
    ) -> None:
        batch = self.commits.latest().notes.get("batch") if batch is None else batch
        metadata = {
            "key": self._key,
            "schema": rows.schema.jsonValue(),
            "batch": batch,
            "origin": origin,
        }
        with self.commits.begin(keep, **metadata) as folder:
            rows.write.partitionBy(*self._partition_by).parquet(folder)

    def _add(self, rows: DataFrame, batch: int | None) -> None:
        """Write ``rows`` as a new part, then compact the most recent parts if needed.

        A trailing run of ``MIN_FOLDED`` or more parts is compacted when its oldest part is no larger
        than the rest combined. This keeps the part count low and limits write amplification: a row
        is rewritten only when its part at least doubles in size.
        """
        self._key = self.key
        self._write(rows, self.commits.latest().folders, batch)
        folder_sizes = list(self.commits.latest().folders.items())
        for start in range(len(folder_sizes) - MIN_FOLDED + 1):
            if folder_sizes[start][1] <= sum(
                size for _, size in folder_sizes[start + 1 :]
            ):
                compacted = self._combined(self._parts()[start:]).hint(
                    "rebalance", *self._partition_by
                )
                self._write(compacted, dict(folder_sizes[:start]), batch)
                break


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the new snapshot."""
    return StoredTable(rows.sparkSession, path).replace(rows)
