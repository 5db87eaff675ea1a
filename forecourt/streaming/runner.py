"""Run streaming queries with exactly-once semantics across restarts.

Spark replays the micro-batch that was in progress when a query stopped. Every table records its last
committed batch ID, so a replay completes the missing writes without repeating any. No stream sets a
watermark, because leads and sales must be processed no matter how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.session import setting
from forecourt.sources.stored import StoredTable

BatchStep = Callable[[DataFrame, int], object]

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a callable that reads its current output table."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.result()


def start(
    stream: DataFrame,
    table: StoredTable,
    process_batch: BatchStep,
    every: str | None = None,
    transform_result: Callable[[DataFrame], DataFrame] | None = None,
) -> RunningStream:
    """Start a query that runs ``process_batch`` on each micro-batch not yet committed to ``table``.

    ``process_batch`` must write to ``table`` last. The query processes all available data and stops,
    unless ``every`` sets a trigger interval such as ``"1 minute"``. Its result is the table, with
    ``transform_result`` applied if given.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # The batch is already committed, but it must still be consumed to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.commits.path}/_checkpoint")
        .foreachBatch(on_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # State has one row per customer or sale, so keep it off-heap in RocksDB unless the session overrides it.
    with setting(spark, _STATE_STORE, spark.conf.get(_STATE_STORE, _ROCKSDB)):
        query = writer.start()
    return RunningStream(
        query,
        lambda: transform_result(table.read()) if transform_result else table.read(),
    )


def append_idempotently(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append to a secondary table, unless an earlier attempt already committed this batch."""
    if not table.holds(batch_id):
        table.append(df, batch_id)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Rows are deduplicated locally before the shuffle, so a heavily duplicated row does not overload
    the single task that holds its state.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_locally, stream.schema).dropDuplicates()
