"""Run NumPy kernels over DataFrames in size-bounded chunks of text."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions.sql_text import quoted
from forecourt.llm.arrays import iter_chunk_slices, mark_run_starts
from forecourt.session import materialise, ship_package, with_shuffle_cleanup

CHUNK_BYTES = 1 << 20
MAX_BROADCAST_IDS = 2_000_000

# Takes one Arrow array per input and returns one array per output column.
Kernel = Callable[..., Sequence]


def column(name: str) -> Column:
    """Reference a column by its exact name, quoting any special characters."""
    return col(quoted(name))


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid.uuid4().hex}"


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        column(id_col).cast("long").alias("doc_id"),
        column(text_col).cast("string").alias("text"),
    )


def iter_array_chunks(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole strings or lists, each totalling about ``limit`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return iter_chunk_slices(length_fn(values).fill_null(0).to_numpy() + 1, limit)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts. Intended for tasks where each row is a large unit of work, such as a file."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield batch.slice(row_idx, 1).to_pylist()[0]


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same integer ``key``. Callers must bound group size."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in itertools.pairwise(
                [*np.flatnonzero(mark_run_starts(keys)), len(keys)]
            ):
                yield keys[start], batch[start:end]

    for _, group in itertools.groupby(iter_keyed_slices(), lambda pair: pair[0]):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _iter_with_memory_release(results: Iterable) -> Iterator:
    """Yield a task's results, releasing unused memory to the OS before and after.

    Python workers are reused, and the Arrow and NumPy allocators would each retain their peak memory
    indefinitely. Sharing the system allocator lets each library reuse memory freed by the other.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    yield from results
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition. It must yield batches as column sequences matching ``schema_ddl``."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_with_memory_release(
            _to_record_batch(columns, schema) for columns in partition_fn(batches)
        )

    return df.mapInArrow(process_partition, schema_ddl)


def append_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel_factory: Callable[[], Kernel],
    schema_ddl: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the ``schema_ddl`` columns that a kernel computes from ``inputs``, without a shuffle.

    Each task calls ``kernel_factory`` once, then runs the kernel on chunks sized by the first
    input. Only ``inputs`` are transferred from the JVM to Python.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            input_arrays = batch.flatten()
            for chunk in iter_array_chunks(input_arrays[0], chunk_size):
                yield _to_record_batch(
                    kernel(*[values[chunk] for values in input_arrays]), schema
                ).to_struct_array()

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_with_memory_release(apply_kernel(batches))

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    kernel_udf = arrow_udf(process_partition, return_type).asNondeterministic()
    temp_col = make_temp_column_name()
    input_struct = struct(
        *[input_col.alias(f"_{i}") for i, input_col in enumerate(inputs)]
    )
    output_cols = {name: col(temp_col)[name] for name in return_type.names}
    return (
        df.withColumn(temp_col, kernel_udf(input_struct))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared directory and clean up its shuffle files."""
    return materialise(with_shuffle_cleanup(df))


def filter_by_ids(df: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` with the single-column ``ids``, broadcasting ``ids`` if its row count is small."""
    ids = stored(ids.toDF("id"))
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    return df.join(ids, df[quoted(id_col)] == ids["id"], how)
