"""Spark session configuration, the shared checkpoint directory and session utilities."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.folders import ArrowFolder, qualify_path, scratch_folder

MAX_CONCURRENT_STEPS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, which codegen can produce with dozens of segments.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column operation dominates planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For each overridden setting, its original value followed by the active overrides.
_SETTINGS = defaultdict(list)
_SETTINGS_LOCK = threading.Lock()
_SHIPPING_LOCK = threading.Lock()
_SHIPPED_TO = weakref.WeakSet()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("forecourt")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="forecourt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the checkpoint directory."""
    return output or f"{get_checkpoint_dir(spark)}/forecourt-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_and_sum(rows: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result together with the sum of ``amount``."""
    rows = materialise(rows)
    return rows, rows.agg(F.sum(amount)).first()[0] or 0


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in the checkpoint directory for the duration of the block.

    A checkpoint is read row by row without column pruning, so prefer this for wide, frequently scanned data.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, get_checkpoint_dir(spark)) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it even if it is not installed."""
    with _SHIPPING_LOCK:
        if spark.sparkContext in _SHIPPED_TO:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for name, code in _iter_module_sources(
                resources.files(__package__), __package__
            ):
                zip_file.writestr(name, code)
        folder, name = (
            get_checkpoint_dir(spark),
            f"{__package__}-{uuid.uuid4().hex}.zip",
        )
        with ArrowFolder.at(spark, folder).create(name) as stream:
            stream.write(archive.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, f"{folder}/{name}"))
        _SHIPPED_TO.add(spark.sparkContext)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return ``rows`` for a single action, after which Spark immediately deletes the shuffle files."""
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return rows.select("*")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a SQL setting for the duration of the block.

    Overrides from different threads may overlap. The original value is restored when the last one exits.
    """
    with _SETTINGS_LOCK:
        values = _SETTINGS[spark, key]
        values.extend([value] if values else [spark.conf.get(key, None), value])
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            del values[len(values) - 1 - values[::-1].index(value)]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _SETTINGS[spark, key]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so their short stages can use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small collection of ``rows``, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
