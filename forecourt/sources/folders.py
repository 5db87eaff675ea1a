"""File operations that Spark has no API for, with the file system resolved from each path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and host that Spark would use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def entry_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each entry in ``folder``, using the total size for subfolders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [
        (
            entry.getLen()
            if entry.isFile()
            else folder_size_bytes(spark, entry.getPath().toString())
        )
        for entry in fs.listStatus(hadoop_path)
    ]


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it when the block exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file at ``path``, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another job has written {path}")


def read_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@dataclass(frozen=True)
class ArrowFolder:
    """A folder that Python tasks access directly through Arrow instead of Hadoop."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> ArrowFolder:
        """Resolve ``path`` as Spark would, using the default file system if it has no scheme."""
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        uri = fs.makeQualified(hadoop_path).toUri()
        scheme = _ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
        return cls(f"{scheme}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}")

    def create(self, name: str) -> pa.NativeFile:
        """Open the file ``name`` for writing, creating the folder if needed."""
        fs, path = FileSystem.from_uri(self.uri)
        fs.create_dir(path)
        return fs.open_output_stream(f"{path}/{name}", compression=None)

    def empty_files(self) -> list[str]:
        """Return the names of zero-byte files, excluding those that Spark treats as hidden."""
        fs, path = FileSystem.from_uri(self.uri)
        names = (
            entry.base_name
            for entry in fs.get_file_info(FileSelector(path))
            if entry.size == 0
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def open(self, name: str) -> pa.NativeFile:
        """Open the file ``name`` for random access, memory-mapping it if it is local."""
        fs, path = FileSystem.from_uri(self.uri)
        if isinstance(fs, LocalFileSystem):
            return pa.memory_map(f"{path}/{name}")
        return fs.open_input_file(f"{path}/{name}")
