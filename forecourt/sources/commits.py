"""Atomic, versioned output folders for any file system that Spark can write to.

Each write goes to its own folder and is committed only once a small marker file references it. A job
that fails midway therefore leaves the previous version readable, and nothing is ever overwritten or
deleted. Markers are numbered consecutively and the latest one holds a full snapshot, so the log
directory is never listed. Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession

from forecourt.sources.folders import create_file, exists, read_file, folder_size_bytes


@dataclass(frozen=True)
class Commit:
    """A snapshot after a write: the active ``folders`` with their sizes, oldest first, and metadata in ``notes``."""

    folders: dict[str, int]
    notes: dict[str, Any]


class CommitLog:
    """A log of the committed writes under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._counted = 0

    def _marker(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"

    def count(self) -> int:
        """Count commits by exponential search from the cached count. Takes one probe if none are new."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._marker(number))

        step = 1
        while not is_missing(self._counted + step - 1):
            self._counted, step = self._counted + step, 2 * step
        self._counted += bisect_left(
            range(self._counted, self._counted + step - 1), True, key=is_missing
        )
        return self._counted

    def latest(self) -> Commit:
        """Return the latest commit, or an empty one if nothing has been committed."""
        if not (count := self.count()):
            return Commit({}, {})
        return Commit(**json.loads(read_file(self.spark, self._marker(count - 1))))

    def current(self) -> list[str]:
        """Return the paths of the active folders. All other version folders can be expired."""
        return [f"{self.path}/{name}" for name in self.latest().folders]

    @contextmanager
    def begin(
        self, keep: Mapping[str, int] | None = None, **metadata: Any
    ) -> Iterator[str]:
        """Yield a new folder path to write to. On success, commit it appended to the folders in ``keep``."""
        number = self.count()
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        commit = Commit(
            {
                **(keep or {}),
                name: folder_size_bytes(self.spark, f"{self.path}/{name}"),
            },
            metadata,
        )
        create_file(self.spark, self._marker(number), json.dumps(asdict(commit)))
