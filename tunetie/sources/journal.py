"""An append-only journal of small JSON entries, used as a commit log for stored results.

Entries are written atomically and are never modified or deleted. A job writes its data to a new
directory and then commits that path in an entry, so readers never see output from a failed attempt.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tunetie.sources.stages import exists, locate

type Note = dict[str, Any]


def write_journal_entry(spark: SparkSession, path: str, entry: Note) -> None:
    """Write `entry` as JSON to `path`, which must not already exist."""
    file_system, hadoop_path = locate(spark, path)
    _, temp_path = locate(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(json.dumps(entry).encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def read_journal_entry(spark: SparkSession, path: str) -> Note:
    """Read the JSON entry at `path`."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@dataclass(frozen=True)
class Journal:
    """A log of entries in `folder`, numbered consecutively from 0. Allows one writer at a time."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        """Count the entries using exponential search to avoid listing the directory."""
        bound = 1
        while self._holds(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1), True, bound // 2, key=lambda n: not self._holds(n)
        )

    def __getitem__(self, number: int) -> Note:
        if not self._holds(number):
            raise IndexError(number)
        return read_journal_entry(self.spark, self._path(number))

    def latest(self) -> Note | None:
        """Return the latest entry, or None if the journal is empty."""
        length = len(self)
        return self[length - 1] if length else None

    def append(self, entry: Note, number: int | None = None) -> None:
        """Append `entry`. If its sequence `number` is given, fail if another job has used it."""
        write_journal_entry(
            self.spark, self._path(len(self) if number is None else number), entry
        )

    def _holds(self, number: int) -> bool:
        return exists(self.spark, self._path(number))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"
