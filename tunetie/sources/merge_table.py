"""A table that supports upserts on plain Parquet, using merge-on-read.

Rewriting a large table for every small batch does not scale, so an upsert writes only its own rows
as a new *part*, and reads merge the rows for each key. When there are too many parts, the newest
and smallest are compacted. Large parts are hash-bucketed by the lookup column, so a lookup scans
only the buckets that contain its keys.

A batch is committed once the journal has its entry, which lists all active parts. Replaying a batch
is therefore idempotent, partial writes are never visible, and the parts directory is never listed.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.operators.joins import bloom_prefilter_if_large, skew_join
from tunetie.operators.sizing import estimate_plan_bytes
from tunetie.sources.journal import Journal, Note
from tunetie.sources.stages import PARQUET_CODEC, exists

BUCKET_BYTES = 64 << 20


class _Part(NamedTuple):
    folder: str
    size: int
    buckets: int


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table at `path`, where `fold` reduces the rows for each key to one.

    `fold` must be order-independent, like min, sum or "latest version". Without a `fold`, the
    table is append-only. `lookup` is the key column used for bucketing and for bucket pruning
    on reads.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    lookup: str | None = None
    most_parts: int = 16

    def next_batch(self) -> int:
        """Return the latest committed batch ID plus one, or 0 for a new table."""
        return self._latest()["batch"] + 1

    def upsert(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert `rows` as `batch` (default: the next ID) and return that batch's stored rows.

        A batch that is already committed is left unchanged.
        """
        latest_entry = self._latest()
        journal = self._journal
        batch = latest_entry["batch"] + 1 if batch is None else batch
        if batch > latest_entry["batch"]:
            part = self._write(self._folded(rows), batch)
            parts = self._tidied(
                [*map(_Part._make, latest_entry["parts"]), part], batch
            )
            journal.append(
                entry := {"batch": batch, "rows": part.folder, "parts": parts}
            )
        else:
            entry = journal[bisect_left(journal, batch, key=itemgetter("batch"))]
        if entry["batch"] != batch:
            raise ValueError(
                f"{self.path}: batch {batch} cannot follow batch {latest_entry['batch']}"
            )
        return self._scan([entry["rows"]])

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to `keys`, a DataFrame of distinct keys."""
        parts = [*map(_Part._make, self._latest()["parts"])]
        df = self._scan(self._folders_for(parts, keys))
        columns = df.columns
        if keys is not None:
            df = skew_join(
                bloom_prefilter_if_large(df, keys, keys.columns),
                keys,
                keys.columns,
                "semi",
            )
        return (self._folded(df) if len(parts) > 1 else df).select(*columns)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/journal")

    def _latest(self) -> Note:
        return self._journal.latest() or {"batch": -1, "parts": []}

    def _folders_for(self, parts: Sequence[_Part], keys: DataFrame | None) -> list[str]:
        """Return the folders to scan for `keys`, pruning buckets where possible.

        Bucket counts are powers of two, so every part's bucket IDs can be derived from those of
        the part with the most buckets.
        """
        max_buckets = max((part.buckets for part in parts), default=1)
        if max_buckets == 1 or keys is None or self.lookup not in keys.columns:
            return [part.folder for part in parts]
        bucket_ids = [
            bucket
            for (bucket,) in keys.select(self._bucket(max_buckets)).distinct().collect()
        ]
        bucket_folders = {
            f"{part.folder}/bucket={n % part.buckets}"
            for part in parts
            for n in bucket_ids
        }
        existing = [
            folder
            for folder in bucket_folders
            if exists(self.spark, f"{self.path}/{folder}")
        ]
        return existing + [part.folder for part in parts if part.buckets == 1]

    def _tidied(self, parts: list[_Part], batch: int) -> list[_Part]:
        """Compact and bucket the newest parts as needed, and return the active parts.

        When there are more than `most_parts`, compaction starts at the oldest part that is no
        larger than all later parts combined, falling back to the last two parts.
        """
        start = len(parts) - 1
        if len(parts) > self.most_parts:
            sizes = [part.size for part in parts]
            start = next(
                (i for i in range(start) if sizes[i] <= sum(sizes[i + 1 :])), start - 1
            )
        unchanged = parts[:start]
        to_compact = parts[start:]
        total_bytes = sum(part.size for part in to_compact)
        num_buckets = (
            1 << (total_bytes // BUCKET_BYTES).bit_length() if self.lookup else 1
        )
        if len(to_compact) == num_buckets == 1:
            return parts
        df = self._scan([part.folder for part in to_compact])
        return [
            *unchanged,
            self._write(self._folded(df) if to_compact[1:] else df, batch, num_buckets),
        ]

    def _write(self, rows: DataFrame, batch: int, num_buckets: int = 1) -> _Part:
        folder = f"parts/{batch:012d}-{uuid.uuid4().hex}"
        writer = rows.write
        if num_buckets > 1:
            bucketed = rows.withColumn("bucket", self._bucket(num_buckets)).hint(
                "rebalance", "bucket"
            )
            writer = bucketed.sortWithinPartitions(
                "bucket", self.lookup
            ).write.partitionBy("bucket")
        writer.parquet(f"{self.path}/{folder}", compression=PARQUET_CODEC)
        return _Part(folder, estimate_plan_bytes(self._scan([folder])), num_buckets)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.lookup).cast("string")), num_buckets)

    def _folded(self, rows: DataFrame) -> DataFrame:
        return self.fold(rows) if self.fold else rows

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
