"""Stages: intermediate results materialised to shared storage and read back.

A stage is computed only once, survives executor loss, truncates the lineage of iterative jobs, and
gives the optimiser an accurate size for deciding whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Titles and names compress much better with this codec than with Spark's default, Snappy.
PARQUET_CODEC = "zstd"

_SUCCESS_MARKER = "_SUCCESS"
_OUTDATED = "_OUTDATED"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")


def stage(frame: DataFrame) -> DataFrame:
    """Write `frame` to a new scratch folder and read it back, unless it is already staged."""
    if frame in _stage_folders:
        return frame
    folder = new_scratch_path(frame.sparkSession, "stage")
    _temporary_folders.get([]).append(folder)
    staged = save_stage(frame, folder)
    _stage_folders[staged] = folder
    return staged


def stage_all(*frames: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(stage, frame) for frame in frames)
    )


class StageScope:
    """Manages only the scratch stages created inside one `short_lived_stages` block."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._enclosing = _temporary_folders.get([])
        self.folders: list[str] = []

    def keep(self, frame: DataFrame) -> DataFrame:
        """Stage `frame` so that it outlives the block."""
        staged = stage(frame)
        if (folder := _stage_folders[staged]) in self.folders:
            self.folders.remove(folder)
            self._enclosing.append(folder)
        return staged

    def release(self, *frames: DataFrame) -> None:
        """Delete stages that are no longer needed, without waiting for the block to exit."""
        self._remove(
            {_stage_folders.get(frame) for frame in frames} & set(self.folders)
        )

    def close(self) -> None:
        """Delete all stages in this scope that were not retained with `keep`."""
        self._remove(set(self.folders))

    def _remove(self, folders: set[str]) -> None:
        for folder in folders:
            file_system, hadoop_path = locate(self._spark, folder)
            file_system.delete(hadoop_path, True)
            self.folders.remove(folder)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[StageScope]:
    """On exit, delete the scratch stages created in the block, unless retained with `keep`."""
    scope = StageScope(spark)
    token = _temporary_folders.set(scope.folders)
    try:
        yield scope
    finally:
        _temporary_folders.reset(token)
        scope.close()


def save_stage(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` to `path` as Parquet, overwriting any existing stage, and read it back."""
    writer = frame.write.option(_SUCCESS_MARKER_CONF, "true")
    writer.parquet(path, mode="overwrite", compression=PARQUET_CODEC)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def invalidate_stage(spark: SparkSession, path: str) -> None:
    """Mark any stage at `path` as outdated so that it is not mistaken for its replacement."""
    if exists(spark, path):
        file_system, marker_path = locate(spark, f"{path}/{_OUTDATED}")
        file_system.createNewFile(marker_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the write to `path` succeeded and has not since been marked outdated."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}") and not exists(
        spark, f"{path}/{_OUTDATED}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, unambiguous across hosts and non-Spark readers."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def locate(spark: SparkSession | SparkContext, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir` that lasts until the application ends."""
    return f"{_create_run_folder(spark.sparkContext, _get_checkpoint_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks overlap with other work."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _get_checkpoint_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tunetie-"))
    return context.getCheckpointDir()


@cache
def _create_run_folder(context: SparkContext, shared_folder: str) -> str:
    """Create a folder unique to this run. The library never deletes anything outside it."""
    folder = f"{shared_folder}/tunetie-{uuid.uuid4().hex}"
    file_system, hadoop_path = locate(context, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder
