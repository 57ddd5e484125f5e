"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.operators.sizing import get_source_bytes
from tunetie.sources.stages import StageScope, short_lived_stages

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's minimum file split size, which applies regardless of the processing cost per byte.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_BATCH_LENGTH = 1 << 20
_MAX_BATCH_ROWS = 10_000


def document_key() -> Column:
    """Return a composite key of `doc_id` and a text hash, since ids may be null or duplicated.

    The key is a struct, so it matches in joins even when the id is null.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition `docs` if it is so small that Spark would read it with fewer tasks than cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size = get_source_bytes(docs)
    return (
        docs.repartition(cores)
        if size is not None and size < cores * _MIN_SPLIT_BYTES
        else docs
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace `text` where the new value is not null, and update `n_chars` if present."""
    columns = {"text": F.coalesce(text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(columns)


def iter_bounded_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield `rows` as Arrow batches bounded by row count and total `payload_col` length."""
    buffer, length = [], 0
    for row in rows:
        buffer.append(row)
        length += len(row.get(payload_col, ()))
        if length >= _MAX_BATCH_LENGTH or len(buffer) >= _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, length = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


@contextmanager
def frugal_stages(spark: SparkSession) -> Iterator[StageScope]:
    """Open a `short_lived_stages` scope that deletes shuffle files once their stage is written.

    Spark would otherwise keep them until its next garbage collection. Deleting them early is safe
    because stages are persisted to shared storage.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived_stages(spark) as scope:
            yield scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
