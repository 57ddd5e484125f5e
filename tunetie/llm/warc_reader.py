"""Read WARC archives in parallel splits without mistaking payload bytes for records.

A task that starts mid-file can only scan for the magic bytes that begin a record, but a payload may
contain those bytes too, or even a complete well-formed archive. Each task therefore first reports
its *candidate* records, each with the offset of its successor. The actual records are the
candidates reachable from the start of the file. They are found by pointer jumping: locally within
each split, and across splits with O(log n) joins, where n is the largest file's split count.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunetie.llm.documents import iter_bounded_batches
from tunetie.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    digest,
    read_record,
    split_http,
)
from tunetie.llm.words import find_sorted
from tunetie.sources.stages import short_lived_stages, stage, stage_all

SPLIT_BYTES = 32 << 20

_BUFFER_BYTES = 1 << 20
_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(("size", "start", "end"), pa.int64())
    | dict.fromkeys(("offsets", "successors", "exits"), pa.list_(pa.int64()))
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "damage": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` into one row per record.

    `payload_bytes` and `payload_digest` describe the full payload. Revisit records have no payload,
    so their values come from the headers. A block digest mismatch or a broken record chain fails
    the job. With `strict=False`, the error is reported in a row's `damage` column instead. After a
    break in the chain, the rest of that file is skipped because it cannot be verified.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = files.selectExpr("_metadata.file_path AS path", "length AS size").where(
        "size > 0"
    )
    splits_per_file = F.ceil(F.col("size") / split_bytes)
    num_splits, max_splits = (
        count or 1
        for count in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start"
    )
    splits = splits.selectExpr(
        "*", f"least(start + {split_bytes}, size) AS end"
    ).repartition(num_splits)
    candidates = stage(
        splits.mapInArrow(_find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA))
    )

    split_start = (F.col("offset") - F.col("offset") % split_bytes).alias("start")
    reachable = _find_split_entry_offsets(candidates, max_splits)
    entry_offsets = reachable.groupBy("path", split_start).agg(
        F.min("offset").alias("entry")
    )
    reachable_splits = (
        candidates.drop("exits")
        .join(entry_offsets, ["path", "start"])
        .repartition(num_splits)
    )
    return reachable_splits.mapInArrow(
        lambda batches: iter_bounded_batches(
            _read_validated_records(batches, strict), _RECORD_SCHEMA, "payload"
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _find_split_entry_offsets(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the offsets at which the record chain from each file's start enters its splits.

    Each iteration follows the jumps from all offsets reached so far, then doubles the jump length.
    """
    join_keys = ["path", "offset"]
    reachable = candidates.where("start = 0").selectExpr("path", "0L AS offset")
    jumps = candidates.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    jumps = jumps.join(
        reachable.union(jumps.select("path", "target")).distinct(), join_keys, "semi"
    )
    with short_lived_stages(candidates.sparkSession) as scope:
        for _ in range((max_splits - 1).bit_length()):
            next_offsets = reachable.join(jumps, join_keys).select("path", "target")
            doubled_jumps = jumps.join(
                jumps.toDF("path", "target", "beyond"), ["path", "target"]
            )
            previous_stages = (reachable, jumps)
            reachable, jumps = stage_all(
                reachable.union(next_offsets),
                doubled_jumps.selectExpr(*join_keys, "beyond AS target"),
            )
            scope.release(*previous_stages)
        return scope.keep(reachable)


def _open_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, BinaryIO, bool]]:
    """Yield each split with its open file stream and whether the file is compressed."""
    for batch in batches:
        for split in batch.to_pylist():
            file_system, path = FileSystem.from_uri(
                quote(split["path"], safe=punctuation)
            )
            with io.BufferedReader(
                file_system.open_input_file(path), _BUFFER_BYTES
            ) as stream:
                yield split, stream, path.endswith(".gz")


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate offsets, their successors, and their chains' exit offsets."""
    for split, stream, compressed in _open_splits(batches):
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        stream.seek(split["start"])
        content = stream.read(split["end"] - split["start"] + len(magic) - 1)
        magic_offsets = (
            split["start"] + match.start()
            for match in re.finditer(re.escape(magic), content)
        )
        edges = [
            (offset, record.successor)
            for offset in magic_offsets
            if (
                record := read_record(
                    stream, offset, split["size"], compressed, skim=True
                )
            )
        ]
        offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
        *_, tail_indices = _iter_jump_tables(offsets, successors)
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        yield pa.RecordBatch.from_pylist([split | candidates], _CANDIDATE_SCHEMA)


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the index each candidate reaches in 1, 2, 4, ... steps, until all chains have ended."""
    pointers = np.arange(len(offsets))
    matched, successor_indices = find_sorted(offsets, successors)
    pointers[matched] = successor_indices
    yield pointers
    while not np.array_equal(pointers, pointers := pointers[pointers]):
        yield pointers


def _read_validated_records(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[dict]:
    for split, stream, compressed in _open_splits(batches):
        for row in _read_reachable_records(split, stream, compressed):
            if strict and row["damage"]:
                raise ValueError(
                    f"{split['path']}: {row['damage']} at byte {row['offset']}"
                )
            yield row | {"path": split["path"]}


def _read_reachable_records(
    split: dict, stream: BinaryIO, compressed: bool
) -> Iterator[dict]:
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    reachable = offsets == split["entry"]
    for pointers in _iter_jump_tables(offsets, successors):
        reachable[pointers[reachable]] = True
    for offset in offsets[reachable].tolist():
        record = read_record(stream, offset, split["size"], compressed)
        yield {"offset": offset} | _record_to_row(record)
    if (end := successors[reachable].max(initial=split["entry"])) < split["end"]:
        yield {"offset": end, "damage": "no whole record"}


def _record_to_row(record: Record) -> dict:
    fields, (http_header, payload) = record.fields, split_http(record)
    declared_digest = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-block-digest", "")
    )
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "headers": fields,
        "damage": (
            "wrong block digest"
            if declared_digest and declared_digest[1] != digest(record.block)
            else None
        ),
    }
    if row["record_type"] != "revisit":
        row["payload"] = payload
        return row | {"payload_bytes": len(payload), "payload_digest": digest(payload)}
    length_match = re.search(rb"(?im)^content-length: *([0-9]{1,18})", http_header)
    payload_digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    return row | {
        "payload_bytes": length_match and int(length_match[1]),
        "payload_digest": payload_digest,
    }
