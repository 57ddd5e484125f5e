"""Shuffle n-gram records by hash range, packing many records into each row.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move several
times the size of the text. Instead, a task sorts a document block's records by hash and emits one
compressed blob (the `parcel` column) per *shard*, or hash range. Spark groups the blobs by shard.
N-grams are deduplicated within each block, so even one that appears in every document adds only
one record per block to its shard.

Records are stored as a list of non-negative integer columns; the first column is the hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetie.llm.words import (
    get_group_offsets,
    distinct,
    find_run_starts,
    split_words,
    iter_text_blocks,
)
from tunetie.operators.sizing import get_shuffle_partitions, get_source_bytes
from tunetie.sources.stages import stage

PARCELS = "shard int, tag bigint, parcel binary"

# On-disk input bytes per shard, which yields about a million records per shard.
SHARD_BYTES = 3 << 20
# Jobs that shuffle several times their input size run in passes, each releasing its files before
# the next starts. Inputs below this size are not worth a second pass.
PASS_BYTES = 32 << 20
# A million records partitioned into this many ranges still yield blobs worth compressing.
FAN_OUT = 16_384

_SHARDS_PER_CORE = 4
_LEAST_RECORDS_TO_COMPRESS = 32
_SIZE_BYTES = 4

type Columns = Sequence[np.ndarray]


class DocumentBlock(NamedTuple):
    """The ID columns, word hashes and word counts of the documents in one block."""

    rows: pa.StructArray
    hashes: np.ndarray
    counts: np.ndarray


def shard_count(docs: DataFrame) -> int:
    """Return a shard count high enough to bound shard size and keep all cores busy."""
    spark = docs.sparkSession
    source_bytes = get_source_bytes(docs)
    min_shards = (
        get_shuffle_partitions(spark)
        if source_bytes is None
        else ceil(source_bytes / SHARD_BYTES)
    )
    return max(min_shards, _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism)


def pass_count(docs: DataFrame, max_passes: int) -> int:
    """Return the number of n-gram shuffle passes for `docs`. This does not affect results."""
    return max(1, min(max_passes, ceil((get_source_bytes(docs) or 0) / PASS_BYTES)))


def shard_bounds(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the non-empty shards and their boundary offsets in the sorted `keys`."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    starts = find_run_starts(shard_ids)
    return shard_ids[starts].astype(np.int32), np.append(starts, len(keys))


def partition_by_hash(columns: Columns, shards: int, tag: int = 0) -> pa.RecordBatch:
    """Partition hash-sorted records into one `PARCELS` row per non-empty shard."""
    shard_ids, bounds = shard_bounds(columns[0], shards)
    tags = np.full(len(shard_ids), tag, np.int64)
    return pa.record_batch(
        {"shard": shard_ids, "tag": tags, "parcel": serialize_records(columns, bounds)}
    )


def serialize_records(columns: Columns, bounds: np.ndarray | None = None) -> pa.Array:
    """Serialize records into one blob per range in `bounds`, or a single blob by default.

    Each blob starts with its record count. Small ranges are stored as uncompressed rows of 64-bit
    values, with minimal per-blob overhead. Larger ranges are compressed, with each column downcast
    to the smallest dtype that fits its values.
    """
    bounds = np.array([0, len(columns[0])]) if bounds is None else bounds
    columns = [_downcast(column) for column in columns]
    if (np.diff(bounds) < _LEAST_RECORDS_TO_COMPRESS).any():
        rows = np.column_stack(columns).astype(np.uint64, copy=False)
    blobs = []
    for start, end in pairwise(bounds.tolist()):
        if end - start < _LEAST_RECORDS_TO_COMPRESS:
            content = rows[start:end].tobytes()
        else:
            content = _compress([column[start:end] for column in columns])
        blobs.append((end - start).to_bytes(_SIZE_BYTES) + content)
    return pa.array(blobs, pa.binary())


def deserialize_records(
    blobs: pa.Array | pa.ChunkedArray, width: int
) -> tuple[Columns, np.ndarray]:
    """Return the `width` columns concatenated across `blobs`, and each blob's record bounds."""
    blobs = blobs.to_numpy(zero_copy_only=False)
    sizes = np.array([int.from_bytes(blob[:_SIZE_BYTES]) for blob in blobs], np.int64)
    bounds = get_group_offsets(sizes)
    is_raw = sizes < _LEAST_RECORDS_TO_COMPRESS
    rows = np.frombuffer(
        b"".join(blob[_SIZE_BYTES:] for blob in blobs[is_raw]), np.uint64
    )
    chunks = [(np.repeat(is_raw, sizes), [*map(_downcast, rows.reshape(-1, width).T)])]
    for i in np.flatnonzero(~is_raw):
        content = memoryview(blobs[i])[_SIZE_BYTES:]
        chunks.append(
            (slice(*bounds[i : i + 2]), _decompress(content, width, sizes[i]))
        )

    columns = []
    for col_idx in range(width):
        columns.append(
            np.empty(bounds[-1], max(chunk[col_idx].dtype for _, chunk in chunks))
        )
        for row_selector, chunk in chunks:
            columns[col_idx][row_selector] = chunk[col_idx]
    return columns, bounds


def stage_blocks(docs: DataFrame, *id_columns: str | Column) -> DataFrame:
    """Split `docs` into words once and stage them as size-bounded blocks with unique tags.

    `id_columns` are carried through. Because blocks are materialized, a retried task sees the same
    block under the same tag, regardless of input order.
    """
    rows = docs.select(F.struct(*id_columns or [F.lit(0)]).alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    schema = f"rows array<{row_type}>, vocabulary binary, ids binary, counts binary"
    return stage(
        rows.mapInArrow(_encode_blocks, schema).withColumn(
            "tag", F.monotonically_increasing_id()
        )
    )


def read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, DocumentBlock]]:
    """Decode a task's staged blocks and yield (tag, block) pairs."""
    for batch in batches:
        for i, tag in enumerate(batch["tag"].to_pylist()):
            yield tag, _decode_block(batch[i : i + 1])


def build_requests(
    blocks: DataFrame, request_fn: Callable[[DocumentBlock], Columns], shards: int
) -> DataFrame:
    """Partition the sorted records from `request_fn` into blobs tagged with their source block."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            partition_by_hash(request_fn(block), shards, tag)
            for tag, block in read_blocks(batches)
        )

    return blocks.mapInArrow(generate_requests, PARCELS)


def query_shards(
    blocks: DataFrame,
    request_fn: Callable[[DocumentBlock], Columns],
    response_fn: Callable[[np.ndarray], np.ndarray],
    shards: int,
) -> DataFrame:
    """Sum each hash's counts across all blocks and respond with `response_fn` of the total.

    `request_fn` returns a block's distinct sorted hashes and their counts. Partitioning these
    directly into millions of shards would leave one record per row, so each sender's fan-out is
    capped at about `FAN_OUT` ranges. Intermediate aggregators (*relays*) each sum one range from
    many senders, about a shard's worth of data, and repartition it into finer ranges. Responses
    are routed back along the same path.
    """
    initial_ranges, *finer_ranges = _ranges_per_hop(shards)
    requests = build_requests(blocks, request_fn, initial_ranges)
    hops = []
    for ranges, next_ranges in pairwise([initial_ranges, *finer_ranges]):
        relays_per_range = ceil(shards / ranges)
        relay_id = F.col("shard").cast("bigint") * relays_per_range + F.pmod(
            F.xxhash64("tag"), F.lit(relays_per_range)
        )
        hops.append(requests.withColumn("relay", relay_id).groupBy("relay"))
        requests = hops[-1].applyInArrow(_make_request_forwarder(next_ranges), PARCELS)

    def process_shard(shard_requests: pa.Table) -> pa.Table:
        (_, totals), key_indices, bounds = _aggregate_requests(shard_requests)
        return build_response(
            shard_requests, [response_fn(totals)[key_indices]], bounds
        )

    responses = requests.groupBy("shard").applyInArrow(process_shard, PARCELS)
    for relay_groups in reversed(hops):
        responses = relay_groups.cogroup(responses.groupBy("tag")).applyInArrow(
            _route_responses, PARCELS
        )
    return responses


def build_response(asked: pa.Table, results: Columns, bounds: np.ndarray) -> pa.Table:
    """Replace each request blob in `asked` with its per-record `results`, split at `bounds`."""
    return asked.select(["shard", "tag"]).append_column(
        "parcel", serialize_records(results, bounds)
    )


def join_responses(
    blocks: DataFrame,
    replies: DataFrame,
    width: int,
    finalize_fn: Callable[[DocumentBlock, Columns], dict[str, pa.Array | np.ndarray]],
    result_schema: str,
) -> DataFrame:
    """Return one row per document with its ID columns and the columns in `result_schema`.

    `finalize_fn` computes the latter from a block and its `width` response columns, which are
    passed in request order.
    """

    def finalize_block(encoded_block: pa.Table, responses: pa.Table) -> pa.Table:
        block = _decode_block(encoded_block)
        response_columns, _ = deserialize_records(
            responses.sort_by("shard")["parcel"], width
        )
        id_columns = dict(zip(block.rows.type.names, block.rows.flatten()))
        return pa.table(id_columns | finalize_fn(block, response_columns))

    fields = [
        *blocks.schema["rows"].dataType.elementType,
        *StructType.fromDDL(result_schema),
    ]
    cogrouped = blocks.groupBy("tag").cogroup(replies.groupBy("tag"))
    return cogrouped.applyInArrow(finalize_block, StructType(fields))


def _ranges_per_hop(shards: int) -> list[int]:
    """Return range counts growing geometrically to `shards`, by at most `FAN_OUT` times per hop."""
    num_hops = next(n for n in count(1) if FAN_OUT**n >= shards)
    return [round(shards ** (hop / num_hops)) for hop in range(1, num_hops + 1)]


def _aggregate_requests(asked: pa.Table) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Return distinct hashes with their totals, each record's index into them, and blob bounds."""
    (hashes, counts), bounds = deserialize_records(asked["parcel"], 2)
    keys, key_indices = distinct(hashes.astype(np.uint64, copy=False))
    return [keys, np.bincount(key_indices, counts)], key_indices, bounds


def _make_request_forwarder(num_ranges: int) -> Callable[[pa.Table], pa.Table]:
    def forward_requests(asked: pa.Table) -> pa.Table:
        return pa.table(
            partition_by_hash(
                _aggregate_requests(asked)[0], num_ranges, asked["relay"][0].as_py()
            )
        )

    return forward_requests


def _route_responses(asked: pa.Table, replies: pa.Table) -> pa.Table:
    _, key_indices, bounds = _aggregate_requests(asked)
    [results], _ = deserialize_records(replies.sort_by("shard")["parcel"], 1)
    return build_response(asked, [results[key_indices]], bounds)


def _downcast(column: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(column, np.min_scalar_type(int(column.max(initial=0))))


def _byte_plane_count(col_idx: int, item_bytes: int) -> int:
    """Return the number of byte planes to split a column into before compression.

    Sorted hashes and small integers compress best as byte planes, repeated hashes as whole values.
    """
    return item_bytes if col_idx == 0 or item_bytes < 8 else 1


def _compress(columns: Columns) -> bytes:
    byte_planes = (
        column.view(np.uint8)
        .reshape(-1, _byte_plane_count(col_idx, column.itemsize))
        .T.ravel()
        for col_idx, column in enumerate(columns)
    )
    item_bytes = bytes(column.itemsize for column in columns)
    return item_bytes + zstandard.compress(b"".join(byte_planes), level=1)


def _decompress(content: memoryview, width: int, size: int) -> Columns:
    remaining = np.frombuffer(zstandard.decompress(content[width:]), np.uint8)
    columns = []
    for col_idx, item_bytes in enumerate(content[:width]):
        byte_planes, remaining = np.split(remaining, [size * item_bytes])
        interleaved = np.column_stack(
            byte_planes.reshape(_byte_plane_count(col_idx, item_bytes), -1)
        )
        columns.append(interleaved.ravel().view(f"u{item_bytes}"))
    return columns


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        # Give frequent words small IDs and break ties by hash, so IDs and vocabulary compress well.
        vocabulary = words.vocabulary_hashes()
        frequency_order = np.lexsort((vocabulary, -np.bincount(words.ids)))
        ids = np.argsort(frequency_order)[words.ids]
        arrays = {
            "vocabulary": vocabulary[frequency_order],
            "ids": ids,
            "counts": words.counts,
        }
        yield pa.record_batch(
            {"rows": pa.ListArray.from_arrays([0, len(block)], block["row"])}
            | {name: serialize_records([values]) for name, values in arrays.items()}
        )


def _decode_block(encoded_block: pa.Table | pa.RecordBatch) -> DocumentBlock:
    vocabulary, ids, counts = (
        deserialize_records(encoded_block[name], 1)[0][0]
        for name in ("vocabulary", "ids", "counts")
    )
    return DocumentBlock(
        encoded_block["rows"][0].values,
        vocabulary.astype(np.uint64)[ids],
        counts.astype(np.int64),
    )
