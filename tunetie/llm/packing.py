"""Best-fit decreasing packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum sequence length are split (Ding et al., "Fewer truncations
improve language modeling", 2024). Pieces are processed longest first. Each is assigned to the open
sequence, of any length, where it leaves the least free space. If none has room, a new sequence is
opened with the length that fits the piece at the lowest cost per token. Finally, each sequence is
shrunk to the cheapest length that fits its contents (Crainic et al., 2011).

Pieces are hash-partitioned into shards of bounded size that are packed in parallel. Each shard is a
representative sample of the lengths, so sharding wastes about one sequence per shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetie.llm.documents import document_key, repartition_if_small
from tunetie.llm.tokenizer import Tokenizer
from tunetie.llm.words import iter_text_blocks
from tunetie.operators.joins import skew_join
from tunetie.operators.sizing import get_shuffle_partitions
from tunetie.sources.stages import stage

_PLACEMENT_SCHEMA = (
    "sequence_id bigint, capacity bigint, position bigint, sequence_tokens bigint"
)


def training_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: int = 64,
    reach: int = 65_536,
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    The cost is a fixed `overhead`, plus the length, plus a quadratic attention term that doubles
    the per-token cost at length `reach`.
    """
    return {length: overhead + length + length * length / reach for length in lengths}


def best_fit(
    sizes: Iterable[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack `sizes` in order. Return each item's bin and offset in it, and each bin's capacity."""
    by_cost_per_token = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins: list[tuple[int, int]] = []
    bin_ids, positions, loads = [], [], []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = next(n for n in by_cost_per_token if n >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, positions, [next(n for n in by_cost if n >= load) for load in loads]


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents (`doc_id`, `text`) into sequences whose lengths are keys of `costs`.

    Every document ends with one end-of-text token, so null or empty text occupies one token. IDs
    may be null, duplicate rows are all packed, and other columns are ignored. Pieces of equal
    length are ordered by ID.
    """

    tokenizer: Tokenizer
    costs: Mapping[int, float] = field(default_factory=training_costs)
    pieces_per_shard: int = 20_000

    def __post_init__(self) -> None:
        if min(self.costs, default=0) < 1:
            raise ValueError(f"sequence lengths must be positive: {list(self.costs)}")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the packing plan, with one row per document piece.

        A piece is `n_tokens` tokens starting at `token_start` in the document identified by
        `doc_id` and `text_hash`. It is placed at `position` in `sequence_id`, which holds
        `sequence_tokens` tokens in total and is padded to `capacity`.
        """
        max_length = max(self.costs)
        length = (self.tokenizer.count("text") + 1).alias("length")
        input_df = repartition_if_small(docs.select("doc_id", "text"))
        partition_id = F.spark_partition_id().alias("task")
        lengths = stage(
            input_df.select(document_key().alias("key"), length, partition_id)
        )
        [num_pieces] = lengths.agg(F.sum(F.ceil(F.col("length") / max_length))).first()
        num_shards = max(1, ceil((num_pieces or 0) / self.pieces_per_shard))

        # Salt duplicate rows with a per-partition row number to spread them across shards.
        salt = F.row_number().over(Window.partitionBy("task", "key").orderBy("length"))
        pieces = (
            lengths.withColumn("repeat", salt)
            .selectExpr(
                "*", f"explode(sequence(0L, length - 1, {max_length}L)) AS token_start"
            )
            .selectExpr(
                f"int(pmod(xxhash64(key, repeat, token_start), {num_shards})) AS shard",
                "key.*",
                "token_start",
                f"least(length - token_start, {max_length}L) AS n_tokens",
            )
        )
        schema = (
            f"{pieces.drop('shard').schema.toNullable().toDDL()}, {_PLACEMENT_SCHEMA}"
        )
        costs = dict(self.costs)
        num_partitions = min(num_shards, get_shuffle_partitions(docs.sparkSession))
        by_shard = pieces.repartitionById(num_partitions, "shard").groupBy("shard")
        return by_shard.applyInArrow(lambda shard: _pack_shard(shard, costs), schema)

    def sequences(self, docs: DataFrame, plan: DataFrame) -> DataFrame:
        """Build the sequences in `plan` from `docs`, with one row of `input_ids` per `sequence_id`.

        Sequences are padded to `capacity` with end-of-text tokens. `piece_lengths` gives a trainer
        the attention mask boundaries, and its sum is the offset where padding begins.
        """
        text = F.make_valid_utf8("text").alias("text")
        unique_docs = docs.select(document_key().alias("key"), text).dropDuplicates(
            ["key"]
        )
        key_type = unique_docs.schema["key"].dataType.simpleString()
        schema = f"key {key_type}, token_start bigint, ids array<int>"
        encode_fn = partial(
            _encode_pieces, tokenizer=self.tokenizer, longest=max(self.costs)
        )
        placements = stage(plan.withColumn("key", F.struct("doc_id", "text_hash")))
        joined_df = skew_join(
            placements,
            stage(unique_docs.mapInArrow(encode_fn, schema)),
            ["key", "token_start"],
        )
        padding = f"array_repeat({self.tokenizer.first_free_id}, int(capacity - sequence_tokens))"
        return (
            joined_df.groupBy("sequence_id", "capacity", "sequence_tokens")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(position, n_tokens, ids))) AS pieces"
                )
            )
            .selectExpr(
                "sequence_id",
                "capacity",
                f"concat(flatten(pieces.ids), {padding}) AS input_ids",
                "pieces.n_tokens AS piece_lengths",
            )
        )


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "text_hash", "token_start")
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    sizes = pieces["n_tokens"].to_numpy()
    bin_ids, positions, capacities = map(np.array, best_fit(sizes.tolist(), costs))
    placements = {
        "sequence_id": (pieces["shard"][0].as_py() << 32) + bin_ids,
        "capacity": capacities[bin_ids],
        "position": positions,
        "sequence_tokens": np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids],
    }
    return pa.table(
        {name: pieces[name] for name in pieces.column_names if name != "shard"}
        | placements
    )


def _encode_pieces(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, longest: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        row_indices, starts, pieces = [], [], []
        for row_index, text in enumerate(block["text"].to_pylist()):
            token_ids = np.array(
                [*tokenizer.encode(text), tokenizer.first_free_id], np.int32
            )
            for start in range(0, len(token_ids), longest):
                row_indices.append(row_index)
                starts.append(start)
                pieces.append(token_ids[start : start + longest])
        yield pa.record_batch(
            {
                "key": block["key"].take(row_indices),
                "token_start": starts,
                "ids": pieces,
            }
        )
