"""Tests that best-fit packing places each token once, using the cheapest allowed lengths."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, pairwise

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text
from tests.support import to_multiset
from tunetie.llm.packing import SequencePacker, best_fit, training_costs

COSTS = {8: 10, 16: 17, 32: 40}


def reference_best_fit(sizes):
    """Run naive best-fit bin packing, scanning every open bin for each chunk."""
    free_space, loads, bins = [], [], []
    for size in sizes:
        if not any(free >= size for free in free_space):
            free_space.append(16 if size <= 16 else 32)
            loads.append(0)
        bins.append(free_space.index(min(free for free in free_space if free >= size)))
        free_space[bins[-1]] -= size
        loads[bins[-1]] += size
    return bins, [min(length for length in COSTS if length >= load) for load in loads]


@given(st.lists(st.integers(1, 32)))
def test_best_fit_matches_reference(sizes):
    bins, _, capacities = best_fit(sizes, COSTS)
    assert (bins, capacities) == reference_best_fit(sizes)


def test_bin_capacities_are_chosen_jointly_then_shrunk_to_fit():
    assert best_fit([20, 13, 12, 5, 3], COSTS) == (
        [0, 1, 0, 2, 1],
        [0, 0, 20, 0, 13],
        [32, 16, 8],
    )


def test_sequences_contain_each_token_exactly_once(spark, tokenizer):
    rng = random.Random(9)
    rows = [(n, generate_text(rng, rng.randrange(30))) for n in range(150)]
    rows += [
        rows[3],
        (3, "another text"),
        (None, "no id"),
        (200, None),
        (201, "long " * 3000),
    ]
    packer = SequencePacker(tokenizer, COSTS, pieces_per_shard=50)
    docs = documents(spark, rows)
    plan_df = packer.plan(docs)
    sequences = {
        row.sequence_id: row for row in packer.sequences(docs, plan_df).collect()
    }
    eos_id = tokenizer.first_free_id
    chunks = []
    spans_by_sequence = defaultdict(list)
    for chunk in plan_df.collect():
        span = (chunk.position, chunk.position + chunk.n_tokens)
        spans_by_sequence[chunk.sequence_id].append(span)
        chunks.append(
            (
                chunk.doc_id,
                chunk.token_start,
                *sequences[chunk.sequence_id].input_ids[slice(*span)],
            )
        )

    encoded = [(doc_id, [*tokenizer.encode(text), eos_id]) for doc_id, text in rows]
    assert to_multiset(chunks) == to_multiset(
        (doc_id, i, *ids[i : i + 32])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 32)
    )
    for sequence_id, sequence in sequences.items():
        n_tokens = sum(sequence.piece_lengths)
        assert sorted(spans_by_sequence[sequence_id]) == list(
            pairwise(accumulate(sequence.piece_lengths, initial=0))
        )
        assert sequence.capacity == min(
            length for length in COSTS if length >= n_tokens
        )
        assert sequence.input_ids[n_tokens:] == [eos_id] * (
            sequence.capacity - n_tokens
        )


def test_plan_has_low_padding_and_is_independent_of_partitioning(
    spark, tokenizer, medium_tables
):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    packer = SequencePacker(tokenizer)
    plan_df = packer.plan(docs)
    sequences = (
        plan_df.select("sequence_id", "capacity", "sequence_tokens")
        .distinct()
        .collect()
    )
    total_tokens = sum(row.sequence_tokens for row in sequences)
    costs = training_costs()
    assert total_tokens / sum(row.capacity for row in sequences) > 0.99
    assert (
        sum(costs[row.capacity] for row in sequences)
        < total_tokens / 8192 * costs[8192]
    )
    assert to_multiset(plan_df) == to_multiset(
        packer.plan(docs.repartition(3, "source"))
    )


def test_duplicate_rows_are_distributed_across_shards(spark, tokenizer):
    plan_df = SequencePacker(tokenizer, COSTS, 500).plan(
        documents(spark, [(1, "again")] * 4000)
    )
    shard_sizes = [
        row["count"]
        for row in plan_df.groupBy(F.shiftright("sequence_id", 32)).count().collect()
    ]
    assert sum(shard_sizes) == 4000 and max(shard_sizes) < 1000


def test_empty_input_returns_empty_plan(spark, tokenizer):
    assert SequencePacker(tokenizer).plan(documents(spark, [])).isEmpty()
