"""Train and evaluate an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Text is lowercased and split on ASCII whitespace, and an end token is appended. Start tokens pad the
context at the beginning of each text. There is no pruning or quantisation: the model maps the
64-bit hash of every n-gram, of every order, to the `COUNTS` below. Probabilities are computed at
scoring time, so counting needs two aggregations and no join.

The top bits of a hash, its *section*, come from the n-gram's first word. An n-gram and its context
therefore share a section, and sections can be counted in separate passes. Each section is sharded
on the remaining bits, which spreads the continuations of a frequent context over many tasks. The
left neighbours of a frequent n-gram would still go to a single task and cause skew, so these *hot*
n-grams are counted separately, salted by neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tunetie.llm.documents import frugal_stages, repartition_if_small
from tunetie.llm.shards import (
    PARCELS,
    Columns,
    partition_by_hash,
    read_blocks,
    serialize_records,
    pass_count,
    shard_count,
    stage_blocks,
    deserialize_records,
)
from tunetie.llm.words import (
    get_group_offsets,
    combine,
    distinct,
    find_sorted,
    argsort_hashes,
    find_run_starts,
)
from tunetie.operators.frames import union_all
from tunetie.sources.stages import stage

# Per-n-gram statistics. `count` is the raw count at the highest order, and the continuation count
# (distinct left neighbours) at lower orders. The rest describe the n-gram as a context: the `total`
# count of its continuations, and how many of them have a count of 1, 2, and 3 or more.
COUNTS = ("occurrences", "count", "total", "once", "twice", "more")
SCORES = "n_tokens bigint, n_known bigint, unigram_score double, score double"

_SHARDS = "shard int, parcel binary, census array<array<bigint>>"
_SECTIONS = 16
_SECTION_SHIFT = np.uint64(60)
# At this limit, the final passes, which share the disk with nearly the whole model, process only
# one section each.
_MOST_PASSES = 11
# Hot n-gram threshold, estimated by sampling one in `_TOKENS_PER_PROBE` tokens. The hottest keys
# are sent to every task (at most 32 MB of hashes). They affect partitioning, not the result.
HOT_OCCURRENCES = 200_000
_TOKENS_PER_PROBE = 997
_MOST_HOT_NGRAMS = 1 << 22
# Words never contain spaces, so these markers cannot clash with a real word.
_START, _END = (np.uint64(xxh3_64_intdigest(marker)) for marker in (b" start", b" end"))
# Used when an order has too few n-grams to estimate discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Scoring batch size, chosen so the working arrays fit in the CPU cache.
_TOKENS_AT_ONCE = 1 << 14

type Store = Callable[[int, Columns], None]


class ModelStats(NamedTuple):
    """Global model statistics kept alongside the n-gram table.

    `census` has one row per order: total n-gram occurrences, the sum of their counts, and the
    counts of counts for 1, 2, 3, 4, and 5 or more.
    """

    census: Sequence[Sequence[int]]

    @property
    def order(self) -> int:
        return len(self.census)

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.census[0][0]

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.census[0][2:])

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2, and 3 or more at the given `order`."""
        count_freqs = self.census[order - 1][2:6]
        if all(count_freqs):
            scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
            estimates = [
                k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])


class NgramCounts(NamedTuple):
    """A model's staged table (one serialized `parcel` per shard), shard count and statistics."""

    table: DataFrame
    shards: int
    totals: ModelStats


def count_ngrams(
    texts: DataFrame, order: int, passes: int | None = None, store: Store | None = None
) -> NgramCounts:
    """Count every n-gram in the `text` column. More `passes` reduce peak shuffle disk usage.

    If `store` is given, it receives each shard's id and records, and `parcel` is left null.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1: {order}")
    num_shards = _SECTIONS * ceil(shard_count(texts) / _SECTIONS)
    passes = min(passes or pass_count(texts, _MOST_PASSES), _SECTIONS)
    groups = [
        range(group[0], group[-1] + 1)
        for group in np.array_split(range(_SECTIONS), passes)
    ]
    with frugal_stages(texts.sparkSession) as scope:
        blocks = stage_blocks(repartition_if_small(texts.select("text")))
        counter = _NgramCounter(
            order, num_shards, _find_hot_ngrams(blocks, order), store
        )
        # Seed every shard with an empty payload so that none is missing from the model.
        hot = texts.sparkSession.range(num_shards, numPartitions=1).select(
            F.col("id").cast("int").alias("shard"),
            F.lit(0),
            F.lit(serialize_records([np.empty(0)])[0].as_py()),
        )
        if len(counter.hot):
            hot = hot.union(stage(counter.count_hot(blocks)))
        table = union_all(
            scope.keep(counter.count(blocks, sections, hot)) for sections in groups
        )
    sums = (
        F.array(*(F.sum(F.col("census")[n][k]) for k in range(7))) for n in range(order)
    )
    return NgramCounts(
        table.drop("census"), num_shards, ModelStats(list(table.agg(*sums).first()))
    )


def ngram_keys(hashes: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Return the scoring lookup keys per order: each token's n-gram, then the start context."""
    tokens, text_starts = _tokens(hashes, counts)
    keys = np.empty((order, len(tokens) + 1), np.uint64)
    keys[0, :-1], keys[:, -1] = tokens, [_start_key(n + 1) for n in range(order)]
    for lower, higher in pairwise(keys):
        higher[:-1] = _extend_context_hashes(
            _shift_right(lower[:-1], text_starts, lower[-1]), tokens
        )
    return keys


def score_texts(
    ngram_stats: Columns, indices: np.ndarray, counts: np.ndarray, totals: ModelStats
) -> dict[str, np.ndarray]:
    """Compute `SCORES` for texts with the given word `counts`.

    `indices` maps each of their `ngram_keys` to a row of the `COUNTS` columns in `ngram_stats`.
    `score` is a text's log10 probability. All out-of-vocabulary words share one extra vocabulary
    entry. `unigram_score` is a unigram baseline with add-0.5 smoothing.
    """
    text_starts = get_group_offsets(counts + 1)[:-1]
    ngrams = indices[:, :-1]
    contexts = np.roll(ngrams[:-1], 1, axis=1)
    contexts[:, text_starts] = indices[:-1, -1:]
    n_tokens = ngrams.shape[1]
    is_known = np.empty(n_tokens, bool)
    baseline = np.empty(n_tokens)
    score = np.empty(n_tokens)
    for start in range(0, n_tokens, _TOKENS_AT_ONCE):
        batch = slice(start, start + _TOKENS_AT_ONCE)
        freqs = ngram_stats[0].take(ngrams[0, batch])
        is_known[batch] = freqs > 0
        baseline[batch] = np.log10(
            (freqs + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1))
        )
        score[batch] = np.log10(
            _compute_token_probabilities(
                ngram_stats, ngrams[:, batch], contexts[:, batch], totals
            )
        )
    return {
        "n_tokens": counts + 1,
        "n_known": np.add.reduceat(is_known, text_starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(baseline, text_starts),
        "score": np.add.reduceat(score, text_starts),
    }


def with_perplexity(scores: DataFrame) -> DataFrame:
    """Add a per-token `perplexity` column."""
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _compute_token_probabilities(
    ngram_stats: Columns, ngrams: np.ndarray, contexts: np.ndarray, totals: ModelStats
) -> np.ndarray:
    """Compute each token's probability. `ngrams` and `contexts` are indices into `ngram_stats`."""
    _, ngram_counts, *context_stats = ngram_stats
    probability = np.full(ngrams.shape[1], 1 / (totals.vocabulary + 1))
    for order in range(1, totals.order + 1):
        discounts = totals.discounts(order)
        if order == 1:
            _, total, once, twice, *more = totals.census[0]
            count_freqs = [once, twice, sum(more)]
        else:
            total, *count_freqs = (
                column.take(contexts[order - 2]) for column in context_stats
            )
        backoff_mass = sum(
            freq * discount for freq, discount in zip(count_freqs, discounts[1:])
        )
        count = ngram_counts.take(ngrams[order - 1])
        mass = count - discounts[np.minimum(count, 3)] + backoff_mass * probability
        np.divide(mass, total, out=probability, where=total > 0)
    return probability


def _tokens(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with an end token after each text, and each text's start offset."""
    return (
        np.insert(hashes, np.cumsum(counts), _END),
        get_group_offsets(counts + 1)[:-1],
    )


def _extend_context_hashes(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each context with its next token, preserving the context's section bits."""
    sections = contexts >> _SECTION_SHIFT << _SECTION_SHIFT
    return sections | combine(contexts, tokens) >> (np.uint64(64) - _SECTION_SHIFT)


def _start_key(order: int) -> np.uint64:
    """Return the hash of the context consisting of `order` start tokens."""
    return _START ^ np.uint64(order)


def _shift_right(
    values: np.ndarray, text_starts: np.ndarray, fill_value: np.integer
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[text_starts] = fill_value
    return shifted


def _find_hot_ngrams(blocks: DataFrame, order: int) -> np.ndarray:
    """Return sorted hot n-gram hashes, skipping the highest order, which tracks no neighbours."""

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in read_blocks(batches):
            keys = ngram_keys(block.hashes, block.counts, order)[
                :-1, ::_TOKENS_PER_PROBE
            ]
            yield pa.record_batch({"key": keys.ravel().view(np.int64)})

    sample_counts = blocks.mapInArrow(sample_keys, "key bigint").groupBy("key").count()
    hot_keys = sample_counts.filter(
        F.col("count") * _TOKENS_PER_PROBE >= HOT_OCCURRENCES
    )
    top_keys = hot_keys.orderBy(F.desc("count")).limit(_MOST_HOT_NGRAMS).toArrow()
    return np.sort(top_keys["key"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class _NgramCounter:
    """N-gram counting steps. Each payload is tagged with its n-gram order, or 0 for contexts."""

    order: int
    shards: int
    hot: np.ndarray
    store: Store | None

    def count_hot(self, blocks: DataFrame) -> DataFrame:
        """Count hot n-grams in all sections: aggregate by salted key, then merge partial counts."""
        salted = blocks.mapInArrow(self._hot_sightings, PARCELS)
        return _apply_per_tag(
            _apply_per_tag(salted, self._count_share), self._add_shares
        )

    def count(self, blocks: DataFrame, sections: range, hot: DataFrame) -> DataFrame:
        """Run one pass: count cold n-grams in `sections`, then aggregate all n-grams by context."""
        start, stop = (
            n * self.shards // _SECTIONS for n in (sections.start, sections.stop)
        )
        cold = blocks.mapInArrow(
            partial(self._cold_sightings, sections=sections), PARCELS
        )
        return (
            _apply_per_tag(cold, self._count_whole)
            .union(hot.filter(F.col("shard").between(start, stop - 1)))
            .groupBy("shard")
            .applyInArrow(
                lambda payloads: _merge_shard(payloads, self.order, self.store), _SHARDS
            )
        )

    def _cold_sightings(
        self, batches: Iterator[pa.RecordBatch], sections: range
    ) -> Iterator[pa.RecordBatch]:
        for n, records in self._sightings(batches, sections, self.order, hot=False):
            yield partition_by_hash(records, self.shards, n)

    def _hot_sightings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for n, records in self._sightings(
            batches, range(_SECTIONS), self.order - 1, hot=True
        ):
            keys, contexts, left_tokens, occurrences = records
            sort_idx = argsort_hashes(salted_keys := combine(keys, left_tokens))
            yield partition_by_hash(
                [c[sort_idx] for c in (salted_keys, keys, contexts, occurrences)],
                self.shards,
                n,
            )

    def _sightings(
        self,
        batches: Iterator[pa.RecordBatch],
        sections: range,
        max_order: int,
        hot: bool,
    ) -> Iterator[tuple[int, Columns]]:
        """Yield (hash, context, left neighbour, occurrences) records for each block and order.

        N-grams are built one token at a time, starting from the words that belong to `sections`.
        """

        def in_sections(keys: np.ndarray) -> np.ndarray:
            section = keys >> _SECTION_SHIFT
            return (section >= sections.start) & (section < sections.stop)

        for _, block in read_blocks(batches):
            tokens, text_starts = _tokens(block.hashes, block.counts)
            ends = np.flatnonzero(in_sections(tokens))
            keys, left_tokens = (
                tokens[ends],
                _shift_right(tokens, text_starts, _START)[ends],
            )
            contexts, starts = np.zeros_like(keys), (
                text_starts if in_sections(_START) else text_starts[:0]
            )
            for n in range(1, max_order + 1):
                if n > 1:
                    has_next = tokens[ends] != _END
                    ends = np.append(ends[has_next] + 1, starts)
                    contexts = np.append(
                        keys[has_next], np.full(len(starts), _start_key(n - 1))
                    )
                    left_tokens = np.append(
                        left_tokens[has_next], np.full(len(starts), _START)
                    )
                    keys = _extend_context_hashes(contexts, tokens[ends])
                ones = np.ones(len(keys), np.uint8)
                if n == self.order:
                    yield n, _merge_occurrences(
                        [keys, contexts, np.zeros_like(ones), ones]
                    )
                else:
                    selected = np.flatnonzero(find_sorted(self.hot, keys)[0] == hot)
                    yield n, _merge_occurrences(
                        [c[selected] for c in (keys, contexts, left_tokens, ones)]
                    )

    def _count_whole(self, records: Columns, order: int) -> Iterator[pa.RecordBatch]:
        keys, contexts, occurrences, neighbour_counts = _count_neighbours(records)
        count = occurrences if order == self.order else neighbour_counts
        return self._report([keys, contexts, occurrences, count], order)

    def _count_share(self, salted: Columns, order: int) -> Iterator[pa.RecordBatch]:
        salted_keys, keys, contexts, occurrences = salted
        yield partition_by_hash(
            _count_neighbours([keys, contexts, salted_keys, occurrences]),
            self.shards,
            order,
        )

    def _add_shares(
        self, partial_counts: Columns, order: int
    ) -> Iterator[pa.RecordBatch]:
        sort_idx = argsort_hashes(partial_counts[0])
        return self._report(
            _sum_by_key([column[sort_idx] for column in partial_counts]), order
        )

    def _report(self, ngrams: Columns, order: int) -> Iterator[pa.RecordBatch]:
        """Yield the final n-gram counts and their contributions to the context statistics."""
        keys, contexts, occurrences, count = ngrams
        yield partition_by_hash([keys, occurrences, count], self.shards, order)
        if order > 1:
            contexts, context_idx = distinct(contexts)
            weights = (count, count == 1, count == 2, count > 2)
            yield partition_by_hash(
                [contexts, *(np.bincount(context_idx, w) for w in weights)], self.shards
            )


def _apply_per_tag(
    payloads: DataFrame, step: Callable[[Columns, int], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Group payloads by shard and tag, and apply `step` to their four deserialized columns."""

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            step(deserialize_records(group["parcel"], 4)[0], group["tag"][0].as_py())
        )

    return payloads.groupBy("shard", "tag").applyInArrow(apply, PARCELS)


def _merge_occurrences(records: Columns) -> Columns:
    """Sum occurrences per (n-gram, left neighbour) pair, sorted by n-gram hash."""
    keys, contexts, left_tokens, occurrences = records
    pair_keys = combine(keys, left_tokens) if left_tokens.any() else keys
    pair_sort_idx = argsort_hashes(pair_keys)
    starts = find_run_starts(pair_keys[pair_sort_idx])
    unique_idx = pair_sort_idx[starts]
    occurrences = _segment_sums(occurrences[pair_sort_idx], starts)
    if pair_keys is not keys:
        key_sort_idx = argsort_hashes(keys[unique_idx])
        unique_idx = unique_idx[key_sort_idx]
        occurrences = occurrences[key_sort_idx]
    return [
        keys[unique_idx],
        contexts[unique_idx],
        left_tokens[unique_idx],
        occurrences,
    ]


def _count_neighbours(records: Columns) -> Columns:
    """Return each n-gram's hash, context, occurrences and number of distinct left neighbours."""
    keys, contexts, _, occurrences = _merge_occurrences(records)
    return _sum_by_key([keys, contexts, occurrences, np.ones(len(keys), np.uint8)])


def _sum_by_key(ngrams: Columns) -> Columns:
    keys, contexts, *values = ngrams
    starts = find_run_starts(keys)
    return [
        keys[starts],
        contexts[starts],
        *(_segment_sums(column, starts) for column in values),
    ]


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = get_group_offsets(values)
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _merge_shard(payloads: pa.Table, order: int, store: Store | None) -> pa.Table:
    def deserialize_by_tag(tag: int, num_cols: int) -> Columns:
        return deserialize_records(
            payloads["parcel"].filter(pc.equal(payloads["tag"], tag)), num_cols
        )[0]

    by_order = [deserialize_by_tag(n, 3) for n in range(1, order + 1)]
    ngrams, *ngram_counts = map(np.concatenate, zip(*by_order))
    contexts, *context_stats = deserialize_by_tag(0, 5)
    keys, indices = distinct(np.concatenate([ngrams, contexts], dtype=np.uint64))
    records = [keys]
    for rows, columns in zip(
        np.split(indices, [len(ngrams)]), (ngram_counts, context_stats)
    ):
        records += [
            np.bincount(rows, column, len(keys)).astype(np.uint64) for column in columns
        ]

    shard = payloads["shard"][:1]
    if store:
        store(shard[0].as_py(), records)
    payload = pa.nulls(1, pa.binary()) if store else serialize_records(records)
    count_stats = [
        _compute_count_stats(occurrences, count) for _, occurrences, count in by_order
    ]
    return pa.table({"shard": shard, "parcel": payload, "census": [count_stats]})


def _compute_count_stats(occurrences: np.ndarray, count: np.ndarray) -> list[int]:
    count_freqs = np.bincount(np.minimum(count, 5).astype(np.uint8), minlength=6)[1:]
    return [int(occurrences.sum()), int(count.sum()), *count_freqs.tolist()]
