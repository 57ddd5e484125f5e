"""Represent documents as sets of word shingles, globally ordered with the rarest first.

Every shingle in the corpus is counted exactly. Its *rank* is its document frequency bucket followed
by its hash. A shingle unique to one document cannot contribute to any overlap, so it counts toward
the set size but is omitted from the rank list. A document with too many such shingles cannot meet
the similarity threshold and gets an empty list. This prunes most of the corpus before the join.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tunetie.llm.documents import document_key, frugal_stages, repartition_if_small
from tunetie.llm.shards import (
    DocumentBlock,
    Columns,
    query_shards,
    shard_count,
    stage_blocks,
    join_responses,
)
from tunetie.llm.words import (
    get_group_offsets,
    distinct,
    get_group_indices,
    find_run_starts,
    window_hashes,
    count_remaining_words,
)

# Signature length in 64-bit words. Each shingle in the rank list flips one bit, so the Hamming
# distance between two signatures is a lower bound on the size of the lists' symmetric difference.
SIGNATURE_WORDS = 8

_SET_SCHEMA = "size bigint, set_id binary, ranks array<bigint>, signature array<bigint>"
_CLASS_BITS = 8


def build_ranked_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Stage each row's `key` and the `size` of its set of `width`-word shingles.

    Rows that could reach `percent` percent similarity with another row also get a `set_id` (the
    same for equal sets), the ascending `ranks` of shingles shared with any other row, and the
    `signature` of those shingles.
    """
    with frugal_stages(docs.sparkSession) as scope:
        blocks = stage_blocks(
            repartition_if_small(docs.select("doc_id", "text")),
            document_key().alias("key"),
        )
        request_fn = partial(_count_document_frequencies, width=width)
        responses = query_shards(
            blocks, request_fn, _frequency_classes, shard_count(docs)
        )
        compute_features = partial(_compute_set_features, width=width, percent=percent)
        sets = join_responses(blocks, responses, 1, compute_features, _SET_SCHEMA)
        return scope.keep(sets.withColumn("ranks", F.sort_array("ranks")))


def _build_postings(
    block: DocumentBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted shingle hashes and its distinct (document, shingle) index pairs."""
    doc_indices = get_group_indices(block.counts)
    is_complete = (
        count_remaining_words(block.counts)
        >= np.minimum(block.counts, width)[doc_indices]
    )
    hashes = window_hashes(block.hashes, block.counts, width)[is_complete]
    shingles, shingle_indices = distinct(hashes)
    pairs = np.sort(doc_indices[is_complete] * len(shingles) + shingle_indices)
    return shingles, *np.divmod(pairs[find_run_starts(pairs)], len(shingles))


def _count_document_frequencies(block: DocumentBlock, width: int) -> Columns:
    shingles, _, shingle_indices = _build_postings(block, width)
    return [shingles, np.bincount(shingle_indices)]


def _frequency_classes(documents: np.ndarray) -> np.ndarray:
    """Bucket document frequencies, two buckets per doubling; bucket 0 means a single document."""
    return np.ceil(2 * np.log2(documents)).astype(np.uint8)


def _compute_set_features(
    block: DocumentBlock, answers: Columns, width: int, percent: int
) -> dict:
    [freq_buckets], (shingles, doc_indices, shingle_indices) = answers, _build_postings(
        block, width
    )
    num_docs = len(block.counts)
    is_shared = freq_buckets[shingle_indices] > 0
    sizes, shared_counts = (
        np.bincount(indices, minlength=num_docs)
        for indices in (doc_indices, doc_indices[is_shared])
    )
    is_candidate = (sizes > 0) & (100 * shared_counts >= percent * sizes)

    bounds = get_group_offsets(sizes)
    set_ids = [None] * num_docs
    for i in np.flatnonzero(is_candidate):
        set_ids[i] = xxh3_128_digest(
            shingles[shingle_indices[bounds[i] : bounds[i + 1]]]
        )

    keep_mask = is_shared & is_candidate[doc_indices]
    doc_indices, shingle_indices = doc_indices[keep_mask], shingle_indices[keep_mask]
    ranks = (shingles[shingle_indices] >> _CLASS_BITS).view(np.int64)
    ranks |= freq_buckets[shingle_indices].astype(np.int64) << (64 - _CLASS_BITS)
    signatures = np.zeros((num_docs, SIGNATURE_WORDS), np.int64)
    np.bitwise_xor.at(
        signatures, (doc_indices, ranks // 64 % SIGNATURE_WORDS), 1 << ranks % 64
    )
    return {
        "size": sizes,
        "set_id": pa.array(set_ids, pa.binary()),
        "ranks": _to_list_array(ranks, shared_counts * is_candidate),
        "signature": _to_list_array(
            signatures[is_candidate].ravel(), SIGNATURE_WORDS * is_candidate
        ),
    }


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(get_group_offsets(lengths).astype(np.int32), values)
