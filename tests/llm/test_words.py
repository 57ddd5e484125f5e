"""Test the task-level helpers for processing text blocks and serialized record batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words_of
from tunetie.llm.shards import partition_by_hash, serialize_records, deserialize_records
from tunetie.llm.words import (
    NOT_ALPHANUMERIC,
    iter_block_slices,
    distinct,
    find_hashes,
    split_words,
    window_hashes,
)

TEXTS = st.lists(
    st.none() | st.text("aAÉé😀 \t\n\x0b\x00\x85\xa0,_9", max_size=20), min_size=2
)
HASHES = st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1))


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_reference_regex(texts):
    sliced = pa.array(texts, pa.string())[1:]
    for words, pattern in (
        (split_words(sliced), r"[^\x20\x09-\x0D]+"),
        (split_words(sliced, NOT_ALPHANUMERIC), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        expected = [words_of(text, pattern) for text in texts[1:]]
        assert words.counts.tolist() == [len(text_words) for text_words in expected]
        actual_words = words.vocabulary.take(words.ids).to_pylist()
        assert actual_words == [
            word.encode() for text_words in expected for word in text_words
        ]


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    words = split_words(pa.array(texts, pa.string()))
    hashes = window_hashes(words.hashes(), words.counts, width).tolist()
    windows = [
        tuple(w[n : n + width]) for w in map(words_of, texts) for n in range(len(w))
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


@given(HASHES)
def test_distinct_is_exact_for_hashes_differing_only_in_low_bits(values):
    hashes, inverse_indices = distinct(np.array(values, np.uint64))
    assert (
        hashes.tolist() == sorted(set(values))
        and hashes[inverse_indices].tolist() == values
    )


@given(HASHES, HASHES, st.sampled_from([0, 5000]), st.sampled_from([20, 58, 64]))
@settings(deadline=None)
def test_find_hashes_handles_skewed_distributions(
    stored_hashes, probe_hashes, num_uniform, bits
):
    uniform_hashes = (
        np.random.default_rng(3).integers(0, 2**bits, num_uniform, np.uint64).tolist()
    )
    table = np.array(sorted({*stored_hashes, *uniform_hashes[::2]}), np.uint64)
    keys = np.array([*stored_hashes, *probe_hashes, *uniform_hashes], np.uint64)
    found, indices = find_hashes(table, keys)
    index_by_hash = {value: index for index, value in enumerate(table.tolist())}
    assert found.tolist() == [key in index_by_hash for key in keys.tolist()]
    assert indices.tolist() == [index_by_hash[key] for key in keys[found].tolist()]


def test_blocks_cover_all_texts_without_splitting_any(small_blocks):
    texts = pa.array(["a" * 900, None, "b" * 5000, "", "c" * 1500, "d" * 1500])
    blocks = [texts[block_slice] for block_slice in iter_block_slices(texts)]
    assert len(blocks) > 1 and pa.concat_arrays(blocks) == texts


def test_serialization_round_trips_across_batch_sizes_and_bit_widths():
    rng = np.random.default_rng(1)
    batch_specs = [(0, 8), (1, 64), (31, 4), (32, 1), (5000, 20), (7, 9), (40, 64)]
    batches = [
        rng.integers(0, 2**bits, (3, size), np.uint64) for size, bits in batch_specs
    ]
    for subset in (batches, batches[2:5], batches[:1]):
        columns, offsets = deserialize_records(
            pa.concat_arrays([serialize_records(batch) for batch in subset]), 3
        )
        assert np.array_equal(columns, np.concatenate(subset, axis=1))
        assert np.diff(offsets).tolist() == [batch.shape[1] for batch in subset]


def test_shards_are_balanced_hash_ranges():
    keys = np.sort(np.random.default_rng(2).integers(0, 2**64, 70_000, np.uint64))
    partitions = partition_by_hash([keys], shards=7)
    [partitioned_keys], offsets = deserialize_records(partitions["parcel"], 1)
    assert partitions["shard"].to_pylist() == list(range(7))
    assert np.array_equal(partitioned_keys, keys) and np.diff(offsets).max() < 10_500
