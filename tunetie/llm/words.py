"""Vectorized tokenization and n-gram hashing for a block of texts within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Approximate amount of text processed at a time, to bound task memory. Texts never span blocks.
BLOCK_BYTES = 6 << 20

# The odd multipliers from the SplitMix64 finalizer.
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Each interpolation step reduces the distance to a key to roughly its square root.
_INTERPOLATIONS = 4
_BISECTION_STEPS = (8, 4, 2, 1)


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of several texts, with ASCII letters lowercased."""

    vocabulary: pa.Array
    ids: np.ndarray  # vocabulary index of each word
    counts: np.ndarray  # words per text
    spans: np.ndarray  # start and end byte offsets of each word within the block
    text_starts: np.ndarray  # start byte offset of each text within the block

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """Return the hash of every word occurrence."""
        return self.vocabulary_hashes()[self.ids]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Tokenize `texts` on ASCII `separators`, which must include a space. Nulls yield no words."""
    lowercased = pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary())
    empty, space = pa.array([b"", b" "], pa.large_binary())
    terminated = pc.binary_join_element_wise(lowercased, empty, space)
    _, offsets, content = terminated.buffers()
    text_offsets = np.frombuffer(offsets, np.int64, len(terminated) + 1)
    data = content[: text_offsets[-1]].to_pybytes()

    in_word = np.frombuffer(
        data.translate(bytes(c not in separators for c in range(256))), bool
    )
    spans = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2)
    word_offsets = get_group_offsets(spans[:, 1] - spans[:, 0])
    word_bytes = data.translate(None, separators)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(spans), buffers
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(spans[:, 0], text_offsets))
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), counts, spans, text_offsets[:-1]
    )


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of about `BLOCK_BYTES` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(get_group_offsets(sizes)[:-1] // BLOCK_BYTES).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into blocks based on the byte size of their `text` column."""
    return (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["text"])
    )


def combine(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine prefix hashes (`earlier`) and last-word hashes (`later`) into sequence hashes."""
    mixed = earlier * _MIXERS[0] + later
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIXERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
    remaining = count_remaining_words(counts)
    windows = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        extended = combine(windows[:-step], hashes[step:])
        np.copyto(windows[:-step], extended, where=remaining[:-step] > step)
    return windows


def count_remaining_words(counts: np.ndarray) -> np.ndarray:
    """Count the words from each word to the end of its text, inclusive."""
    return np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())


def get_group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given consecutive groups of `counts` items."""
    return np.repeat(np.arange(len(counts)), counts)


def get_group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `counts`: each group's start offset, then the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal values in all `columns`."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit hashes, in less than half the time of `np.argsort`.

    The low bits of each hash are replaced with its index, so a plain sort gives a nearly correct
    order. A merge sort, which is linear on nearly sorted input, then resolves the few ties.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices, shaped like `hashes`."""
    order = argsort_hashes(hashes.ravel())
    sorted_hashes = hashes.take(order)
    is_first = np.diff(sorted_hashes, prepend=~sorted_hashes[:1]) != 0
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse.reshape(hashes.shape)


def find_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `keys` found in the sorted array `table`, and their indices in it."""
    indices = np.searchsorted(table, keys)
    found = indices < len(table)
    found[found] = table[indices[found]] == keys[found]
    return found, indices[found]


def find_hashes(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search a large table of distinct hashes like `find_sorted`, touching far fewer memory pages.

    Hashes are uniformly distributed, so interpolation search gets within a few positions of each
    key and a short binary search finishes the lookup. Rare unresolved keys fall back to a full
    binary search.
    """
    if not len(table):
        return find_sorted(table, keys)
    hash_at = partial(table.take, mode="clip")
    density = (len(table) - 1) / (float(table[-1] - table[0]) + 1)
    indices = np.zeros(len(keys), np.int64)
    for _ in range(_INTERPOLATIONS):
        indices += ((keys - hash_at(indices)).view(np.int64) * density).astype(np.int64)
    indices -= _BISECTION_STEPS[0]
    for step in _BISECTION_STEPS:
        indices += step * (hash_at(indices + step) <= keys)
    unresolved = np.flatnonzero(
        (hash_at(indices) > keys) | (hash_at(indices + 1) <= keys)
    )
    indices[unresolved] = np.searchsorted(table, keys[unresolved])
    found = hash_at(indices) == keys
    return found, indices[found]
