"""Longest common subsequence (LCS) length, a string metric with no Spark built-in.

It uses the bit-vector method of Hyyrö, "Bit-parallel LCS-length computation revisited" (2004).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
# Vectorization only pays off while at least this many pairs in the batch are still active.
_MIN_BATCH_SIZE = 32


def common_subsequence_length(left: Column, right: Column) -> Column:
    """Return the LCS length of two ASCII strings of any length, treating null as empty."""
    # Mark the UDF nondeterministic so Catalyst does not duplicate it in filters on its result.
    return F.arrow_udf(batch_lengths, IntegerType()).asNondeterministic()(left, right)


def batch_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the LCS length of each string pair in an Arrow batch."""
    texts = pa.concat_arrays([left, right]).fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data or b"", np.uint8, offsets[-1])

    starts = offsets[:-1].reshape(2, -1)
    sizes = np.diff(offsets).reshape(2, -1)
    swap = sizes[0] > sizes[1]
    starts = np.where(swap, starts[::-1], starts)
    sizes = np.where(swap, sizes[::-1], sizes)

    short_rows = np.flatnonzero((sizes[0] > 0) & (sizes[0] <= _WORD_BITS))
    longest, batched = np.split(
        short_rows[np.argsort(-sizes[1, short_rows])], [_MIN_BATCH_SIZE]
    )
    lengths = np.zeros(len(left), np.int32)
    if batched.size:
        lengths[batched] = _lcs_length_vectorized(
            data, starts[:, batched], sizes[:, batched]
        )
    for row in (*longest, *np.flatnonzero(sizes[0] > _WORD_BITS)):
        lengths[row] = _lcs_length_scalar(
            texts[row].as_py(), texts[len(left) + row].as_py()
        )
    return pa.array(lengths)


def _lcs_length_vectorized(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute LCS lengths for all pairs at once, using one 64-bit word per pair.

    Row 0 of `starts` and `sizes` describes the shorter string and row 1 the longer one. Pairs must
    be sorted by `sizes[1]` in descending order.
    """
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0) - 1
    symbols = alphabet.astype(np.uint8)[data]
    alphabet_size = alphabet[-1] + 1
    mask_offsets = np.arange(sizes.shape[1]) * alphabet_size

    positions = np.arange(sizes[0].sum()) - np.repeat(
        np.cumsum(sizes[0]) - sizes[0], sizes[0]
    )
    slots = (
        np.repeat(mask_offsets, sizes[0])
        + symbols[np.repeat(starts[0], sizes[0]) + positions]
    )
    symbol_masks = np.zeros(mask_offsets.size * alphabet_size, np.uint64)
    np.add.at(symbol_masks, slots, np.uint64(1) << positions.astype(np.uint64))

    state = np.full(mask_offsets.size, np.iinfo(np.uint64).max)
    active_counts = np.searchsorted(-sizes[1], -np.arange(sizes[1, 0]))
    for step, count in enumerate(active_counts):
        active = state[:count]
        matches = (
            active
            & symbol_masks[mask_offsets[:count] + symbols[starts[1, :count] + step]]
        )
        state[:count] = (active + matches) | (active - matches)
    return np.bitwise_count(~state)


def _lcs_length_scalar(left: bytes, right: bytes) -> int:
    """Compute the LCS length of one pair with the same recurrence on arbitrary-precision ints."""
    symbol_masks = [0] * 256
    for position, symbol in enumerate(left):
        symbol_masks[symbol] |= 1 << position
    state = full_mask = (1 << len(left)) - 1
    for symbol in right:
        matches = state & symbol_masks[symbol]
        state = ((state + matches) | (state - matches)) & full_mask
    return len(left) - state.bit_count()
