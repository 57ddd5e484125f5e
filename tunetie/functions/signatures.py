"""Bit signatures of strings and sets that let a join condition prune most pairs in nanoseconds.

A bit set in only one of two signatures proves that its input has an element the other lacks.
Counting these bits gives a lower bound on the difference, so pruning has no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BIGRAM_WORDS = ("bits0", "bits1", "bits2", "bits3")
# SQL that ORs a signature into two 64-bit words: half the size, still with no false negatives.
FOLDED_BIGRAM_WORDS = ("bits0 | bits2 AS bits0", "bits1 | bits3 AS bits1")

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def bigram_signature(text: Column) -> Column:
    """Hash each character bigram to one of 256 bits, returned as a struct of `BIGRAM_WORDS`.

    The text is treated as space-padded at both ends, so the signature is independent of word order.
    """

    @F.arrow_udf(StructType([StructField(word, LongType()) for word in BIGRAM_WORDS]))
    def bits_of(texts: pa.Array) -> pa.Array:
        _, offsets, data = pa.concat_arrays([texts.cast(pa.large_binary())]).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(data, np.uint8, offsets[-1])
        # Represent each UTF-8 character by its last byte.
        is_last_byte = np.roll(data, -1) & 0xC0 != 0x80
        char_codes = data[is_last_byte].astype(np.uint32)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[is_last_byte]
        # Each text's leading space also serves as trailing padding for the previous text.
        bit_indices = (
            (char_codes << 8 | np.roll(char_codes, -1)) * _HASH_MULTIPLIER
        ) >> 24
        bitmap = np.zeros((len(texts), 256), bool)
        bitmap[row_indices, bit_indices] = True
        packed_words = np.packbits(bitmap, axis=1).view(np.int64)
        return pa.StructArray.from_arrays(
            list(packed_words.T.copy()), names=BIGRAM_WORDS
        )

    # Mark the UDF nondeterministic so Catalyst does not duplicate it into filters on its result.
    return bits_of.asNondeterministic()(F.concat_ws("", F.lit(" "), text))


def missing_bigram_count_sql(
    left_prefix: str, right_prefix: str, words: Sequence[str] = BIGRAM_WORDS
) -> str:
    """Build SQL for a lower bound on the number of bigrams in the left text but not the right.

    `left_prefix` and `right_prefix` are the column name prefixes for each signature's `words`.
    """
    bit_counts = (
        f"bit_count({left_prefix}{word} & ~{right_prefix}{word})" for word in words
    )
    # Sum as doubles to avoid overflow checks, which would cost more than the bit counts.
    return f"(0D + {' + '.join(bit_counts)})"


def array_signature(column: str) -> Column:
    """Compute a 64-bit signature of an array column by hashing each element to one bit."""
    return F.expr(
        f"aggregate(`{column}`, 0L, (bits, member) -> bits | shiftleft(1L, hash(member) & 63))"
    )
