"""MinHash LSH band keys: similar sets are likely to share a key, while unrelated sets are not."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def band_keys(
    tokens: Column, bands: int, hashes_per_band: int, seed: int = 0
) -> Column:
    """Compute one LSH key per band for a non-empty array column.

    Two sets with Jaccard similarity s share a key with probability
    1 - (1 - s^hashes_per_band)^bands.
    """
    shape = (bands, hashes_per_band)
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=shape, dtype=np.uint32) | 1
    )

    @F.arrow_udf(ArrayType(LongType()))
    def keys_of(token_sets: pa.Array) -> pa.Array:
        hashes = token_sets.flatten().to_numpy().view(np.uint32)
        offsets = token_sets.offsets.to_numpy()
        start_offsets = offsets[:-1] - offsets[0]
        keys = np.empty((len(token_sets), bands), np.uint64)
        for band in range(bands):
            key = np.full(len(token_sets), band, np.uint64)
            for multiplier in multipliers[band]:
                key = key * _HASH_MULTIPLIER + np.minimum.reduceat(
                    hashes * multiplier, start_offsets
                )
            keys[:, band] = key
        output_offsets = np.arange(0, keys.size + 1, bands, dtype=np.int32)
        return pa.ListArray.from_arrays(output_offsets, keys.view(np.int64).ravel())

    return keys_of(F.transform(tokens, lambda token: F.hash(token)))
