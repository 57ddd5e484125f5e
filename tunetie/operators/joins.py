"""Equi-joins that handle skewed join keys.

Adaptive query execution splits partitions that are large in bytes, but not small ones whose join
output explodes into billions of rows. A side under the session's broadcast threshold is broadcast
to avoid the shuffle. Above that threshold, hot keys are salted on both sides, and each salt bucket
(one combination of left and right salt) is joined independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.operators.frames import format_column_list
from tunetie.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_plan_bytes,
    get_shuffle_partitions,
)

# A key is hot if its input rows or output pairs exceed these thresholds.
HOT_ROWS = 20_000
HOT_PAIRS = 250_000
# Sample one row in this many to estimate key counts. This affects partitioning, never the result.
ROWS_PER_PROBE = 32
# Use several salt buckets (tiles) per partition to balance partition sizes.
_TILES_PER_PARTITION = 16
# Maximum number of 64-bit words in a Bloom filter, which keeps it safe to broadcast.
SIEVE_WORDS = 1 << 20

_JOIN_TYPES = ("inner", "left", "semi", "anti")
_SLICE_COLUMNS = ("_left_slice", "_right_slice")
_GRID_COLUMNS = ("_left_slices", "_right_slices")

# Transforms that add columns to the left and right sides. They should avoid Python UDFs, after
# which Spark loses track of the partitioning and shuffles again.
type Preparation = tuple[
    Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]
]
_UNPREPARED: Preparation = (lambda rows: rows, lambda rows: rows)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    prepare: Preparation = _UNPREPARED,
) -> DataFrame:
    """Compute `left.join(right, on, how)` as a broadcast join if possible, else as a salted join.

    `how` must be inner, left, semi or anti. Columns added by `prepare` are computed before the
    join, but are not shuffled.
    """
    threshold = get_broadcast_threshold(left.sparkSession)
    prepared_left = prepare[0](left)
    prepared_right = prepare[1](right)
    right_bytes = estimate_plan_bytes(prepared_right)
    if how == "inner" and estimate_plan_bytes(prepared_left) <= min(
        threshold, right_bytes
    ):
        return F.broadcast(prepared_left).join(prepared_right, list(on))
    if right_bytes <= threshold:
        return prepared_left.join(F.broadcast(prepared_right), list(on), how)
    return salted_join(left, right, on, how, prepare)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    prepare: Preparation = _UNPREPARED,
) -> DataFrame:
    """Run a shuffle join that salts hot keys on both sides.

    Each row of a hot key gets a salt and is replicated for every salt of the other side, so each
    pair is joined in exactly one bucket. The salt is a hash of the row, so task retries reproduce
    it. Identical rows get the same salt, so aggregate or drop duplicates first. Detecting hot keys
    reads both sides a second time, reusing their last shuffle output where Spark can.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}: {how!r}")
    keys_not_null = _keys_not_null_expr(on)
    right = right.filter(keys_not_null)
    if how in ("inner", "semi"):
        left = left.filter(keys_not_null)

    # Semi and anti joins need all right rows of a key together, so the right side is never split.
    salt_counts = F.broadcast(
        _compute_salt_counts(left, right, on, slice_right=how in ("inner", "left"))
    )
    left = _salt_rows(left, on, salt_counts, own="left", other="right")
    right = _salt_rows(right, on, salt_counts, own="right", other="left").selectExpr(
        f"* EXCEPT ({format_column_list(_GRID_COLUMNS)})", "true AS _found"
    )
    salted_keys = [*on, *_SLICE_COLUMNS]
    if prepare is not _UNPREPARED:
        left = prepare[0](left.repartition(*salted_keys))
        right = prepare[1](right.repartition(*salted_keys))
    joined = left.join(right.hint("merge"), salted_keys, how)
    if how == "left":
        # A key with multiple right salts always has a match, so drop rows from its empty buckets.
        joined = joined.filter("_found OR nvl(_right_slices, 1) = 1")
    return joined.drop(*_SLICE_COLUMNS, *_GRID_COLUMNS, "_found")


def prefilter_join_sides(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Drop unmatched rows from the large side if the other side's join keys can be broadcast.

    The inner join result is unchanged. Catalyst pushes the semi join below the large side's
    aggregations, so unmatched rows are neither shuffled nor prepared for scoring.
    """
    threshold = get_broadcast_threshold(left.sparkSession)
    left_keys = left.select(*on)
    right_keys = right.select(*on)
    left_bytes = estimate_plan_bytes(left_keys)
    right_bytes = estimate_plan_bytes(right_keys)
    if left_bytes <= threshold < right_bytes:
        right = right.join(F.broadcast(left_keys), list(on), "semi")
    elif right_bytes <= threshold < left_bytes:
        left = left.join(F.broadcast(right_keys), list(on), "semi")
    return left, right


def build_bloom_filter(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Build a Bloom filter DataFrame from the keys of `rows`. Each key sets two bits of a word."""
    word_index, bit_mask = _bloom_position_exprs(on)
    keys = rows.filter(_keys_not_null_expr(on))
    return keys.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _set_bits")
    )


def apply_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep `rows` whose key is in `bloom_filter`, plus false positives. Key types must match."""
    word_index, bit_mask = _bloom_position_exprs(on)
    might_contain = F.expr(f"{word_index} = _word AND ({bit_mask}) & ~_set_bits = 0")
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi")


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most `rows` whose key is missing from `build_side`, without shuffling them.

    Unlike `prefilter_join_sides`, this supports any number of keys, but an exact join must follow:
    the false positive rate is about 1 in 14 at ten million keys. Building the Bloom filter takes
    an extra scan of `build_side`.
    """
    if rows.select(*on).dtypes != build_side.select(*on).dtypes:
        # Equal values of different types hash differently.
        return rows
    return apply_bloom_filter(rows, build_bloom_filter(build_side, on), on)


def bloom_prefilter_if_large(
    rows: DataFrame, build_side: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply `bloom_prefilter`, unless broadcasting the `build_side` keys can avoid the shuffle."""
    return (
        rows
        if fits_broadcast(build_side.select(*on))
        else bloom_prefilter(rows, build_side, on)
    )


def exact_key_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Inner join on equal keys, keeping the left key name and suffixing overlapping columns."""
    left_names = {name.lower() for name in left.columns}
    shared_names = {
        name.lower() for name in right.columns if name != right_on
    } & left_names

    def rename_columns(df: DataFrame, key: str, suffix: str) -> DataFrame:
        names = [
            (
                left_on
                if name == key
                else name + suffix if name.lower() in shared_names else name
            )
            for name in df.columns
        ]
        return df.toDF(*names)

    return skew_join(
        rename_columns(left, left_on, suffixes[0]),
        rename_columns(right, right_on, suffixes[1]),
        [left_on],
    )


def count_rows_per_key(
    left_keys: DataFrame, right_keys: DataFrame, weight: int = 1
) -> DataFrame:
    """Count `left_rows` and `right_rows` per key, scaling both counts by `weight`."""
    all_keys = left_keys.selectExpr("*", "true AS _is_left").union(
        right_keys.selectExpr("*", "false")
    )
    return all_keys.groupBy(*left_keys.columns).agg(
        F.expr(f"{weight}D * count_if(_is_left) AS left_rows"),
        F.expr(f"{weight}D * count_if(NOT _is_left) AS right_rows"),
    )


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str], slice_right: bool
) -> DataFrame:
    """Compute the number of left and right salts for the hottest keys.

    The row count is capped at the maximum number of buckets, so the result is safe to broadcast.
    A key beyond the cap has less than one bucket's share of the total work and is joined unsalted.
    """
    max_buckets = _TILES_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    samples = [
        side.filter(f"pmod({_row_hash_expr(side)}, {ROWS_PER_PROBE}) = 0").selectExpr(
            _key(on)
        )
        for side in (left, right)
    ]
    # Buckets with equal row counts from both sides minimize replication.
    right_salts_expr = (
        "least(tiles, greatest(1, floor(sqrt(tiles / shape))))" if slice_right else "1"
    )
    return (
        count_rows_per_key(*samples, weight=ROWS_PER_PROBE)
        .selectExpr(
            "_key",
            "greatest(left_rows, 1) / greatest(right_rows, 1) AS shape",
            "right_rows > 0 AS has_partners",
            f"greatest((left_rows + right_rows) / {HOT_ROWS}, left_rows * right_rows / {HOT_PAIRS})"
            " AS work",
            f"least(ceil(work * {_TILES_PER_PARTITION}), {max_buckets}) AS tiles",
        )
        .filter("work > 1")
        .orderBy(F.desc("work"), "_key")
        .limit(max_buckets)
        .selectExpr(
            "_key",
            "int(least(tiles, ceil(sqrt(tiles * shape)))) AS _left_slices",
            f"int(if(has_partners, {right_salts_expr}, 1)) AS _right_slices",
        )
    )


def _salt_rows(
    side: DataFrame, on: Sequence[str], salt_counts: DataFrame, own: str, other: str
) -> DataFrame:
    return (
        side.selectExpr("*", _key(on))
        .join(salt_counts, "_key", "left")
        .selectExpr(
            "* EXCEPT (_key)",
            f"int(pmod({_row_hash_expr(side)}, nvl(_{own}_slices, 1))) AS _{own}_slice",
            f"explode(sequence(0, nvl(_{other}_slices, 1) - 1)) AS _{other}_slice",
        )
    )


def _bloom_position_exprs(on: Sequence[str]) -> tuple[str, str]:
    key_hash = f"xxhash64({format_column_list(on)})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (48, 56)
    )
    return f"pmod({key_hash}, {SIEVE_WORDS})", " | ".join(bits)


def _keys_not_null_expr(on: Sequence[str]) -> str:
    return " AND ".join(f"`{name}` IS NOT NULL" for name in on)


def _key(on: Sequence[str]) -> str:
    """Return SQL wrapping the join key in a struct, so null keys also match their salt counts."""
    return f"struct({format_column_list(on)}) AS _key"


def _row_hash_expr(df: DataFrame) -> str:
    """Return SQL that hashes a row, excluding internal columns with a leading underscore."""
    return f"xxhash64({format_column_list(name for name in df.columns if not name.startswith('_'))})"
