"""Candidate generation for edit-distance joins, avoiding a cross join.

If a text is split into k + 1 segments, k edits must leave one intact and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", PVLDB 5(3), 2011). The index side emits its segments, the
probe side emits the substrings that could match a segment, and an equi-join on the resulting bucket
key produces the candidates.

Unrelated texts with a common prefix or suffix often share a segment, creating hot buckets. These
need not be joined directly. Two texts within k edits remain within k edits after their shared
segment is removed, so the remainders are segmented repeatedly to reduce the skew.
"""

from __future__ import annotations

from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.functions.signatures import (
    BIGRAM_WORDS,
    bigram_signature,
    missing_bigram_count_sql,
)
from tunetie.operators.frames import union_all
from tunetie.operators.joins import (
    count_rows_per_key,
    bloom_prefilter,
    skew_join,
    salted_join,
)
from tunetie.sources.stages import stage, stage_all

# Cost is measured in pair comparisons in the join. These are the approximate costs of shuffling one
# row to its bucket, and of staging and re-segmenting one row.
SHUFFLE_WORK = 80
CUT_WORK = 400
# At or below this cost, hot buckets are not re-segmented and an individual bucket is not salted.
TOLERATED_WORK = 30_000_000
# Sample one in this many texts to estimate bucket sizes. This affects the plan, never the result.
TEXTS_PER_PROBE = 16

# Reduce duplicates: a pair sharing its first segment (or, failing that, its last) is emitted only
# from that segment's bucket.
_IS_NO_REPEAT = """
    CASE WHEN first_cut = 0 THEN true
         WHEN startswith(probe_text, left(index_text, len(index_text) div (edits + 1))) THEN false
         WHEN first_cut = edits THEN true
         ELSE NOT endswith(probe_text, right(index_text, ceil(len(index_text) / (edits + 1))))
    END
"""


class _SegmentLevel(NamedTuple):
    """Join inputs at one segmentation level, with the cost of their most expensive bucket."""

    probe: DataFrame
    index: DataFrame
    heaviest: float


def build_text_signatures(rows: DataFrame, text_col: str) -> DataFrame:
    """Return the distinct non-null values of `text_col` as `text`, with their bigram signatures."""
    texts = (
        rows.select(F.col(text_col).alias("text")).filter("text IS NOT NULL").distinct()
    )
    return texts.withColumn("bits", bigram_signature(F.col("text"))).select(
        "text", "bits.*"
    )


def find_segment_candidates(probe: DataFrame, index: DataFrame) -> DataFrame:
    """Return (probe_text, index_text, edits) candidates that include every pair within `edits`.

    Both inputs come from `build_text_signatures` and need two additional join keys: `size`, the
    length of the index text, and `edits`. Half-width signatures work if both sides use the same half.
    """
    return find_presegmented_candidates(
        first_cut(probe, shifted=True), first_cut(index, shifted=False)
    )


def first_cut(texts: DataFrame, shifted: bool) -> DataFrame:
    """Assign initial buckets to one `find_segment_candidates` input; set `shifted` for the probe."""
    initial_exprs = (
        "text AS rest",
        "xxhash64(size, edits) AS bucket",
        "int(NULL) AS first_cut",
    )
    return _explode_segments(texts.selectExpr("*", *initial_exprs), shifted)


def find_presegmented_candidates(probe: DataFrame, index: DataFrame) -> DataFrame:
    """Find candidates as `find_segment_candidates` does, for inputs segmented by `first_cut`."""
    first_level, *deeper_levels = _split_hot_buckets(probe, index)
    return union_all(
        _join_buckets(*level)
        for level in (first_level, *map(_prefilter_level, deeper_levels))
    )


def _prefilter_level(level: _SegmentLevel) -> _SegmentLevel:
    """Bloom-filter both sides to reduce the shuffle, as most re-segmented rows have no match."""
    probe = bloom_prefilter(level.probe, level.index, ["bucket"])
    return _SegmentLevel(
        probe, bloom_prefilter(level.index, probe, ["bucket"]), level.heaviest
    )


def _split_hot_buckets(probe: DataFrame, index: DataFrame) -> list[_SegmentLevel]:
    """Repeatedly re-segment hot buckets and return the levels of the cheapest plan found.

    A long common substring takes many levels to remove, and each level multiplies the row count.
    Splitting therefore stops once the accumulated cost reaches the join cost of the best plan.
    """
    completed_levels = []
    completed_cost = 0.0
    split_cost = 0.0
    best_levels, best_cost = [], inf
    while True:
        buckets = _estimate_bucket_sizes(probe, index)
        stats = buckets.selectExpr(
            "nvl(sum(work), 0) AS work",
            "nvl(sum(if(crowded, work, 0)), 0) AS crowd_work",
            "nvl(sum(if(crowded, rows, 0)), 0) AS crowd_rows",
            "nvl(max(work), 0) AS heaviest",
            "nvl(max(if(crowded, 0, work)), 0) AS heaviest_calm",
        ).first()
        if completed_cost + stats.work < best_cost:
            best_levels = [
                *completed_levels,
                _SegmentLevel(probe, index, stats.heaviest),
            ]
            best_cost = completed_cost + stats.work
        completed_cost += stats.work - stats.crowd_work
        split_cost += CUT_WORK * stats.crowd_rows
        if (
            stats.crowd_work <= TOLERATED_WORK
            or completed_cost + split_cost >= best_cost
        ):
            return best_levels

        hot_buckets = stage(buckets.filter("crowded").select("bucket"))
        cold_sides, hot_sides = (
            [skew_join(side, hot_buckets, ["bucket"], how) for side in (probe, index)]
            for how in ("anti", "semi")
        )
        completed_levels.append(_SegmentLevel(*cold_sides, stats.heaviest_calm))
        probe, index = stage_all(*hot_sides)
        probe, index = _explode_segments(probe, shifted=True), _explode_segments(
            index, shifted=False
        )


def _explode_segments(rows: DataFrame, shifted: bool) -> DataFrame:
    """Emit a row per segment, removing the segment from `rest` and hashing it into the bucket key.

    The probe side (`shifted`) tries every valid offset. At least one intact segment is preceded by
    exactly as many edits as segments, with the remaining edits after it. This bounds its shift from
    both ends.
    """
    rows = rows.selectExpr("*", "explode(sequence(0, edits)) AS segment").selectExpr(
        "*",
        "int(segment * size div (edits + 1)) AS start",
        "int((segment + 1) * size div (edits + 1) - segment * size div (edits + 1)) AS width",
    )
    if shifted:
        end_aligned_start = "start + length(rest) - size"
        min_start = (
            f"greatest(0, start - segment, {end_aligned_start} - (edits - segment))"
        )
        max_start = f"least(length(rest) - width, start + segment, {end_aligned_start} + (edits - segment))"
        rows = rows.selectExpr(
            "* EXCEPT (start)",
            f"explode(if({min_start} <= {max_start}, sequence({min_start}, {max_start}), NULL)) AS start",
        )
    return rows.selectExpr(
        "text",
        *_get_signature_columns(rows),
        "edits",
        "nvl(first_cut, segment) AS first_cut",
        "size - width AS size",
        "concat(left(rest, start), substr(rest, start + width + 1)) AS rest",
        "xxhash64(bucket, segment, substr(rest, start + 1, width)) AS bucket",
    )


def _get_signature_columns(rows: DataFrame) -> list[str]:
    return [word for word in BIGRAM_WORDS if word in rows.columns]


def _estimate_bucket_sizes(probe: DataFrame, index: DataFrame) -> DataFrame:
    samples = (
        side.filter(f"pmod(xxhash64(text), {TEXTS_PER_PROBE}) = 0").selectExpr(
            "bucket", "size > edits AS has_more_to_share"
        )
        for side in (probe, index)
    )
    return count_rows_per_key(*samples, weight=TEXTS_PER_PROBE).selectExpr(
        "bucket",
        "left_rows + right_rows AS rows",
        f"left_rows * right_rows + {SHUFFLE_WORK} * rows AS work",
        f"has_more_to_share AND left_rows * right_rows > {CUT_WORK} * rows AS crowded",
    )


def _join_buckets(
    probe: DataFrame, index: DataFrame, max_bucket_cost: float
) -> DataFrame:
    signature_cols = _get_signature_columns(index)
    payload_cols = ("text", *signature_cols)
    probe = probe.selectExpr(
        "bucket", "edits", *(f"{name} AS probe_{name}" for name in payload_cols)
    )
    index = index.selectExpr(
        "bucket", "first_cut", *(f"{name} AS index_{name}" for name in payload_cols)
    )
    if max_bucket_cost > TOLERATED_WORK:
        pairs = salted_join(probe, index, ["bucket"])
    else:
        # Force a sort-merge join: Spark underestimates exploded inputs and might broadcast them.
        pairs = probe.join(index.hint("merge"), "bucket")
    # One edit breaks at most two bigrams.
    pairs = pairs.filter(
        f"{missing_bigram_count_sql('probe_', 'index_', signature_cols)} <= 2D * edits"
        f" AND {missing_bigram_count_sql('index_', 'probe_', signature_cols)} <= 2D * edits AND {_IS_NO_REPEAT}"
    )
    return pairs.select("probe_text", "index_text", "edits")
