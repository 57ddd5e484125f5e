"""Exact joins on Levenshtein distance, measured in code points.

Texts on both sides are deduplicated first, so even a very frequent text is processed only once.
Equi-joins on text segments generate candidate pairs, which are verified by computing the distance.

Inputs are read more than once. Only the joins that return full rows stage their own inputs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.functions.signatures import FOLDED_BIGRAM_WORDS
from tunetie.operators.frames import with_columns_evaluated_once
from tunetie.operators.joins import (
    build_bloom_filter,
    bloom_prefilter,
    bloom_prefilter_if_large,
    skew_join,
    apply_bloom_filter,
)
from tunetie.operators.segments import (
    find_presegmented_candidates,
    first_cut,
    find_segment_candidates,
    build_text_signatures,
)
from tunetie.operators.sizing import (
    fits_broadcast,
    estimate_plan_bytes,
    spread_if_small,
)
from tunetie.sources.stages import stage, stage_all


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    max_distance: int,
    distance_column: str = "distance",
) -> DataFrame:
    """Join rows whose texts are within `max_distance` edits, and add the distance as a column.

    The two DataFrames must not share column names.
    """
    left, right = stage_all(left, right)
    matches = join_near_texts(
        left, right, left_on, right_on, max_distance, distance_column
    )
    return _join_source_rows(matches, right, right_on)


class EditIndex:
    """An index over static `rows`, segmented and staged once for joins with many small batches."""

    def __init__(self, rows: DataFrame, column: str, max_distance: int):
        self.rows = stage(rows)
        self.column = column
        self.max_distance = max_distance
        texts = _prepare_index(build_text_signatures(self.rows, column), max_distance)
        self.segments = stage(first_cut(texts, shifted=False))
        self.sieve = stage(build_bloom_filter(self.segments, ["bucket"]))

    def near_pairs(
        self, batch: DataFrame, on: str, distance_column: str = "distance"
    ) -> DataFrame:
        """Return the distinct (batch text, indexed text) pairs within `max_distance` edits."""
        texts = _prepare_probe(
            build_text_signatures(batch, on), self.max_distance, self.max_distance
        )
        probe = stage(
            apply_bloom_filter(first_cut(texts, shifted=True), self.sieve, ["bucket"])
        )
        index = bloom_prefilter(self.segments, probe, ["bucket"])
        return _verify_candidates(find_presegmented_candidates(probe, index)).toDF(
            on, self.column, distance_column
        )

    def join(
        self, batch: DataFrame, on: str, distance_column: str = "distance"
    ) -> DataFrame:
        """Join the indexed rows to `batch`, returning the same rows as `edit_distance_join`."""
        batch = stage(batch)
        matches = skew_join(
            stage(self.near_pairs(batch, on, distance_column)), self.rows, [self.column]
        )
        return _join_source_rows(stage(matches), batch, on)


def join_near_texts(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    max_distance: int,
    distance_column: str = "distance",
) -> DataFrame:
    """Join each left row to every distinct matching right text, for later use as a join key."""
    pairs = near_pairs(left, right, left_on, right_on, max_distance, distance_column)
    return stage(
        skew_join(pairs if fits_broadcast(left) else stage(pairs), left, [left_on])
    )


def near_pairs(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    max_distance: int,
    distance_column: str = "distance",
) -> DataFrame:
    """Return the distinct (left text, right text) pairs within `max_distance` edits."""
    find_candidates = partial(
        _find_fixed_distance_candidates, edits=max_distance, longer_by=max_distance
    )
    return find_verified_pairs(
        left, right, (left_on, right_on, distance_column), find_candidates
    )


def edit_distance_self_join(
    rows: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return each unordered pair of distinct texts in `column` within `max_distance` edits.

    The result has the columns `text`, `other_text` and `distance`.
    """
    texts = build_text_signatures(rows, column)
    candidates = _find_fixed_distance_candidates(
        texts, texts, max_distance, longer_by=0
    ).filter("length(index_text) < length(probe_text) OR index_text < probe_text")
    return _verify_candidates(candidates).toDF("text", "other_text", "distance")


def find_verified_pairs(
    left: DataFrame,
    right: DataFrame,
    columns: tuple[str, str, str],
    find_candidates: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Verify the pairs from `find_candidates(probe, index)`, using the smaller side as the probe.

    `columns` names the left text, right text and distance columns.
    """
    left_on, right_on, distance_column = columns
    left_texts = build_text_signatures(left, left_on)
    right_texts = build_text_signatures(right, right_on)
    if estimate_plan_bytes(left_texts) <= estimate_plan_bytes(right_texts):
        return _verify_candidates(find_candidates(left_texts, right_texts)).toDF(
            *columns
        )
    return (
        _verify_candidates(find_candidates(right_texts, left_texts))
        .toDF(right_on, left_on, distance_column)
        .select(*columns)
    )


def _join_source_rows(matches: DataFrame, rows: DataFrame, on: str) -> DataFrame:
    return skew_join(
        matches, spread_if_small(bloom_prefilter_if_large(rows, matches, [on])), [on]
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    distance = F.expr("levenshtein(probe_text, index_text, edits)")
    scored = with_columns_evaluated_once(candidates, {"distance": distance})
    return scored.filter("distance >= 0").drop("edits").distinct()


def _find_fixed_distance_candidates(
    probe: DataFrame, index: DataFrame, edits: int, longer_by: int
) -> DataFrame:
    return find_segment_candidates(
        _prepare_probe(probe, edits, longer_by), _prepare_index(index, edits)
    )


def _prepare_probe(texts: DataFrame, edits: int, longer_by: int) -> DataFrame:
    lengths_expr = (
        f"sequence(greatest(length(text) - {edits}, 0), length(text) + {longer_by})"
    )
    return spread_if_small(texts).selectExpr(
        "text",
        *FOLDED_BIGRAM_WORDS,
        f"explode({lengths_expr}) AS size",
        f"{edits} AS edits",
    )


def _prepare_index(texts: DataFrame, edits: int) -> DataFrame:
    if edits < 0:
        raise ValueError(f"the largest distance cannot be negative: {edits}")
    return texts.selectExpr(
        "text", *FOLDED_BIGRAM_WORDS, "length(text) AS size", f"{edits} AS edits"
    )
