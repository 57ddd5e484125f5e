"""An exact edit distance join with a threshold proportional to text length.

Short texts use the same segment matching as a fixed-threshold join. The number of segment keys is
cubic in the edits allowed, so long texts are matched by counting shared chunks instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame

from tunetie.operators.edit_join import find_verified_pairs
from tunetie.operators.joins import skew_join, salted_join
from tunetie.operators.segments import find_segment_candidates
from tunetie.operators.sizing import stage_unless_small, spread_if_small

MAX_SEGMENT_EDITS = 10


def find_relative_distance_pairs(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    max_share: Fraction,
    distance_column: str = "distance",
) -> DataFrame:
    """Return distinct text pairs whose distance is at most `max_share` of the longer text's length.

    Both DataFrames are read more than once, so stage them if they are expensive to compute.
    """
    if not 0 < max_share < Fraction(1, 2):
        raise ValueError(f"max_share must lie between 0 and 1/2: {max_share}")
    bounds = _EditBounds(max_share)

    def find_candidates(probe: DataFrame, index: DataFrame) -> DataFrame:
        short_candidates = _find_short_candidates(probe, index, bounds)
        return short_candidates.unionByName(_find_long_candidates(probe, index, bounds))

    return find_verified_pairs(
        left, right, (left_on, right_on, distance_column), find_candidates
    )


@dataclass(frozen=True)
class _EditBounds:
    """Integer length and edit bounds for a threshold of `share` times the longer text's length."""

    share: Fraction

    @property
    def long_from(self) -> int:
        """The minimum length at which the allowed edits exceed `MAX_SEGMENT_EDITS`."""
        return ceil((MAX_SEGMENT_EDITS + 1) / self.share)

    @property
    def shortest_long_partner(self) -> int:
        """The minimum length of a text that can match a long text."""
        return self.long_from - int(self.long_from * self.share)

    @property
    def chunk_width(self) -> int:
        """The maximum width giving every text in a long pair more chunks than allowed edits."""
        length = self.shortest_long_partner
        max_edits = length * self.share / (1 - self.share)
        return max(1, ceil((length + 1) / (max_edits + 1)) - 1)

    def edits(self, longer_length: str) -> str:
        """Return SQL for the maximum edit distance, given the length of the longer text."""
        return f"int({longer_length} * {self.share.numerator}L div {self.share.denominator})"

    def longest_partner(self, length: str) -> str:
        """Return SQL for the maximum length of a text that can match one of the given length."""
        min_similarity = 1 - self.share
        return f"int({length} * {min_similarity.denominator}L div {min_similarity.numerator})"


def _find_short_candidates(
    probe: DataFrame, index: DataFrame, bounds: _EditBounds
) -> DataFrame:
    """Find candidate pairs in which both texts are short."""
    is_short = f"length(text) < {bounds.long_from}"
    base_edits = bounds.edits("length(text)")
    max_length = (
        f"least({bounds.longest_partner('length(text)')}, {bounds.long_from - 1})"
    )
    probe_by_match_length = (
        spread_if_small(probe.filter(is_short))
        .selectExpr(
            "*", f"explode(sequence(length(text) - {base_edits}, {max_length})) AS size"
        )
        .selectExpr("*", f"{bounds.edits('greatest(length(text), size)')} AS edits")
    )
    index_by_threshold = spread_if_small(index.filter(is_short)).selectExpr(
        "*",
        "length(text) AS size",
        f"explode(sequence({base_edits}, {bounds.edits(max_length)})) AS edits",
    )
    return find_segment_candidates(probe_by_match_length, index_by_threshold)


def _find_long_candidates(
    probe: DataFrame, index: DataFrame, bounds: _EditBounds
) -> DataFrame:
    """Find candidate pairs in which at least one text is long.

    The index text is split into fixed-width chunks. Each edit changes at most one chunk, so all
    other chunks must appear in the probe text, shifted by no more than the allowed edits.
    """
    width = bounds.chunk_width
    probe = _select_long_texts(probe, "probe", bounds)
    index = _select_long_texts(index, "index", bounds)
    chunks = _explode_chunks(probe, "probe", width, step=1), _explode_chunks(
        index, "index", width, step=width
    )
    longer_length = "greatest(probe_size, index_size)"
    shift = "abs(probe_at - index_at) + abs((probe_size - probe_at) - (index_size - index_at))"
    pairs = (
        salted_join(*chunks, ["chunk"])
        .selectExpr("*", f"{bounds.edits(longer_length)} AS edits")
        .filter(f"{longer_length} >= {bounds.long_from} AND {shift} <= edits")
        .groupBy("probe_id", "probe_size", "index_id", "index_size", "edits")
        .count()
        .filter(f"count >= index_size div {width} - edits")
    )
    pairs = skew_join(pairs, probe, ["probe_id", "probe_size"])
    pairs = skew_join(pairs, index, ["index_id", "index_size"])
    return pairs.select("probe_text", "index_text", "edits")


def _select_long_texts(texts: DataFrame, side: str, bounds: _EditBounds) -> DataFrame:
    """Select texts eligible for a long pair, adding a hash id so chunks need not carry the text."""
    eligible = texts.select("text").filter(
        f"length(text) >= {bounds.shortest_long_partner}"
    )
    return stage_unless_small(eligible).selectExpr(
        f"text AS {side}_text",
        f"xxhash64(text) AS {side}_id",
        f"length(text) AS {side}_size",
    )


def _explode_chunks(texts: DataFrame, side: str, width: int, step: int) -> DataFrame:
    offsets_expr = f"explode(sequence(0, {side}_size - {width}, {step})) AS {side}_at"
    return texts.selectExpr("*", offsets_expr).selectExpr(
        f"* EXCEPT ({side}_text)",
        f"xxhash64(substr({side}_text, {side}_at + 1, {width})) AS chunk",
    )
