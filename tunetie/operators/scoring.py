"""Similarity scoring for text pairs.

The token-set score ranges from 0 to 100 and ignores word order, repeated words, case and
punctuation. Each text is rewritten as the sorted token intersection, followed by the sorted tokens
unique to that text. The ratio of two strings is 200 times the length of their longest common
subsequence (LCS) divided by their combined length. The score is the highest pairwise ratio among
the two texts and their intersection, rounded half to even. A text whose tokens are a subset of the
other's therefore scores 100. A text without tokens scores 0, and a null text gets a null score.

Both strings start with the intersection, so only the remainders need comparing. Only the LCS length
is computed in an Arrow UDF; tokenisation, set operations and arithmetic stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tunetie.functions.signatures import (
    BIGRAM_WORDS,
    bigram_signature,
    missing_bigram_count_sql,
)
from tunetie.functions.subsequence import common_subsequence_length
from tunetie.functions.tokens import token_key, tokens
from tunetie.operators.joins import skew_join, prefilter_join_sides

# Temporary columns for each side, such as `_left_key`: the tokens, the space-joined token key, the
# key length, the tokens unique to that side, and the bitmask words of the bigram signature.
_SIDES = ("left", "right")
_SIDE_COLUMNS = ("tokens", "key", "length", "only", *BIGRAM_WORDS)

_HAS_NULL_TEXT = "_left_length IS NULL OR _right_length IS NULL"
_SHORTER_LENGTH = "least(_left_length, _right_length)"
_INTERSECTION_LENGTH = (
    "if(_left_only = '', _left_length, greatest(_left_length - len(_left_only) - 1, 0))"
)
_SCORE_EXPR = f"""
    CASE
        WHEN {_HAS_NULL_TEXT} THEN NULL
        WHEN {_SHORTER_LENGTH} = 0 THEN 0
        ELSE int(rint(greatest(
            200D * {_INTERSECTION_LENGTH} / ({_INTERSECTION_LENGTH} + {_SHORTER_LENGTH}),
            200D * (_left_length - len(_left_only) + _common) / (_left_length + _right_length)
        )))
    END
"""


def score_token_set(
    pairs: DataFrame, left_col: str, right_col: str, score_col: str = "score"
) -> DataFrame:
    """Add the token-set score of two text columns to a DataFrame of pairs."""
    return _score_pairs(
        _tokenise(_tokenise(pairs, left_col, "left"), right_col, "right"), score_col
    )


def with_token_features(rows: DataFrame, text: str) -> DataFrame:
    """Precompute the token key and bigram signature of `text` for the scoring joins to reuse."""
    if _features_column_name(text) in rows.columns:
        return rows
    features = F.struct(
        F.col("_key").alias("key"), bigram_signature(F.col("_key")).alias("bits")
    )
    keyed = rows.withColumn("_key", token_key(F.col(text)))
    return keyed.withColumn(_features_column_name(text), features).drop("_key")


def scored_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    text_cols: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join on `on` and add the token-set `score` of a left and a right text column.

    Tokenisation runs before the join, so it happens once per row rather than once per pair.
    """
    filtered_left, right = prefilter_join_sides(left, right, on)
    left = filtered_left if how == "inner" else left
    tokenisers = tuple(
        partial(_tokenise, text=text, side=side)
        for text, side in zip(text_cols, _SIDES)
    )
    return _score_pairs(skew_join(left, right, on, how, tokenisers), "score")


def score_threshold_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    text_cols: tuple[str, str],
    min_score: int,
    condition: Column | None = None,
    keep_unscored: bool = False,
) -> DataFrame:
    """Return the rows of `scored_join` that satisfy `condition` and score at least `min_score`.

    A cheap bitwise filter in the join prunes pairs that cannot reach the threshold before they are
    scored. If `keep_unscored` is set, pairs with a null text are retained.
    """
    if not keep_unscored:
        left = left.filter(F.isnotnull(text_cols[0]))
        right = right.filter(F.isnotnull(text_cols[1]))
    left, right = prefilter_join_sides(left, right, on)
    pairs = skew_join(
        _with_bigram_signature(left, text_cols[0], "left"),
        _with_bigram_signature(right, text_cols[1], "right"),
        on,
    )
    pairs = pairs.selectExpr(
        "*", *(f"split(_{s}_key, ' ') AS _{s}_tokens" for s in _SIDES)
    )
    exempt_expr = _HAS_NULL_TEXT if keep_unscored else "false"
    if min_score > 0:
        pairs = pairs.filter(f"{exempt_expr} OR ({_score_prefilter_expr(min_score)})")
    if condition is not None:
        pairs = pairs.filter(condition)
    return _score_pairs(pairs, "score").filter(f"{exempt_expr} OR score >= {min_score}")


def score_edit_distance(
    pairs: DataFrame, left_col: str, right_col: str, distance_col: str = "distance"
) -> DataFrame:
    """Add the Levenshtein distance of two text columns, in code points; null if either is null."""
    return pairs.withColumn(distance_col, F.levenshtein(left_col, right_col))


def filter_by_edit_distance(
    pairs: DataFrame, left_col: str, right_col: str, max_distance: int
) -> DataFrame:
    """Keep pairs within `max_distance` edits, stopping each comparison once it exceeds the limit."""
    return pairs.filter(F.levenshtein(left_col, right_col, max_distance) >= 0)


def score_with(
    pairs: DataFrame,
    left_col: str,
    right_col: str,
    scorer: Callable[[str, str], int],
    score_col: str = "score",
) -> DataFrame:
    """Score each pair with `scorer`. Pairs containing a null skip it and get a null score."""

    @F.arrow_udf(IntegerType())
    def score_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        batch = zip(left_texts.to_pylist(), right_texts.to_pylist())
        scores = [None if a is None or b is None else scorer(a, b) for a, b in batch]
        return pa.array(scores, pa.int32())

    return pairs.withColumn(
        score_col, score_batch.asNondeterministic()(left_col, right_col)
    )


def _features_column_name(text: str) -> str:
    return f"_{text}_prepared"


def _tokenise(rows: DataFrame, text: str, side: str) -> DataFrame:
    token_array = tokens(F.col(text))
    features_col = _features_column_name(text)
    if features_col in rows.columns:
        token_array = F.array_remove(F.split(F.col(features_col)["key"], " "), "")
    tokenised = rows.withColumn(f"_{side}_tokens", token_array).drop(features_col)
    return tokenised.selectExpr(
        "*",
        f"array_join(_{side}_tokens, ' ') AS _{side}_key",
        f"octet_length(_{side}_key) AS _{side}_length",
    )


def _with_bigram_signature(rows: DataFrame, text: str, side: str) -> DataFrame:
    features_col = _features_column_name(text)
    return with_token_features(rows, text).selectExpr(
        f"* EXCEPT ({features_col})",
        f"{features_col}.key AS _{side}_key",
        f"octet_length({features_col}.key) AS _{side}_length",
        *(f"{features_col}.bits.{word} AS _{side}_{word}" for word in BIGRAM_WORDS),
    )


def _score_prefilter_expr(min_score: int) -> str:
    """Build a SQL predicate on bigram signatures that keeps every pair scoring `min_score` or more.

    The predicate counts the shorter text's bigrams that are missing from the longer text. These lie
    outside the shared tokens, which bounds their count if the intersection ratio is to reach the
    threshold. The LCS ratio gives another bound: a character omitted from the LCS breaks at most
    two bigrams in its own text and one in the other. Texts of very different lengths must also
    share a token.
    """
    min_ratio = (min_score - 0.5) / 100 - 1e-9

    def build_bigram_predicate(shorter: str, longer: str) -> str:
        missing_count = missing_bigram_count_sql(f"_{shorter}_", f"_{longer}_")
        intersection_bound = f"{1 - min_ratio / (2 - min_ratio)}D * _{shorter}_length"
        lcs_bound = f"{2 - 1.5 * min_ratio}D * _{shorter}_length + {1 - 1.5 * min_ratio}D * _{longer}_length"
        return f"{missing_count} <= greatest({intersection_bound}, {lcs_bound})"

    return f"""
        if(_left_length <= _right_length, {build_bigram_predicate("left", "right")}, {build_bigram_predicate("right", "left")})
        AND {_SHORTER_LENGTH} > 0
        AND (2D * {_SHORTER_LENGTH} >= {min_ratio}D * (_left_length + _right_length)
             OR arrays_overlap(_left_tokens, _right_tokens))
    """


def _score_pairs(pairs: DataFrame, score_col: str) -> DataFrame:
    # Most pairs share no tokens, and checking for overlap is much cheaper than a set difference.
    difference_exprs = (
        "if(arrays_overlap(_left_tokens, _right_tokens),"
        f" array_join(array_except(_{side}_tokens, _{other_side}_tokens), ' '), _{side}_key)"
        f" AS _{side}_only"
        for side, other_side in (_SIDES, _SIDES[::-1])
    )
    return (
        pairs.selectExpr("*", *difference_exprs)
        .withColumn(
            "_common",
            common_subsequence_length(F.col("_left_only"), F.col("_right_only")),
        )
        .withColumn(score_col, F.expr(_SCORE_EXPR))
        .drop(
            "_common", *(f"_{side}_{name}" for side in _SIDES for name in _SIDE_COLUMNS)
        )
    )
