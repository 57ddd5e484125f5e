"""Jaccard similarity joins on texts split into sets.

Each distinct text gets a few signatures. Texts that share a signature become candidate pairs,
which are then verified by computing their exact overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.functions.minhash import band_keys
from tunetie.functions.signatures import array_signature
from tunetie.operators.frames import with_columns_evaluated_once
from tunetie.operators.joins import salted_join
from tunetie.operators.sizing import spread_if_small
from tunetie.sources.stages import stage, stage_all

Splitter = Callable[[Column], Column]

# Rank only this many of the most frequent members to bound the broadcast size (two numbers per
# member). All other members are treated as equally rare.
_MAX_RANKED_MEMBERS = 20_000
# Sets below this size are indexed by member pairs; larger sets would generate too many pairs.
LARGE_SET_THRESHOLD = 32
_HASHES_PER_BAND = 5


def set_similarity_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    splitter: Splitter,
    min_similarity: Fraction,
) -> DataFrame:
    """Return all distinct text pairs with a Jaccard similarity of at least `min_similarity`.

    With members sorted by ascending frequency, similar sets share two members in their prefixes
    (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012), so one frequent member
    alone does not produce a candidate. `shared` is the intersection size and `total` the union size.
    """
    _validate_min_similarity(min_similarity)
    sides = stage_all(
        _build_distinct_sets(left, left_on, splitter),
        _build_distinct_sets(right, right_on, splitter),
    )
    member_dfs = [
        sets.selectExpr("text", "explode(members) AS member") for sets in sides
    ]
    member_dfs = [df.withColumn("member", F.xxhash64("member")) for df in member_dfs]
    member_counts = (
        member_dfs[0]
        .unionByName(member_dfs[1])
        .groupBy("member")
        .count()
        .filter("count > 1")
    )
    frequent_members = F.broadcast(
        stage(
            member_counts.orderBy(F.desc("count"), "member").limit(_MAX_RANKED_MEMBERS)
        )
    )
    signature_dfs = (
        _build_prefix_signatures(df, frequent_members, min_similarity)
        for df in member_dfs
    )
    return _join_and_verify(*signature_dfs, splitter, min_similarity).toDF(
        left_on, right_on, "shared", "total"
    )


def minhash_similarity_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    splitter: Splitter,
    min_similarity: Fraction,
    miss_rate: float = 0.0125,
) -> DataFrame:
    """Approximate `set_similarity_join` with MinHash LSH, for sets that have no rare members.

    The false negative rate is `miss_rate` at exactly `min_similarity`, much lower for more similar
    pairs, and zero for identical sets. Pairs below `min_similarity` are never returned.
    """
    _validate_min_similarity(min_similarity)
    band_miss_rate = 1 - min_similarity**_HASHES_PER_BAND
    num_bands = ceil(log(miss_rate) / log(band_miss_rate)) if band_miss_rate else 1
    signature_dfs = (
        _build_distinct_sets(df, text_col, splitter).select(
            "text",
            F.size("members").alias("size"),
            array_signature("members").alias("bits"),
            band_keys(F.col("members"), num_bands, _HASHES_PER_BAND).alias(
                "signatures"
            ),
        )
        for df, text_col in ((left, left_on), (right, right_on))
    )
    return _join_and_verify(*signature_dfs, splitter, min_similarity).toDF(
        left_on, right_on, "shared", "total"
    )


def _validate_min_similarity(min_similarity: Fraction) -> None:
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the minimum similarity must be above 0 and at most 1: {min_similarity}"
        )


def _build_distinct_sets(df: DataFrame, text_col: str, splitter: Splitter) -> DataFrame:
    texts = spread_if_small(
        df.select(F.col(text_col).alias("text")).dropna().distinct()
    )
    sets = with_columns_evaluated_once(texts, {"members": splitter(F.col("text"))})
    return sets.filter("size(members) > 0")


def _build_prefix_signatures(
    members: DataFrame, frequent_members: DataFrame, min_similarity: Fraction
) -> DataFrame:
    min_overlap = (
        f"int(ceil(size * {min_similarity.numerator} / {min_similarity.denominator}))"
    )
    single_signatures = "slice(ordered, 1, size - least_shared + 1)"
    pair_signatures = (
        "flatten(transform(slice(ordered, 1, size - least_shared + 2),"
        " (member, at) -> transform(slice(ordered, 1, at), earlier -> xxhash64(earlier, member))))"
    )
    return (
        members.join(frequent_members, "member", "left")
        .groupBy("text")
        .agg(
            F.expr("sort_array(collect_list(struct(count, member))).member AS ordered")
        )
        .selectExpr("*", "size(ordered) AS size")
        .selectExpr("*", f"{min_overlap} AS least_shared")
        .select(
            "text",
            "size",
            array_signature("ordered").alias("bits"),
            F.expr(
                f"concat(if(size >= {LARGE_SET_THRESHOLD} OR least_shared = 1, {single_signatures}, array()),"
                f" if(least_shared < {LARGE_SET_THRESHOLD}, {pair_signatures}, array())) AS signatures"
            ),
        )
    )


def _join_and_verify(
    left: DataFrame, right: DataFrame, splitter: Splitter, min_similarity: Fraction
) -> DataFrame:
    """Join two (text, size, bits, signatures) DataFrames and verify each candidate's overlap."""
    left, right = (
        signature_df.selectExpr(
            "explode(signatures) AS signature",
            *(f"{name} AS {side}_{name}" for name in ("text", "size", "bits")),
        )
        for side, signature_df in zip(("left", "right"), stage_all(left, right))
    )
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    candidates = salted_join(left, right, ["signature"]).filter(
        f"{denominator}L * least(left_size, right_size) >= {numerator}L * greatest(left_size, right_size)"
        f" AND {denominator + numerator}L * bit_count(left_bits ^ right_bits)"
        f" <= {denominator - numerator}L * (left_size + right_size)"
    )
    overlap = F.size(
        F.array_intersect(splitter(F.col("left_text")), splitter(F.col("right_text")))
    )
    pairs = candidates.selectExpr(
        "left_text", "right_text", "left_size + right_size AS sizes"
    )
    return (
        with_columns_evaluated_once(pairs.distinct(), {"shared": overlap})
        .filter(f"{denominator + numerator}L * shared >= {numerator}L * sizes")
        .selectExpr("left_text", "right_text", "shared", "sizes - shared AS total")
    )
