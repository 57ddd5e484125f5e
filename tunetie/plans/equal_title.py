"""Equal-title matching: join songs and assets on cleaned title, then score writer similarity.

`songs` are cleaned rows with an id, `title` and `composer`; `assets` have an id, `title` and
`writers`. Extra columns are passed through. Each pair is classified as match, review or reject.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.functions.text import Rule, unchanged
from tunetie.operators.joins import exact_key_join, skew_join
from tunetie.operators.scoring import (
    score_threshold_join,
    with_token_features,
    score_with,
    scored_join,
)
from tunetie.plans.cleaning import EXACT_ASSETS, EXACT_CATALOG
from tunetie.sources.stages import stage

# Minimum writer score for a confident match.
MINIMUM_SCORE = 85
# Sentinel for a missing writer where a number is required; higher than any real score.
MISSING_WRITER_SCORE = 110

WRITER_COLUMNS = ("composer", "writers")
PAIR_COLUMNS = ("song_id", "asset_id", "title", "composer", "writers")
SCORED_COLUMNS = ("song_id", "score", "asset_id", "title", "composer", "writers")


def writer_is_missing() -> Column:
    """Return a condition that is true when the song, the asset or both have a null writer."""
    return F.isnull("composer") | F.isnull("writers")


def outcome(min_score: int = MINIMUM_SCORE) -> Column:
    """Classify a scored pair as review, match or reject."""
    return (
        F.when(writer_is_missing(), "review")
        .when(F.col("score") >= min_score, "match")
        .otherwise("reject")
        .alias("outcome")
    )


def prepare_songs(songs: DataFrame) -> DataFrame:
    """Stage `songs` with tokenised composers, for reuse across batches of assets."""
    return stage(with_token_features(songs, "composer"))


def candidates(songs: DataFrame, assets: DataFrame) -> DataFrame:
    """Join songs and assets on title, adding a suffix to other shared column names."""
    return exact_key_join(songs, assets, "title", "title", ("_song", "_asset"))


def score_candidates(songs: DataFrame, assets: DataFrame) -> DataFrame:
    """Return candidate pairs with their writers' token-set `score`, null if either is missing."""
    return scored_join(songs, assets, ["title"], WRITER_COLUMNS)


def score_candidates_with(
    songs: DataFrame, assets: DataFrame, scorer: Callable[[str, str], int]
) -> DataFrame:
    """Return candidate pairs with `scorer(composer, writers)` as their `score`."""
    return score_with(candidates(songs, assets), *WRITER_COLUMNS, scorer)


def matches(
    songs: DataFrame, assets: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Return the candidate pairs that score at least `min_score`, with their `score`."""
    return score_threshold_join(songs, assets, ["title"], WRITER_COLUMNS, min_score)


def match_with_extra_rules(
    catalog: DataFrame,
    export: DataFrame,
    title: Rule = unchanged,
    writer: Rule = unchanged,
    min_score: int = MINIMUM_SCORE,
) -> DataFrame:
    """Match two raw tables, applying extra title and writer rules before the standard cleaning."""
    songs = EXACT_CATALOG.preceded_by(title, writer).clean(catalog)
    assets = EXACT_ASSETS.preceded_by(title, writer).clean(export)
    return matches(songs, assets, min_score)


def get_review_candidates(songs: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the candidate pairs that need manual review for a missing writer, without scoring.

    The join key includes a flag for assets without writers. Every song joins to those assets, and
    songs without a composer also join to the rest, so no pairs need filtering after the join.
    """
    flag_expr = "explode(if(composer IS NULL, array(true, false), array(true))) AS _lacks_writers"
    assets = assets.withColumn("_lacks_writers", F.isnull("writers"))
    pairs = skew_join(
        songs.selectExpr("*", flag_expr), assets, ["title", "_lacks_writers"]
    )
    return pairs.drop("_lacks_writers")


def get_matches_and_reviews(
    songs: DataFrame, assets: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Return the match and review pairs with their `score` and `outcome`, using a single join."""
    pairs = score_threshold_join(
        songs, assets, ["title"], WRITER_COLUMNS, min_score, keep_unscored=True
    )
    return pairs.withColumn("outcome", outcome(min_score))


def with_asset_outcomes(
    songs: DataFrame, assets: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Add `best_score` and `outcome` to each of the distinct rows in `assets`.

    Outcomes, in order of precedence, are matched, review, rejected and no_candidate.
    """
    songs = songs.withColumn("_paired", F.lit(True))
    pairs = scored_join(assets, songs, ["title"], WRITER_COLUMNS[::-1], how="left")
    asset_stats = pairs.groupBy(*assets.columns).agg(
        F.count("_paired").alias("pairs"),
        F.count("score").alias("scored_pairs"),
        F.max("score").alias("best_score"),
    )
    return asset_stats.select(
        *assets.columns, "best_score", match_outcome(min_score).alias("outcome")
    )


def match_outcome(min_score: int = MINIMUM_SCORE) -> Column:
    """Derive a song's or asset's outcome from its `pairs`, `scored_pairs` and `best_score`."""
    return (
        F.when(F.col("best_score") >= min_score, "matched")
        .when(F.expr("pairs > scored_pairs"), "review")
        .when(F.expr("pairs > 0"), "rejected")
        .otherwise("no_candidate")
    )


def with_fixed_missing_scores(scored_pairs: DataFrame) -> DataFrame:
    """Replace `score` with two non-null columns, for tools that can only apply thresholds.

    A pair with a missing writer has a `match_ratio` of 0 and a `review_ratio` of 110.
    """
    return scored_pairs.withColumns(
        {
            "match_ratio": F.coalesce("score", F.lit(0)),
            "review_ratio": F.coalesce("score", F.lit(MISSING_WRITER_SCORE)),
        }
    ).drop("score")


def get_best_scores(scored_pairs: DataFrame) -> DataFrame:
    """Return the highest score across spelling variants for each scored song and asset id pair."""
    pairs_with_writers = scored_pairs.dropna(subset=[*WRITER_COLUMNS])
    return pairs_with_writers.groupBy("asset_id", "song_id").agg(
        F.max("score").alias("score")
    )
