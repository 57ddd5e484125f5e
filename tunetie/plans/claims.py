"""Publisher reports on equal-title pairs: best matches, claims and unmatched records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.functions.tokens import credited_names
from tunetie.operators.dedupe import keep_top_n
from tunetie.operators.joins import skew_join
from tunetie.plans import equal_title
from tunetie.plans.cleaning import EXACT_CATALOG, UNKNOWN_WRITERS
from tunetie.plans.equal_title import MINIMUM_SCORE
from tunetie.sources.stages import stage


def get_best_song_per_asset(
    scored_pairs: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Return each matched asset's best song and runner-up score, breaking ties by smallest id."""
    top_two = keep_top_n(
        equal_title.get_best_scores(scored_pairs),
        ["asset_id"],
        [F.desc("score"), "song_id"],
        2,
    )
    return (
        top_two.groupBy("asset_id")
        .agg(
            F.min_by("song_id", "place").alias("song_id"),
            F.max("score").alias("score"),
            F.expr("max(if(place = 2, score, NULL)) AS runner_up_score"),
        )
        .filter(F.col("score") >= min_score)
    )


def get_top_assets_per_song(scored_pairs: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` highest-scoring assets for each song, with no score threshold."""
    top_assets = keep_top_n(
        equal_title.get_best_scores(scored_pairs),
        ["song_id"],
        [F.desc("score"), "asset_id"],
        n,
    )
    return top_assets.select("song_id", "place", "asset_id", "score")


def get_all_matched_ids(
    songs: DataFrame, asset_spellings: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Match assets without deduplication; `recovered` flags id pairs deduplication would drop."""
    matches = stage(
        equal_title.matches(songs, asset_spellings, min_score).drop("composer")
    )
    canonical_ids = matches.groupBy("title", "writers").agg(
        F.min("asset_id").alias("kept_id")
    )
    return (
        skew_join(matches, canonical_ids, ["title", "writers"])
        .groupBy("song_id", "asset_id")
        .agg(
            F.max("score").alias("score"),
            F.expr("bool_and(asset_id <> kept_id) AS recovered"),
        )
    )


def get_song_status(
    catalog: DataFrame, assets: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Return the match status of every song id in a raw catalog, with the reason if unmatched."""
    # Use a struct as the join key so that null composers compare equal.
    join_key = F.struct("title", "composer").alias("spelling")
    pair_stats = (
        equal_title.score_candidates(EXACT_CATALOG.clean(catalog), assets)
        .groupBy("title", "composer")
        .agg(
            F.count("*").alias("pairs"),
            F.count("score").alias("scored_pairs"),
            F.max("score").alias("best_score"),
        )
        .select(join_key, "pairs", "scored_pairs", "best_score")
    )
    song_keys = EXACT_CATALOG.apply(catalog).select("song_id", join_key).distinct()
    return (
        skew_join(song_keys, stage(pair_stats), ["spelling"], "left")
        .groupBy("song_id")
        .agg(
            F.expr("nvl(sum(pairs), 0) AS pairs"),
            F.expr("sum(scored_pairs) AS scored_pairs"),
            F.expr("max(best_score) AS best_score"),
            F.expr("bool_and(spelling.title IS NULL) AS untitled"),
        )
        .select(
            "song_id",
            F.when(F.col("untitled"), "no_title")
            .otherwise(equal_title.match_outcome(min_score))
            .alias("status"),
            "pairs",
            "best_score",
        )
    )


def find_unmatched_assets(
    songs: DataFrame, assets: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Return assets without a confident match, with the `reason` and their best score."""
    return (
        equal_title.with_asset_outcomes(songs, assets, min_score)
        .filter("outcome <> 'matched'")
        .select(*assets.columns, F.col("outcome").alias("reason"), "best_score")
    )


def find_contested_assets(matches: DataFrame) -> DataFrame:
    """Return assets that match multiple songs, with the song ids as a comma-separated string."""
    claims = matches.selectExpr(
        "asset_id", "stack(2, song_id, NULL, NULL, composer) AS (song_id, composer)"
    ).distinct()
    return (
        claims.groupBy("asset_id")
        .agg(
            F.count("song_id").alias("songs"),
            F.expr(
                "listagg(string(song_id), ',') WITHIN GROUP (ORDER BY song_id) AS song_ids"
            ),
            F.count("composer").alias("composers"),
        )
        .filter("songs > 1")
    )


def compute_writer_coverage(songs: DataFrame, matches: DataFrame) -> DataFrame:
    """Count songs, matched songs and matched assets for each writer credited in the catalog."""
    credits = songs.select("song_id", "composer").unionByName(
        matches.select("song_id", "composer", "asset_id"), allowMissingColumns=True
    )
    writer_names = F.explode(credited_names(F.col("composer"), UNKNOWN_WRITERS))
    return (
        credits.withColumn("writer_name", writer_names)
        .groupBy("writer_name")
        .agg(
            F.expr("count(DISTINCT song_id) AS songs"),
            F.expr(
                "count(DISTINCT if(asset_id IS NULL, NULL, song_id)) AS matched_songs"
            ),
            F.expr("count(DISTINCT asset_id) AS matched_assets"),
        )
    )


def suggest_writers(
    songs: DataFrame, assets: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Suggest a composer for assets without writers whose title has exactly one known composer.

    `agreeing` and `disagreeing` count the other assets with that title whose score against the
    composer reaches or falls below `min_score`, respectively.
    """
    unambiguous_songs = (
        songs.dropna(subset="composer")
        .groupBy("title")
        .agg(
            F.count("*").alias("songs"),
            F.min(F.struct("song_id", "composer")).alias("song"),
        )
        .filter("songs = 1")
        .select("title", "song.*")
    )
    return (
        equal_title.score_candidates(unambiguous_songs, assets)
        .groupBy("title", "song_id", F.col("composer").alias("suggested_writers"))
        .agg(
            F.expr("min(if(writers IS NULL, asset_id, NULL)) AS asset_id"),
            F.expr(f"count_if(score >= {min_score}) AS agreeing"),
            F.expr(f"count_if(score < {min_score}) AS disagreeing"),
        )
        .dropna(subset="asset_id")
        .select(
            "asset_id",
            "title",
            "song_id",
            "suggested_writers",
            "agreeing",
            "disagreeing",
        )
    )
