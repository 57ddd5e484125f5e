"""Near-title matching: join songs and assets whose titles are within a small edit distance.

`songs` and `assets` are cleaned rows as in `equal_title`. In the results, `title` is the song
title, `asset_title` is the asset title, and `title_distance` is the edit distance between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.operators.dedupe import keep_first
from tunetie.operators.edit_join import EditIndex, edit_distance_join, join_near_texts
from tunetie.operators.joins import skew_join
from tunetie.operators.scoring import (
    score_threshold_join,
    score_edit_distance,
    filter_by_edit_distance,
)
from tunetie.plans.equal_title import MINIMUM_SCORE, WRITER_COLUMNS
from tunetie.sources.stages import stage, stage_all

# Maximum edit distance (inclusive) for two titles to count as near.
MAX_TITLE_DISTANCE = 2
# Threshold for the optional filter on writer edit distance.
MAX_WRITER_DISTANCE = 15

PAIR_COLUMNS = ("custom_id", "asset_id", "title", "asset_title", "composer", "writers")


def candidates(
    songs: DataFrame, assets: DataFrame, max_distance: int = MAX_TITLE_DISTANCE
) -> DataFrame:
    """Join each song to every asset whose title is within `max_distance` edits."""
    assets = assets.withColumnRenamed("title", "asset_title")
    return edit_distance_join(
        songs, assets, "title", "asset_title", max_distance, "title_distance"
    )


def with_writer_distance(
    songs: DataFrame, assets: DataFrame, max_distance: int = MAX_TITLE_DISTANCE
) -> DataFrame:
    """Return candidate pairs with the unbounded edit `distance` between their writers."""
    return score_edit_distance(candidates(songs, assets, max_distance), *WRITER_COLUMNS)


def filter_by_writer_distance(
    songs: DataFrame,
    assets: DataFrame,
    max_distance: int = MAX_TITLE_DISTANCE,
    max_writer_distance: int = MAX_WRITER_DISTANCE,
) -> DataFrame:
    """Return the candidate pairs whose writers are within `max_writer_distance` edits."""
    pairs = candidates(songs, assets, max_distance)
    return filter_by_edit_distance(pairs, *WRITER_COLUMNS, max_writer_distance)


def matches(
    songs: DataFrame,
    assets: DataFrame,
    max_distance: int = MAX_TITLE_DISTANCE,
    min_score: int = MINIMUM_SCORE,
    condition: Column | None = None,
) -> DataFrame:
    """Return the candidates that meet `condition` with a writer `score` of at least `min_score`."""
    songs, assets = stage_all(songs, assets)
    songs = songs.filter("composer IS NOT NULL")
    assets = assets.filter("writers IS NOT NULL").withColumnRenamed(
        "title", "asset_title"
    )
    songs = join_near_texts(
        songs, assets, "title", "asset_title", max_distance, "title_distance"
    )
    return score_threshold_join(
        songs, assets, ["asset_title"], WRITER_COLUMNS, min_score, condition
    )


def closest_songs(song_index: EditIndex, assets: DataFrame) -> DataFrame:
    """Return the candidate count and closest song for each export `row_no` that has candidates.

    Songs are ranked by writer edit distance, with ties broken by title distance, then title and
    composer, all ascending.
    """
    sort_key = F.struct("distance", "title_distance", "title", "composer", "custom_id")
    assets = assets.withColumnRenamed("title", "asset_title")
    return (
        score_edit_distance(
            song_index.join(assets, "asset_title", "title_distance"), *WRITER_COLUMNS
        )
        .groupBy("row_no", "asset_id")
        .agg(F.count("*").alias("candidates"), F.min(sort_key).alias("closest"))
        .select("row_no", "asset_id", "candidates", "closest.*")
    )


def assign_asset_tiers(
    songs: DataFrame,
    assets: DataFrame,
    max_distance: int = MAX_TITLE_DISTANCE,
    min_score: int = MINIMUM_SCORE,
) -> DataFrame:
    """Assign each asset the first `tier` that applies: equal, near, review or none.

    Equal and near assets also get their best song, chosen by lowest title distance, then highest
    score, then smallest id.
    """
    songs, assets = stage_all(songs, assets)
    matched = matches(songs, assets, max_distance, min_score).selectExpr(
        "asset_id",
        "asset_title AS title",
        "writers",
        "struct(title_distance, -score, song_id, score) AS choice",
    )
    titles = songs.groupBy("title").agg(
        F.expr("bool_or(composer IS NULL) AS lacks_composer")
    )
    review_flags = skew_join(assets, titles, ["title"], "left").selectExpr(
        *assets.columns,
        "lacks_composer IS NOT NULL AND (lacks_composer OR writers IS NULL) AS in_review",
    )
    return (
        review_flags.unionByName(matched, allowMissingColumns=True)
        .groupBy("asset_id", "title", "writers")
        .agg(F.min("choice").alias("best"), F.bool_or("in_review").alias("in_review"))
        .selectExpr(
            "asset_id",
            "title",
            "writers",
            """CASE WHEN best.title_distance = 0 THEN 'equal'
                    WHEN best IS NOT NULL THEN 'near'
                    WHEN in_review THEN 'review'
                    ELSE 'none' END AS tier""",
            "best.song_id",
            "best.title_distance",
            "best.score",
        )
    )


def link_catalogs(
    songs: DataFrame,
    other_songs: DataFrame,
    other_id: str,
    max_distance: int = MAX_TITLE_DISTANCE,
    min_score: int = MINIMUM_SCORE,
    condition: Column | None = None,
) -> DataFrame:
    """Link `song_id` to the `other_id` of another catalog by near titles and matching composers.

    Links are deduplicated per id pair, keeping the lowest title distance, then the highest score.
    """
    others = other_songs.dropna(subset=other_id).withColumnRenamed(
        "composer", "writers"
    )
    links = matches(songs, others, max_distance, min_score, condition)
    links = links.select("song_id", other_id, "title_distance", "score")
    return keep_first(links, ["song_id", other_id], link_sort_keys())


def find_duplicate_songs(
    songs: DataFrame,
    max_distance: int = MAX_TITLE_DISTANCE,
    min_score: int = MINIMUM_SCORE,
) -> DataFrame:
    """Self-join a catalog to find duplicates, linking the smaller `song_id` to `other_song_id`."""
    songs = stage(songs)
    others = songs.withColumnRenamed("song_id", "other_song_id")
    ids_ascending = F.expr("song_id < other_song_id")
    return link_catalogs(
        songs, others, "other_song_id", max_distance, min_score, ids_ascending
    )


def link_sort_keys() -> list[Column]:
    """Return ascending sort keys that rank links by lowest title distance, then highest score."""
    return [F.col("title_distance"), F.negative("score").alias("negated_score")]
