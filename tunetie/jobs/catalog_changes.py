"""Incremental updates to stored matches when catalog songs are withdrawn or retitled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.jobs.stores import PAIR_SCHEMA
from tunetie.operators.dedupe import keep_last
from tunetie.operators.joins import bloom_prefilter_if_large, skew_join
from tunetie.plans import equal_title
from tunetie.plans.cleaning import EXACT_ASSETS, EXACT_CATALOG, exact_title
from tunetie.plans.equal_title import MINIMUM_SCORE, PAIR_COLUMNS
from tunetie.sources.merge_table import MergeTable
from tunetie.sources.stages import (
    run_concurrently,
    short_lived_stages,
    stage,
    stage_all,
)

# History of cleaned titles per song and composer. `version` identifies the song's latest change.
_SONG_VARIANT_SCHEMA = (
    "song_id bigint, title string, composer string, is_current boolean,"
    " version struct<changed_at: timestamp, change_id: bigint>"
)
_PAIR_KEY = ["asset_id", "title", "composer", "writers"]


class ClaimStore:
    """High-confidence matches between a changing catalog and static assets, stored in `folder`.

    Each batch reads and relinks only the current and previous titles and composers of its songs.
    Songs are stored by id to look those up, and by title to find the duplicate song that a claim
    is reassigned to.
    """

    def __init__(self, spark: SparkSession, folder: str, minimum: int = MINIMUM_SCORE):
        self.spark = spark
        self.minimum = minimum
        self.songs_by_id, self.songs_by_title = (
            MergeTable(
                spark,
                f"{folder}/songs_by_{key}",
                _SONG_VARIANT_SCHEMA,
                _get_latest_variants,
                key,
            )
            for key in ("song_id", "title")
        )
        asset_schema = "asset_id string, title string, writers string"
        self.assets = MergeTable(
            spark, f"{folder}/assets", asset_schema, EXACT_ASSETS.deduplicate, "title"
        )
        # A null `song_id` is a tombstone for a retracted match.
        match_schema = f"{PAIR_SCHEMA}, old_song_id bigint, batch int"
        self.matches = MergeTable(
            spark, f"{folder}/matches", match_schema, _get_latest_matches, "title"
        )

    def load(self, catalog: DataFrame, assets: DataFrame) -> None:
        """Load the raw `catalog`, the cleaned `assets` and their matches, unless already loaded."""
        cleaned = EXACT_CATALOG.apply(catalog).dropna(subset="composer")
        songs = cleaned.selectExpr(
            "song_id",
            "title",
            "composer",
            "true AS is_current",
            "struct(timestamp(NULL) AS changed_at, bigint(NULL) AS change_id) AS version",
        )
        songs, assets = run_concurrently(
            self.spark,
            lambda: self._store_songs(songs, batch=0),
            lambda: self.assets.upsert(assets.dropna(subset="writers"), batch=0),
        )
        assets = bloom_prefilter_if_large(assets, songs, ["title"])
        songs = bloom_prefilter_if_large(songs, assets, ["title"])
        initial = self._link(songs, assets).selectExpr(
            "*", "song_id AS old_song_id", "0 AS batch"
        )
        self.matches.upsert(initial, batch=0)

    def apply(self, changes: DataFrame) -> None:
        """Merge changes with `song_id`, `withdrawn`, raw new `title`, `changed_at` and `change_id`.

        The latest change per song takes precedence regardless of arrival order, with ties broken by
        the highest `change_id`. A new title also restores a withdrawn song. Unknown ids and
        replayed changes have no effect.
        """
        # A withdrawn song is represented by a null title.
        updates = changes.select(
            "song_id",
            F.when(~F.col("withdrawn"), exact_title(F.col("title"))).alias("new_title"),
            F.struct("changed_at", "change_id").alias("new_version"),
        )
        with short_lived_stages(self.spark):
            updates = stage(keep_last(updates, ["song_id"], ["new_version"]))
            joined = skew_join(
                self.songs_by_id.read(updates.select("song_id")), updates, ["song_id"]
            )
            variants = (
                joined.filter("new_version >= version")
                .withColumn("title", F.explode(F.array("title", "new_title")))
                .withColumn("is_current", F.expr("title <=> new_title"))
                .withColumn("version", F.col("new_version"))
                .drop("new_title", "new_version")
            )
            self._relink(
                self._store_songs(variants).select(*EXACT_CATALOG.key).distinct()
            )

    def read(self) -> DataFrame:
        """Return the current matches."""
        return self.matches.read().dropna(subset="song_id").select(*PAIR_COLUMNS)

    def differences(self) -> DataFrame:
        """Return initial and current matches with `status` added, retracted, reassigned or kept."""
        pairs = self.matches.read().dropna("all", subset=["old_song_id", "song_id"])
        return pairs.selectExpr(
            """CASE WHEN old_song_id IS NULL THEN 'added' WHEN song_id IS NULL THEN 'retracted'
                    WHEN old_song_id <> song_id THEN 'reassigned' ELSE 'kept' END AS status""",
            "old_song_id",
            *PAIR_COLUMNS,
        )

    def _store_songs(self, spellings: DataFrame, batch: int | None = None) -> DataFrame:
        stored = self.songs_by_id.upsert(spellings, batch)
        return self.songs_by_title.upsert(stored.dropna(subset="title"), batch)

    def _link(self, spellings: DataFrame, assets: DataFrame) -> DataFrame:
        songs = EXACT_CATALOG.deduplicate(spellings.filter("is_current"))
        return equal_title.matches(songs, assets, self.minimum).select(*PAIR_COLUMNS)

    def _relink(self, affected: DataFrame) -> None:
        """Insert, update and delete the stored matches of the `affected` titles and composers."""
        titles = affected.select("title").distinct()
        recomputed = self._link(
            *stage_all(self.songs_by_title.read(affected), self.assets.read(titles))
        )
        stored = self.matches.read(affected).select(
            *_PAIR_KEY, F.col("song_id").alias("stored_id")
        )
        batch = self.matches.next_batch()
        updates = (
            recomputed.unionByName(stored, allowMissingColumns=True)
            .groupBy(*_PAIR_KEY)
            .agg(
                F.max("song_id").alias("song_id"), F.max("stored_id").alias("stored_id")
            )
            .filter("song_id IS DISTINCT FROM stored_id")
            .selectExpr(
                *PAIR_COLUMNS, "bigint(NULL) AS old_song_id", f"{batch} AS batch"
            )
        )
        self.matches.upsert(updates, batch)


def _get_latest_variants(spellings: DataFrame) -> DataFrame:
    return keep_last(spellings, ["song_id", *EXACT_CATALOG.key], ["version"])


def _get_latest_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_PAIR_KEY).agg(
        F.max_by("song_id", "batch").alias("song_id"),
        F.max("old_song_id").alias("old_song_id"),
        F.max("batch").alias("batch"),
    )
