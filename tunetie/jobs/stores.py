"""Persistent tables that are updated incrementally instead of being rebuilt.

Each table has its own directory. All updates are idempotent, so a failed job can safely be
rerun.
"""

from __future__ import annotations

from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.operators.dedupe import keep_last
from tunetie.operators.sizing import stage_unless_small
from tunetie.plans import changes as versions
from tunetie.plans import equal_title
from tunetie.plans.equal_title import MINIMUM_SCORE, PAIR_COLUMNS
from tunetie.sources.merge_table import MergeTable
from tunetie.sources.stages import run_concurrently, short_lived_stages, stage
from tunetie.sources.tables import SCHEMAS

PAIR_SCHEMA = (
    "song_id bigint, asset_id string, title string, composer string, writers string"
)


def smallest_per_pair(pairs: DataFrame) -> DataFrame:
    """Deduplicate by title, composer and writers, taking the minimum of every other column."""
    keys = ["title", *equal_title.WRITER_COLUMNS]
    min_exprs = (F.min(name).alias(name) for name in pairs.columns if name not in keys)
    return pairs.groupBy(*keys).agg(*min_exprs)


class AssetStore:
    """Current assets: an export merged with upserts and deletes that may be late or duplicated."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = MergeTable(
            spark,
            f"{folder}/assets",
            versions.VERSION_SCHEMA,
            versions.latest_versions,
            "asset_id",
        )
        self.quarantine = MergeTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['asset_changes']}, reason string",
            DataFrame.distinct,
        )

    def load(self, export: DataFrame) -> None:
        """Load the exported assets without overwriting changes that were already applied."""
        self.versions.upsert(versions.get_initial_versions(export))

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge valid changes, quarantine invalid ones, and return the affected asset ids."""
        invalid = changes.withColumn("reason", versions.invalid_change_reason()).dropna(
            subset="reason"
        )
        merged, _ = run_concurrently(
            self.spark,
            lambda: self.versions.upsert(versions.get_change_versions(changes)),
            lambda: self.quarantine.upsert(invalid),
        )
        return merged.select("asset_id")

    def read(self) -> DataFrame:
        """Return the non-deleted assets with their raw text columns and latest `change_id`."""
        active = self.versions.read().filter("NOT deleted")
        return active.select("asset_id", "title", "writers", "change_id")


class MatchStore:
    """Matches between current assets and static, cleaned `songs`, keyed by asset id and song id."""

    def __init__(self, songs: DataFrame, folder: str, minimum: int = MINIMUM_SCORE):
        self.songs = equal_title.prepare_songs(songs)
        self.minimum = minimum
        self.assets = AssetStore(songs.sparkSession, folder)
        # A null score is a tombstone for a deleted match.
        self.matches = MergeTable(
            songs.sparkSession,
            f"{folder}/matches",
            "asset_id string, song_id bigint, score int, batch int",
            lambda df: keep_last(df, ["asset_id", "song_id"], ["batch"]),
            lookup="asset_id",
        )

    def load(self, export: DataFrame) -> None:
        """Load the exported assets and store their matches."""
        self.assets.load(export)
        self._relink(self.assets.versions.read(), self.read())

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes into the assets and relink only the affected assets."""
        affected = self.assets.apply(changes)
        with short_lived_stages(changes.sparkSession):
            self._relink(
                stage_unless_small(self.assets.versions.read(affected)),
                self.read(affected),
            )

    def read(self, asset_ids: DataFrame | None = None) -> DataFrame:
        """Return the stored matches, optionally filtered to `asset_ids`."""
        return self.matches.read(asset_ids).dropna(subset="score").drop("batch")

    def _relink(self, current_versions: DataFrame, stored: DataFrame) -> None:
        """Insert, update and delete `stored` matches to reconcile them with `current_versions`."""
        recomputed = versions.match_versions(self.songs, current_versions, self.minimum)
        stored = stored.withColumnRenamed("score", "stored_score")
        updates = (
            recomputed.select("asset_id", "song_id", "score")
            .unionByName(stored, allowMissingColumns=True)
            .groupBy("asset_id", "song_id")
            .agg(
                F.max("score").alias("score"),
                F.max("stored_score").alias("stored_score"),
            )
            .filter("score IS DISTINCT FROM stored_score")
            .drop("stored_score")
        )
        batch = self.matches.next_batch()
        self.matches.upsert(updates.withColumn("batch", F.lit(batch)), batch)


class CatalogMatchStore:
    """High-confidence matches between static, cleaned `assets` and an incremental catalog feed."""

    def __init__(self, assets: DataFrame, folder: str, minimum: int = MINIMUM_SCORE):
        self.assets = stage(assets.dropna(subset="writers"))
        self.minimum = minimum
        self.matches = MergeTable(
            assets.sparkSession,
            f"{folder}/matches",
            f"{PAIR_SCHEMA}, delivery int",
            smallest_per_pair,
        )

    def add(self, songs: DataFrame, delivery: int) -> None:
        """Link only the cleaned `songs` of one numbered delivery and upsert their matches."""
        matches = equal_title.matches(songs, self.assets, self.minimum)
        self.matches.upsert(
            matches.select(*PAIR_COLUMNS, F.lit(delivery).alias("delivery"))
        )

    def read(self) -> DataFrame:
        """Return all matches, each with the first `delivery` that contained its song."""
        return self.matches.read()


class DecisionStore:
    """One decision per song id and asset id. Manual reviews override the pipeline's decisions."""

    def __init__(self, spark: SparkSession, folder: str):
        precedence = ["reviewed_at", "review_id", F.expr("status = 'matched'")]
        self.decisions = MergeTable(
            spark,
            f"{folder}/decisions",
            "song_id bigint, asset_id string, status string, review_id bigint,"
            " reviewed_at timestamp",
            lambda df: keep_last(df, ["song_id", "asset_id"], precedence),
        )

    def propose(self, pairs: DataFrame) -> None:
        """Upsert the pipeline's pairs as "matched" if their `outcome` is "match", else "open"."""
        self.decisions.upsert(
            pairs.selectExpr(
                "song_id",
                "asset_id",
                "if(outcome = 'match', 'matched', 'open') AS status",
                "bigint(NULL) AS review_id",
                "timestamp(NULL) AS reviewed_at",
            )
        )

    def apply(self, reviews: DataFrame) -> None:
        """Upsert labeled reviews as "confirmed" or "refused", keeping the latest for each pair."""
        self.decisions.upsert(
            reviews.dropna(subset="is_match").selectExpr(
                "song_id",
                "asset_id",
                "if(is_match, 'confirmed', 'refused') AS status",
                "review_id",
                "reviewed_at",
            )
        )

    def read(self) -> DataFrame:
        """Return each pair's `status` and the id of the review that set it, if any."""
        return self.decisions.read().drop("reviewed_at")


def batch_by_arrival(changes: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split a backlog of changes into up to `max_batches` similar-sized batches by arrival time."""
    arrival = F.unix_seconds("arrived_at")
    quantiles = [i / max_batches for i in range(1, max_batches)]
    bounds = sorted(
        set(changes.select(arrival.alias("at")).approxQuantile("at", quantiles, 0.01))
    )
    intervals = pairwise([-inf, *bounds, inf])
    return [
        changes.filter((arrival > lower) & (arrival <= upper))
        for lower, upper in intervals
    ]
