"""Streaming jobs that maintain cleaned assets, daily outcome counts and the latest asset state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.operators.dedupe import keep_first
from tunetie.operators.sizing import stage_unless_small
from tunetie.plans import changes, equal_title
from tunetie.plans.cleaning import EXACT_ASSETS
from tunetie.plans.equal_title import MINIMUM_SCORE
from tunetie.sources.merge_table import MergeTable
from tunetie.streaming.job import StreamJob


class CleanAssetStream(StreamJob):
    """Cleans and deduplicates incoming export rows, counting the source rows for each asset."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeTable(
            spark,
            f"{folder}/assets",
            "asset_id string, title string, writers string, source_rows bigint",
            lambda df: df.groupBy(*EXACT_ASSETS.key).agg(
                F.min("asset_id").alias("asset_id"),
                F.sum("source_rows").alias("source_rows"),
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            EXACT_ASSETS.usable(batch_df).withColumn("source_rows", F.lit(1)), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyOutcomeStream(StreamJob):
    """Counts incoming export rows by UTC listing date and match outcome."""

    def __init__(self, songs: DataFrame, folder: str, minimum: int = MINIMUM_SCORE):
        super().__init__(songs.sparkSession, folder)
        self.songs = equal_title.prepare_songs(songs)
        self.minimum = minimum
        self.table = MergeTable(
            self.spark,
            f"{folder}/daily_outcomes",
            "listed_on date, outcome string, asset_rows bigint",
            lambda df: df.groupBy("listed_on", "outcome").agg(
                F.sum("asset_rows").alias("asset_rows")
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Derive the date from epoch seconds, since a cast would depend on the session time zone.
        utc_date = F.expr(
            "date_from_unix_date(int(floor(unix_seconds(listed_at) / 86400)))"
        )
        valid_title = F.when(EXACT_ASSETS.fault().isNull(), F.col("title"))
        asset_counts = stage_unless_small(
            EXACT_ASSETS.apply(batch_df)
            .groupBy(utc_date.alias("listed_on"), valid_title.alias("title"), "writers")
            .agg(F.count("*").alias("asset_rows"))
        )
        outcomes = equal_title.with_asset_outcomes(
            self.songs, asset_counts, self.minimum
        ).withColumn("outcome", F.expr("if(title IS NULL, 'unusable', outcome)"))
        self.table.upsert(outcomes, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class AssetStateStream(StreamJob):
    """Tracks each changed asset's best song match from out-of-order upserts and deletes.

    Each version is stored with its match, so selecting the latest version also selects its song.
    """

    tables = ("asset_changes",)

    def __init__(self, songs: DataFrame, folder: str, minimum: int = MINIMUM_SCORE):
        super().__init__(songs.sparkSession, folder)
        self.songs = equal_title.prepare_songs(songs)
        self.minimum = minimum
        self.table = MergeTable(
            self.spark,
            f"{folder}/asset_state",
            "asset_id string, change_id bigint, deleted boolean, song_id bigint, score int,"
            " changed_at timestamp",
            changes.latest_versions,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        versions = changes.latest_versions(changes.get_change_versions(batch_df))
        matches = changes.match_versions(self.songs, versions, self.minimum)
        matches = matches.select("asset_id", "song_id", "score")
        best_matches = keep_first(
            matches, ["asset_id"], [F.negative("score"), "song_id"]
        )
        states = versions.drop("title", "writers").join(
            best_matches, "asset_id", "left"
        )
        self.table.upsert(states, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("changed_at")
