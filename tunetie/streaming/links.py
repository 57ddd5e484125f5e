"""Streaming jobs that link incoming assets to songs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.jobs.link_files import OUTCOME_FOLDERS
from tunetie.jobs.stores import PAIR_SCHEMA, smallest_per_pair
from tunetie.operators.edit_join import EditIndex
from tunetie.operators.frames import union_with_label, union_all
from tunetie.operators.joins import bloom_prefilter_if_large
from tunetie.plans import equal_title, near_title
from tunetie.plans.cleaning import EXACT_ASSETS, EXACT_CATALOG, FUZZY_ASSETS
from tunetie.plans.equal_title import MINIMUM_SCORE, PAIR_COLUMNS, SCORED_COLUMNS
from tunetie.plans.near_title import MAX_TITLE_DISTANCE
from tunetie.sources.merge_table import MergeTable
from tunetie.sources.stages import run_concurrently, stage, stage_all
from tunetie.streaming.job import StreamJob

_ASSET_COLUMNS = ("row_no", "asset_id", "title", "writers")


class ExactLinkStream(StreamJob):
    """Links incoming export rows to static cleaned `songs`, appending to `matches` or `review`."""

    def __init__(self, songs: DataFrame, folder: str, minimum: int = MINIMUM_SCORE):
        super().__init__(songs.sparkSession, folder)
        self.songs = equal_title.prepare_songs(songs)
        self.minimum = minimum
        schema = f"row_no bigint, score int, {PAIR_SCHEMA}"
        self.outputs = {
            outcome: MergeTable(self.spark, f"{folder}/{name}", schema)
            for outcome, name in OUTCOME_FOLDERS.items()
        }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        assets = EXACT_ASSETS.usable(batch_df.select(*_ASSET_COLUMNS))
        pairs = stage(
            equal_title.get_matches_and_reviews(self.songs, assets, self.minimum)
        )
        appends = (
            partial(
                table.upsert,
                pairs.filter(F.col("outcome") == outcome).drop("outcome"),
                batch_id,
            )
            for outcome, table in self.outputs.items()
        )
        run_concurrently(self.spark, *appends)

    def read(self) -> DataFrame:
        outputs = {outcome: table.read() for outcome, table in self.outputs.items()}
        return union_with_label("outcome", outputs).select(
            "row_no", "outcome", *SCORED_COLUMNS
        )


class NearTitleStream(StreamJob):
    """Appends the closest song for each incoming export row, among its fuzzy title matches."""

    def __init__(
        self, songs: DataFrame, folder: str, max_distance: int = MAX_TITLE_DISTANCE
    ):
        super().__init__(songs.sparkSession, folder)
        self.songs = EditIndex(songs, "title", max_distance)
        self.table = MergeTable(
            self.spark,
            f"{folder}/closest_songs",
            "row_no bigint, asset_id string, candidates bigint, custom_id string, title string,"
            " composer string, title_distance int, distance int",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        assets = FUZZY_ASSETS.usable(batch_df.select(*_ASSET_COLUMNS))
        self.table.upsert(near_title.closest_songs(self.songs, assets), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class TwoSidedLinkStream(StreamJob):
    """Incrementally maintains high-confidence matches between a song and an asset stream.

    Each micro-batch is upserted first. New songs are then joined to all stored assets, and new
    assets to all stored songs, so a pair is found regardless of which side arrives late.
    """

    tables = ("song_catalog", "asset_export")

    def __init__(self, spark: SparkSession, folder: str, minimum: int = MINIMUM_SCORE):
        super().__init__(spark, folder)
        self.minimum = minimum
        self.songs = MergeTable(
            spark,
            f"{folder}/songs",
            "song_id bigint, title string, composer string",
            EXACT_CATALOG.deduplicate,
            lookup="title",
        )
        self.assets = MergeTable(
            spark,
            f"{folder}/assets",
            "asset_id string, title string, writers string",
            EXACT_ASSETS.deduplicate,
            lookup="title",
        )
        self.matches = MergeTable(
            spark, f"{folder}/matches", PAIR_SCHEMA, smallest_per_pair
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Union the two streams so that a single query checkpoints both."""
        catalog, export = streams
        return catalog.withColumn("is_song", F.lit(True)).unionByName(
            export.withColumn("is_song", F.lit(False)), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        songs = EXACT_CATALOG.usable(batch_df.filter("is_song")).dropna(
            subset="composer"
        )
        assets = EXACT_ASSETS.usable(batch_df.filter("NOT is_song")).dropna(
            subset="writers"
        )
        new_songs, new_assets = run_concurrently(
            self.spark,
            partial(self.songs.upsert, songs, batch_id),
            partial(self.assets.upsert, assets, batch_id),
        )
        stored_songs, stored_assets = stage_all(
            self.songs.read(new_assets.select("title").distinct()),
            self.assets.read(new_songs.select("title").distinct()),
        )
        join_inputs = (
            (
                bloom_prefilter_if_large(new_songs, stored_assets, ["title"]),
                stored_assets,
            ),
            (
                stored_songs,
                bloom_prefilter_if_large(new_assets, stored_songs, ["title"]),
            ),
        )
        matches = union_all(
            equal_title.matches(*sides, self.minimum) for sides in join_inputs
        )
        self.matches.upsert(matches.select(*PAIR_COLUMNS), batch_id)

    def read(self) -> DataFrame:
        return self.matches.read()
