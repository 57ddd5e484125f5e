"""Exact and fuzzy record linkage jobs that read and write delimited files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from tunetie.jobs.settings import InputSettings, InputFile
from tunetie.operators.frames import union_with_label
from tunetie.operators.joins import bloom_prefilter_if_large
from tunetie.plans import equal_title, near_title
from tunetie.plans.cleaning import (
    EXACT_ASSETS,
    EXACT_CATALOG,
    FUZZY_ASSETS,
    FUZZY_CATALOG,
)
from tunetie.plans.equal_title import MINIMUM_SCORE, PAIR_COLUMNS, SCORED_COLUMNS
from tunetie.plans.near_title import MAX_TITLE_DISTANCE
from tunetie.sources import stages
from tunetie.sources.delimited import read_csv, write_csv
from tunetie.sources.layouts import (
    ASSET_LAYOUT,
    CUSTOM_CATALOG_LAYOUT,
    SONG_CATALOG_LAYOUT,
)

OUTCOME_FOLDERS = {"match": "matches", "review": "review"}


@dataclass(frozen=True)
class OutcomeFiles:
    """Reads and writes the equal-title pipeline's `matches` and `review` outputs in `folder`."""

    spark: SparkSession
    folder: str

    def write(self, scored_pairs: DataFrame, min_score: int) -> DataFrame:
        """Overwrite both outputs from materialized scored pairs, then read them back."""
        pairs = scored_pairs.select(*PAIR_COLUMNS, equal_title.outcome(min_score))

        def write(outcome: str, path: str) -> None:
            write_csv(
                pairs.filter(F.col("outcome") == outcome).drop("outcome"),
                path,
                replace=True,
            )

        stages.run_concurrently(
            self.spark, *(partial(write, *item) for item in self._paths().items())
        )
        return self.read(pairs.drop("outcome").schema)

    def read(self, schema: StructType | str) -> DataFrame:
        """Return the union of both outputs, with each row labeled by its `outcome`."""
        outputs = {
            name: read_csv(self.spark, path, schema)
            for name, path in self._paths().items()
        }
        return union_with_label("outcome", outputs)

    def _paths(self) -> dict[str, str]:
        return {
            outcome: f"{self.folder}/{name}"
            for outcome, name in OUTCOME_FOLDERS.items()
        }


@dataclass(frozen=True)
class ExactLinkJob:
    """Runs the equal-title pipeline. Each run overwrites these subdirectories of `output`:

    - `clean_catalog` and `clean_assets`: the cleaned inputs, sorted by title
    - `scored_candidates`: every candidate pair with its score, as Parquet
    - `matches` and `review`: the pairs to claim and the pairs that need manual review

    Scoring is the expensive step, so `finish` can start from the saved candidates, either to resume
    an interrupted run or to try a different `minimum`.
    """

    spark: SparkSession
    output: str
    minimum: int = MINIMUM_SCORE
    song_id_type: DataType = LongType()
    settings: InputSettings = InputSettings()

    def run(self, catalog_path: str, assets_path: str) -> DataFrame:
        """Run the full pipeline and read back both final outputs."""
        self.score(catalog_path, assets_path)
        return self.finish()

    def resume(self, catalog_path: str, assets_path: str) -> DataFrame:
        """Resume an interrupted run, reading the inputs only if its candidates were not saved."""
        return (
            self.finish()
            if self.has_candidates()
            else self.run(catalog_path, assets_path)
        )

    def score(self, catalog_path: str, assets_path: str) -> None:
        """Read and clean both inputs, write the cleaned data, and save the scored candidates."""
        cleaned = self.settings.read_lists(
            self.spark,
            InputFile(
                catalog_path,
                SONG_CATALOG_LAYOUT,
                EXACT_CATALOG,
                {"song_id": self.song_id_type},
            ),
            InputFile(assets_path, ASSET_LAYOUT, EXACT_ASSETS),
        )
        stages.invalidate_stage(self.spark, self._candidates_path)
        with stages.short_lived_stages(self.spark):
            songs, assets = stages.stage_all(*cleaned)
            stages.run_concurrently(
                self.spark,
                partial(write_sorted_list, songs, f"{self.output}/clean_catalog"),
                partial(write_sorted_list, assets, f"{self.output}/clean_assets"),
            )
            assets = bloom_prefilter_if_large(assets, songs, ["title"])
            scored = equal_title.score_candidates(songs, assets).select(*SCORED_COLUMNS)
            stages.save_stage(scored, self._candidates_path)

    def finish(self) -> DataFrame:
        """Split the saved candidates into the two final outputs, then read them back."""
        return OutcomeFiles(self.spark, self.output).write(
            self.candidates(), self.minimum
        )

    def has_candidates(self) -> bool:
        """Return whether the latest run saved a complete set of candidates."""
        return stages.is_complete(self.spark, self._candidates_path)

    def candidates(self) -> DataFrame:
        """Read the saved scored candidates."""
        if not self.has_candidates():
            raise FileNotFoundError(
                f"{self._candidates_path} holds no complete set of candidates"
            )
        return self.spark.read.parquet(self._candidates_path)

    def audit(self, outputs: DataFrame) -> DataFrame:
        """Label each saved candidate with its `outcome` in `outputs`, or "reject" if absent."""
        keys = ("title", "writers", "composer")
        outcomes = outputs.select(*keys, "outcome")
        combined = self.candidates().unionByName(outcomes, allowMissingColumns=True)
        # An asset's pairs repeat the same strings, so colocating them improves shuffle compression.
        by_asset = combined.repartition("title", "writers")
        return (
            by_asset.withColumn(
                "found", F.collect_list("outcome").over(Window.partitionBy(*keys))
            )
            .filter("outcome IS NULL")
            .select(F.explode_outer("found").alias("outcome"), *SCORED_COLUMNS)
            .fillna("reject", "outcome")
        )

    @property
    def _candidates_path(self) -> str:
        return f"{self.output}/scored_candidates"


@dataclass(frozen=True)
class FuzzyLinkJob:
    """Runs the near-title pipeline, writing pairs and their writer distance as headerless CSV.

    The job never overwrites data, so `output` must not already exist.
    """

    spark: SparkSession
    output: str
    max_distance: int = MAX_TITLE_DISTANCE
    max_writer_distance: int | None = None
    settings: InputSettings = InputSettings()

    def run(self, catalog_path: str, assets_path: str) -> DataFrame:
        """Run the full pipeline and read back its output."""
        if stages.exists(self.spark, self.output):
            raise FileExistsError(f"{self.output} exists already")
        songs, assets = self.settings.read_lists(
            self.spark,
            InputFile(catalog_path, CUSTOM_CATALOG_LAYOUT, FUZZY_CATALOG),
            InputFile(assets_path, ASSET_LAYOUT, FUZZY_ASSETS),
        )
        with stages.short_lived_stages(self.spark):
            pairs = near_title.with_writer_distance(
                songs, assets, self.max_distance
            ).select(
                "custom_id", "asset_id", "title", "composer", "writers", "distance"
            )
            if self.max_writer_distance is not None:
                pairs = pairs.filter(F.col("distance") <= self.max_writer_distance)
            write_csv(pairs, self.output, header=False)
        return read_csv(self.spark, self.output, pairs.schema, header=False)


def write_sorted_list(cleaned: DataFrame, path: str) -> None:
    """Write cleaned records globally sorted by title, then by the other columns with nulls last."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in cleaned.columns if name != "title"
    ]
    write_csv(cleaned, path, replace=True, order_by=["title", *tiebreakers])
