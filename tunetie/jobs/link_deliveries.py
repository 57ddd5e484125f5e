"""Run the equal-title pipeline on a batch of delivered files, tolerating bad files and records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.jobs.link_files import OutcomeFiles
from tunetie.plans import equal_title
from tunetie.plans.delivery_checks import (
    ASSET_FEED,
    CATALOG_FEED,
    faulty,
    rejected_files,
    validate_records,
)
from tunetie.plans.equal_title import MINIMUM_SCORE
from tunetie.sources.stages import run_concurrently, save_stage, stage, stage_all


@dataclass(frozen=True)
class DeliveryJob:
    """Takes raw records and overwrites `rejected_files`, `quarantine`, `matches` and `review`."""

    spark: SparkSession
    output: str
    minimum: int = MINIMUM_SCORE

    def quarantine(
        self, catalog_records: DataFrame, asset_records: DataFrame
    ) -> DataFrame:
        """Quarantine and return invalid records with their rejection reasons, without linking."""
        catalog = validate_records(catalog_records, CATALOG_FEED)
        export = validate_records(asset_records, ASSET_FEED)
        return self._set_aside(catalog, export)

    def link(self, catalog_records: DataFrame, asset_records: DataFrame) -> DataFrame:
        """Quarantine invalid records, link valid ones, and read back `matches` and `review`."""
        text_if_invalid = F.expr("if(reason IS NULL, NULL, raw_text)")
        catalog, export = stage_all(
            validate_records(catalog_records, CATALOG_FEED).withColumn(
                "raw_text", text_if_invalid
            ),
            validate_records(asset_records, ASSET_FEED).withColumn(
                "raw_text", text_if_invalid
            ),
        )
        songs = CATALOG_FEED.rules.deduplicate(catalog.filter("reason IS NULL"))
        assets = ASSET_FEED.rules.deduplicate(export.filter("reason IS NULL"))
        rejected = rejected_files(catalog_records, CATALOG_FEED).union(
            rejected_files(asset_records, ASSET_FEED)
        )
        pairs, *_ = run_concurrently(
            self.spark,
            lambda: stage(
                equal_title.get_matches_and_reviews(songs, assets, self.minimum)
            ),
            lambda: self._set_aside(catalog, export),
            lambda: save_stage(rejected, f"{self.output}/rejected_files"),
        )
        return OutcomeFiles(self.spark, self.output).write(pairs, self.minimum)

    def _set_aside(self, catalog: DataFrame, export: DataFrame) -> DataFrame:
        return save_stage(
            faulty(catalog).unionByName(faulty(export)), f"{self.output}/quarantine"
        )
