"""Incremental merges of asset changes, new songs and review verdicts into stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.jobs.stores import (
    AssetStore,
    CatalogMatchStore,
    DecisionStore,
    MatchStore,
    batch_by_arrival,
)
from tunetie.plans import changes, equal_title
from tunetie.plans.cleaning import EXACT_ASSETS, EXACT_CATALOG
from tunetie.queries.inputs import load_exact_inputs, load_raw_inputs
from tunetie.sources.stages import new_scratch_path
from tunetie.sources.tables import read_table

# Songs registered at or after this timestamp belong to the latest catalog delivery.
DELIVERY_FROM = datetime(2024, 12, 1, tzinfo=timezone.utc)


def merge_asset_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a change feed with late and duplicate events into the export to get current assets."""
    store = AssetStore(spark, output or new_scratch_path(spark, "assets"))
    store.load(read_table(spark, data_dir, "asset_export"))
    store.apply(read_table(spark, data_dir, "asset_changes"))
    return store.read()


def upsert_matches_from_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply batches of changes to the stored match table, rematching only the changed assets."""
    catalog, export = load_raw_inputs(spark, data_dir)
    store = MatchStore(
        EXACT_CATALOG.clean(catalog), output or new_scratch_path(spark, "matches")
    )
    store.load(export)
    for batch in batch_by_arrival(
        read_table(spark, data_dir, "asset_changes"), batches
    ):
        store.apply(batch)
    return store.read()


def match_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that changes add, remove or rescore, for filing and withdrawing claims."""
    catalog, export = load_raw_inputs(spark, data_dir)
    asset_changes = read_table(spark, data_dir, "asset_changes")
    return changes.diff_matches(EXACT_CATALOG.clean(catalog), export, asset_changes)


def merge_new_songs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery_from: datetime = DELIVERY_FROM,
) -> DataFrame:
    """Merge a new delivery's matches into those of the existing songs, flagged with `is_new`."""
    catalog, export = load_raw_inputs(spark, data_dir)
    is_new = (F.col("registered_at") >= F.lit(delivery_from)).eqNullSafe(True)
    store = CatalogMatchStore(
        EXACT_ASSETS.clean(export), output or new_scratch_path(spark, "songs")
    )
    store.add(EXACT_CATALOG.clean(catalog.filter(~is_new)), delivery=0)
    store.add(EXACT_CATALOG.clean(catalog.filter(is_new)), delivery=1)
    return store.read().selectExpr(*equal_title.PAIR_COLUMNS, "delivery = 1 AS is_new")


def merge_review_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the decision table from matches and open pairs, overridden by reviewer verdicts."""
    store = DecisionStore(spark, output or new_scratch_path(spark, "decisions"))
    store.propose(
        equal_title.get_matches_and_reviews(*load_exact_inputs(spark, data_dir))
    )
    store.apply(read_table(spark, data_dir, "pair_reviews"))
    return store.read()
