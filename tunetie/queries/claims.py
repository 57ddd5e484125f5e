"""Queries that build claims from matches and report on unmatched songs and assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetie.plans import claims
from tunetie.plans.cleaning import EXACT_ASSETS, EXACT_CATALOG
from tunetie.queries.cleaning import clean_catalog_exact
from tunetie.queries.equal_titles import confident_matches, scored_candidates
from tunetie.queries.inputs import load_exact_inputs, load_raw_inputs


def best_song_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best song for each matched asset, with the runner-up's score."""
    return claims.get_best_song_per_asset(scored_candidates(spark, data_dir))


def top_assets_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's three highest-scoring assets, even if none meets the score threshold."""
    return claims.get_top_assets_per_song(scored_candidates(spark, data_dir))


def all_matched_asset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches including the asset ids dropped by deduplication, so all can be claimed."""
    catalog, export = load_raw_inputs(spark, data_dir)
    return claims.get_all_matched_ids(
        EXACT_CATALOG.clean(catalog), EXACT_ASSETS.spellings(export)
    )


def song_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match status of every catalog id, including the reason if it is unmatched."""
    catalog, export = load_raw_inputs(spark, data_dir)
    return claims.get_song_status(catalog, EXACT_ASSETS.clean(export))


def unmatched_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned assets that have no confident match, with the reason."""
    return claims.find_unmatched_assets(*load_exact_inputs(spark, data_dir))


def contested_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that match multiple songs and would be claimed more than once."""
    return claims.find_contested_assets(confident_matches(spark, data_dir))


def writer_credit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched songs and assets for each writer in the catalog."""
    return claims.compute_writer_coverage(
        clean_catalog_exact(spark, data_dir), confident_matches(spark, data_dir)
    )


def suggest_missing_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a writer for each asset missing one, if its title has exactly one known composer."""
    return claims.suggest_writers(*load_exact_inputs(spark, data_dir))
