"""Fuzzy matching of songs and assets by title similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetie.plans import near_title, similarity
from tunetie.plans.cleaning import FUZZY_CATALOG
from tunetie.plans.near_title import PAIR_COLUMNS
from tunetie.queries.cleaning import clean_catalog_exact, clean_catalog_fuzzy
from tunetie.queries.inputs import load_exact_inputs, load_fuzzy_inputs
from tunetie.sources.tables import read_table


def near_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all song-asset pairs with titles within two edits, and their writer edit distance."""
    pairs = near_title.with_writer_distance(*load_fuzzy_inputs(spark, data_dir))
    return pairs.select(*PAIR_COLUMNS, "title_distance", "distance")


def near_matches_within_writer_distance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the near-title pairs with a writer edit distance of at most 15."""
    return near_title.filter_by_writer_distance(
        *load_fuzzy_inputs(spark, data_dir)
    ).select(*PAIR_COLUMNS)


def near_title_confident_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-title pairs with a writer score of at least 85."""
    pairs = near_title.matches(*load_fuzzy_inputs(spark, data_dir))
    return pairs.select(*PAIR_COLUMNS, "title_distance", "score")


def tiered_asset_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each asset its first applicable tier: equal title, near title, review or none."""
    return near_title.assign_asset_tiers(*load_exact_inputs(spark, data_dir))


def link_two_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the songs that appear in both catalogs, which have no shared id to join on."""
    songs = FUZZY_CATALOG.with_id("song_id").clean(
        read_table(spark, data_dir, "song_catalog")
    )
    return near_title.link_catalogs(
        songs, clean_catalog_fuzzy(spark, data_dir), "custom_id"
    )


def catalog_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate songs with spelling variations that exact deduplication misses."""
    return near_title.find_duplicate_songs(clean_catalog_exact(spark, data_dir))


def relative_distance_title_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles that are at least 85% similar, which allows more typos in longer titles."""
    return similarity.match_titles_by_relative_distance(
        *load_fuzzy_inputs(spark, data_dir)
    )


def title_word_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles with a word Jaccard similarity of at least 0.75, regardless of word order."""
    return similarity.match_titles_by_word_overlap(*load_fuzzy_inputs(spark, data_dir))


def approx_title_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles with a trigram Jaccard similarity of at least 0.7. May miss a few pairs."""
    return similarity.match_titles_by_trigram_overlap(
        *load_fuzzy_inputs(spark, data_dir)
    )


def same_writer_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join on writers and return the pairs whose titles differ but score at least 85."""
    return similarity.find_same_writer_matches(
        *load_exact_inputs(spark, data_dir)
    ).select(
        "song_id",
        "asset_id",
        "title",
        "asset_title",
        "composer",
        "writers",
        "title_score",
    )
