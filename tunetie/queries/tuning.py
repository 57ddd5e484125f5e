"""Scores for reviewed pairs, and metrics for tuning thresholds and comparing flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetie.operators import scoring
from tunetie.plans import tuning
from tunetie.plans.near_title import MAX_TITLE_DISTANCE
from tunetie.queries.equal_titles import scored_candidates
from tunetie.queries.inputs import load_raw_inputs
from tunetie.queries.near_titles import near_title_matches
from tunetie.sources.tables import read_table


def score_token_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token-set score of the raw writer strings for each reviewed pair."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    return scoring.score_token_set(reviews, "composer", "writers").select(
        "review_id", "score"
    )


def score_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edit distances of the raw titles and writer strings for each reviewed pair."""
    pairs = read_table(spark, data_dir, "pair_reviews")
    pairs = scoring.score_edit_distance(
        pairs, "song_title", "asset_title", "title_distance"
    )
    pairs = scoring.score_edit_distance(pairs, "composer", "writers")
    return pairs.select("review_id", "title_distance", "distance")


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates, matches, review pairs and rejects in the equal-title flow."""
    return tuning.summarise_matches(scored_candidates(spark, data_dir))


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches retained at each score threshold, to evaluate the threshold of 85."""
    return tuning.sweep_score_thresholds(scored_candidates(spark, data_dir))


def writer_distance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the near-title pairs retained at each title and writer distance threshold."""
    return tuning.sweep_distance_thresholds(
        near_title_matches(spark, data_dir), MAX_TITLE_DISTANCE
    )


def sample_pairs_by_score(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of 20 candidate pairs per score band, for spot checks."""
    return tuning.sample_by_score(scored_candidates(spark, data_dir), seed=seed)


def compare_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the two flows matched each accepted asset, with song counts per flow."""
    return tuning.compare_flows(*load_raw_inputs(spark, data_dir))
