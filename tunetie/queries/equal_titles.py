"""Queries that link songs and assets by exact match on the cleaned title."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunetie.functions.text import (
    remove_accents,
    remove_bracketed_notes,
    remove_question_marks,
)
from tunetie.jobs.link_catalogs import MultiCatalogJob
from tunetie.plans import equal_title, similarity
from tunetie.plans.cleaning import EXACT_CATALOG
from tunetie.plans.equal_title import PAIR_COLUMNS, SCORED_COLUMNS
from tunetie.queries.inputs import load_exact_inputs, load_raw_inputs
from tunetie.sources.stages import new_scratch_path
from tunetie.sources.tables import read_table


def scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join songs to assets on title and score each pair's writer similarity."""
    return equal_title.score_candidates(*load_exact_inputs(spark, data_dir)).select(
        *SCORED_COLUMNS
    )


def confident_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which assets are songs of the catalog: equal titles and a writer score of 85 or more."""
    return equal_title.matches(*load_exact_inputs(spark, data_dir)).select(
        *PAIR_COLUMNS
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs that need manual review because either side is missing a writer."""
    return equal_title.get_review_candidates(
        *load_exact_inputs(spark, data_dir)
    ).select(*PAIR_COLUMNS)


def mark_missing_writer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sentinel scores 0 and 110 to pairs missing a writer, for threshold-based routing."""
    pairs = scored_candidates(spark, data_dir)
    return equal_title.with_fixed_missing_scores(pairs)


def score_with_custom_function(
    spark: SparkSession, data_dir: str, scorer: Callable[[str, str], int] | None = None
) -> DataFrame:
    """Score candidate pairs with a Python function, defaulting to token Jaccard similarity."""

    def compute_jaccard_score(composer: str, writers: str) -> int:
        left, right = (
            set(re.findall(rb"\w+", text.encode("ascii", "ignore").lower()))
            for text in (composer, writers)
        )
        return 100 * len(left & right) // max(len(left | right), 1)

    pairs = equal_title.score_candidates_with(
        *load_exact_inputs(spark, data_dir), scorer or compute_jaccard_score
    )
    return pairs.select(*SCORED_COLUMNS)


def rarity_weighted_writer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pairs by IDF-weighted cosine similarity, giving rare name tokens more weight."""
    pairs = similarity.score_idf_cosine(*load_exact_inputs(spark, data_dir))
    return pairs.select(*PAIR_COLUMNS, "similarity")


def matches_ignoring_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches, treating composed, decomposed and unaccented spellings as equal."""
    pairs = equal_title.match_with_extra_rules(
        *load_raw_inputs(spark, data_dir), title=remove_accents, writer=remove_accents
    )
    return pairs.select(*PAIR_COLUMNS, "score")


def matches_ignoring_question_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with question marks removed from all text columns, not just asset writers."""
    pairs = equal_title.match_with_extra_rules(
        *load_raw_inputs(spark, data_dir),
        title=remove_question_marks,
        writer=remove_question_marks,
    )
    return pairs.select(*PAIR_COLUMNS, "score")


def matches_ignoring_version_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with bracketed title notes removed, to include live versions and remixes."""
    pairs = equal_title.match_with_extra_rules(
        *load_raw_inputs(spark, data_dir), title=remove_bracketed_notes
    )
    return pairs.select(*PAIR_COLUMNS, "score")


def multi_catalog_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match both catalogs to the asset export in one run, with one output directory per catalog."""
    songs, assets = load_exact_inputs(spark, data_dir)
    custom = EXACT_CATALOG.with_id("custom_id").clean(
        read_table(spark, data_dir, "custom_catalog")
    )
    job = MultiCatalogJob(spark, output or new_scratch_path(spark, "catalogs"))
    return job.run({"song_catalog": songs, "custom_catalog": custom}, assets)
