"""Approximate queries for sizing a run before executing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetie.plans import estimates
from tunetie.plans.cleaning import EXACT_ASSETS
from tunetie.queries.inputs import (
    load_exact_inputs,
    union_side_reports,
    load_fuzzy_inputs,
)
from tunetie.sources.tables import read_table


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of titles, writer values and rows per side after cleaning."""
    return union_side_reports(spark, data_dir, estimates.distinct_counts)


def approx_common_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles in at least 0.1% of asset rows, as an early warning of high join fan-out."""
    return estimates.find_frequent_titles(
        EXACT_ASSETS.usable(read_table(spark, data_dir, "asset_export"))
    )


def approx_near_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pair counts for fuzzy title matching at edit distance thresholds 0 to 3."""
    return estimates.estimate_near_pair_counts(*load_fuzzy_inputs(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate writer score percentiles without scoring every candidate pair."""
    return estimates.estimate_score_percentiles(*load_exact_inputs(spark, data_dir))
