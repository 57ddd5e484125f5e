"""Input loaders shared across queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunetie.operators.frames import union_with_label
from tunetie.plans.cleaning import (
    EXACT_ASSETS,
    EXACT_CATALOG,
    FUZZY_ASSETS,
    FUZZY_CATALOG,
    CleaningRules,
)
from tunetie.sources.tables import read_table


def load_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw song catalog and asset export."""
    return read_table(spark, data_dir, "song_catalog"), read_table(
        spark, data_dir, "asset_export"
    )


def load_exact_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load and clean the songs and assets for exact title matching."""
    catalog, export = load_raw_inputs(spark, data_dir)
    return EXACT_CATALOG.clean(catalog), EXACT_ASSETS.clean(export)


def load_fuzzy_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load and clean the songs and assets for fuzzy title matching."""
    return (
        FUZZY_CATALOG.clean(read_table(spark, data_dir, "custom_catalog")),
        FUZZY_ASSETS.clean(read_table(spark, data_dir, "asset_export")),
    )


def union_side_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, CleaningRules], DataFrame],
) -> DataFrame:
    """Union the reports on both raw exact-match inputs, labelled by `side` (song or asset)."""
    catalog, export = load_raw_inputs(spark, data_dir)
    reports = {
        "song": report_fn(catalog, EXACT_CATALOG),
        "asset": report_fn(export, EXACT_ASSETS),
    }
    return union_with_label("side", reports)
