"""Queries that clean, deduplicate and profile the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.functions import text
from tunetie.operators.frames import union_with_label
from tunetie.plans import profiling
from tunetie.plans.cleaning import (
    EXACT_ASSETS,
    EXACT_CATALOG,
    FUZZY_ASSETS,
    FUZZY_CATALOG,
    SINGLE_RULES,
)
from tunetie.queries.inputs import load_exact_inputs, union_side_reports
from tunetie.sources.tables import read_table

_TEXT_COLUMNS = {
    "song_catalog": ("title", "composer"),
    "custom_catalog": ("title", "composer"),
    "asset_export": ("title", "writers"),
}
_CLEANING_JOBS = {
    "clean_catalog_exact": ("song_catalog", EXACT_CATALOG),
    "clean_assets_exact": ("asset_export", EXACT_ASSETS),
    "clean_catalog_fuzzy": ("custom_catalog", FUZZY_CATALOG),
    "clean_assets_fuzzy": ("asset_export", FUZZY_ASSETS),
}


def clean_catalog_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the song catalog for exact title matching, keeping songs without a composer."""
    return EXACT_CATALOG.clean(read_table(spark, data_dir, "song_catalog"))


def clean_assets_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the asset export for exact title matching, keeping assets without writers."""
    return EXACT_ASSETS.clean(read_table(spark, data_dir, "asset_export"))


def clean_catalog_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the custom catalog for fuzzy title matching, dropping songs without a composer."""
    return FUZZY_CATALOG.clean(read_table(spark, data_dir, "custom_catalog"))


def clean_assets_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the asset export for fuzzy title matching, dropping assets without an ID or writers."""
    return FUZZY_ASSETS.clean(read_table(spark, data_dir, "asset_export"))


def dedupe_any_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate assets by cleaned title and writers, keeping an arbitrary row per key."""
    valid_df = FUZZY_ASSETS.usable(read_table(spark, data_dir, "asset_export"))
    return valid_df.select("row_no", "asset_id", *FUZZY_ASSETS.key).dropDuplicates(
        FUZZY_ASSETS.key
    )


def strip_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces, then tabs, then line feeds from both ends of asset titles and writers."""
    stripped = (
        text.strip_in_order(F.col(name)).alias(name) for name in ("title", "writers")
    )
    return read_table(spark, data_dir, "asset_export").select("row_no", *stripped)


def replace_whole_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace catalog titles that consist of a lone double quote with an empty string."""
    title = text.replace_value(F.col("title"), '"', "")
    return read_table(spark, data_dir, "song_catalog").select(
        "song_id",
        title.alias("title"),
        (~title.eqNullSafe(F.col("title"))).alias("replaced"),
    )


def input_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of raw title and writer columns to help choose cleaning rules."""
    profiles = {
        table: profiling.profile_text_columns(
            read_table(spark, data_dir, table), columns
        )
        for table, columns in _TEXT_COLUMNS.items()
    }
    return union_with_label("table_name", profiles)


def cleaning_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw title and writer values that each cleaning rule alone would change or empty."""
    effects = {
        table: profiling.count_rule_effects(
            read_table(spark, data_dir, table), columns, SINGLE_RULES
        )
        for table, columns in _TEXT_COLUMNS.items()
    }
    return union_with_label("table_name", effects)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped (by reason), duplicate and retained rows for each cleaning job."""
    funnels = {
        job: profiling.build_cleaning_funnel(read_table(spark, data_dir, table), rules)
        for job, (table, rules) in _CLEANING_JOBS.items()
    }
    return union_with_label("job", funnels)


def duplicate_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each song and asset ID dropped by deduplication to the surviving ID."""
    return union_side_reports(spark, data_dir, profiling.id_crosswalk)


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find song and asset IDs that still have multiple titles or writer values after cleaning."""
    return union_side_reports(spark, data_dir, profiling.id_conflicts)


def title_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs per title to size a run before scoring."""
    return profiling.compute_title_fanout(*load_exact_inputs(spark, data_dir))


def placeholder_writer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 writer values per side by title count to reveal unhandled placeholders."""
    return profiling.find_placeholder_writers(*load_exact_inputs(spark, data_dir))
