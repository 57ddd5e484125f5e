"""Queries that read, validate and link delivered files, and write output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetie.jobs.link_deliveries import DeliveryJob
from tunetie.jobs.link_files import write_sorted_list
from tunetie.plans import delivery_checks
from tunetie.plans.delivery_checks import ASSET_FEED, CATALOG_FEED
from tunetie.queries.cleaning import clean_assets_exact
from tunetie.sources.delimited import read_with_row_numbers
from tunetie.sources.deliveries import COMMON_NULL_TOKENS, read_records, nullify_tokens
from tunetie.sources.stages import new_scratch_path
from tunetie.sources.tables import read_table


def read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the comma-delimited catalog files, using each file's own header."""
    return read_records(read_table(spark, data_dir, "catalog_csv"), CATALOG_FEED.layout)


def read_asset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the colon-delimited asset files, using each file's own header."""
    return read_records(read_table(spark, data_dir, "asset_csv"), ASSET_FEED.layout)


def read_with_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the asset files, treating empty fields and tokens such as NA and NULL as null."""
    records = read_asset_files(spark, data_dir).drop("row_label")
    return nullify_tokens(records, ["asset_id", "title", "writers"], COMMON_NULL_TOKENS)


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file is accepted and how many of its records are valid."""
    catalog, export = _read_delivered_records(spark, data_dir)
    return delivery_checks.build_file_report(catalog, CATALOG_FEED).unionByName(
        delivery_checks.build_file_report(export, ASSET_FEED)
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file and report where a numeric cast would lose leading zeros."""
    catalog, export = _read_delivered_records(spark, data_dir)
    return delivery_checks.infer_feed_column_types(catalog, CATALOG_FEED).unionByName(
        delivery_checks.infer_feed_column_types(export, ASSET_FEED)
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid delivered records with their raw text and rejection reason."""
    job = DeliveryJob(spark, output or new_scratch_path(spark, "deliveries"))
    return job.quarantine(*_read_delivered_records(spark, data_dir))


def link_delivered_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return matches and review pairs from all delivered files, skipping invalid input."""
    job = DeliveryJob(spark, output or new_scratch_path(spark, "deliveries"))
    return job.link(*_read_delivered_records(spark, data_dir))


def sorted_title_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write cleaned assets globally sorted by title, then read them back with row numbers."""
    path = f"{output or new_scratch_path(spark, 'export')}/clean_assets"
    assets = clean_assets_exact(spark, data_dir)
    write_sorted_list(assets, path)
    return read_with_row_numbers(spark, path, assets.schema)


def _read_delivered_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "catalog_csv"), read_table(
        spark, data_dir, "asset_csv"
    )
