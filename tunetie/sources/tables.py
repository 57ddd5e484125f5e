"""Schemas for the input tables, with batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_RAW_RECORDS_SCHEMA = "file_id bigint, record_no bigint, raw_text string"

SCHEMAS = {
    "song_catalog": (
        "song_id bigint, title string, composer string, iswc string, registered_at timestamp"
    ),
    "custom_catalog": "custom_id string, title string, composer string",
    "asset_export": (
        "row_no bigint, asset_id string, title string, writers string, listed_at timestamp"
    ),
    "asset_changes": (
        "change_id bigint, asset_id string, change_type string, title string, writers string,"
        " changed_at timestamp, arrived_at timestamp"
    ),
    "pair_reviews": (
        "review_id bigint, song_id bigint, asset_id string, song_title string, composer string,"
        " asset_title string, writers string, is_match boolean, reviewed_at timestamp"
    ),
    "catalog_csv": _RAW_RECORDS_SCHEMA,
    "asset_csv": _RAW_RECORDS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
