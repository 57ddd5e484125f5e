"""Data quality checks for delivered files: header and record validation, and type inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.functions.fields import field_value
from tunetie.plans.cleaning import EXACT_ASSETS, EXACT_CATALOG, CleaningRules
from tunetie.sources.deliveries import build_layout_columns, split_records
from tunetie.sources.layouts import LABELLED_ASSET_LAYOUT, SONG_CATALOG_LAYOUT, Layout

# Ordered from narrowest to widest; a column gets the first type that fits all its values.
COLUMN_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_ZERO_PADDED_PATTERN = r"\A0[0-9]+\z"


@dataclass(frozen=True)
class Feed:
    """An input feed, defined by its file layout and cleaning rules."""

    name: str
    layout: Layout
    rules: CleaningRules


CATALOG_FEED = Feed("catalog", SONG_CATALOG_LAYOUT, EXACT_CATALOG)
ASSET_FEED = Feed("asset", LABELLED_ASSET_LAYOUT, EXACT_ASSETS)


def build_file_report(records: DataFrame, feed: Feed) -> DataFrame:
    """Report each file's header validation result and its valid and malformed record counts."""
    return (
        split_records(records, feed.layout)
        .groupBy(F.lit(feed.name).alias("feed"), "file_id", "accepted")
        .agg(
            F.expr("count_if(record_no <> 0) AS records"),
            F.expr("count_if(record_no <> 0 AND fault IS NULL) AS good_records"),
            F.expr("count_if(record_no <> 0 AND fault IS NOT NULL) AS bad_records"),
        )
    )


def rejected_files(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the files whose `header` fails validation, including header-only files."""
    headers = split_records(records.filter("record_no = 0"), feed.layout).filter(
        "NOT accepted"
    )
    return headers.select(
        F.lit(feed.name).alias("feed"), "file_id", F.expr("raw_text AS header")
    )


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return every non-header record with its cleaned values and, if invalid, the `reason`."""
    rows = (
        split_records(records, feed.layout)
        .filter("record_no <> 0")
        .select(
            "file_id",
            "record_no",
            "raw_text",
            "fault",
            *build_layout_columns(feed.layout),
        )
    )
    return feed.rules.apply(rows).select(
        F.lit(feed.name).alias("feed"),
        "file_id",
        "record_no",
        F.coalesce("fault", feed.rules.fault()).alias("reason"),
        "raw_text",
        feed.rules.id_column,
        *feed.rules.key,
    )


def faulty(validated: DataFrame) -> DataFrame:
    """Return the records that `validate_records` flagged as invalid, with their raw text."""
    invalid = validated.filter("reason IS NOT NULL")
    return invalid.select("feed", "file_id", "record_no", "reason", "raw_text")


def infer_feed_column_types(records: DataFrame, feed: Feed) -> DataFrame:
    """Infer the column types of each accepted file from all its well-formed records.

    `leading_zero_values` counts values such as 007 that would lose their zeros in a numeric cast.
    """
    cells = (
        split_records(records, feed.layout)
        .filter("fault IS NULL")
        .selectExpr(
            "file_id",
            "record_no = 0 AS is_header",
            "posexplode(fields) AS (place, field)",
        )
        .withColumn("text", field_value(F.col("field")))
        .selectExpr("*", "if(is_header, NULL, text) AS value")
    )
    value = F.col("value")
    narrowest_type = (
        F.when(~value.rlike(_NUMBER_PATTERN), COLUMN_TYPES.index("string"))
        .when(~value.rlike(_INTEGER_PATTERN), COLUMN_TYPES.index("double"))
        .when(value.try_cast("int").isNotNull(), COLUMN_TYPES.index("int"))
        .when(value.try_cast("bigint").isNotNull(), COLUMN_TYPES.index("bigint"))
        .when(value.isNotNull(), COLUMN_TYPES.index("double"))
    )
    # Group by the column name first: aggregating a string would force a sort of every cell.
    cell_stats = cells.groupBy(
        "file_id", "place", F.expr("if(is_header, text, NULL) AS name")
    ).agg(
        F.max(narrowest_type).alias("type"),
        F.count(value).alias("filled"),
        F.count_if(value.rlike(_ZERO_PADDED_PATTERN)).alias("padded"),
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(COLUMN_TYPES)), F.max("type")), F.lit("string")
    )
    return cell_stats.groupBy(
        F.lit(feed.name).alias("feed"), "file_id", F.expr("place + 1 AS column_no")
    ).agg(
        F.max("name").alias("column_name"),
        inferred_type.alias("inferred_type"),
        F.sum("filled").alias("value_count"),
        F.sum("padded").alias("leading_zero_values"),
    )
