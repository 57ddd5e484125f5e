"""Parse and validate delivered files, which arrive as a table of possibly malformed raw records.

The table has the columns `file_id`, `record_no` and `raw_text`; record 0 is a file's header. Column
order varies by file. Headers are read first and joined to their records, which are parsed in their
existing partitions, so one huge file parallelizes as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.functions.fields import field_value, split_raw_fields
from tunetie.functions.text import placeholders_to_null
from tunetie.operators.frames import with_columns_evaluated_once
from tunetie.operators.joins import skew_join
from tunetie.operators.sizing import stage_unless_small
from tunetie.sources.layouts import Layout

# Strings that spreadsheets and DataFrame libraries commonly write for a missing value.
COMMON_NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")


def split_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Split each record, including headers, into raw `fields` and add its file's header metadata.

    `accepted` is true if the header matches `layout`, and `places` holds the column indices.
    `fault` is the first of bad_header, blank, bad_quoting and field_count that applies, or null.
    If the input has an `unclosed` column, the lines it flags are treated as badly quoted.
    """
    fields = split_raw_fields(F.col("raw_text"), layout.separator)
    if "unclosed" in records.columns:
        fields = F.when(~F.col("unclosed"), fields)
    parsed = with_columns_evaluated_once(records, {"fields": fields})
    headers = stage_unless_small(
        _filter_valid_headers(parsed.filter("record_no = 0"), layout)
    )
    return skew_join(parsed, headers, ["file_id"], "left").selectExpr(
        "* EXCEPT (width)",
        "width IS NOT NULL AS accepted",
        """CASE WHEN width IS NULL THEN 'bad_header'
                WHEN raw_text = '' THEN 'blank'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN size(fields) <> width THEN 'field_count' END AS fault""",
    )


def build_layout_columns(layout: Layout) -> list[Column]:
    """Build expressions that extract the layout's string columns from `split_records` output."""
    leading = [
        field_value(F.expr("get(fields, 0)")).alias(name)
        for name in layout.leading_columns
    ]
    return leading + [
        field_value(F.expr(f"get(fields, places[{index}])")).alias(name)
        for index, name in enumerate(layout.columns.values())
    ]


def read_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Return the valid records from accepted files, with the layout's columns as raw strings."""
    valid_records = split_records(records, layout).filter(
        "record_no <> 0 AND fault IS NULL"
    )
    return valid_records.select("file_id", "record_no", *build_layout_columns(layout))


def nullify_tokens(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str]
) -> DataFrame:
    """Set values in `columns` that equal one of `tokens` to null; count them in `tokens_nulled`."""
    match_flags = (
        F.when(F.col(name).isin(list(tokens)), 1).otherwise(0) for name in columns
    )
    nullified_columns = {
        name: placeholders_to_null(F.col(name), tokens) for name in columns
    }
    return df.withColumns(
        {**nullified_columns, "tokens_nulled": sum(match_flags, F.lit(0))}
    )


def _filter_valid_headers(headers: DataFrame, layout: Layout) -> DataFrame:
    offset = len(layout.leading_columns)
    header_names = F.transform("fields", field_value)
    slice_length = (
        F.size("fields") if layout.last_field is None else layout.last_field - offset
    )
    required_names = F.lit(list(layout.columns))

    def occurs_once(column_name: Column) -> Column:
        return F.size(F.filter("searched", lambda name: name == column_name)) == 1

    def get_field_index(column_name: Column) -> Column:
        return (F.array_position("searched", column_name) + (offset - 1)).cast("int")

    indices = F.transform(required_names, get_field_index)
    return (
        headers.withColumn("searched", F.slice(header_names, offset + 1, slice_length))
        .filter(F.forall(required_names, occurs_once))
        .select("file_id", F.size("fields").alias("width"), indices.alias("places"))
    )
