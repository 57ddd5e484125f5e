"""Read and write delimited files with Spark's CSV source, preserving values on a round trip.

By default Spark trims fields, escapes quotes with a backslash and auto-detects line endings, which
turns carriage returns inside values into line feeds. This module escapes quotes by doubling them,
disables trimming and treats only empty fields as null.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tunetie.functions.text import placeholders_to_null
from tunetie.operators.frames import union_all
from tunetie.operators.sizing import get_shuffle_partitions
from tunetie.sources.layouts import Layout, LayoutError
from tunetie.sources.records import inspect_files

# Spark zero-pads part file numbers to five digits, so sorting by name breaks above this count.
_MAX_SORTED_FILES = 100_000
# Values may contain line breaks, which makes files unsplittable, so cap the records per file.
RECORDS_PER_FILE = 250_000


class QuotingError(ValueError):
    """A file has an unclosed quoted field, or text after a closing quote."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    separator: str = ",",
    header: bool = True,
    infer_types: bool = False,
    multiline: bool = True,
    line_end: str = "\n",
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file or directory. Without `schema` or `infer_types`, all columns are strings.

    Each file is read by a single task unless `multiline` is disabled. Additional `options` are
    passed to Spark's reader.
    """
    return spark.read.options(**options).csv(
        path,
        schema=schema,
        sep=separator,
        header=header,
        inferSchema=infer_types,
        multiLine=multiline,
        lineSep=line_end,
        escape='"',
    )


def read_with_layout(
    spark: SparkSession,
    path: str,
    layout: Layout,
    types: Mapping[str, DataType] | None = None,
    multiline: bool = True,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read the columns defined by `layout`, as strings unless overridden in `types`.

    Each file is parsed using its own header and line ending, with the same rules regardless of
    size. Fields equal to one of `null_tokens` become null. Files are validated up front: a missing
    column raises `LayoutError` and malformed quoting raises `QuotingError`. A record with the wrong
    field count, or a value of the wrong type, fails the job that reads it. Use `deliveries` to
    quarantine such input instead.
    """
    first_row = spark.read.text(path, lineSep="\n").first()
    _parse_header(layout, first_row.value if first_row else "", path)
    # Only file names are collected, and the driver already holds those to plan the read.
    file_groups = (
        inspect_files(spark, path, layout.separator, multiline)
        .groupBy("first_line", "bad_quotes")
        .agg(F.collect_list("file_id"))
        .collect()
    )
    dfs = []
    for first_line, bad_quotes, files in file_groups:
        if bad_quotes:
            raise QuotingError(
                f"{min(files)}: a quote is left open, or text follows a closing one"
            )
        indices, field_count = _parse_header(layout, first_line, min(files))
        raw_df = read_csv(
            spark,
            path,
            ", ".join(f"field_{index} string" for index in range(field_count)),
            separator=layout.separator,
            multiline=multiline,
            line_end="\r\n" if first_line.endswith("\r") else "\n",
            mode="FAILFAST",
            columnPruning=False,
        )
        if len(file_groups) > 1:
            raw_df = raw_df.filter(F.col("_metadata.file_path").isin(files))
        dfs.append(
            raw_df.select(*(f"field_{index}" for index in indices.values())).toDF(
                *indices
            )
        )

    df = union_all(dfs)
    df = df.withColumns(
        {name: placeholders_to_null(F.col(name), null_tokens) for name in df.columns}
    )
    return df.withColumns(
        {
            name: _cast_or_raise(name, data_type, path)
            for name, data_type in (types or {}).items()
        }
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    separator: str = ",",
    header: bool = True,
    replace: bool = False,
    order_by: Sequence[str | Column] = (),
) -> None:
    """Write a CSV directory. If it exists, fail without modifying it unless `replace` is set.

    With `order_by`, the output is globally sorted when the files are read in name order.
    Otherwise, each file has at most `RECORDS_PER_FILE` records, regardless of partition size.
    """
    if order_by:
        writer = _range_partition_and_sort(df, order_by).write
    else:
        writer = df.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.csv(
        path,
        mode="overwrite" if replace else "errorifexists",
        sep=separator,
        header=header,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV directory and add a 1-based row number, `place`, ordered by file name then record.

    Records are numbered within each file. The global window only sums the per-file row counts.
    """
    records = read_csv(spark, path, schema).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.monotonically_increasing_id().alias("_position"),
    )
    offset_window = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = records.groupBy("_file").count()
    offsets = offsets.select(
        "_file", F.sum("count").over(offset_window).alias("_before")
    )
    file_row_number = F.row_number().over(
        Window.partitionBy("_file").orderBy("_position")
    )
    return (
        records.withColumn("_in_file", file_row_number)
        .join(offsets, "_file")
        .selectExpr("nvl(_before, 0L) + _in_file AS place", "*")
        .drop("_file", "_position", "_in_file", "_before")
    )


def _parse_header(
    layout: Layout, first_line: str, file_path: str
) -> tuple[dict[str, int], int]:
    """Return the indices of the layout's columns in a header line, and the header's field count."""
    try:
        header = next(csv.reader([first_line], delimiter=layout.separator))
        return layout.locate(header), len(header)
    except (LayoutError, csv.Error) as error:
        raise LayoutError(f"{file_path}: {error}") from None


def _cast_or_raise(column: str, data_type: DataType, path: str) -> Column:
    text = F.col(column)
    error_msg = F.concat(
        F.lit(f"{path}: {column} is not a {data_type.simpleString()}: "), text
    )
    return F.when(
        text.isNotNull(), F.coalesce(text.try_cast(data_type), F.raise_error(error_msg))
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    if get_shuffle_partitions(df.sparkSession) <= _MAX_SORTED_FILES:
        return df.orderBy(*order_by)
    return df.repartitionByRange(_MAX_SORTED_FILES, *order_by).sortWithinPartitions(
        *order_by
    )
