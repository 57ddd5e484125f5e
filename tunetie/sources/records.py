"""Track the per-line quote state of delimited files, which Spark's CSV source does not expose.

After an unclosed quote, the CSV source consumes the rest of the file, and it cannot return the raw
text of a malformed record. Strict reads therefore validate with `inspect_files` first. Only
deliveries, whose malformed records must be quarantined, are split by `read_raw_records`.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. Each
block (file split) is therefore evaluated for both possible starting states, and the results are
chained across blocks to resolve the actual state. Columns with the suffix `_0` assume a start
outside quotes, and those with `_1` a start inside quotes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.functions.fields import ends_inside_quotes, has_valid_quoting
from tunetie.operators.frames import union_all
from tunetie.operators.joins import skew_join
from tunetie.sources.stages import stage, stage_all

_QUOTE_STATES = (0, 1)
_BLOCK_WINDOW = "PARTITION BY file_id, block ORDER BY position"
_FILE_WINDOW = "PARTITION BY file_id ORDER BY block"
_RECORD_KEY = ["file_id", "record"]


def inspect_files(
    spark: SparkSession, path: str, separator: str, multiline: bool
) -> DataFrame:
    """Return each `file_id` at `path` with its `first_line` and a `bad_quotes` flag.

    Unless `multiline` is set, a quote must be closed on the same line. Only lines that contain a
    quote are shuffled, and their text is left out of the shuffle.
    """
    lines = _read_lines(spark, path)
    quoted_lines = _with_quote_states(
        lines.filter(F.col("text").contains('"')), separator
    )
    if not multiline:
        quoted_lines = quoted_lines.withColumn("broken_0", F.expr("broken_0 OR ends_0"))
    bad_quotes_sql = "bool_or(if(before_0, breaks_1, breaks_0)) OR max_by(after_0, block) AS bad_quotes"
    quote_checks = (
        _summarize_blocks(quoted_lines).groupBy("file_id").agg(F.expr(bad_quotes_sql))
    )
    return _get_first_lines(lines).join(quote_checks, "file_id", "left").fillna(False)


def read_raw_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Split the files at `path` into the raw records that `deliveries` reads.

    `file_id` is the file path, and `record_no` is the zero-based number of the record's first
    line. Each file's line ending is inferred from its first line. A well-formed record may span
    any number of lines. If a quote is not closed correctly, its lines are returned as separate
    rows flagged `unclosed`. An empty file yields an empty header.
    """
    lines = stage(_with_quote_states(_read_lines(spark, path), separator))
    blocks, first_lines = stage_all(
        _compute_block_offsets(_summarize_blocks(lines)), _get_first_lines(lines)
    )
    numbered_lines = skew_join(lines, blocks, ["file_id", "block"]).selectExpr(
        "file_id",
        "records_before + if(entered_inside, records_1, records_0) AS record",
        "lines_before + lines - 1 AS record_no",
        "text AS raw_text",
        "if(entered_inside, before_1 OR after_1, before_0 OR after_0) AS is_part",
        "NOT if(entered_inside, after_1 OR broken_1, after_0 OR broken_0) AS closes",
    )
    fragments = numbered_lines.filter("is_part")
    closed_keys = stage(fragments.filter("closes").select(*_RECORD_KEY))
    sorted_lines_sql = "sort_array(collect_list(struct(record_no, raw_text))).raw_text"
    multiline_records = (
        skew_join(fragments, closed_keys, _RECORD_KEY, "semi")
        .groupBy(*_RECORD_KEY)
        .agg(F.min("record_no"), F.array_join(F.expr(sorted_lines_sql), "\n"))
        .drop("record")
    )
    columns = ["file_id", "record_no", "raw_text"]
    complete_records = (
        numbered_lines.filter("NOT is_part").select(*columns).union(multiline_records)
    )
    unclosed_lines = skew_join(fragments, closed_keys, _RECORD_KEY, "anti").select(
        *columns
    )
    records = union_all(
        df.withColumn("unclosed", F.lit(df is unclosed_lines))
        for df in (
            complete_records,
            unclosed_lines,
            _get_empty_file_headers(spark, path, first_lines),
        )
    )
    has_crlf = F.col("first_line").endswith("\r") & F.col("raw_text").endswith("\r")
    trimmed_text = F.when(has_crlf, F.expr("left(raw_text, length(raw_text) - 1)"))
    return (
        skew_join(records, first_lines, ["file_id"], "left")
        .withColumn("raw_text", F.coalesce(trimmed_text, "raw_text"))
        .drop("first_line")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS text",
    )


def _get_first_lines(lines: DataFrame) -> DataFrame:
    first_line = F.min_by("text", "position").alias("first_line")
    return lines.filter("block = 0").groupBy("file_id").agg(first_line)


def _get_empty_file_headers(
    spark: SparkSession, path: str, first_lines: DataFrame
) -> DataFrame:
    """Return an empty header for each zero-byte file, which Spark lists but never scans."""
    file_uris = pa.table(
        {"uri": pa.array(spark.read.text(path).inputFiles(), pa.string())}
    )
    files = spark.createDataFrame(file_uris).selectExpr(
        "replace(uri, ':///', ':/') AS file_id"
    )
    empty_files = files.join(first_lines, "file_id", "anti")
    return empty_files.selectExpr("file_id", "0L AS record_no", "'' AS raw_text")


def _with_quote_states(lines: DataFrame, separator: str) -> DataFrame:
    """Add each line's quote states and per-block running counts of lines and record starts."""
    text = F.expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    for state, state_text in zip(_QUOTE_STATES, (text, F.concat(F.lit('"'), text))):
        has_quote = F.col("text").contains('"')
        ends_col = F.col(f"ends_{state}")
        ends_inside = F.when(
            has_quote, ends_inside_quotes(state_text, separator)
        ).otherwise(bool(state))
        is_malformed = has_quote & ~ends_col & ~has_valid_quoting(state_text, separator)
        lines = lines.withColumn(f"ends_{state}", ends_inside).withColumn(
            f"breaks_{state}", is_malformed
        )
    return _propagate_quote_state(lines, _BLOCK_WINDOW).selectExpr(
        "*",
        f"row_number() OVER ({_BLOCK_WINDOW}) AS lines",
        *(
            f"count_if(NOT before_{s}) OVER ({_BLOCK_WINDOW}) AS records_{s}"
            for s in _QUOTE_STATES
        ),
        *(f"if(before_{s}, breaks_1, breaks_0) AS broken_{s}" for s in _QUOTE_STATES),
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Aggregate counts and quote states per block.

    A file always starts outside quotes, so `before_0` is the block's actual starting state.
    """
    blocks = lines.groupBy("file_id", "block").agg(
        F.count("*").alias("lines"),
        *(F.max(f"records_{s}").alias(f"records_{s}") for s in _QUOTE_STATES),
        *(F.max_by(f"after_{s}", "position").alias(f"ends_{s}") for s in _QUOTE_STATES),
        *(F.bool_or(f"broken_{s}").alias(f"breaks_{s}") for s in _QUOTE_STATES),
    )
    return _propagate_quote_state(blocks, _FILE_WINDOW)


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    record_count = "if(before_0, records_1, records_0)"
    return blocks.selectExpr(
        "file_id",
        "block",
        "before_0 AS entered_inside",
        f"sum({record_count}) OVER ({_FILE_WINDOW}) - {record_count} AS records_before",
        f"sum(lines) OVER ({_FILE_WINDOW}) - lines AS lines_before",
    )


def _propagate_quote_state(transitions: DataFrame, order: str) -> DataFrame:
    """Derive each row's `before_*` and `after_*` quote states from the `ends_*` columns.

    Each transition preserves the state, flips it, or resets it to a fixed value. The current state
    is therefore the last reset value (or the initial state) with all later flips applied.
    """
    over_preceding = f"OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    last_reset = (
        f"last(if(ends_0 = ends_1, int(ends_0) - flips, NULL), true) {over_preceding}"
    )
    return (
        transitions.selectExpr(
            "*", f"count_if(ends_0 AND NOT ends_1) {over_preceding} AS flips"
        )
        .selectExpr(
            "* EXCEPT (flips)",
            *(
                f"pmod(nvl({last_reset}, {s}) + flips, 2) = 1 AS before_{s}"
                for s in _QUOTE_STATES
            ),
        )
        .selectExpr(
            "*",
            *(f"if(before_{s}, ends_1, ends_0) AS after_{s}" for s in _QUOTE_STATES),
        )
    )
