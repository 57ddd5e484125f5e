"""Tests for reading and writing delimited files. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import evaluate_rule, to_multiset, create_df, settings
from tunetie.functions.fields import field_value, split_raw_fields
from tunetie.sources.delimited import (
    QuotingError,
    read_csv,
    read_with_layout,
    read_with_row_numbers,
    write_csv,
)
from tunetie.sources.deliveries import read_records, split_records, nullify_tokens
from tunetie.sources.layouts import ASSET_LAYOUT, SONG_CATALOG_LAYOUT, LayoutError
from tunetie.sources.records import read_raw_records

HEADER = "asset_id:title:writers\n"


def generate_edge_case_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    alphabet = "a \t\n\r\",:;|\\#'\xa0🎵"
    values = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(3 * count)
    ]
    return [tuple(value or None for value in values[i::count]) for i in range(count)]


def write_temp_file(tmp_path, content: str, name: str = "input.csv") -> str:
    (tmp_path / name).write_bytes(content.encode())
    return str(tmp_path / name)


@pytest.mark.parametrize(
    ("separator", "header"), [(",", True), (":", True), (",", False)]
)
def test_round_trip_preserves_values(spark, tmp_path, separator, header):
    rows = generate_edge_case_rows(2000)
    schema = "a string, b string, c string"
    path = str(tmp_path / "out")
    write_csv(create_df(spark, rows, schema), path, separator=separator, header=header)
    assert to_multiset(
        read_csv(spark, path, schema, separator=separator, header=header)
    ) == to_multiset(rows)


def test_only_empty_fields_are_null_and_type_inference_is_opt_in(spark, tmp_path):
    path = write_temp_file(
        tmp_path, 'id:t\n007:"say ""hi"": now"\n008:"a\nb"\n009:NULL\n010:\n011:""\n'
    )
    titles = ['say "hi": now', "a\nb", "NULL", None, None]
    string_df = read_csv(spark, path, separator=":")
    assert to_multiset(string_df) == to_multiset(
        zip(["007", "008", "009", "010", "011"], titles)
    )
    inferred_df = read_csv(spark, path, separator=":", infer_types=True)
    assert to_multiset(inferred_df) == to_multiset(zip(range(7, 12), titles))


@pytest.mark.parametrize(
    "content",
    [
        ',ISWC,Title,COMPOSER\n07,T,"a\r\nb",c\n',
        '"No. `1`",COMPOSER,ISWC,"Title"\r\n7,c,T,"a\r\nb"\r\n',
        '﻿title,Title,COMPOSER,ISWC,Title\n7,"a\r\nb",c,T,other\n',
    ],
)
def test_columns_are_resolved_by_header_name(spark, tmp_path, content):
    path = write_temp_file(tmp_path, content)
    songs = read_with_layout(spark, path, SONG_CATALOG_LAYOUT, {"song_id": LongType()})
    assert songs.columns == ["song_id", "title", "composer", "iswc"]
    assert to_multiset(songs) == to_multiset([(7, "a\r\nb", "c", "T")])


@pytest.mark.parametrize(
    "content",
    [
        "n:asset_id:title\n",
        "n,asset_id,title,writers\n",
        "asset_id:title:Writers\n",
        "",
    ],
)
def test_layout_error_names_missing_column(spark, tmp_path, content):
    with pytest.raises(LayoutError, match=r"input\.csv.*'writers'"):
        read_with_layout(spark, write_temp_file(tmp_path, content), ASSET_LAYOUT)


@pytest.fixture(params=["700", "128m"], ids=["many splits", "one split"])
def any_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def read_asset_records(spark, path):
    return read_raw_records(spark, str(path), ASSET_LAYOUT.separator)


@pytest.mark.usefixtures("any_size")
def test_header_and_line_ending_are_detected_per_file(spark, tmp_path):
    long_record = ("1:a:b\n" * 600, '"":""\r\n' * 600, "\r")
    rows = [*generate_edge_case_rows(300), long_record, *generate_edge_case_rows(100)]
    for i, (line_ending, column_step) in enumerate(
        [("\n", 1), ("\r\n", 1), ("\n", -1)]
    ):
        with open(tmp_path / f"file {i}.csv", "w", newline="") as file:
            writer = csv.writer(file, delimiter=":", lineterminator=line_ending)
            writer.writerows(
                row[::column_step] for row in [("asset_id", "title", "writers"), *rows]
            )
            file.write(f'{line_ending}no end:12" mix:no end')
    expected = to_multiset(3 * [*rows, ("no end", '12" mix', "no end")])
    assert to_multiset(read_with_layout(spark, str(tmp_path), ASSET_LAYOUT)) == expected
    records = read_records(read_asset_records(spark, tmp_path), ASSET_LAYOUT)
    assert to_multiset(records.drop("file_id", "record_no")) == expected


@pytest.mark.parametrize(
    "records",
    [
        '1:"Hi" there:c\n',
        '1:a:"open\n' + "2:a:b\n" * 1200,
        '1:a:"open\n' + "2:a:b\n" * 200 + '3:a:"b"',
    ],
    ids=["text after a quote", "never closed", "closed by a later record"],
)
@pytest.mark.usefixtures("any_size")
def test_strict_read_fails_on_malformed_quoting(spark, tmp_path, records):
    with pytest.raises(QuotingError, match=r"input\.csv: a quote is left open"):
        read_with_layout(
            spark, write_temp_file(tmp_path, HEADER + records), ASSET_LAYOUT
        )


def test_multiline_record_fails_when_multiline_is_disabled(spark, tmp_path):
    path = write_temp_file(tmp_path, HEADER + '1:a:"b\n2:c:d"\n')
    with pytest.raises(QuotingError):
        read_with_layout(spark, path, ASSET_LAYOUT, multiline=False)


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.usefixtures("any_size")
def test_strict_read_fails_on_record_with_missing_fields(spark, tmp_path, multiline):
    path = write_temp_file(tmp_path, HEADER + "1:a:b\n" * 300 + "2:a\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_with_layout(spark, path, ASSET_LAYOUT, multiline=multiline).select(
            "title"
        ).collect()


@pytest.mark.usefixtures("any_size")
def test_delivery_lines_after_unclosed_quote_are_flagged_individually(spark, tmp_path):
    misquoted_lines = ['2:a:"open', "3:a:b", '4:"x":y']
    unterminated_lines = ['6:a:"open', *["7:a:b"] * 1200]
    write_temp_file(
        tmp_path,
        HEADER
        + "\n".join(["1:a:b", *misquoted_lines, '5:"a\nb":c', *unterminated_lines]),
    )
    records = split_records(read_asset_records(spark, tmp_path), ASSET_LAYOUT).filter(
        "record_no > 0"
    )
    malformed = [
        (*line, "bad_quoting")
        for line in (*enumerate(misquoted_lines, 2), *enumerate(unterminated_lines, 7))
    ]
    valid = [(1, "1:a:b", None), (5, '5:"a\nb":c', None)]
    assert to_multiset(records.select("record_no", "raw_text", "fault")) == to_multiset(
        valid + malformed
    )


def test_row_numbers_follow_global_sort_order_across_files(spark, tmp_path):
    path = tmp_path / "sorted"
    shuffled = spark.range(1, 1001).repartition(5)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_csv(shuffled, str(path), order_by=["id"])
    assert len(list(path.glob("part-*"))) > 1
    assert to_multiset(
        read_with_row_numbers(spark, str(path), "id long")
    ) == to_multiset((n, n) for n in range(1, 1001))


def test_distinguishes_malformed_quoting_from_literal_quotes(spark):
    cases = {
        'a,"b,""c""",': ["a", 'b,"c"', None],
        'a"b, "c" ,""': ['a"b', ' "c" ', None],
        '"a"b,c': None,
        '"a" ,c': None,
        'a,"b': None,
        'a,"b""': None,
        '"a"\n': None,
        f'"{"x" * 50_000}",' + "y," * 5_000: ["x" * 50_000, *"y" * 5_000, None],
    }
    parsed = evaluate_rule(
        spark, lambda text: F.transform(split_raw_fields(text, ","), field_value), cases
    )
    assert parsed == cases


@pytest.mark.parametrize(
    ("separator", "quoting"), [("|", csv.QUOTE_MINIMAL), (";", csv.QUOTE_ALL)]
)
def test_raw_records_round_trip(spark, separator, quoting):
    def format_record(fields) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    rows = generate_edge_case_rows(500)
    lines = [
        format_record(fields) for fields in [("writers", "title", "asset_id"), *rows]
    ]
    records = create_df(
        spark,
        [(1, record_no, line) for record_no, line in enumerate(lines)],
        "asset_csv",
    )
    actual = read_records(records, replace(ASSET_LAYOUT, separator=separator))
    assert to_multiset(actual.select("writers", "title", "asset_id")) == to_multiset(
        rows
    )


def test_each_raw_record_reports_its_first_validation_error(spark):
    cases = [
        (1, 0, "asset_id:title:writers", None),
        (1, 1, "a:b:c", None),
        (1, 2, "", "blank"),
        (1, 3, 'a:"b', "bad_quoting"),
        (1, 4, "a:b:c:d", "field_count"),
        (2, 1, "", "bad_header"),
    ]
    parsed = split_records(create_df(spark, cases, "asset_csv"), ASSET_LAYOUT)
    assert to_multiset(
        parsed.select("file_id", "record_no", "raw_text", "fault")
    ) == to_multiset(cases)


def test_null_tokens_require_exact_match(spark):
    df = create_df(
        spark, [("NA", "NA"), (" NA", None), ("na", "NA")], "a string, b string"
    )
    nullified = nullify_tokens(df, ["a", "b"], ["NA"])
    assert to_multiset(nullified) == to_multiset(
        [(None, None, 2), (" NA", None, 0), ("na", None, 1)]
    )
    assert to_multiset(
        nullify_tokens(df, ["a", "b"], []).drop("tokens_nulled")
    ) == to_multiset(df)
