"""Test cleaning rules individually and as composed by the pipelines, using synthetic dirty data."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate_rule, to_multiset, create_df, get_physical_plan
from tunetie.functions import text, tokens
from tunetie.operators.dedupe import keep_first, keep_last, keep_smallest_id, keep_top_n
from tunetie.plans import cleaning
from tunetie.plans.cleaning import EXACT_ASSETS, FUZZY_CATALOG
from tunetie.sources.tables import read_table

RULE_CASES = {
    "strip_chars": (
        text.strip_chars,
        {"\t \nGO \t": "GO", "\rA\tB\xa0": "\rA\tB\xa0", " ": ""},
    ),
    "strip_in_order": (text.strip_in_order, {" \t\nGO": "GO", "\t GO\t\n": " GO\t"}),
    "remove_chars": (
        partial(text.remove_chars, chars="-|."),
        {"a-b|c.d": "abcd", "-": ""},
    ),
    "collapse_spaces": (text.collapse_spaces, {"  a   b ": "a b", " a\t\tb": "a\t\tb"}),
    "replace_value": (
        partial(text.replace_value, old='"', new=""),
        {'"': "", '"a': '"a'},
    ),
    "empty_to_null": (text.empty_to_null, {"": None, " ": " "}),
    "remove_phrases": (
        partial(text.remove_phrases, phrases=["N/A", "TBD", "TBD (X)"]),
        {
            "TBD (X) N/A": " ",
            "TBDS ON/A": "TBDS ON/A",
            "ÉTBD": "É",
            "TBTBD (X)D": "TBTBD (X)D",
        },
    ),
    "remove_bracketed_notes": (
        text.remove_bracketed_notes,
        {
            "Go  (Live) [a\nb]": "Go",
            "Go (a (b))": "Go (a)",
            "Go (a]": "Go (a]",
            "Go\t()": "Go\t",
        },
    ),
    "remove_accents": (
        text.remove_accents,
        {"Café": "Cafe", "Café": "Cafe", "Øß": "Øß", "йώガ": "иωカ", "": ""},
    ),
    "tokens": (
        tokens.tokens,
        {"Zoë O'Neil, zo_2 ZO": ["neil", "o", "zo", "zo_2"], "Мария?": []},
    ),
    "words": (tokens.words, {"GO, GO  GO": ["GO,", "GO"], "": []}),
    "credited_names": (
        partial(tokens.credited_names, placeholders=["UNKNOWN"]),
        {"B, A /\tC; C|| UNKNOWN & D": ["B, A", "C", "D"]},
    ),
}

# (raw title, expected for exact matching, expected for fuzzy matching)
TITLE_CASES = [
    (" \tBlue Moon\n", "BLUE MOON", "BLUE MOON"),
    ('"Blue Moon"', "BLUE MOON", "BLUE MOON"),
    ("Blue - Moon", "BLUE  MOON", "BLUE MOON"),
    ("Blue\tMoon", "BLUE\tMOON", "BLUEMOON"),
    ("Don't Go", "DON'T GO", "DONT GO"),
    ("Blue Moon |", "BLUE MOON", "BLUE MOON"),
    ("straße ﬁn\r", "STRASSE FIN\r", "STRASSE FIN\r"),
    ("--|", None, None),
    ("???", "???", "???"),
    ("Null", "NULL", "NULL"),
]

# Raw writers, then expected values for the exact-match catalog, its assets, and fuzzy matching.
WRITER_CASES = [
    ("John Smith", "JOHN SMITH", "JOHN SMITH", "JOHN SMITH"),
    (" unknown ", None, None, "UNKNOWN"),
    ("Unknown Writer (999990)", None, None, None),
    ("Ada Unknown Writer", "ADA UNKNOWN WRITER", "ADA UNKNOWN WRITER", "ADA"),
    ("Unknown Writers", "UNKNOWN WRITERS", "UNKNOWN WRITERS", "UNKNOWN WRITERS"),
    ("Unknown?", "UNKNOWN?", None, "UNKNOWN?"),
    ("???", "???", None, "???"),
    ("  ", None, None, None),
]


@pytest.mark.parametrize("name", RULE_CASES)
def test_single_rule(spark, name):
    rule, cases = RULE_CASES[name]
    assert evaluate_rule(spark, rule, [*cases, None]) == {**cases, None: None}


def test_shingles_count_code_points_and_keep_short_texts_whole(spark):
    cases = {
        "🎵ABAB A": ["🎵AB", "ABA", "BAB", "AB ", "B A"],
        "AAAA": ["AAA"],
        "GO": ["GO"],
    }
    assert evaluate_rule(spark, tokens.shingles, cases) == cases


@pytest.mark.parametrize(
    ("rule", "cases", "column"),
    [
        (cleaning.exact_title, TITLE_CASES, 1),
        (cleaning.fuzzy_title, TITLE_CASES, 2),
        (cleaning.exact_composer, WRITER_CASES, 1),
        (cleaning.exact_writers, WRITER_CASES, 2),
        (cleaning.fuzzy_writers, WRITER_CASES, 3),
    ],
)
def test_composed_pipeline_rules(spark, rule, cases, column):
    expected = {case[0]: case[column] for case in cases}
    assert evaluate_rule(spark, rule, expected) == expected


def test_assets_without_id_are_dropped_before_deduplication(spark):
    rows = [
        (1, "", "go", "x"),
        (2, "B", "GO", "X"),
        (3, "C", "Go", "x"),
        (4, None, "up", "x"),
    ]
    assert to_multiset(
        EXACT_ASSETS.clean(create_df(spark, rows, "asset_export"))
    ) == to_multiset([("B", "GO", "X")])


def test_songs_without_id_are_retained_and_inherit_id_from_duplicate(spark):
    rows = [("", "go", "x"), ("9", "GO", "X"), ("10", "Go", "x"), ("", "up", "x")]
    cleaned = FUZZY_CATALOG.clean(create_df(spark, rows, "custom_catalog"))
    assert to_multiset(cleaned) == to_multiset([("10", "GO", "X"), (None, "UP", "X")])


def test_downstream_filters_do_not_reevaluate_cleaning_expressions(spark, small_tables):
    valid_df = EXACT_ASSETS.usable(read_table(spark, small_tables, "asset_export"))
    assert (
        get_physical_plan(valid_df.filter("length(title) > 3 OR title = 'GO'")).count(
            "upper(title"
        )
        == 1
    )


@pytest.fixture
def duplicates(spark):
    rows = [(7, "A", "X"), (3, "A", "X"), (9, "A", None), (4, "A", None), (5, "A", "Y")]
    return create_df(spark, rows, "id int, title string, writer string")


def test_deduplication_treats_null_keys_as_equal(duplicates):
    key_columns = ["title", "writer"]
    expected = to_multiset([(3, "A", "X"), (4, "A", None), (5, "A", "Y")])
    assert to_multiset(keep_first(duplicates, key_columns, ["id"])) == expected
    assert to_multiset(keep_smallest_id(duplicates, key_columns, "id")) == expected
    assert to_multiset(keep_last(duplicates, ["title"], ["id"])) == to_multiset(
        [(9, "A", None)]
    )


def test_top_n_applies_partial_limit_before_shuffle(duplicates):
    top_df = keep_top_n(duplicates, ["title"], [F.desc("id")], 2)
    assert to_multiset(top_df.select("id", "place")) == to_multiset([(9, 1), (7, 2)])
    assert "Partial" in get_physical_plan(top_df)
