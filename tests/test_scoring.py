"""Tests for the token-set score and other pair scorers, using synthetic names and typos."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import models
from tests.support import to_multiset, create_df
from tunetie.functions.subsequence import batch_lengths
from tunetie.operators import scoring

PAIR_SCHEMA = "a string, b string"

KNOWN_SCORES = [
    ("ADA ABBOTT", "ABBOTT, ADA", 100),
    ("ADA ABBOTT", "ADA ABBOTT / UMA ENGEL", 100),
    ("ADA ADA ABBOTT", "ada abbott", 100),
    ("ADA ABBOTT", "ADA BBOTT", 95),
    ("ABCDEFGHIJKLM", "ABCDEFGHIJKXY", 85),
    ("ABCDEFGHI", "ABCDEFGHXY", 84),
    ("ABCDEFGH", "ABCDEXYZ", 62),
    ("A" * 169 + "B" * 31, "A" * 169 + "C" * 31, 84),
    ("ADA ABBOTT", "UMA ENGEL", 21),
    ("???", "???", 0),
    ("МАРИЯ", "МАРИЯ", 0),
    ("", "ADA", 0),
    ("ADA ABBOTT", None, None),
    (None, None, None),
]


def random_names(count: int, seed: int) -> list[str | None]:
    """Generate name lists with typos from a small vocabulary, so scores cover the full range."""
    rng = random.Random(seed)
    names = [
        "ada",
        "abbott",
        "uma",
        "engel",
        "j",
        "castillo",
        "lindqvist",
        "de",
        "nakamura",
    ]
    name_lists = (" ".join(rng.sample(names, rng.randint(1, 6))) for _ in range(count))
    noisy_names = {
        models.add_typos(text, rng.randint(0, 5), "abet é,", rng) for text in name_lists
    }
    return [None, "?", *sorted(noisy_names - {"?"})]


def test_token_set_matches_known_scores_in_both_directions(spark):
    cases = KNOWN_SCORES + [(b, a, score) for a, b, score in KNOWN_SCORES]
    assert to_multiset(
        scoring.score_token_set(create_df(spark, cases, PAIR_SCHEMA), "a", "b")
    ) == to_multiset(cases)


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.text("abc ", max_size=70)] * 2), min_size=1, max_size=6))
def test_lcs_lengths_match_reference(pairs):
    # Repeat the pairs to fill the batch, so both the batched and per-pair code paths run.
    left, right = (pa.array(side * 40) for side in zip(*pairs))
    expected = [models.reference_lcs_length(a, b) for a, b in pairs] * 40
    assert batch_lengths(left, right).to_pylist() == expected


def test_lcs_lengths_handle_word_size_boundaries_and_sliced_batches():
    rng = random.Random(1)
    sizes = [0, 1, 62, 63, 64, 65, 128, 129, 300]
    texts = ["".join(rng.choices("ab", k=size)) for size in sizes] + ["a" * 64]
    pairs = [(a, b) for a in texts for b in texts]
    left, right = (pa.array(["skipped", None, *side])[1:] for side in zip(*pairs))
    expected = [0] + [models.reference_lcs_length(a, b) for a, b in pairs]
    assert batch_lengths(left, right).to_pylist() == expected


@pytest.fixture(scope="module")
def sides(spark):
    left_names = random_names(110, seed=1)
    right_names = random_names(110, seed=2)
    expected = [
        (1, a, b, models.token_set_score(a, b)) for a in left_names for b in right_names
    ]
    left_df = create_df(spark, [(1, text) for text in left_names], "key int, a string")
    right_df = create_df(
        spark, [(1, text) for text in right_names] + [(2, "ada")], "key int, b string"
    )
    return left_df, right_df, expected


def test_scored_join_matches_reference(sides):
    left_df, right_df, expected = sides
    assert to_multiset(
        scoring.scored_join(left_df, right_df, ["key"], ("a", "b"))
    ) == to_multiset(expected)


@pytest.mark.parametrize("minimum", [0, 1, 40, 70, 85, 95, 100])
def test_threshold_join_pruning_drops_no_matches(sides, minimum):
    left_df, right_df, expected = sides
    result_df = scoring.score_threshold_join(
        left_df, right_df, ["key"], ("a", "b"), minimum
    )
    assert to_multiset(result_df) == to_multiset(
        row for row in expected if row[3] is not None and row[3] >= minimum
    )


def test_threshold_join_can_keep_unscored_pairs(sides):
    left_df, right_df, expected = sides
    result_df = scoring.score_threshold_join(
        left_df, right_df, ["key"], ("a", "b"), 85, keep_unscored=True
    )
    assert to_multiset(result_df) == to_multiset(
        row for row in expected if row[3] is None or row[3] >= 85
    )


def test_edit_distance_counts_code_points(spark):
    cases = [
        ("CAFÉ", "CAFE", 1),
        ("BLUE", "BLEU", 2),
        ("🎵", "", 1),
        ("", "abc", 3),
        ("a", None, None),
    ]
    pairs_df = create_df(spark, cases, PAIR_SCHEMA)
    assert to_multiset(scoring.score_edit_distance(pairs_df, "a", "b")) == to_multiset(
        cases
    )
    assert to_multiset(
        scoring.filter_by_edit_distance(pairs_df, "a", "b", 2)
    ) == to_multiset(c[:2] for c in cases[:3])


def test_custom_scorer_is_not_called_on_nulls(spark):
    cases = [("ab", "c", 3), ("", "", 0), (None, "c", None), ("ab", None, None)]
    scored_df = scoring.score_with(
        create_df(spark, cases, PAIR_SCHEMA), "a", "b", lambda a, b: len(a + b)
    )
    assert to_multiset(scored_df) == to_multiset(cases)
