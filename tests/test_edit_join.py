"""Test edit-distance joins against a brute-force join, using synthetic strings and typos."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, product
from string import ascii_lowercase

import pytest

from tests.models import edit_distance, add_typos
from tests.support import to_multiset, create_df, get_physical_plan, create_text_df
from tunetie.operators import edit_join, segments
from tunetie.operators.relative_join import find_relative_distance_pairs

ALL_SHORT_TEXTS = [
    "".join(word) for size in range(7) for word in product("aé", repeat=size)
]


def brute_force_join(left_texts, right_texts, predicate):
    pairs = (
        (a, b, edit_distance(a, b)) for a in set(left_texts) for b in set(right_texts)
    )
    return to_multiset(pair for pair in pairs if predicate(*pair))


def near_pairs(spark, left_texts, right_texts, max_distance):
    left = create_text_df(spark, left_texts, "a")
    right = create_text_df(spark, right_texts, "b")
    return edit_join.near_pairs(left, right, "a", "b", max_distance)


def variants(seed: int, lengths: list[int], typo_rate: float) -> list[str]:
    """Generate typo variants of one base string per length; `seed` affects only the typos."""
    alphabet = "abcde й🎵"
    base_rng = random.Random(0)
    typo_rng = random.Random(seed)
    return [
        add_typos(
            text,
            typo_rng.randint(0, int(len(text) * typo_rate) + 1),
            alphabet,
            typo_rng,
        )
        for text in (
            "".join(base_rng.choices(alphabet, k=length)) for length in lengths
        )
        for _ in range(3)
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_short_strings_match_brute_force_without_cross_join(spark, limit):
    actual = near_pairs(spark, ALL_SHORT_TEXTS, ALL_SHORT_TEXTS, limit)
    assert "NestedLoop" not in get_physical_plan(
        actual
    ) and "Cartesian" not in get_physical_plan(actual)
    assert to_multiset(actual) == brute_force_join(
        ALL_SHORT_TEXTS, ALL_SHORT_TEXTS, lambda a, b, d: d <= limit
    )


def test_multibyte_strings_match_brute_force(spark):
    left_texts, right_texts = (
        variants(seed, list(range(1, 40)), 0.05) for seed in (1, 2)
    )
    assert to_multiset(
        near_pairs(spark, left_texts, right_texts, 2)
    ) == brute_force_join(left_texts, right_texts, lambda a, b, d: d <= 2)


@pytest.mark.parametrize(
    ("shared", "cut_work", "joins"),
    [("dont go ", 1, range(3, 99)), ("dont go dont go dont go ", 50, [1])],
)
def test_skewed_buckets_are_split_again_when_cost_effective(
    spark, monkeypatch, shared, cut_work, joins
):
    costs = {
        "TEXTS_PER_PROBE": 1,
        "SHUFFLE_WORK": 0,
        "CUT_WORK": cut_work,
        "TOLERATED_WORK": 500,
    }
    for name, value in costs.items():
        monkeypatch.setattr(segments, name, value)
    rng = random.Random(1)
    left_texts = [
        shared + "".join(rng.choices(ascii_lowercase, k=6)) for _ in range(200)
    ]
    left_texts += ascii_lowercase
    right_texts = [
        add_typos(text, rng.randint(0, 3), ascii_lowercase, rng) for text in left_texts
    ]

    actual = near_pairs(spark, left_texts, right_texts, 2)
    assert get_physical_plan(actual).count("SortMergeJoin") in joins
    assert to_multiset(actual) == brute_force_join(
        left_texts, right_texts, lambda a, b, d: d <= 2
    )


def test_self_join_returns_each_pair_once(spark):
    actual = edit_join.edit_distance_self_join(
        create_text_df(spark, [*ALL_SHORT_TEXTS * 2, None]), "text", 1
    )
    expected = [
        (*sorted(p), 1)
        for p in combinations(ALL_SHORT_TEXTS, 2)
        if edit_distance(*p) == 1
    ]
    assert to_multiset(
        (*sorted(row[:2]), row.distance) for row in actual.collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("share", [Fraction(3, 20), Fraction(1, 3)])
def test_relative_distance_join_handles_short_and_long_strings(spark, share):
    lengths = [1, 5, 6, 7, 13, 14, 20, 27, 33, 45, 62, 66, 70, 72, 73, 74, 76, 90, 130]
    left_texts, right_texts = (variants(seed, lengths, float(share)) for seed in (1, 2))
    right_texts += [
        text + "x" * int(len(text) * share / (1 - share)) for text in left_texts[::3]
    ]
    right_texts += [text[int(len(text) * share) :] for text in left_texts[::3]]
    actual = find_relative_distance_pairs(
        create_text_df(spark, left_texts, "a"),
        create_text_df(spark, right_texts, "b"),
        "a",
        "b",
        share,
    )
    expected = brute_force_join(
        left_texts, right_texts, lambda a, b, d: d <= share * max(len(a), len(b))
    )
    assert to_multiset(actual) == expected


def test_row_join_preserves_duplicates_and_drops_nulls(spark):
    left = create_df(
        spark, [(1, "GO"), (1, "GO"), (2, None), (3, "BLUE MOON")], "x int, a string"
    )
    right_rows = [(4, "UP"), (5, None), (6, "BLUE MOON II"), (7, "GLUE MOON")]
    right = create_df(spark, right_rows, "y int, b string")
    for join_args in ((left, right, "a", "b"), (right, left, "b", "a")):
        joined = edit_join.edit_distance_join(*join_args, max_distance=2)
        assert to_multiset(joined.select("x", "y", "distance")) == to_multiset(
            [(1, 4, 2), (1, 4, 2), (3, 7, 1)]
        )


def test_invalid_distance_thresholds_are_rejected(spark):
    left = create_text_df(spark, ["a"], "a")
    right = create_text_df(spark, ["a"], "b")
    with pytest.raises(ValueError, match="negative"):
        edit_join.near_pairs(left, right, "a", "b", -1)
    with pytest.raises(ValueError, match="between"):
        find_relative_distance_pairs(left, right, "a", "b", Fraction(1, 2))
