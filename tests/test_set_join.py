"""Check the set-similarity joins against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from fractions import Fraction
from math import ceil

import pytest

from tests.support import to_multiset, sql_rows, create_text_df
from tunetie.functions.tokens import words
from tunetie.operators.set_join import set_similarity_join, minhash_similarity_join
from tunetie.queries.near_titles import approx_title_similarity_join
from tunetie.queries.near_titles_sql import ALL_SIMILAR_TITLES


def generate_similar_texts(seed: int) -> list[str | None]:
    """Generate near-duplicate texts of 1 to 60 words in random order."""
    rng = random.Random(seed)
    sizes = [*range(1, 13), 23, 24, 25, 30, 31, 32, 33, 40, 42, 43, 60] * 4
    samples = (rng.sample(range(size + size // 6 + 2), size) for size in sizes)
    return [
        None,
        "",
        "w0 w0",
        *(" ".join(f"w{token_id}" for token_id in sample) for sample in samples),
    ]


def brute_force_join(left_texts, right_texts, minimum):
    left_sets, right_sets = (
        {t: set(t.split()) for t in side if t} for side in (left_texts, right_texts)
    )
    pairs = (
        (a, b, len(x & y), len(x | y))
        for a, x in left_sets.items()
        for b, y in right_sets.items()
    )
    return to_multiset(pair for pair in pairs if pair[2] >= minimum * pair[3])


@pytest.mark.parametrize("minimum", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_exact_join_finds_every_pair(spark, minimum):
    left_texts = generate_similar_texts(1)
    right_texts = generate_similar_texts(2)
    input_dfs = create_text_df(spark, left_texts, "a"), create_text_df(
        spark, right_texts, "b"
    )
    result_df = set_similarity_join(*input_dfs, "a", "b", words, minimum)
    assert to_multiset(result_df) == brute_force_join(left_texts, right_texts, minimum)


def test_minhash_join_finds_every_pair_at_low_miss_rate(spark):
    left_texts = generate_similar_texts(1)
    right_texts = generate_similar_texts(2)
    minimum = Fraction(3, 4)
    input_dfs = create_text_df(spark, left_texts, "a"), create_text_df(
        spark, right_texts, "b"
    )
    result_df = minhash_similarity_join(
        *input_dfs, "a", "b", words, minimum, miss_rate=1e-7
    )
    assert to_multiset(result_df) == brute_force_join(left_texts, right_texts, minimum)


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_approx_title_join_has_high_recall_and_no_false_positives(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = to_multiset(sql_rows(data_dir, ALL_SIMILAR_TITLES))
    actual = to_multiset(approx_title_similarity_join(spark, data_dir))
    fuzzy_pairs = [pair for pair in expected if pair[0] != pair[1]]
    assert actual <= expected
    assert set(expected - actual) <= set(fuzzy_pairs)
    assert len(expected - actual) <= ceil(0.05 * len(fuzzy_pairs))
