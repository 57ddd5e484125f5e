"""Test that estimates, including sample-based ones, stay within their documented error bounds."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import ceil

import pytest

from tests.support import to_multiset, create_df, get_physical_plan, sql_rows
from tunetie.plans import equal_title, estimates, near_title
from tunetie.plans.cleaning import EXACT_CATALOG
from tunetie.queries import estimates as queries
from tunetie.queries.cleaning_sql import (
    CLEAN_ASSETS_EXACT,
    CLEAN_CATALOG_EXACT,
    USABLE_EXACT_ASSETS,
)
from tunetie.queries.equal_titles import scored_candidates
from tunetie.queries.inputs import load_exact_inputs, load_fuzzy_inputs


@pytest.fixture(params=["odd_tables", "medium_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_reports_common_titles(estimated_counts: dict, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        title for title, count in exact_counts.items() if count >= total / 1000
    } <= set(estimated_counts)
    for title, estimate in estimated_counts.items():
        assert exact_counts[title] >= total / 2000
        assert abs(estimate - exact_counts[title]) <= ceil(total / 2000)


def test_distinct_counts(spark, data_dir):
    estimated_counts = {
        row.side: row[1:]
        for row in queries.approx_distinct_counts(spark, data_dir).collect()
    }
    for side, cleaning_sql in (
        ("song", CLEAN_CATALOG_EXACT),
        ("asset", CLEAN_ASSETS_EXACT),
    ):
        _, titles, writers = zip(*sql_rows(data_dir, cleaning_sql))
        exact_counts = (len(set(titles)), len(set(writers) - {None}), len(titles))
        assert estimated_counts[side] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_large_distinct_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(90_000).selectExpr(
        "id AS song_id",
        "string(id % 40000) AS title",
        "string(nullif(id div 2, 7)) AS composer",
    )
    baseline = estimates.distinct_counts(df.coalesce(1), EXACT_CATALOG).first()
    assert tuple(baseline) == pytest.approx((40_000, 44_999, 90_000), rel=0.05)
    assert (
        estimates.distinct_counts(df.union(df).repartition(5), EXACT_CATALOG).first()
        == baseline
    )


def test_common_titles(spark, data_dir):
    titles = sql_rows(data_dir, f"SELECT title FROM ({USABLE_EXACT_ASSETS})")
    estimated_counts = dict(queries.approx_common_titles(spark, data_dir).collect())
    assert_reports_common_titles(
        estimated_counts, Counter(title for (title,) in titles)
    )


def test_common_titles_when_the_sketch_overflows(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 2 = 0, string(id), concat('t', int(sqrt(id / 2)))) AS title"
    )
    exact_counts = Counter(dict(df.groupBy("title").count().collect()))
    assert_reports_common_titles(
        dict(estimates.find_frequent_titles(df).collect()), exact_counts
    )


@pytest.mark.parametrize("sample_rows", [400, 100_000])
def test_near_pair_counts(spark, medium_tables, sample_rows):
    inputs = load_fuzzy_inputs(spark, medium_tables)
    counts_by_distance = dict(
        near_title.candidates(*inputs, 3).groupBy("title_distance").count().collect()
    )
    exact_counts = [
        sum(counts_by_distance[d] for d in range(limit + 1)) for limit in range(4)
    ]

    actual = sorted(
        estimates.estimate_near_pair_counts(*inputs, sample_rows=sample_rows).collect()
    )
    estimated_counts = [row.estimated_pairs for row in actual]
    assert estimated_counts[0] == exact_counts[0]
    assert (
        estimated_counts
        == sorted(estimated_counts)
        == pytest.approx(exact_counts, rel=0.1, abs=20)
    )
    assert to_multiset(
        estimates.estimate_near_pair_counts(*inputs, sample_rows=sample_rows)
    ) == to_multiset(actual)


def test_score_percentiles(spark, data_dir):
    scores = [
        s
        for (s,) in scored_candidates(spark, data_dir)
        .select("score")
        .dropna()
        .collect()
    ]
    percentiles_df = estimates.estimate_score_percentiles(
        *load_exact_inputs(spark, data_dir), sample_pairs=15_000
    )
    assert_percentiles_within_tolerance(percentiles_df, scores)


def test_hot_key_on_both_sides_is_sampled_before_join(spark):
    rng = random.Random(4)
    rows = [("INTRO", "".join(rng.choices("ABCDE ", k=12))) for _ in range(500)]
    songs, assets = (
        create_df(spark, rows, f"title string, {writer_col} string")
        for writer_col in ("composer", "writers")
    )
    sampled = estimates.sample_equal_title_pairs(songs, assets, one_in=10)
    assert sampled.count() == pytest.approx(25_000, rel=0.05)
    assert re.search(r"Join \[title#\d+, _cell#", get_physical_plan(sampled))
    scores = (
        equal_title.score_candidates(songs, assets)
        .select("score")
        .toArrow()["score"]
        .to_pylist()
    )
    assert_percentiles_within_tolerance(
        estimates.estimate_score_percentiles(songs, assets, 25_000), scores
    )


def assert_percentiles_within_tolerance(percentiles_df, scores):
    percents, percentiles = zip(*sorted(percentiles_df.collect()))

    assert percents == tuple(range(1, 100))
    assert list(percentiles) == sorted(percentiles)
    for percent, score in zip(percents, percentiles):
        assert 100 * sum(other < score for other in scores) <= (percent + 1) * len(
            scores
        )
        assert 100 * sum(other <= score for other in scores) >= (percent - 1) * len(
            scores
        )
