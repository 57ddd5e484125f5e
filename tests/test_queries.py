"""Check that each built-in query with a SQL equivalent matches its reference SQL."""

from __future__ import annotations

import importlib
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from importlib.util import find_spec

import pytest

from tests.support import (
    add_rows,
    assert_equals_sql,
    to_multiset,
    get_optimized_plan,
    get_physical_plan,
    plans_for_large_inputs,
    sql_rows,
)
from tunetie.cli import available_queries
from tunetie.queries.cleaning_sql import CLEAN_ASSETS_FUZZY, USABLE_FUZZY_ASSETS
from tunetie.queries.equal_titles_sql import SCORED_CANDIDATES
from tunetie.sources.tables import SCHEMAS

QUERIES = available_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the query's reference SQL from its sibling `_sql` module, if defined."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.fixture(scope="module")
def comparisons(spark, odd_tables, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, odd_tables)
        plan = get_physical_plan(result_df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert_equals_sql(result_df, odd_tables, get_reference_sql(name))

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["plans"], item.callspec.params["name"])
        for item in selected
    ]
    futures = {}
    for plan_mode, context in (
        ("small", nullcontext()),
        ("large", plans_for_large_inputs(spark)),
    ):
        with context, ThreadPoolExecutor(6) as pool:
            futures |= {
                case: pool.submit(check_query, case[1])
                for case in cases
                if case[0] == plan_mode
            }
    return futures


@pytest.mark.parametrize("plans", ["small", "large"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, plans, name):
    comparisons[plans, name].result()


@pytest.mark.parametrize(
    ("name", "rows"),
    {
        "confident_matches": 0,
        "near_title_matches": 0,
        "match_clusters": 0,
        "link_delivered_files": 0,
        "sorted_title_export": 0,
        "pick_pairs_to_review": 0,
        "approx_common_titles": 0,
        "match_summary": 1,
        "approx_distinct_counts": 2,
        "approx_near_pair_count": 4,
        "cleaning_funnel": 4,
        "input_text_profile": 6,
        "approx_score_quantiles": 99,
        "score_threshold_sweep": 101,
        "learn_score_threshold": 101,
    }.items(),
)
def test_empty_tables_return_no_pairs_and_zero_counts(spark, tmp_path, name, rows):
    for table in SCHEMAS:
        add_rows(tmp_path, table, [])
    result_df = QUERIES[name](spark, str(tmp_path))
    count_columns = [column for column, dtype in result_df.dtypes if dtype == "bigint"]
    actual_rows = result_df.collect()
    assert len(actual_rows) == rows
    assert all(row[column] == 0 for row in actual_rows for column in count_columns)


@pytest.mark.parametrize("name", ["tiered_asset_matches", "match_clusters"])
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_tables, name):
    result_df = QUERIES[name](spark, odd_tables)
    expected = to_multiset(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert to_multiset(result_df) == expected


def test_dedupe_any_row_keeps_one_input_row_per_group(spark, odd_tables):
    deduped_rows = QUERIES["dedupe_any_row"](spark, odd_tables).collect()
    assert set(deduped_rows) <= set(sql_rows(odd_tables, USABLE_FUZZY_ASSETS))
    group_keys = sql_rows(
        odd_tables, f"SELECT title, writers FROM ({CLEAN_ASSETS_FUZZY})"
    )
    assert to_multiset((row.title, row.writers) for row in deduped_rows) == to_multiset(
        group_keys
    )


def test_score_sample_is_stratified_by_band_and_reproducible(spark, odd_tables):
    pairs_by_band = {}
    for pair in sql_rows(odd_tables, SCORED_CANDIDATES):
        pairs_by_band.setdefault(
            110 if pair[1] is None else pair[1] // 5 * 5, set()
        ).add(pair)
    sample_pairs = QUERIES["sample_pairs_by_score"]
    sample = sample_pairs(spark, odd_tables).collect()

    for band, pairs in pairs_by_band.items():
        band_sample = [row for row in sample if row.band == band]
        assert sorted(row.draw for row in band_sample) == list(
            range(1, min(20, len(pairs)) + 1)
        )
        assert {row.band_pairs for row in band_sample} == {len(pairs)}
        assert len({row[3:] for row in band_sample} & pairs) == len(band_sample)
    assert (
        to_multiset(sample_pairs(spark, odd_tables))
        == to_multiset(sample)
        != to_multiset(sample_pairs(spark, odd_tables, seed=1))
    )


def test_matching_prunes_columns_and_scores_once(spark, small_tables):
    plan = get_physical_plan(QUERIES["confident_matches"](spark, small_tables))
    assert "ReadSchema: struct<song_id:bigint,title:string,composer:string>" in plan
    assert "ReadSchema: struct<asset_id:string,title:string,writers:string>" in plan
    assert "PushedFilters: [IsNotNull(asset_id), IsNotNull(title)]" in plan
    assert plan.count("batch_lengths(") == 1


def test_review_queue_checks_null_writers_before_join(spark, small_tables):
    plan = get_optimized_plan(QUERIES["review_queue"](spark, small_tables))
    above_join, below_join = plan.split("Join Inner")
    join_condition, below_join = below_join.split("\n", 1)
    assert (
        "_lacks_writers" in join_condition
        and "isnull" not in above_join + join_condition
    )
    assert below_join.count("isnull(") == below_join.count("Relation [") == 2


@pytest.mark.parametrize(
    "name", ["clean_assets_fuzzy", "review_queue", "read_asset_files"]
)
def test_queries_without_text_comparison_use_no_python_udfs(spark, small_tables, name):
    assert "Python" not in get_physical_plan(QUERIES[name](spark, small_tables))
