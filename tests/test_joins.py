"""Test that skew-safe equi-joins match Spark's built-in join and produce balanced partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, get_physical_plan, settings
from tunetie.operators import joins


def create_skewed_df(spark, num_rows: int, id_col: str):
    """Create a DataFrame whose keys are one third 0, up to a tenth null, and otherwise unique."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {id_col}")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(("left_rows", "right_rows"), [(900, 300), (60, 600), (600, 0)])
def test_salted_join_matches_builtin_join(
    spark, monkeypatch, how, left_rows, right_rows
):
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    left = create_skewed_df(spark, left_rows, "a")
    right = create_skewed_df(spark, right_rows, "b")
    assert to_multiset(joins.salted_join(left, right, ["key"], how)) == to_multiset(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(300_000, 30), (6_000, 6_000)])
def test_hot_key_is_distributed_across_partitions(spark, left_rows, right_rows):
    pairs = joins.salted_join(
        create_skewed_df(spark, left_rows, "a"),
        create_skewed_df(spark, right_rows, "b"),
        ["key"],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            row["count"]
            for row in pairs.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_only_a_side_within_the_threshold_is_broadcast(spark):
    small = create_skewed_df(spark, 10, "a")
    large = create_skewed_df(spark, 10**9, "b")
    assert "SortMergeJoin" not in get_physical_plan(
        joins.skew_join(small, large, ["key"])
    )
    assert "SortMergeJoin" not in get_physical_plan(
        joins.skew_join(large, small, ["key"], "left")
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.skew_join(small, large, ["key"], "left")
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.skew_join(create_skewed_df(spark, 10**9, "a"), large, ["key"])
    )


def test_prefilter_drops_unmatched_rows_from_large_side_before_shuffle(spark):
    small = spark.range(3).selectExpr("id * 2 AS key")
    large = spark.range(5_000).groupBy(F.expr("id % 1000").alias("key")).count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        unchanged, filtered_right = joins.prefilter_join_sides(small, large, ["key"])
        filtered_left, _ = joins.prefilter_join_sides(large, small, ["key"])
        assert joins.prefilter_join_sides(large, large, ["key"]) == (large, large)
    assert unchanged is small
    assert get_physical_plan(filtered_right).index(
        "Exchange hashpartitioning"
    ) < get_physical_plan(filtered_right).index("LeftSemi")
    assert (
        to_multiset(filtered_right)
        == to_multiset(filtered_left)
        == to_multiset([(0, 5), (2, 5), (4, 5)])
    )


def test_conflicting_column_names_get_a_suffix(spark):
    left = create_df(
        spark, [("GO", 1, "x"), (None, 2, "y")], "Title string, id int, note string"
    )
    right = create_df(spark, [("GO", 3), ("GO", 4), (None, 5)], "title string, ID int")
    joined = joins.exact_key_join(left, right, "Title", "title", ("_song", "_asset"))
    assert joined.columns == ["Title", "id_song", "note", "ID_asset"]
    assert to_multiset(joined) == to_multiset([("GO", 1, "x", 3), ("GO", 1, "x", 4)])


@pytest.mark.parametrize(
    ("words", "most_strays"), [(1, 9_000), (joins.SIEVE_WORDS, 10)]
)
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, words, most_strays):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    probe_df = create_skewed_df(spark, 9_000, "a")
    build_df = create_skewed_df(spark, 900, "b")
    matched = to_multiset(probe_df.join(build_df, "key", "semi"))
    filtered = to_multiset(joins.bloom_prefilter(probe_df, build_df, ["key"]))
    assert matched <= filtered <= to_multiset(probe_df)
    assert (filtered - matched).total() <= most_strays
    assert matched <= to_multiset(
        joins.bloom_prefilter(probe_df, build_df.selectExpr("int(key) AS key"), ["key"])
    )
