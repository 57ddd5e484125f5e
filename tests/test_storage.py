"""Tests for staged DataFrames, journals and merge tables."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df
from tunetie.sources import journal, merge_table, stages
from tunetie.sources.merge_table import MergeTable

COUNTS_SCHEMA = "key string, n bigint"


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(
        spark, str(tmp_path / "totals"), COUNTS_SCHEMA, sum_by_key, most_parts=3
    )


def test_stage_is_materialised_once_in_checkpoint_dir(spark):
    staged_df = stages.stage(spark.range(5).select(F.expr("uuid()").alias("value")))
    assert to_multiset(staged_df) == to_multiset(staged_df.select("value"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file for file in staged_df.inputFiles()
    )


def test_scope_deletes_only_its_own_stages_on_exit(spark):
    outer_df = stages.stage(spark.range(2))
    with stages.short_lived_stages(spark):
        restaged_df, inner_df = stages.stage_all(outer_df, spark.range(3))
        files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
        assert (
            restaged_df is outer_df and files and all(file.exists() for file in files)
        )
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 2


def test_scope_can_retain_a_stage_and_release_others_early(spark):
    outer_df = stages.stage(spark.range(2))
    with stages.short_lived_stages(spark) as scope:
        inner_df = stages.stage(spark.range(3))
        retained_df = scope.keep(inner_df.union(outer_df))
        files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
        scope.release(inner_df, outer_df, retained_df)
        assert not any(file.exists() for file in files)
    assert (outer_df.count(), retained_df.count()) == (2, 5)


def test_journal_counts_entries_and_rejects_overwrites(spark, tmp_path):
    commit_log = journal.Journal(spark, str(tmp_path))
    for index in range(20):
        assert len(commit_log) == index
        commit_log.append({"number": index})
    with pytest.raises(FileExistsError):
        commit_log.append({"number": -1}, 19)
    assert [entry["number"] for entry in commit_log] == list(range(20))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        stages.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "stage"
        )


def test_invalidated_stage_is_incomplete_until_rewritten(spark, tmp_path):
    path = str(tmp_path / "stage")
    assert not stages.is_complete(spark, path)
    stages.save_stage(spark.range(3), path)
    assert stages.is_complete(spark, path)
    stages.invalidate_stage(spark, path)
    assert not stages.is_complete(spark, path)
    stages.save_stage(spark.range(4), path)
    assert stages.is_complete(spark, path)


def test_new_table_is_empty(totals):
    assert totals.read().collect() == []
    assert totals.next_batch() == 0


def test_upsert_is_idempotent_per_batch_id(spark, totals):
    for batch_id in (0, 1, 1, 0):
        totals.upsert(
            create_df(spark, [("a", 1), ("a", 2), (None, 1)], COUNTS_SCHEMA), batch_id
        )
    assert to_multiset(totals.read()) == to_multiset([("a", 6), (None, 2)])


def test_uncommitted_batch_is_invisible_until_rewritten(spark, totals):
    totals.upsert(create_df(spark, [("a", 1)], COUNTS_SCHEMA), 0)
    totals.upsert(create_df(spark, [("a", 100)], COUNTS_SCHEMA), 1)
    max(Path(totals.path).glob("journal/*.json")).unlink()
    assert to_multiset(totals.read()) == to_multiset([("a", 1)])
    totals.upsert(create_df(spark, [("a", 2)], COUNTS_SCHEMA), 1)
    assert to_multiset(totals.read()) == to_multiset([("a", 3)])


def test_upsert_rejects_out_of_order_batch_id(spark, totals):
    totals.upsert(create_df(spark, [("a", 1)], COUNTS_SCHEMA), 5)
    with pytest.raises(ValueError, match="cannot follow"):
        totals.upsert(create_df(spark, [("a", 1)], COUNTS_SCHEMA), 4)


def test_compaction_bounds_directories_scanned_per_read(spark, totals):
    for _ in range(8):
        totals.upsert(create_df(spark, [("a", 1), ("b", 2)], COUNTS_SCHEMA))
    totals.upsert(create_df(spark, [("a", 1), ("b", 2)], COUNTS_SCHEMA), 2)
    assert to_multiset(totals.read()) == to_multiset([("a", 8), ("b", 16)])
    assert to_multiset(
        totals.read(create_df(spark, [("b",), ("c",)], "key string"))
    ) == to_multiset([("b", 16)])
    assert len({Path(file).parent for file in totals.read().inputFiles()}) <= 3


def test_directories_scanned_per_upsert_stay_bounded(spark, tmp_path, monkeypatch):
    append_table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, most_parts=3)
    dir_counts = []
    original_scan = MergeTable._scan

    def counting_scan(table, folders):
        dir_counts[-1] += len(folders)
        return original_scan(table, folders)

    monkeypatch.setattr(MergeTable, "_scan", counting_scan)
    for batch_id in range(24):
        dir_counts.append(0)
        append_table.upsert(create_df(spark, [("a", batch_id)], COUNTS_SCHEMA))
    assert max(dir_counts[12:]) <= max(dir_counts[:12]) <= 7
    assert to_multiset(append_table.read()) == to_multiset(
        ("a", batch_id) for batch_id in range(24)
    )
    assert len({Path(file).parent for file in append_table.read().inputFiles()}) <= 3


def test_lookup_finds_rows_across_parts_with_different_bucket_counts(
    spark, totals, monkeypatch
):
    monkeypatch.setattr(merge_table, "BUCKET_BYTES", 4000)
    table = replace(totals, lookup="key")
    for num_rows in (9000, 900, 9):
        table.upsert(spark.range(num_rows).selectExpr("string(id) AS key", "1L AS n"))
    keys_df = create_df(spark, [("5",), ("500",), ("5000",), ("none",)], "key string")
    assert to_multiset(table.read(keys_df)) == to_multiset(
        [("5", 3), ("500", 2), ("5000", 1)]
    )
    assert table.read().count() == 9000
