"""Check that each streaming job recovers from a failure between a write and its checkpoint."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import ASSETS, CUSTOM_SONGS, ODD_ROWS, SONGS
from tests.support import (
    add_rows,
    assert_equals_sql,
    to_multiset,
    create_df,
    get_optimized_plan,
    get_physical_plan,
    settings,
)
from tunetie.cli import main
from tunetie.operators.edit_join import EditIndex
from tunetie.plans import equal_title, near_title
from tunetie.plans.cleaning import (
    EXACT_ASSETS,
    EXACT_CATALOG,
    FUZZY_ASSETS,
    FUZZY_CATALOG,
)
from tunetie.queries.cleaning_sql import CLEAN_ASSETS_EXACT
from tunetie.queries.equal_titles_sql import CONFIDENT_MATCHES
from tunetie.sources.stages import stage
from tunetie.sources.tables import stream_table
from tunetie.streaming.assets import (
    AssetStateStream,
    CleanAssetStream,
    DailyOutcomeStream,
)
from tunetie.streaming.job import StreamJob
from tunetie.streaming.links import ExactLinkStream, NearTitleStream, TwoSidedLinkStream


@pytest.fixture
def interrupted(spark, tmp_path):
    """Run a job on half the edge-case rows, fail it between the batch write and the checkpoint
    commit, then restart it from the same directory with the other half added."""

    def run_with_restart(make_job: Callable[[str], StreamJob]):
        failing_job = make_job(str(tmp_path / "job"))
        original_process = failing_job.process

        def process_and_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        def create_input_streams(half: int):
            for name in failing_job.tables:
                yield stream_table(
                    spark, add_rows(tmp_path, name, ODD_ROWS[name][half::2]), name
                )

        failing_job.process = process_and_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            failing_job.catch_up(*create_input_streams(0))
        return make_job(failing_job.folder).catch_up(*create_input_streams(1))

    return run_with_restart


@pytest.fixture
def songs(spark):
    return EXACT_CATALOG.clean(create_df(spark, SONGS, "song_catalog"))


@pytest.fixture
def export(spark):
    return create_df(spark, ASSETS, "asset_export")


def test_clean_asset_stream_matches_batch_result(spark, interrupted, tmp_path, export):
    stored_df = interrupted(lambda folder: CleanAssetStream(spark, folder))
    assert_equals_sql(stored_df.drop("source_rows"), tmp_path, CLEAN_ASSETS_EXACT)
    counts = {(row.title, row.writers): row.source_rows for row in stored_df.collect()}
    assert counts == to_multiset(EXACT_ASSETS.usable(export).select("title", "writers"))


def test_exact_link_stream_matches_batch_result(interrupted, songs, export):
    stored_df = interrupted(lambda folder: ExactLinkStream(songs, folder))
    pairs_df = equal_title.score_candidates(songs, EXACT_ASSETS.usable(export))
    expected_df = pairs_df.select("*", equal_title.outcome()).filter(
        "outcome <> 'reject'"
    )
    assert to_multiset(stored_df) == to_multiset(expected_df.select(*stored_df.columns))


def test_near_title_stream_matches_batch_result(spark, interrupted, export):
    songs_df = FUZZY_CATALOG.clean(create_df(spark, CUSTOM_SONGS, "custom_catalog"))
    stored_df = interrupted(lambda folder: NearTitleStream(songs_df, folder))
    expected_df = near_title.closest_songs(
        EditIndex(songs_df, "title", 2), FUZZY_ASSETS.usable(export)
    )
    assert to_multiset(stored_df) == to_multiset(expected_df.select(*stored_df.columns))
    pairs_df = near_title.candidates(songs_df, FUZZY_ASSETS.usable(export))
    assert to_multiset(stored_df.select("row_no", "candidates")) == to_multiset(
        pairs_df.groupBy("row_no").count()
    )
    assert (900001, "B2", 3, "7", "BLUE MOONS", "ABBOTT ADA", 1, 1) in to_multiset(
        stored_df
    )


def test_micro_batch_does_not_retokenise_or_reindex_catalog(spark, songs, tmp_path):
    batch_df = stage(
        create_df(spark, [("BLUE MOON", "ADA")], "title string, writers string")
    )
    prepared_df = DailyOutcomeStream(songs, str(tmp_path)).songs
    plans = (
        get_optimized_plan(equal_title.with_asset_outcomes(df, batch_df))
        for df in (songs, prepared_df)
    )
    assert ["regexp_replace(composer" in plan for plan in plans] == [True, False]
    index = NearTitleStream(songs, str(tmp_path)).songs
    plan = get_physical_plan(
        index.near_pairs(batch_df.toDF("asset_title", "writers"), "asset_title")
    )
    assert "explode" not in plan and "bits_of" not in plan


def test_daily_counts_use_utc_days_in_any_time_zone(spark, interrupted, songs):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        stored_rows = interrupted(
            lambda folder: DailyOutcomeStream(songs, folder)
        ).collect()
    assert to_multiset(row for row in stored_rows if row.listed_on) == to_multiset(
        [
            (date(2024, 1, 1), "matched", 1),
            (date(2024, 1, 2), "matched", 1),
            (date(1969, 12, 31), "unusable", 1),
        ]
    )
    undated_counts = Counter(
        {row.outcome: row.asset_rows for row in stored_rows if not row.listed_on}
    )
    assert undated_counts == Counter(
        matched=8, no_candidate=4, unusable=3, review=2, rejected=1
    )


def test_asset_state_reflects_latest_change(interrupted, songs):
    assert to_multiset(
        interrupted(lambda folder: AssetStateStream(songs, folder))
    ) == to_multiset(
        [
            ("B2", 900001, True, None, None),
            ("B4", 900004, False, 99999, 95),
            ("B6", 900005, True, None, None),
            ("B7", 900007, False, 900010, 100),
            ("C3", 900008, False, 900014, 100),
            ("C5", 900009, False, None, None),
            ("D1", 900010, True, None, None),
        ]
    )


def test_two_sided_stream_matches_regardless_of_arrival_order(
    spark, interrupted, tmp_path
):
    stored_df = interrupted(lambda folder: TwoSidedLinkStream(spark, folder))
    assert_equals_sql(stored_df, tmp_path, CONFIDENT_MATCHES)


def test_cli_processes_backlog_in_micro_batches(spark, tmp_path):
    for half in (0, 1):
        add_rows(tmp_path, "asset_export", ASSETS[half::2])
    job = CleanAssetStream(spark, str(tmp_path / "job"))
    main(
        ["stream", "clean-assets", str(tmp_path), job.folder, "--files-per-batch", "1"]
    )
    assert job.table.next_batch() == 2
    assert_equals_sql(job.read().drop("source_rows"), tmp_path, CLEAN_ASSETS_EXACT)
