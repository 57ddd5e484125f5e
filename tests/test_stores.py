"""Check that stores reach the same state however updates are batched, ordered or replayed."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from tests.odd_rows import ASSETS, CHANGES, ODD_ROWS, REVIEWS, SONGS
from tests.support import add_rows, assert_equals_sql, to_multiset, create_df
from tunetie.jobs import stores
from tunetie.jobs.catalog_changes import ClaimStore
from tunetie.plans import equal_title
from tunetie.plans.cleaning import EXACT_ASSETS, EXACT_CATALOG
from tunetie.queries import merges_sql
from tunetie.queries.equal_titles_sql import CONFIDENT_MATCHES
from tunetie.sources import merge_table
from tunetie.sources.tables import read_table


@pytest.fixture
def tables(spark, tmp_path):
    for table, rows in ODD_ROWS.items():
        add_rows(tmp_path / "tables", table, rows)
    return tmp_path / "tables"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def export(spark):
    return create_df(spark, ASSETS, "asset_export")


@pytest.fixture
def songs(spark):
    return EXACT_CATALOG.clean(create_df(spark, SONGS, "song_catalog"))


def test_asset_store_handles_reordering_and_replays_and_quarantines_invalid_changes(
    spark, tables, folder, export
):
    store = stores.AssetStore(spark, folder)
    for batch in (CHANGES[1::2], CHANGES[::2], CHANGES[1::2]):
        store.apply(create_df(spark, batch, "asset_changes"))
    store.load(export)

    assert_equals_sql(store.read(), tables, merges_sql.MERGE_ASSET_CHANGES)
    assert to_multiset(
        store.quarantine.read().select("change_id", "reason")
    ) == to_multiset(
        [
            (900011, "unknown_change_type"),
            (900012, "unknown_change_type"),
            (900013, "no_asset_id"),
            (900014, "no_asset_id"),
        ]
    )


def test_match_store_applies_changes_across_restarts(
    spark, tables, folder, export, songs
):
    stores.MatchStore(songs, folder).load(export)
    for batch in (CHANGES[::2], CHANGES[1::2], CHANGES[::2]):
        store = stores.MatchStore(songs, folder)
        store.apply(create_df(spark, batch, "asset_changes"))
    assert_equals_sql(store.read(), tables, merges_sql.UPSERT_MATCHES_FROM_CHANGES)


def test_delivery_merge_keeps_lowest_id_and_is_idempotent(
    spark, tables, folder, export
):
    old_df, new_df = (
        EXACT_CATALOG.clean(create_df(spark, rows, "song_catalog"))
        for rows in (SONGS[:3], SONGS[3:])
    )
    store = stores.CatalogMatchStore(EXACT_ASSETS.clean(export), folder)
    for songs_df, delivery_id in ((old_df, 0), (new_df, 1), (new_df, 1)):
        store.add(songs_df, delivery_id)

    assert_equals_sql(store.read().drop("delivery"), tables, CONFIDENT_MATCHES)
    reregistered_df = (
        store.read().filter("composer = 'ADA ABBOTT'").select("song_id", "delivery")
    )
    assert set(reregistered_df.collect()) == {(99999, 0)}


def test_review_verdicts_take_precedence_over_later_proposals(
    spark, tables, folder, export, songs
):
    store = stores.DecisionStore(spark, folder)
    for batch in (REVIEWS[1:], REVIEWS[:1], REVIEWS[:1]):
        store.apply(create_df(spark, batch, "pair_reviews"))
    store.propose(
        equal_title.get_matches_and_reviews(songs, EXACT_ASSETS.clean(export))
    )
    assert_equals_sql(store.read(), tables, merges_sql.MERGE_REVIEW_VERDICTS)


def test_backlog_is_batched_in_arrival_order(spark):
    changes_df = create_df(spark, CHANGES, "asset_changes")
    batches = [
        batch_df.collect() for batch_df in stores.batch_by_arrival(changes_df, 3)
    ]
    arrival_times = [
        time for batch in batches for time in sorted(row.arrived_at for row in batch)
    ]
    assert len(batches) == 3
    assert arrival_times == sorted(row.arrived_at for row in changes_df.collect())


def test_single_asset_batch_prunes_unrelated_files(
    spark, small_tables, songs, folder, monkeypatch
):
    monkeypatch.setattr(merge_table, "BUCKET_BYTES", 2000)
    store = stores.MatchStore(songs, folder)
    store.load(read_table(spark, small_tables, "asset_export"))
    stored_files = set(store.assets.read().inputFiles())
    scanned_files = set()
    original_scan = merge_table.MergeTable._scan

    def recording_scan(table, folders):
        scanned_files.update((df := original_scan(table, folders)).inputFiles())
        return df

    monkeypatch.setattr(merge_table.MergeTable, "_scan", recording_scan)
    store.apply(
        create_df(
            spark, [change for change in CHANGES if change[1] == "B7"], "asset_changes"
        )
    )
    assert len(stored_files) >= 16 and len(scanned_files & stored_files) == 1
    assert ("B7", 900010, 100) in to_multiset(store.read())


@pytest.mark.parametrize(
    "batches", [[slice(None)], [slice(4, None), slice(4), slice(2, 6)]]
)
def test_claim_store_applies_withdrawals_and_title_changes_in_any_order(
    spark, folder, batches
):
    catalog = [
        (1, "One", "Ada"),
        (2, "one", "ADA"),
        (3, "Two", "Ada"),
        (4, None, "Uma"),
        (5, "Five", "Ada"),
        (6, "Six", "Ada"),
    ]
    writers_by_title = {
        "ONE": "ADA",
        "TWO": "ADA",
        "FOUR": "UMA",
        "FIVE": "ADA",
        "SIX": "ADA",
        "PAST": "ADA",
    }
    assets_df = create_df(
        spark,
        [(t.lower(), t, w) for t, w in writers_by_title.items()],
        "asset_id string, title string, writers string",
    )
    edits = [
        (1, True, None),
        (3, False, "Past"),
        (5, True, None),
        (9, False, "One"),
        (3, False, None),
        (4, False, "four"),
        (5, False, "Five"),
    ]
    changes = [
        (*edit, datetime(2025, 1, 1, tzinfo=UTC), change_id)
        for change_id, edit in enumerate(edits)
    ]
    schema = "song_id long, withdrawn boolean, title string, changed_at timestamp, change_id long"

    ClaimStore(spark, folder).load(create_df(spark, catalog, "song_catalog"), assets_df)
    for batch in batches:
        ClaimStore(spark, folder).apply(create_df(spark, changes[batch], schema))
    assert to_multiset(
        row[:4] for row in ClaimStore(spark, folder).differences().collect()
    ) == to_multiset(
        [
            ("reassigned", 1, 2, "one"),
            ("retracted", 3, None, "two"),
            ("added", None, 4, "four"),
            ("kept", 5, 5, "five"),
            ("kept", 6, 6, "six"),
        ]
    )
    assert ClaimStore(spark, folder).read().count() == 4
