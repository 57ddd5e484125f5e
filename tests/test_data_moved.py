"""Test the shuffle volume of query plans for large inputs. All titles and names are synthetic."""

from __future__ import annotations

import pytest

from tests.support import to_multiset, create_df, generate_songs_and_assets, shuffled
from tunetie.jobs.catalog_changes import ClaimStore
from tunetie.jobs.link_files import ExactLinkJob
from tunetie.learning import blocking
from tunetie.operators.edit_join import EditIndex
from tunetie.plans import equal_title, similarity
from tunetie.sources.stages import save_stage
from tunetie.streaming.links import TwoSidedLinkStream

pytestmark = pytest.mark.usefixtures("nothing_fits_a_broadcast")

SONGS, ASSETS = 50, 5_000


@pytest.fixture
def lists(spark):
    return generate_songs_and_assets(spark, SONGS, ASSETS)


def test_title_segments_missing_from_index_are_not_shuffled(spark, lists):
    index = EditIndex(lists[0], "title", 2)
    batch = lists[1].withColumnRenamed("title", "other")

    def run_join():
        assert index.join(batch, "other").count() == SONGS

    assert shuffled(spark, run_join).rows < 4 * ASSETS


def test_assets_matching_no_blocking_rule_are_not_shuffled(spark, lists, monkeypatch):
    monkeypatch.setattr(blocking, "spread_if_small", lambda df: df)

    def generate_candidates():
        assert (
            blocking.generate_candidate_pairs(*lists, blocking.RULES[:3]).count()
            == SONGS
        )

    assert shuffled(spark, generate_candidates).rows < ASSETS


def with_many_names(input_dfs):
    names_expr = (
        "array_join(transform(sequence(1, 20), n -> left(md5(title || n), 6)), ' / ')"
    )
    return [
        df.selectExpr(f"* EXCEPT ({column})", f"upper({names_expr}) AS {column}")
        for df, column in zip(input_dfs, equal_title.WRITER_COLUMNS)
    ]


def test_scoring_adds_minimal_shuffle_over_candidate_generation(spark):
    input_dfs = with_many_names(generate_songs_and_assets(spark, 2_000, 2_000))
    baseline = shuffled(spark, equal_title.candidates(*input_dfs).collect)
    assert (
        shuffled(spark, equal_title.score_candidates(*input_dfs).collect).bytes
        < 1.1 * baseline.bytes
    )


def test_unmatched_streamed_assets_are_excluded_from_joins(spark, lists, tmp_path):
    job = TwoSidedLinkStream(spark, str(tmp_path))
    songs, assets = lists
    job.process(job.combine(songs.limit(0), assets), 0)
    late_songs = job.combine(songs, assets.limit(0))
    assert shuffled(spark, lambda: job.process(late_songs, 1)).rows < ASSETS
    assert job.read().count() == SONGS


def test_unmatched_assets_are_shuffled_only_for_storage(spark, lists, tmp_path):
    store = ClaimStore(spark, str(tmp_path))
    assert shuffled(spark, lambda: store.load(*lists)).rows < 1.5 * ASSETS
    assert store.read().count() == SONGS


def test_no_single_stage_counts_keys_for_all_blocking_rules(spark, lists):
    def learn_rules():
        result = blocking.learn_rules(*lists, create_df(spark, [], "pair_reviews"))
        assert result.equal_title_pairs == SONGS

    assert shuffled(spark, learn_rules).most_rows_of_a_stage < 4 * ASSETS


def test_unmatched_assets_only_contribute_to_idf_weights(spark, lists):
    def score_pairs():
        pairs = similarity.score_idf_cosine(*lists).collect()
        assert [pair.similarity for pair in pairs] == pytest.approx([1] * SONGS)

    assert shuffled(spark, score_pairs).rows < 2 * ASSETS


def test_audit_shuffles_asset_text_about_once_and_preserves_duplicates(spark, tmp_path):
    songs, assets = generate_songs_and_assets(spark, 10, 500)
    assets = with_many_names([songs, assets])[1]
    pairs = (
        assets.crossJoin(songs.drop("title"))
        .selectExpr("*", "0 AS score")
        .orderBy("asset_id")
    )
    saved_df = save_stage(
        pairs.select(*equal_title.SCORED_COLUMNS), f"{tmp_path}/scored_candidates"
    )
    duplicate_matches = saved_df.filter("song_id = 0 AND asset_id = '0'").selectExpr(
        "*", "explode(array('match', 'match')) AS outcome"
    )

    def run_audit():
        rows = ExactLinkJob(spark, str(tmp_path)).audit(duplicate_matches).collect()
        assert to_multiset(row[:1] for row in rows) == {
            ("match",): 2,
            ("reject",): 4_999,
        }

    assert (
        shuffled(spark, run_audit).bytes
        < 4 * shuffled(spark, assets.repartition(8).collect).bytes
    )
