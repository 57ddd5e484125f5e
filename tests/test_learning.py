"""Test the machine learning jobs on holdout labels and small cases with synthetic names."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.models import roc_auc, token_set_score
from tests.odd_rows import REVIEWS
from tests.support import add_rows, to_multiset, create_df, sql_rows
from tunetie.learning import blocking, classifier, verdicts
from tunetie.learning.aliases import link_with_aliases
from tunetie.plans.equal_title import PAIR_COLUMNS
from tunetie.queries import learning as queries
from tunetie.queries.equal_titles_sql import CANDIDATES, CONFIDENT_MATCHES, REVIEW_QUEUE
from tunetie.queries.inputs import load_exact_inputs
from tunetie.sources.tables import read_table

TEXT_COLUMNS = ("title", "asset_title", "composer", "writers")


@pytest.fixture
def reviews(spark, medium_tables):
    return read_table(spark, medium_tables, "pair_reviews")


def get_holdout_labels(reviews):
    """Return the cleaned text fields and label of each labelled holdout pair."""
    holdout = verdicts.clean_reviews(
        reviews.filter(verdicts.is_held_out()).dropna(subset="is_match")
    )
    return [
        (row[:-1], row.is_match)
        for row in holdout.select(*TEXT_COLUMNS, "is_match").collect()
    ]


def flip_holdout_labels(reviews):
    return reviews.withColumn("is_match", F.col("is_match") != verdicts.is_held_out())


def test_classifier_meets_minimum_holdout_auc_and_can_be_reloaded(
    spark, reviews, tmp_path
):
    job = classifier.ClassifierJob(spark, str(tmp_path))
    predictions = job.run(reviews)
    holdout = reviews.filter(verdicts.is_held_out())
    labelled_predictions = predictions.join(holdout, "review_id", "full").collect()

    assert all(
        0 <= row.probability <= 1 and row.reviewed_at for row in labelled_predictions
    )
    assert (
        roc_auc((row.probability, row.is_match) for row in labelled_predictions) >= 0.85
    )
    confusion = Counter((row.predicted, row.is_match) for row in labelled_predictions)
    metrics = job.quality().first()
    assert metrics.precision == confusion[True, True] / (
        confusion[True, True] + confusion[True, False]
    )
    assert metrics.recall == confusion[True, True] / (
        confusion[True, True] + confusion[False, True]
    )
    reloaded = classifier.predict(job.model(), verdicts.clean_reviews(holdout))
    assert to_multiset(reloaded.select(*predictions.columns)) == to_multiset(
        predictions
    )


def test_holdout_labels_do_not_leak_into_training(reviews):
    flipped = flip_holdout_labels(reviews).repartition(3)
    assert classifier.train_pair_model(flipped) == classifier.train_pair_model(reviews)


def test_single_class_training_predicts_probability_of_one_half(spark):
    reviews_df = create_df(spark, REVIEWS, "pair_reviews")
    model = classifier.train_pair_model(reviews_df.filter("is_match"))
    predictions = classifier.predict(model, verdicts.clean_reviews(reviews_df)).select(
        "probability", "predicted"
    )
    assert to_multiset(predictions) == to_multiset([(0.5, True)] * len(REVIEWS))


def test_review_queue_ranking_agrees_with_holdout_labels(spark, medium_tables, reviews):
    ranked = queries.rank_review_queue(spark, medium_tables)
    assert to_multiset(ranked.drop("probability")) == to_multiset(
        sql_rows(medium_tables, REVIEW_QUEUE)
    )

    probabilities = {
        (r.title, r.title, r.composer, r.writers): r.probability
        for r in ranked.collect()
    }
    scores_and_labels = [
        (probabilities[pair], label)
        for pair, label in get_holdout_labels(reviews)
        if pair in probabilities
    ]
    assert roc_auc(scores_and_labels) >= 0.65

    flipped = flip_holdout_labels(reviews)
    reranked = classifier.rank_review_queue(
        *load_exact_inputs(spark, medium_tables), flipped
    )
    assert to_multiset(reranked) == to_multiset(ranked)


def test_selects_most_uncertain_unreviewed_pairs(spark, odd_tables, tmp_path):
    selected = sorted(
        queries.pick_pairs_to_review(spark, odd_tables, str(tmp_path)).collect()
    )
    saved = spark.read.parquet(str(tmp_path / "probabilities")).collect()
    unreviewed_sql = (
        f"SELECT song_id, asset_id FROM ({CANDIDATES})"
        " EXCEPT SELECT song_id, asset_id FROM pair_reviews"
    )
    assert to_multiset(row[:2] for row in saved) == to_multiset(
        sql_rows(odd_tables, unreviewed_sql)
    )
    saved.sort(key=lambda row: (abs(row.probability - 0.5), row.song_id, row.asset_id))
    assert selected == [(rank, *row) for rank, row in enumerate(saved[:100], start=1)]


def test_learned_blocking_rules_beat_equal_title_recall_with_fewer_pairs(
    spark, medium_tables
):
    steps = sorted(queries.learn_blocking_rules(spark, medium_tables).collect())
    final = steps[-1]
    assert final.equal_title_pairs == len(sql_rows(medium_tables, CANDIDATES))
    assert (
        final.total_pairs
        == sum(step.rule_pairs for step in steps)
        < final.equal_title_pairs
    )
    assert min(final.recall, final.held_out_recall) > final.equal_title_recall + 0.1


def test_rule_selection_respects_budget_and_skips_redundant_rules():
    coverage = Counter({frozenset("abc"): 50, frozenset("ab"): 9, frozenset("ad"): 5})
    pair_counts = {"a": 1000, "b": 10, "c": 10, "d": 10}
    choose = partial(
        blocking.choose_rules,
        pairs=pair_counts,
        max_rules=3,
        shared_with=lambda _: Counter(d=7),
    )
    assert (
        choose(coverage, budget=100) == choose(coverage, budget=13) == {"b": 10, "d": 3}
    )
    assert choose(coverage, budget=12) == {"b": 10}
    assert choose(Counter(), budget=100) == {}


def test_candidate_pairs_are_deduplicated_across_overlapping_rules(spark, odd_tables):
    rules = [blocking.EQUAL_TITLES, ("title", "writer_words")]
    pairs = blocking.generate_candidate_pairs(
        *load_exact_inputs(spark, odd_tables), rules
    )
    assert to_multiset(pairs.select(*PAIR_COLUMNS)) == to_multiset(
        sql_rows(odd_tables, CANDIDATES)
    )


def test_learned_linking_beats_rule_based_baseline_on_holdout(
    spark, medium_tables, reviews
):
    matches = queries.learned_rule_matches(spark, medium_tables)
    is_unrelated = F.expr(
        "NOT arrays_overlap(split(title, ' '), split(asset_title, ' '))"
        " AND 2 * levenshtein(title, asset_title) > greatest(len(title), len(asset_title))"
    )
    unrelated_by_match = {
        row[:-1]: row[-1]
        for row in matches.select(*TEXT_COLUMNS, is_unrelated).collect()
    }
    assert sum(unrelated_by_match.values()) < 0.01 * len(unrelated_by_match)
    holdout_labels = get_holdout_labels(reviews)

    learned_match_labels = [
        label for pair, label in holdout_labels if pair in unrelated_by_match
    ]
    baseline_match_labels = [
        label
        for (title, asset_title, *writers), label in holdout_labels
        if title == asset_title and (token_set_score(*writers) or 0) >= 85
    ]
    assert sum(learned_match_labels) > 1.5 * sum(baseline_match_labels)
    assert sum(learned_match_labels) > 0.85 * len(learned_match_labels)


def test_dissimilar_titles_by_same_writer_are_filtered_out(spark):
    similar = [
        "BLUE MOON",
        "BLUE MOOON",
        "MOON, BLUE",
        "BLUE MOON (LIVE)",
        "BLUE MOON  RADIO EDIT",
    ]
    dissimilar = ["BLUE TIDE", "EARLY RAIN", "BLUE MOON OVER THE BAY", "(LIVE)", "???"]
    rows = [
        ("BLUE MOON", title, "TRADITIONAL", "TRADITIONAL")
        for title in similar + dissimilar
    ]
    pairs = classifier.filter_similar_titles(
        create_df(spark, rows, ", ".join(f"{column} string" for column in TEXT_COLUMNS))
    )
    assert to_multiset(pairs) == to_multiset(rows[: len(similar)])


def test_alias_support_accumulates_across_steps_and_ambiguous_aliases_are_dropped(
    spark, tmp_path
):
    cowriter = " / Carmen Castillo Lindqvist"
    pairs = [
        ("Alexandra Abbott" + cowriter, "A. Abbott" + cowriter),
        ("Benedikta Lee" + cowriter, "B. Lee" + cowriter),
        ("Dorothea Kim" + cowriter, "D. Kim" + cowriter),
        ("Alexandra Abbott / Dorothea Kim / Bo Lee", "Abbott, A. & Kim, D. & Lee, B."),
    ]
    add_rows(
        tmp_path,
        "song_catalog",
        [(n, f"Song {n}", pair[0]) for n, pair in enumerate(pairs)],
    )
    add_rows(
        tmp_path,
        "asset_export",
        [(n, "A", f"Song {n}", p[1]) for n, p in enumerate(pairs)],
    )
    assert to_multiset(queries.writer_aliases(spark, str(tmp_path))) == to_multiset(
        [("a", "abbott", "alexandra", 2, 1), ("d", "kim", "dorothea", 2, 1)]
    )


def test_aliases_propagate_matches_iteratively(spark):
    cowriter = " / CARMEN CASTILLO LINDQVIST"
    pairs = [
        ("ONE", "ALEXANDRA ABBOTT" + cowriter, "A. ABBOTT" + cowriter),
        ("TWO", "ALEXANDRA ABBOTT / BARTHOLOMEW DIETZ", "ABBOTT, A. & DIETZ, B. (ARR)"),
        ("THREE", "BARTHOLOMEW DIETZ", "B. DIETZ"),
        ("FOUR", "MAXIMILIAN ROSSI" + cowriter, "M. ROSSI" + cowriter),
        ("FIVE", "MARGHERITA ROSSI" + cowriter, "M. ROSSI" + cowriter),
        ("AMBIGUOUS", "MARGHERITA ROSSI", "M. ROSSI"),
        ("OTHER", "UMA ENGEL", "A. ABBOTT"),
        ("MISSING", None, None),
    ]
    pairs_df = create_df(spark, pairs, "title string, composer string, writers string")
    songs = pairs_df.selectExpr("1L AS song_id", "title", "composer")
    assets = pairs_df.selectExpr("'A' AS asset_id", "title", "writers")
    result = link_with_aliases(songs, assets)

    expected_steps = {"ONE": 0, "FOUR": 0, "FIVE": 0, "TWO": 1, "THREE": 2}
    assert to_multiset(result.matches.select("title", "step")) == to_multiset(
        expected_steps.items()
    )
    assert to_multiset(
        result.aliases.select("variant", "neighbour", "word", "step")
    ) == to_multiset(
        [("a", "abbott", "alexandra", 1), ("b", "dietz", "bartholomew", 2)]
    )


def test_alias_linking_is_seeded_with_confident_matches(spark, odd_tables):
    linked = queries.collective_alias_linking(spark, odd_tables).collect()
    seed_matches = [row[:5] for row in linked if row.step == 0]
    assert to_multiset(seed_matches) == to_multiset(
        sql_rows(odd_tables, CONFIDENT_MATCHES)
    )
    assert all(
        token_set_score(r.composer, r.resolved_writers) == r.score >= 85 for r in linked
    )
