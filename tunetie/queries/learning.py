"""Queries that learn score thresholds, match models, blocking rules and writer aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetie.learning import aliases, audit, blocking, classifier, mixture, threshold
from tunetie.queries.equal_titles import scored_candidates
from tunetie.queries.inputs import load_exact_inputs
from tunetie.sources.stages import save_stage, new_scratch_path, stage_all
from tunetie.sources.tables import read_table


def learn_score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each writer score threshold against the review labels and flag the best one."""
    return threshold.evaluate_thresholds(read_table(spark, data_dir, "pair_reviews"))


def audit_flows_against_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pipeline's precision, recall and per-stage false negatives on reviewed pairs."""
    return audit.audit_flows(read_table(spark, data_dir, "pair_reviews"))


def learned_match_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a match classifier on earlier reviews, save it and apply it to later reviews."""
    job = classifier.ClassifierJob(
        spark, output or new_scratch_path(spark, "classifier")
    )
    return job.run(read_table(spark, data_dir, "pair_reviews"))


def rank_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict match probabilities for the review queue so likely matches can be reviewed first."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    return classifier.rank_review_queue(*load_exact_inputs(spark, data_dir), reviews)


def pick_pairs_to_review(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the next 100 unreviewed pairs to label, using uncertainty sampling."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    probabilities = classifier.score_unreviewed_pairs(
        classifier.train_pair_model(reviews),
        scored_candidates(spark, data_dir),
        reviews,
    )
    path = f"{output or new_scratch_path(spark, 'labelling')}/probabilities"
    return classifier.select_most_uncertain(save_stage(probabilities, path))


def unsupervised_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match probabilities from agreement patterns with an unsupervised mixture model."""
    return mixture.match_probabilities(*load_exact_inputs(spark, data_dir))


def learn_blocking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a few blocking rules with higher recall and fewer pairs than exact title matching."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    return blocking.learn_rules(*load_exact_inputs(spark, data_dir), reviews).report(
        spark
    )


def learned_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar-title candidates with learned blocking rules and return predicted matches."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    songs, assets = stage_all(*load_exact_inputs(spark, data_dir))
    rules = blocking.learn_rules(songs, assets, reviews).chosen or [
        blocking.EQUAL_TITLES
    ]
    pairs = classifier.filter_similar_titles(
        blocking.generate_candidate_pairs(songs, assets, rules)
    )
    predictions = classifier.predict(classifier.train_pair_model(reviews), pairs)
    return predictions.filter("predicted").select(
        "song_id",
        "asset_id",
        "title",
        "asset_title",
        "composer",
        "writers",
        "score",
        "probability",
    )


def collective_alias_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confident matches plus those found by expanding writer aliases learned from them."""
    return aliases.link_with_aliases(*load_exact_inputs(spark, data_dir)).matches


def writer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned writer aliases (initials and misspellings) for manual review."""
    return aliases.link_with_aliases(*load_exact_inputs(spark, data_dir)).aliases
