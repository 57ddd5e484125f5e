"""Tests that the classifier drops low-quality text and keeps good text in every language."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text
from tests.support import to_multiset, create_df
from tunetie.llm.quality_classifier import QualityClassifier, ShardedModel


def ids(spark, values):
    return create_df(spark, [(value,) for value in values], "doc_id bigint")


def test_predicts_holdout_labels(spark, medium_tables):
    docs, labels_df = (
        spark.read.parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 3 == 0
    predictions_df = QualityClassifier().judge(
        docs, labels_df.filter(~is_holdout).filter("quality = 1")
    )
    holdout_df = predictions_df.join(labels_df.filter(is_holdout), "doc_id")
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.25


def test_perplexity_threshold_is_per_language(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, 60, "p", vocabulary=20), "plain") for n in range(100)
    ]
    rows += [
        (n, generate_text(rng, 60, "r", vocabulary=3000), None) for n in range(100, 200)
    ]
    diverse_text = generate_text(rng, 60, "r", vocabulary=3000)
    rows += [
        (200, diverse_text, None),
        (201, diverse_text, "plain"),
        (202, diverse_text, "rare"),
    ]
    predictions_df = QualityClassifier().judge(
        documents(spark, rows), ids(spark, range(200))
    )
    correct_lang, wrong_lang, rare_lang = sorted(
        predictions_df.filter("doc_id >= 200").collect()
    )
    assert correct_lang.perplexity == pytest.approx(wrong_lang.perplexity)
    assert (correct_lang.kept, wrong_lang.kept, rare_lang.kept) == (True, False, True)
    assert (
        wrong_lang.max_perplexity
        < rare_lang.max_perplexity
        <= correct_lang.max_perplexity
    )


def test_edge_case_rows_are_classified_independently(spark):
    rng = random.Random(8)
    good_rows = [(n, generate_text(rng, 60), "en") for n in range(80)]
    good_rows += [
        good_rows[0],
        (None, generate_text(rng, 60), None),
        (90, generate_text(rng, 100_000), "en"),
    ]
    junk_text = generate_text(rng, 60, "junk")
    bad_rows = [
        (90, junk_text, "en"),
        (None, junk_text, None),
        (91, None, "en"),
        (92, " ", "en"),
    ]
    filtered_df = QualityClassifier().keep(
        documents(spark, good_rows + bad_rows), ids(spark, [*range(80), 0, None, 999])
    )
    assert to_multiset(filtered_df) == to_multiset(documents(spark, good_rows))


def test_training_set_size_is_capped(spark, monkeypatch):
    training_sizes = []
    original_train = ShardedModel.train
    monkeypatch.setattr(
        ShardedModel,
        "train",
        lambda df, order: training_sizes.append(df.count())
        or original_train(df, order),
    )
    docs = documents(spark, [(n, f"text {n}") for n in range(100)])
    assert QualityClassifier(training_documents=7).judge(docs, docs).count() == 100
    assert training_sizes == [7]


def test_no_threshold_with_too_few_trusted_documents(spark):
    docs = documents(
        spark, [*((n, "the same words") for n in range(10)), (10, "quite other ones")]
    )
    assert QualityClassifier().keep(docs, ids(spark, range(10))).count() == 11


def test_empty_trusted_ids_and_empty_input(spark):
    classifier = QualityClassifier()
    empty_ids_df = ids(spark, [])
    predictions_df = classifier.judge(
        documents(spark, [(1, "some words"), (2, None)]), empty_ids_df
    )
    assert to_multiset(
        predictions_df.select("doc_id", "max_perplexity", "kept")
    ) == to_multiset([(1, None, True), (2, None, False)])
    assert classifier.keep(documents(spark, []), empty_ids_df).isEmpty()
