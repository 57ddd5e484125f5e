"""Tests for quality metrics and the policies and ablations computed from them."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import documents
from tests.support import to_multiset, create_df, get_physical_plan
from tunetie.llm import quality_rules as rules

VALID_TEXT = " ".join(f"word{i}" for i in range(60))
LINES = [f"line{i} has text{i}" for i in range(30)]
FAILING_TEXTS = {
    "too_short": " ".join(VALID_TEXT.split()[:49]),
    "repeated_phrases": f"{VALID_TEXT} {VALID_TEXT}",
    "too_long": " ".join(f"w{i}" for i in range(100_001)),
    "odd_word_length": VALID_TEXT.replace("word", "extraordinarily"),
    "many_symbols": VALID_TEXT.replace("word1", "#word1"),
    "repeated_lines": VALID_TEXT + "\nmenu" * 3,
    "shouting": VALID_TEXT.upper(),
    "many_exclamations": VALID_TEXT.replace(" ", "! "),
    "few_letters": VALID_TEXT.replace("word", "100"),
    "mostly_bullets": "\n".join(
        f"- {line} and more{i} too{i}" for i, line in enumerate(LINES)
    ),
    "many_ellipses": "...\n".join(LINES),
}
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_each_failing_text_triggers_only_its_rule(spark):
    docs = documents(spark, enumerate([VALID_TEXT, *FAILING_TEXTS.values()]))
    results = rules.apply_policy(rules.ledger(docs)).orderBy("doc_id").collect()
    assert [row.failed_rules for row in results] == [
        [],
        *([name] for name in rules.RULES),
    ]


def test_metrics_for_edge_case_texts(spark):
    cases = [
        (None, (0, 0, 0, 0, 0)),
        ("", (0, 0, 0, 0, 0)),
        (" \n \n\x0b", (0, 0, 0, 0, 0)),
        ("é😀\xa0x <&>", (2, 7, 3, 0, 0)),
        ("a a a", (3, 3, 0, 0, 0)),
        ("a a a a b", (5, 5, 0, 0, 4)),
        ("a b c X a b\nc A b c", (10, 10, 0, 0, 6)),
        ("x\nx\r\nx\n\nx \nx", (5, 5, 0, 2, 5)),
        ("go " * 200_000, (200_000, 400_000, 0, 0, 200_000)),
    ]
    docs = documents(spark, [(None, text) for text, _ in cases * 2])
    metrics_df = (
        rules.ledger(docs).filter("n_repeat_words >= 0").select(*METRIC_COLUMNS)
    )
    assert to_multiset(metrics_df) == to_multiset(expected for _, expected in cases * 2)


def test_policies_and_ablations_are_derived_from_failure_bitmask(spark):
    rng = random.Random(3)
    failures = [
        set(rng.sample(list(rules.RULES), rng.randrange(4))) for _ in range(300)
    ]
    metrics_df = create_df(
        spark,
        [(n, rules.rule_bitmask(f)) for n, f in enumerate(failures)],
        "n_words long, failure_bits long",
    )

    def passes_policy(failed):
        return (
            len(failed) <= 1 and not rules.rule_bitmask(failed) & rules.STANDARD.fatal
        )

    def reference_ablation(rule):
        failing = [
            (n_words, f - {rule}) for n_words, f in enumerate(failures) if rule in f
        ]
        recovered = [
            n_words
            for n_words, f in failing
            if passes_policy(f) and not passes_policy(f | {rule})
        ]
        co_failure_mask = rules.rule_bitmask(name for _, f in failing for name in f)
        n_sole_failures = sum(not f for _, f in failing)
        return (
            rule,
            len(failing),
            n_sole_failures,
            len(recovered),
            sum(recovered),
            co_failure_mask,
        )

    assert [row.kept for row in rules.apply_policy(metrics_df).collect()] == [
        *map(passes_policy, failures)
    ]
    strict_df = rules.apply_policy(metrics_df, rules.STRICT).select("kept", "policy")
    assert to_multiset(strict_df) == to_multiset(
        (not failed, "strict-1") for failed in failures
    )
    assert to_multiset(rules.compute_ablations(metrics_df)) == to_multiset(
        map(reference_ablation, rules.RULES)
    )


def test_metrics_use_native_functions_and_are_not_recomputed(
    spark, small_tables, tmp_path
):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert not any(
        node in get_physical_plan(rules.ledger(docs))
        for node in ("Python", "Arrow", "Exchange")
    )
    stored_metrics_df = rules.write_quality_metrics(docs, str(tmp_path / "ledger"))
    assert "regexp" not in get_physical_plan(rules.compute_ablations(stored_metrics_df))


def test_empty_input_returns_no_metrics(spark):
    metrics_df = rules.ledger(documents(spark, []))
    assert (
        rules.apply_policy(metrics_df).isEmpty()
        and rules.compute_ablations(metrics_df).isEmpty()
    )


def test_unknown_rule_raises_value_error():
    with pytest.raises(ValueError, match="too_purple"):
        rules.rule_bitmask(["too_purple"])
