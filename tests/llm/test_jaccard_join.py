"""Tests that the Jaccard join matches an all-pairs reference while verifying few candidates."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.support import documents, reference_clusters, generate_text, get_shingles
from tests.support import to_multiset, get_physical_plan, plans_for_large_inputs
from tunetie.llm import shards
from tunetie.llm.jaccard_join import JaccardJoin
from tunetie.llm.shingle_sets import build_ranked_sets


def apply_random_edits(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(2)] = [f"e{rng.randrange(3)}"]
    return " ".join(words)


def corpus(seed: int) -> list[tuple]:
    """Generate near-threshold clusters, a long edit chain, a shared passage and edge-case rows."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \n",
        "Hi",
        "hi",
        "hi there",
        "HI\tthere",
        "É",
        "é",
        generate_text(rng, 60),
    ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    for size in (2, 3, 5, 60, 60):
        original = generate_text(rng, rng.randrange(50, 90))
        texts += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(size)
        ]
    passage = generate_text(rng, 40)
    texts += [f"{passage} {generate_text(rng, rng.randrange(8))}" for _ in range(50)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [*rows, *rows[:5], (None, texts[7]), (None, "no id at all"), (None, None)]


@pytest.mark.parametrize(
    ("width", "percent", "fragments"), [(3, 90, 4), (5, 80, 1), (1, 55, 9), (2, 100, 2)]
)
def test_clusters_match_reference(spark, small_blocks, width, percent, fragments):
    rows = corpus(seed=width)
    clusters_df = JaccardJoin(width, percent, fragments).groups(documents(spark, rows))
    assert to_multiset(clusters_df) == to_multiset(
        reference_clusters(rows, width, percent)
    )


def test_clusters_match_reference_without_broadcast_joins(
    spark, nothing_fits_a_broadcast
):
    rows = corpus(seed=11)
    assert to_multiset(
        JaccardJoin(3, 85).groups(documents(spark, rows))
    ) == to_multiset(reference_clusters(rows, 3, 85))


@pytest.mark.parametrize("fan_out", [3, 8])
def test_shingle_ranks_are_independent_of_fan_out(
    spark, small_blocks, monkeypatch, fan_out
):
    docs = documents(spark, corpus(seed=15))
    expected = sorted(map(str, build_ranked_sets(docs, 3, 80).collect()))
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    assert sorted(map(str, build_ranked_sets(docs, 3, 80).collect())) == expected
    assert build_ranked_sets(documents(spark, []), 3, 80).isEmpty()


def test_edges_between_distinct_sets_report_exact_overlap(spark):
    rows = [row for row in corpus(seed=12) if row[0] is not None]
    edges_df, members_df = JaccardJoin(3, 80).links(documents(spark, rows))
    shingle_sets = {doc_id: get_shingles(text, 3) for doc_id, text in rows}
    sets_by_id = {
        bytes(set_id): shingle_sets[doc_id] for doc_id, set_id in members_df.collect()
    }
    actual = (
        (frozenset({sets_by_id[bytes(a)], sets_by_id[bytes(b)]}), *sizes)
        for a, b, *sizes in edges_df.collect()
    )
    pairs = (
        (frozenset({a, b}), len(a & b), len(a | b))
        for a, b in combinations({*shingle_sets.values()}, 2)
    )
    assert to_multiset(actual) == to_multiset(
        pair for pair in pairs if 100 * pair[1] >= 80 * pair[2]
    )


def test_threshold_is_inclusive_and_texts_are_not_truncated(spark):
    def join_ranges(*ranges):
        return " ".join(str(number) for bounds in ranges for number in range(*bounds))

    texts = [
        join_ranges((0, 100_000)),
        join_ranges((0, 90_000)),
        join_ranges((10_001, 100_000)),
    ]
    clusters_df = JaccardJoin(1, 90).groups(documents(spark, enumerate(texts)))
    assert sorted(clusters_df.collect()) == [
        (0, 100_000, 0),
        (1, 90_000, 0),
        (2, 89_999, 2),
    ]


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(13)
    original = generate_text(rng, 200, vocabulary=10**6)
    texts = [apply_random_edits(rng, f"{original} tail{i}", 1) for i in range(3000)]
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs, segments):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs, segments)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    clusters_df = JaccardJoin().groups(documents(spark, enumerate(texts)))
    assert clusters_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(candidate_counts) < 20 * len(texts)


def test_keeps_one_row_per_cluster_and_shuffles_text_once(spark):
    text = generate_text(random.Random(14), 200)
    expected_rows = [
        (2, f"{text} more", "de"),
        (2, "another text"),
        (7, None),
        (8, ""),
        (None, "alone"),
    ]
    duplicate_rows = [
        (5, text),
        (None, text),
        (2, f"{text} more", "en"),
        (7, None),
        (9, "ANOTHER text"),
    ]
    deduped_df = JaccardJoin().keep_one_per_group(
        documents(spark, duplicate_rows + expected_rows)
    )
    with plans_for_large_inputs(spark):
        assert to_multiset(deduped_df) == to_multiset(documents(spark, expected_rows))
        assert get_physical_plan(deduped_df.select("*")).count("Exchange") == 2


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().groups(documents(spark, [])).isEmpty()
