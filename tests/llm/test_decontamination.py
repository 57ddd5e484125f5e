"""Tests that benchmark n-gram matching agrees with a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import documents, words_of
from tests.support import to_multiset, create_df, get_physical_plan
from tunetie.llm import decontamination
from tunetie.llm.decontamination import Decontaminator
from tunetie.llm.words import window_hashes

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_report(text, items, width):
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        size = min(width, len(item_words))
        windows = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("hardship", ["none", "colliding hashes", "small broadcasts"])
def test_report_matches_reference(spark, monkeypatch, small_blocks, hardship):
    rng = random.Random(5)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é", "É", "7", "b"]) + rng.choice(" _,\n")
            for _ in range(n_words)
        )

    items = [
        (rng.choice([None, 2, 9, 10, 11]), make_text(rng.randrange(3, 9)))
        for _ in range(25)
    ]
    items += [items[0], (12, None), (13, "?!")]
    texts = [None, "", *(make_text(rng.randrange(60)) for _ in range(200))]
    if hardship == "colliding hashes":
        monkeypatch.setattr(
            decontamination,
            "window_hashes",
            lambda *args: window_hashes(*args) % np.uint64(3),
        )
    max_bytes = 200 if hardship == "small broadcasts" else 10_000
    decontaminator = Decontaminator(
        create_df(spark, items, BENCHMARK_SCHEMA),
        window_words=5,
        broadcast_bytes=max_bytes,
    )

    report = sorted(decontaminator.report(documents(spark, enumerate(texts))).collect())
    hits = [
        [n for s in row.spans for n in range(s.first_word, s.end_word)]
        for row in report
    ]
    assert [row.n_hit for row in report] == [
        len(positions) for positions in hits
    ] and any(hits)
    actual = [
        (row.n_words, positions, row.item_ids) for row, positions in zip(report, hits)
    ]
    assert actual == [reference_report(text, items, 5) for text in texts]


def test_removes_contaminated_spans_or_documents(spark):
    decontaminator = Decontaminator(
        create_df(spark, [(1, "Who wrote Émile?")], BENCHMARK_SCHEMA)
    )
    long_text = "filler " * 200_000
    clean_rows = [
        (2, "who wrote émile", "en", None, 15),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    docs = documents(
        spark,
        [
            (1, "😀 WHO, wrote Émile! Ok", "en", "a", 22),
            (4, f"{long_text}who wrote Émile"),
            *clean_rows,
        ],
    )
    stripped_rows = [
        (1, "😀 ! Ok", "en", "a", 6),
        (4, long_text, None, None, len(long_text)),
    ]
    assert to_multiset(decontaminator.drop_documents(docs)) == to_multiset(
        documents(spark, clean_rows)
    )
    assert to_multiset(decontaminator.remove_spans(docs)) == to_multiset(
        documents(spark, stripped_rows + clean_rows)
    )
    assert decontaminator.report(docs).filter("doc_id = 1").first().spans == [
        (2, 18, 1, 4)
    ]


def test_documents_are_scanned_once_and_not_shuffled(spark, small_tables):
    docs, benchmark_df = (
        spark.read.parquet(f"{small_tables}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(Decontaminator(benchmark_df).drop_documents(docs))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_tables(spark):
    decontaminator = Decontaminator(create_df(spark, [], BENCHMARK_SCHEMA))
    assert decontaminator.report(documents(spark, [(1, "two words")])).collect() == [
        (1, 2, 0, [], [])
    ]
    assert decontaminator.drop_documents(documents(spark, [])).isEmpty()
