"""Tests that the memory-mapped and sharded Kneser-Ney models match the reference implementation."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.support import ReferenceKneserNey, documents, generate_text
from tests.support import get_physical_plan
from tunetie.llm import kneser_ney, shards
from tunetie.llm.language_model import MemoryMappedModel
from tunetie.llm.quality_classifier import ShardedModel

RNG = random.Random(6)
TRAINING_TEXTS = [
    generate_text(RNG, RNG.randrange(80), vocabulary=2000) for _ in range(300)
]
TRAINING_TEXTS += [None, "", "A a\tÉ", *TRAINING_TEXTS[:9]]
SCORING_TEXTS = [
    None,
    "",
    "unseen words only",
    "a A é",
    "w1 " * 100_000,
    *TRAINING_TEXTS[:20],
]
SCORING_TEXTS += [generate_text(RNG, 50, vocabulary=4000) for _ in range(40)]


def collect_scores(scored_df) -> list[float]:
    return [row.score for row in sorted(scored_df.collect())]


def reference_scores(training_texts, order: int):
    model = ReferenceKneserNey(training_texts, order)
    return pytest.approx([model.score(text) for text in SCORING_TEXTS], rel=1e-9)


def test_reference_model_is_normalized_and_estimates_discounts():
    model = ReferenceKneserNey(TRAINING_TEXTS, 3)
    tokens = [*(ngram[0] for ngram in model.counts[1]), "unknown"]
    for context in [
        (model.START, model.START),
        ("w1", "w2"),
        ("never", "w1"),
        ("never", "seen"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)
    assert all(discounts[1] != 0.5 for discounts in model.discounts.values())


@pytest.mark.parametrize(("order", "passes"), [(1, 1), (2, 1), (3, 3), (5, 1)])
def test_memory_mapped_model_matches_reference(
    spark, tmp_path, small_blocks, order, passes
):
    MemoryMappedModel.train(
        documents(spark, enumerate(TRAINING_TEXTS)),
        f"{tmp_path}/a model",
        order,
        passes,
    )
    scored_df = MemoryMappedModel.load(spark, f"{tmp_path}/a model").score(
        documents(spark, enumerate(SCORING_TEXTS))
    )
    assert collect_scores(scored_df) == reference_scores(TRAINING_TEXTS, order)
    assert "Join" not in get_physical_plan(scored_df)


@pytest.mark.parametrize("order", [1, 4])
def test_counting_hot_ngrams_separately_preserves_scores(
    spark, tmp_path, small_blocks, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "HOT_OCCURRENCES", 1)
    training_texts = [*TRAINING_TEXTS, *(f"w1 w2 w{i} w1 w2" for i in range(500))]
    model = MemoryMappedModel.train(
        documents(spark, enumerate(training_texts)), str(tmp_path), order, passes=2
    )
    assert collect_scores(
        model.score(documents(spark, enumerate(SCORING_TEXTS)))
    ) == reference_scores(training_texts, order)


def test_arrays_are_sorted_unpruned_and_can_be_copied_to_executors(spark, tmp_path):
    training_texts = ["a b c", "a b", None]
    model = MemoryMappedModel.train(
        documents(spark, enumerate(training_texts)), str(tmp_path)
    )
    tables = [pa.ipc.open_file(path).read_all() for path in tmp_path.glob("*/*.arrow")]
    hash_arrays = [table["hash"].to_numpy() for table in tables]
    assert all((keys[1:] > keys[:-1]).all() for keys in hash_arrays)
    start_context_count = 2
    ngram_count = sum(map(len, ReferenceKneserNey(training_texts, 3).counts.values()))
    assert sum(map(len, hash_arrays)) == ngram_count + start_context_count
    scored_df = model.score(
        documents(spark, enumerate(SCORING_TEXTS)), copy_to_executors=True
    )
    assert collect_scores(scored_df) == reference_scores(training_texts, 3)
    with pytest.raises(FileExistsError):
        MemoryMappedModel.train(documents(spark, []), str(tmp_path))


def test_sharded_model_with_multiple_passes_and_small_shards(
    spark, small_blocks, monkeypatch
):
    model = ShardedModel.train(documents(spark, enumerate(TRAINING_TEXTS)), order=3)
    monkeypatch.setattr(shards, "SHARD_BYTES", 300)
    scored_df = model.score(
        documents(spark, enumerate(SCORING_TEXTS)), "doc_id", passes=2
    )
    assert collect_scores(scored_df) == reference_scores(TRAINING_TEXTS, 3)


def test_empty_tables_and_null_ids(spark, tmp_path):
    model = MemoryMappedModel.train(documents(spark, []), str(tmp_path))
    assert model.score(documents(spark, [])).isEmpty()
    scored_df = model.score(documents(spark, [(None, "a b")] * 2))
    assert scored_df.collect() == [(None, 3, 0, 0.0, 0.0, 1.0)] * 2
