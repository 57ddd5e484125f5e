"""Test that totals maintained incrementally from signed deltas match a full recomputation."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents
from tests.support import to_multiset
from tunetie.llm.token_rollup import (
    TokenRollup,
    delete_deltas,
    insert_deltas,
    update_deltas,
    token_counts,
)
from tunetie.llm.tokenizer import MULTILINGUAL_RANK_FILE, Tokenizer
from tunetie.sources.journal import Journal
from tunetie.sources.stages import stage

ROWS = [
    (1, "one small text", "en", "web"),
    (1, "one small text", "en", "web"),
    (2, "größere Wörter 😀", "de", "web"),
    (3, None, "en", "books"),
    (4, "", None, "books"),
    (None, "long " * 50_000, "en", None),
]


def reference_totals(rows, *tokenizers) -> Counter:
    doc_totals, token_totals = Counter(), Counter()
    for _, text, lang, source in rows:
        for tokenizer in tokenizers:
            doc_totals[source, lang, tokenizer.version] += 1
            token_totals[source, lang, tokenizer.version] += len(tokenizer.encode(text))
    return to_multiset((*key, doc_totals[key], token_totals[key]) for key in doc_totals)


@pytest.fixture(scope="module")
def counts(spark, tokenizer):
    return stage(token_counts(documents(spark, ROWS), tokenizer))


def test_aggregates_inserts_deletes_and_updates_per_tokenizer(
    spark, tmp_path, tokenizer
):
    tokenizers = (tokenizer, Tokenizer.load(MULTILINGUAL_RANK_FILE))
    updated_row = (2, "un texte tout neuf", "fr", "news")
    initial_df, updated_df = (
        stage(token_counts(documents(spark, r), *tokenizers))
        for r in (ROWS, [updated_row])
    )
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(insert_deltas(initial_df), "load")
    rollup.commit(delete_deltas(initial_df.filter("doc_id = 3")), "takedown")
    rollup.commit(update_deltas(initial_df.filter("doc_id = 2"), updated_df), "rewrite")
    assert to_multiset(rollup.totals()) == reference_totals(
        [*ROWS[:2], updated_row, *ROWS[4:]], *tokenizers
    )
    assert to_multiset(rollup.totals(commits=1)) == reference_totals(ROWS, *tokenizers)


def test_commit_is_idempotent_across_interleaved_batches_and_restarts(
    spark, tmp_path, counts, tokenizer
):
    committed = [
        TokenRollup(spark, str(tmp_path)).commit(insert_deltas(counts), batch_id)
        for batch_id in (7, 2, 7, 2)
    ]
    assert committed == [True, True, False, False]
    assert to_multiset(TokenRollup(spark, str(tmp_path)).totals()) == reference_totals(
        ROWS * 2, tokenizer
    )


def test_handles_delete_arriving_before_insert(spark, tmp_path, counts):
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(delete_deltas(counts), "second")
    assert rollup.totals().agg(F.sum("n_docs")).first()[0] == -len(ROWS)
    rollup.commit(insert_deltas(counts), "first")
    assert rollup.totals().isEmpty()


def test_failed_commit_can_be_retried(spark, tmp_path, counts, tokenizer, monkeypatch):
    rollup = TokenRollup(spark, str(tmp_path))
    original_append = Journal.append

    def fail_on_final_append(journal, entry, number=None):
        if "totals" in entry:
            raise ConnectionError
        original_append(journal, entry, number)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Journal, "append", fail_on_final_append)
        rollup.commit(insert_deltas(counts), "broken")
    assert rollup.totals().isEmpty()
    assert rollup.commit(insert_deltas(counts), "other") and rollup.commit(
        insert_deltas(counts), "broken"
    )
    assert to_multiset(rollup.totals()) == reference_totals(ROWS * 2, tokenizer)


def test_empty_batch_leaves_totals_empty(spark, tmp_path, tokenizer):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit(
        insert_deltas(token_counts(documents(spark, []), tokenizer)), 0
    )
    assert rollup.totals().isEmpty()


def test_tokenizer_matches_public_encoding_and_round_trips_edge_cases(tokenizer):
    assert tokenizer.encode("Hello world") == [15496, 995]
    for text in (" " * 1_200_000 + "end", "<|endoftext|>\x00"):
        ids = tokenizer.encode(text)
        assert tokenizer.decode(ids) == text and max(ids) < tokenizer.first_free_id
