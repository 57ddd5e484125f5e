"""Perplexity-based quality filtering with a language model trained on trusted documents.

A Kneser-Ney model is trained on a sample of the trusted documents and stored as a sharded table.
The distinct n-grams of each document block are joined to the shards, and the counts are joined back
to the block to compute each document's perplexity. No worker ever holds more than one shard.

Held-out trusted documents give the perplexity distribution of good text in each language. A high
quantile of it sets that language's threshold. Unlike a quantile of the whole corpus, this does not
reject a fixed fraction of documents, so a clean corpus is left intact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.llm.documents import (
    frugal_stages,
    repartition_if_small,
    unique_column_name,
)
from tunetie.llm.kneser_ney import (
    COUNTS,
    SCORES,
    ModelStats,
    count_ngrams,
    ngram_keys,
    score_texts,
    with_perplexity,
)
from tunetie.llm.shards import (
    PARCELS,
    DocumentBlock,
    Columns,
    pass_count,
    build_response,
    build_requests,
    shard_count,
    stage_blocks,
    deserialize_records,
    join_responses,
)
from tunetie.llm.words import distinct, find_sorted, find_run_starts
from tunetie.operators.frames import union_all
from tunetie.operators.joins import skew_join
from tunetie.sources.stages import stage

_MAX_PASSES = 8
# Perplexities are bucketed on a log scale with this many buckets per factor of ten, so each task
# emits only a small histogram per language and quantiles over all rows stay cheap.
_STEPS_PER_DECADE = 1000


@dataclass(frozen=True)
class ShardedModel:
    """A Kneser-Ney model stored as a staged `table` with one row per shard."""

    table: DataFrame
    shards: int
    totals: ModelStats

    @classmethod
    def train(cls, texts: DataFrame, order: int) -> ShardedModel:
        """Train a model by counting every n-gram in the `text` column."""
        return cls(*count_ngrams(texts, order))

    def score(
        self, docs: DataFrame, *id_cols: str | Column, passes: int | None = None
    ) -> DataFrame:
        """Return `id_cols`, scores and `perplexity` per row, scoring one hash bucket per pass."""
        passes = passes or pass_count(docs, _MAX_PASSES)
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(passes))
        scored_dfs = []
        for pass_index in range(passes):
            with frugal_stages(docs.sparkSession) as scope:
                blocks = stage_blocks(
                    repartition_if_small(docs.filter(bucket == pass_index)), *id_cols
                )
                scored_dfs.append(scope.keep(self._score_blocks(blocks)))
        return with_perplexity(union_all(scored_dfs))

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        # If the corpus is larger than the model, salt the join and replicate each shard per salt.
        num_salts = ceil(shard_count(blocks) / self.shards)
        requests = build_requests(
            blocks, partial(_build_lookup_keys, order=self.totals.order), self.shards
        )
        requests = requests.withColumn("lane", F.pmod(F.hash("tag"), F.lit(num_salts)))
        replicas = self.table.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        cogrouped = requests.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        responses = cogrouped.applyInArrow(_lookup_shard_counts, PARCELS)
        score_fn = partial(_score_block, totals=self.totals)
        return join_responses(blocks, responses, len(COUNTS), score_fn, SCORES)


@dataclass(frozen=True)
class QualityClassifier:
    """Classifies documents (`doc_id`, `text`, `lang`) by perplexity relative to trusted documents.

    A model of the given `order` is trained on up to `training_documents` trusted IDs with an even
    hash. The remaining trusted documents calibrate the thresholds: `slack` times their perplexity
    `quantile`. For a language with fewer than `least_examples` of them, the threshold is at least
    the global threshold across all languages.

    A large corpus is scored in up to eight `passes`, each of which rescans it. A single pass is
    faster if there is disk space for shuffle files five times the size of the corpus.
    """

    order: int = 3
    training_documents: int = 20_000
    quantile: float = 0.99
    slack: float = 1.5
    least_examples: int = 20
    passes: int | None = None

    def judge(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `max_perplexity`, `kept` per row.

        Null text is treated as empty, and text without words is always rejected. A null language
        forms its own group, and null IDs are never trusted. Duplicate rows each get a prediction,
        the threshold is inclusive, and other columns are ignored. With too few trusted documents
        to set a threshold, `max_perplexity` is null and every text with words is kept.
        """
        return self._verdicts(docs, trusted_ids).drop("key")

    def keep(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Filter `docs` to the rows that `judge` accepts, leaving them unchanged."""
        key_col = unique_column_name(docs, "key")
        with frugal_stages(docs.sparkSession) as scope:
            rejected_df = self._verdicts(docs, trusted_ids).filter("NOT kept")
            rejected_df = scope.keep(
                rejected_df.select(F.col("key").alias(key_col)).distinct()
            )
        return docs.join(rejected_df, _prediction_key() == F.col(key_col), "anti")

    def _verdicts(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        docs = docs.select("doc_id", "text", "lang")
        trusted_df = trusted_ids.select("doc_id").dropna().distinct()
        sample_hash = F.xxhash64("doc_id", F.lit("training"))
        train_ids = (
            trusted_df.filter(sample_hash % 2 == 0)
            .orderBy(sample_hash)
            .limit(self.training_documents)
        )
        with frugal_stages(docs.sparkSession) as scope:
            train_ids = F.broadcast(stage(train_ids))
            texts = stage(
                docs.join(train_ids, "doc_id", "semi").select("text").distinct()
            )
            model = ShardedModel.train(texts, self.order)
            scope.release(texts)

            scores = model.score(
                docs, _prediction_key().alias("key"), passes=self.passes
            )
            scores = scores.select(
                "key", "key.doc_id", "key.lang", "n_tokens", "perplexity"
            )
            scores_with_thresholds = self._with_limits(
                scores, trusted_df.join(train_ids, "doc_id", "anti")
            )
            is_accepted = F.expr(
                "n_tokens > 1 AND nvl(perplexity <= max_perplexity, true)"
            )
            return scope.keep(scores_with_thresholds.withColumn("kept", is_accepted))

    def _with_limits(self, scores: DataFrame, calibration_ids: DataFrame) -> DataFrame:
        """Add `max_perplexity`. The rollup has one row per language and a null-keyed global row."""
        scores = scores.withColumn("language", F.struct("lang"))
        bucket_sql = f"ceil(log10(perplexity) * {_STEPS_PER_DECADE})"
        quantile_sql = (
            f"percentile_disc({self.quantile}) WITHIN GROUP (ORDER BY {bucket_sql})"
        )
        thresholds = stage(
            scores.filter("n_tokens > 1")
            .join(calibration_ids, "doc_id", "semi")
            .rollup("language")
            .agg(
                F.expr(f"count(*) >= {self.least_examples} AS is_reliable"),
                F.expr(
                    f"{self.slack} * pow(10, {quantile_sql} / {_STEPS_PER_DECADE}) AS limit"
                ),
            )
        )
        global_row = thresholds.filter("language IS NULL AND is_reliable").first()
        fallback = (
            F.greatest("limit", F.lit(global_row["limit"])) if global_row else None
        )
        threshold = F.when(F.col("is_reliable"), F.col("limit")).otherwise(fallback)
        joined_df = skew_join(scores, thresholds, ["language"], "left")
        return joined_df.select(
            *scores.columns, threshold.alias("max_perplexity")
        ).drop("language")


def _prediction_key() -> Column:
    """Build a key from all the fields that determine a row's prediction."""
    return F.struct("doc_id", "lang", F.xxhash64("text").alias("text_hash"))


def _build_lookup_keys(block: DocumentBlock, order: int) -> Columns:
    keys = ngram_keys(block.hashes, block.counts, order).ravel()
    keys.sort()
    return [keys[find_run_starts(keys)]]


def _lookup_shard_counts(asked: pa.Table, shard: pa.Table) -> pa.Table:
    [keys], bounds = deserialize_records(asked["parcel"], 1)
    (hashes, *counts), _ = deserialize_records(shard["parcel"], 1 + len(COUNTS))
    found, positions = find_sorted(hashes, keys)
    row_indices = np.full(len(keys), len(hashes))
    row_indices[found] = positions
    return build_response(
        asked, [np.pad(column, (0, 1))[row_indices] for column in counts], bounds
    )


def _score_block(
    block: DocumentBlock, answers: Columns, totals: ModelStats
) -> dict[str, np.ndarray]:
    _, inverse_indices = distinct(ngram_keys(block.hashes, block.counts, totals.order))
    return score_texts(answers, inverse_indices, block.counts, totals)
