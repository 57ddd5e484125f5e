"""Incrementally maintain token totals by source, language and tokenizer version from signed deltas.

An insert adds a document's count, a delete subtracts it, and an update does both. Totals are plain
sums, so batches may arrive in any order, and a commit reads only its batch and the previous totals.
Deltas are aggregated map-side before the shuffle, so a skewed source adds no extra cost.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.llm.documents import repartition_if_small
from tunetie.llm.tokenizer import Tokenizer
from tunetie.sources.journal import Journal

_KEY_COLUMNS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)


def token_counts(docs: DataFrame, *tokenizers: Tokenizer) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer` version and `n_tokens` per row and tokenizer.

    Null or empty text has 0 tokens. Duplicate rows are each counted, and other columns are ignored.
    """
    stack_args = (
        column
        for tokenizer in tokenizers
        for column in (F.lit(tokenizer.version), tokenizer.count("text"))
    )
    per_tokenizer = F.stack(F.lit(len(tokenizers)), *stack_args).alias(
        "tokenizer", "n_tokens"
    )
    rows = repartition_if_small(docs.select("doc_id", "source", "lang", "text"))
    return rows.select("doc_id", "source", "lang", per_tokenizer)


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas from the `token_counts` of inserted documents."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas from the `token_counts` that deleted documents were inserted with."""
    return _to_signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source or language has changed."""
    return delete_deltas(before).union(insert_deltas(after))


class TokenRollup:
    """Token totals persisted in `folder`. Only one writer at a time is supported.

    A null source or language is a valid grouping key, and a null count is treated as 0. Keys whose
    sums are both 0 are dropped. Sums are negative while a key's deletes exceed its inserts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._commits = Journal(spark, f"{folder}/commits")

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply `deltas` idempotently; return False if `batch_id` was already committed.

        The argument order lets a streaming query pass this method to `foreachBatch`.
        """
        batch_id, next_commit = str(batch_id), len(self._commits)
        # Each attempt logs its intended commit number, so a replay need not scan every commit.
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        attempts = Journal(self.spark, f"{self.folder}/batches/{batch_hash}")
        attempted_commits = (
            attempt["commit"] for attempt in attempts if attempt["commit"] < next_commit
        )
        if any(
            self._commits[commit]["batch"] == batch_id for commit in attempted_commits
        ):
            return False

        sums = (F.sum(column).alias(column) for column in ("n_docs", "n_tokens"))
        totals = (
            self.totals(next_commit)
            .unionByName(deltas)
            .groupBy(*_KEY_COLUMNS)
            .agg(*sums)
        )
        snapshot_path = f"totals/{next_commit}-{uuid.uuid4().hex}"
        totals.filter("n_docs <> 0 OR n_tokens <> 0").write.parquet(
            f"{self.folder}/{snapshot_path}"
        )
        attempts.append({"commit": next_commit})
        self._commits.append({"batch": batch_id, "totals": snapshot_path}, next_commit)
        return True

    def totals(self, commits: int | None = None) -> DataFrame:
        """Return the latest totals, or the snapshot after the given number of `commits`.

        The columns are `source`, `lang`, `tokenizer`, `n_docs` and `n_tokens`.
        """
        commits = len(self._commits) if commits is None else commits
        paths = (
            [f"{self.folder}/{self._commits[commits - 1]['totals']}"] if commits else []
        )
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(*paths)


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        *_KEY_COLUMNS, f"{sign}L AS n_docs", f"{sign}L * nvl(n_tokens, 0) AS n_tokens"
    )
