"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. Its
output is written as Parquet under `spark.checkpoint.dir` and read back as the next stage's `docs`.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetie.llm.decontamination import Decontaminator
from tunetie.llm.documents import frugal_stages
from tunetie.llm.jaccard_join import JaccardJoin
from tunetie.llm.packing import SequencePacker
from tunetie.llm.pii import PiiScanner
from tunetie.llm.quality_classifier import QualityClassifier
from tunetie.llm.queries import read_corpus_table, trusted_ids
from tunetie.llm.tokenizer import Tokenizer


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with perplexity far above trusted text in their language.

    Without trusted labels, all documents with words are kept. Duplicate rows get the same result.
    """
    return QualityClassifier().keep(docs, trusted_ids(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Null ids sort last, duplicate rows are kept once, and documents with no words match nothing.
    """
    return JaccardJoin(shingle_words=5, percent=80).keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or an entire shorter item.

    Rows with null or empty text are kept.
    """
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).drop_documents(
        docs
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type and update `n_chars`. All rows are kept; null text stays null."""
    return PiiScanner().mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and position. Empty text yields only the end token."""
    return SequencePacker(Tokenizer.load()).plan(docs)


STAGES = [
    ("quality_classifier", keep_fluent),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packing plan."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with frugal_stages(spark) as pipeline_scope:
        for _, apply_stage in STAGES:
            with frugal_stages(spark) as stage_scope:
                previous_docs, docs = docs, stage_scope.keep(
                    apply_stage(spark, docs, sf_dir)
                )
            pipeline_scope.release(previous_docs)
        return pipeline_scope.keep(docs)
