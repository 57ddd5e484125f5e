"""Queries that run the operators with their standard settings on whole tables in `data_dir`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role,
text). Long values are replaced with hash digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.llm import quality_rules
from tunetie.llm.decontamination import Decontaminator
from tunetie.llm.documents import repartition_if_small
from tunetie.llm.jaccard_join import JaccardJoin
from tunetie.llm.language_model import MemoryMappedModel
from tunetie.llm.packing import SequencePacker
from tunetie.llm.pii import PiiScanner
from tunetie.llm.quality_classifier import QualityClassifier
from tunetie.llm.tokenizer import Tokenizer
from tunetie.llm.warc_reader import read_archives
from tunetie.llm.warc_writer import page_id_of, write_archives
from tunetie.sources.stages import new_scratch_path

# The PII kinds that each get their own count column.
CORE_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents marked high quality by every label and toxic by none."""
    labels = read_corpus_table(spark, data_dir, "labels")
    is_trusted = F.expr("every(quality <=> 1 AND NOT toxic <=> 1) AS trusted")
    return labels.groupBy("doc_id").agg(is_trusted).filter("trusted").select("doc_id")


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the standard policy.

    `base_failed` is true if even the minimal policy rejects the document.
    """
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    metrics_df = quality_rules.write_quality_metrics(
        docs, new_scratch_path(spark, "ledger")
    )
    return quality_rules.apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "policy",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as `kind:start:end`, plus counts and a digest for core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    spans_df = PiiScanner().find(read_corpus_table(spark, data_dir, "documents"))
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered, items matched."""
    decontaminator = Decontaminator(read_corpus_table(spark, data_dir, "benchmark"))
    return decontaminator.report(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates linked by at least 90% Jaccard similarity of three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(shingle_words=3, percent=90).groups(docs)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 80% of the corpus.

    The remaining 20% is flagged as `held_out`. `base_score` is the unigram log10 probability.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 5 <=> 1")
    model = MemoryMappedModel.train(
        docs.filter(~is_held_out), new_scratch_path(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it passes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return QualityClassifier().judge(docs, trusted_ids(spark, data_dir))


def sequence_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing documents into training sequences of 512 to 8,192 tokens."""
    return SequencePacker(Tokenizer.load()).plan(
        read_corpus_table(spark, data_dir, "documents")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to `output` as WARC archives and read back their record metadata."""
    output = output or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output)
    return read_archives(spark, output).select(
        page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id_of("refers_to").alias("refers_to"),
    )
