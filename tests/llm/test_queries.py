"""Test the queries and the pipeline on full tables with synthetic edge-case rows added."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import corpus_pipeline
from tests.llm.support import (
    ReferenceKneserNey,
    documents,
    reference_clusters,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_decontamination import reference_report
from tests.llm.test_pii import reference_spans
from tests.support import to_multiset
from tunetie.llm import queries, queries_sql
from tunetie.sources.stages import stage

EDGE_CASE_ROWS = {
    "documents": [
        (900, None),
        (901, ""),
        (902, "Short item!"),
        (902, "Short item!"),
        (None, "a b"),
    ],
    "benchmark": [(100, "short ITEM"), (100, "item"), (None, "a b"), (101, None)],
    "labels": [(900, 1, None), (None, 1, 0), (0, None, None)],
    "pages": [(900, None, None), (901, "u", ""), (901, "u", ""), (None, "v", "")],
}


@pytest.fixture(scope="module")
def tables(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        base_table = pq.read_table(f"{small_tables}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(base_table.column_names, row)) for row in rows], base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_texts(data_dir: str, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())[:2]
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    "name",
    [
        "quality_rule_ledger",
        "benchmark_contamination",
        "near_copy_groups",
        "archived_pages",
    ],
)
def test_query_matches_reference_sql(spark, tables, name):
    with duckdb.connect() as connection:
        for table in EDGE_CASE_ROWS:
            connection.read_parquet(f"{tables}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result = getattr(queries, name)(spark, tables)
    assert result.columns == expected.column_names
    assert to_arrow_schema(result.schema).types == expected.schema.types
    assert to_multiset(result) == to_multiset(
        row.values() for row in expected.to_pylist()
    )


def test_personal_data_spans(spark, tables):
    expected = []
    for doc_id, text in read_texts(tables):
        spans = reference_spans(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (doc_id, *(kind_counts[kind] for kind in queries.CORE_KINDS), digest)
        )
    assert to_multiset(
        queries.personal_data_spans(spark, tables).drop("spans")
    ) == to_multiset(expected)


def test_language_model_scores(spark, tables):
    rows = read_texts(tables)
    held_out_ids = {
        n for n, _ in rows if n is not None and zlib.crc32(str(n).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    model = ReferenceKneserNey(train_texts, 3)
    counts = Counter(
        token for text in train_texts for token in [*words_of(text), model.END]
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    result = queries.language_model_scores(spark, tables).collect()
    assert len(result) == len(rows)
    for row in result:
        text = dict(rows)[row.doc_id]
        token_freqs = [counts[token] for token in [*words_of(text), model.END]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_freqs),
            sum(map(bool, token_freqs)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / denominator) for c in token_freqs)
        )
        assert row.score == pytest.approx(model.score(text))


def test_each_pipeline_stage_produces_expected_output(spark, tables, tokenizer):
    docs = with_conflicting_columns(
        queries.read_corpus_table(spark, tables, "documents")
    )
    input_dtypes, results = docs.dtypes, []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, tables))
        assert docs.dtypes == input_dtypes
        results.append([tuple(row) for row in docs.select("doc_id", "text").collect()])
    filtered, deduplicated, decontaminated, masked = results

    verdicts = queries.perplexity_verdicts(spark, tables)
    assert to_multiset(row[:1] for row in filtered) == to_multiset(
        verdicts.where("kept").select("doc_id")
    )
    assert to_multiset(row[:1] for row in deduplicated) == to_multiset(
        {row[2:] for row in reference_clusters(filtered, 5, 80)}
    )
    benchmark_items = read_texts(tables, "benchmark")
    assert to_multiset(decontaminated) == to_multiset(
        row
        for row in deduplicated
        if not reference_report(row[1], benchmark_items, 10)[1]
    )
    assert any(reference_spans(text) for _, text in decontaminated)
    assert not any(reference_spans(text) for _, text in masked)
    assert (
        len(masked)
        == len(decontaminated)
        < len(deduplicated)
        < len(filtered)
        < verdicts.count()
    )

    packed = corpus_pipeline.run(spark, tables).groupBy("doc_id").agg(F.sum("n_tokens"))
    assert to_multiset(packed) == to_multiset(
        (doc_id, len(tokenizer.encode(text)) + 1) for doc_id, text in masked
    )


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, tables, name, apply_stage):
    assert apply_stage(spark, stage(documents(spark, [])), tables).isEmpty(), name


def test_stages_tolerate_invalid_utf8(spark, tables):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    docs = spark.sql(
        "SELECT 1L AS doc_id, concat('x', string(X'FF'), ' 10.0.0.1') AS text"
    )
    for _, apply_stage in corpus_pipeline.STAGES[2:]:
        docs = stage(apply_stage(spark, docs, tables))
        assert docs.count() == 1
