"""A Kneser-Ney model that is stored as sorted hash arrays and memory-mapped by the workers.

Each shard is one Arrow file with two arrays: the sorted n-gram hashes and their dictionary-encoded
counts, which use the smallest index type that fits. Each shard is written by the task that computes
it, so the model is never collected on one node, and scoring needs no shuffle. Workers on the same
machine share the mapped pages.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import pairwise
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tunetie.llm.documents import repartition_if_small
from tunetie.llm.files import publish
from tunetie.llm.kneser_ney import (
    COUNTS,
    SCORES,
    ModelStats,
    count_ngrams,
    ngram_keys,
    score_texts,
    with_perplexity,
)
from tunetie.llm.shards import Columns, shard_bounds
from tunetie.llm.words import (
    get_group_offsets,
    combine,
    distinct,
    find_hashes,
    split_words,
    iter_text_blocks,
)
from tunetie.sources.journal import read_journal_entry, write_journal_entry
from tunetie.sources.stages import exists, qualify_path

ORDER = 3

# The OS limits memory mappings per process, so cap the number of shards a task keeps open.
_MAX_OPEN_SHARDS = 16_384

type Shard = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MemoryMappedModel:
    """A saved model: its shard directory URI (`arrays`), shard count and aggregate statistics."""

    arrays: str
    shards: int
    totals: ModelStats

    @classmethod
    def train(
        cls,
        texts: DataFrame,
        folder: str,
        order: int = ORDER,
        passes: int | None = None,
    ) -> MemoryMappedModel:
        """Count every n-gram in the `text` column and save the model to `folder`.

        Null text is treated as empty, and duplicate rows are all counted. A model trained on no
        rows assigns probability 1 to every text. More `passes` reduce shuffle disk usage.
        """
        spark = texts.sparkSession
        metadata_path = f"{folder}/model.json"
        if exists(spark, metadata_path):
            raise FileExistsError(f"{folder} holds a model already")
        dir_name = f"arrays-{uuid.uuid4().hex}"
        write_shard = partial(
            _store_shard, arrays=f"{qualify_path(spark, folder)}/{dir_name}"
        )
        _, shards, totals = count_ngrams(texts, order, passes, write_shard)
        write_journal_entry(
            spark,
            metadata_path,
            {"arrays": dir_name, "shards": shards, "census": totals.census},
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MemoryMappedModel:
        """Load the model that `train` saved to `folder`."""
        metadata = read_journal_entry(spark, f"{folder}/model.json")
        arrays_uri = f"{qualify_path(spark, folder)}/{metadata['arrays']}"
        return cls(arrays_uri, metadata["shards"], ModelStats(metadata["census"]))

    def score(self, docs: DataFrame, copy_to_executors: bool = False) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score`, `perplexity` per row.

        Scores are log10 probabilities. Null or empty text is scored as a single end-of-text token.
        IDs may be null or duplicated, and other columns are ignored.

        A model on a mounted file system is memory-mapped in place unless `copy_to_executors` is
        set. For any other storage, Spark first copies it to each executor's local disk.
        """
        uri = urlsplit(self.arrays)
        folder = unquote(uri.path)
        if copy_to_executors or uri.scheme != "file":
            docs.sparkSession.sparkContext.addFile(self.arrays, recursive=True)
            folder = posixpath.basename(folder)
        score_fn = partial(
            _score_batches, folder=folder, shards=self.shards, totals=self.totals
        )
        input_df = repartition_if_small(docs.select("doc_id", "text"))
        return with_perplexity(
            input_df.mapInArrow(score_fn, f"doc_id {input_df.dtypes[0][1]}, {SCORES}")
        )


def _store_shard(shard: int, records: Columns, arrays: str) -> None:
    hashes, *counts = records
    encoded_keys = pa.array(reduce(combine, counts)).dictionary_encode()
    codes = encoded_keys.indices.to_numpy()
    source_indices = np.empty(len(encoded_keys.dictionary), np.int64)
    source_indices[codes] = np.arange(len(codes))
    distinct_counts = np.column_stack([column[source_indices] for column in counts])
    encoded_counts = pa.DictionaryArray.from_arrays(
        codes.astype(np.min_scalar_type(len(distinct_counts))),
        pa.FixedSizeListArray.from_arrays(distinct_counts.ravel(), len(COUNTS)),
    )
    batch = pa.record_batch({"hash": hashes, "counts": encoded_counts})
    path = f"{arrays}/{shard}.arrow"
    with publish(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def _memory_map_shard(folder: str, shard: int) -> Shard:
    """Return a shard's hashes, dictionary codes and count rows as zero-copy views of its file."""
    with pa.memory_map(f"{folder}/{shard}.arrow") as file:
        hashes, encoded_counts = pa.ipc.open_file(file).get_batch(0).columns
    distinct_counts = encoded_counts.dictionary.values.to_numpy().reshape(
        -1, len(COUNTS)
    )
    return hashes.to_numpy(), encoded_counts.indices.to_numpy(), distinct_counts


def _score_batches(
    batches: Iterator[pa.RecordBatch], folder: str, shards: int, totals: ModelStats
) -> Iterator[pa.RecordBatch]:
    folder = folder if posixpath.isabs(folder) else SparkFiles.get(folder)
    load_shard = lru_cache(_MAX_OPEN_SHARDS)(partial(_memory_map_shard, folder))
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        keys, inverse_indices = distinct(
            ngram_keys(words.hashes(), words.counts, totals.order)
        )
        ngram_counts, row_indices = _lookup_counts(keys, load_shard, shards)
        scores = score_texts(
            ngram_counts, row_indices[inverse_indices], words.counts, totals
        )
        yield pa.record_batch({"doc_id": block["doc_id"]} | scores)


def _lookup_counts(
    keys: np.ndarray, load_shard: Callable[[int], Shard], shards: int
) -> tuple[Columns, np.ndarray]:
    """Look up sorted `keys` in the shards. Return the matched counts and each key's row index.

    Unknown keys map to row 0, which is all zeros.
    """
    matched_counts = [np.zeros((1, len(COUNTS)), np.uint64)]
    row_indices = np.zeros(len(keys), np.int32)
    offset = 1
    shard_ids, bounds = shard_bounds(keys, shards)
    for shard, (start, end) in zip(shard_ids, pairwise(bounds)):
        hashes, codes, counts = load_shard(shard)
        found, positions = find_hashes(hashes, keys[start:end])
        codes = codes[positions]
        is_referenced = np.bincount(codes, minlength=len(counts)) > 0
        row_indices[start:end][found] = offset + get_group_offsets(is_referenced)[codes]
        matched_counts.append(counts[is_referenced])
        offset += len(matched_counts[-1])
    return np.concatenate(matched_counts).T.astype(np.int64, order="C"), row_indices
