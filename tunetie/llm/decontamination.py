"""Detect and remove benchmark contamination in training documents.

The hashes of all benchmark word n-grams are broadcast. Each task hashes the n-grams of its own
documents, looks them up, and verifies every match word by word, so hash collisions cause no false
positives. Documents are never shuffled. A benchmark over the broadcast limit is split into chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tunetie.llm.documents import unique_column_name, replace_text
from tunetie.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    iter_block_slices,
    get_group_offsets,
    get_group_indices,
    find_run_starts,
    split_words,
    window_hashes,
    count_remaining_words,
)
from tunetie.sources.stages import short_lived_stages, stage

_SPAN = pa.struct(dict.fromkeys(("start", "end", "first_word", "end_word"), pa.int64()))
_FINDINGS = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN),
        "clean_text": pa.string(),
    }
)
# Prefilter slots per n-gram. The prefilter rejects nearly all misses without a binary search.
_FLAGS_PER_WINDOW = 16


class _NgramIndex(NamedTuple):
    """Index of a benchmark's distinct n-grams, sorted by hash."""

    hashes: np.ndarray
    starts: np.ndarray  # offset of each n-gram in `word_ids`
    widths: np.ndarray
    items: pa.ListArray  # indices into `item_ids` of the items containing each n-gram
    flags: np.ndarray
    item_ids: pa.Array
    vocabulary: pa.Array
    word_ids: np.ndarray


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents (`doc_id`, `text`) against a `benchmark` (`item_id`, `text`).

    Text is split on ASCII punctuation, spaces and control characters, with A-Z lowercased. An
    n-gram is `window_words` consecutive words of an item; a shorter item is a single n-gram. A
    document word counts as a *hit* if it falls within a matching n-gram.

    Null texts have no words, and an empty benchmark matches nothing. Items with a null id still
    match but are not reported; duplicate ids are reported once. Each document row is checked
    independently. Each broadcast holds at most `broadcast_bytes` of item text, plus one item.
    """

    benchmark: DataFrame
    window_words: int = 10
    broadcast_bytes: int = 16 << 20

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` as strings, and `spans` per row.

        A span is a run of matched words, with `start` and `end` offsets in code points as well as
        word offsets.
        """
        annotated, findings_col = self._mark(docs.select("doc_id", "text"))
        return annotated.select("doc_id", f"{findings_col}.*").drop("clean_text")

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated rows and return the rest unchanged."""
        annotated, findings_col = self._mark(docs)
        return annotated.where(F.col(findings_col)["n_hit"] == 0).drop(findings_col)

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove contaminated spans from `text` and update `n_chars` if present. Keep all rows."""
        annotated, findings_col = self._mark(docs)
        return replace_text(annotated, F.col(findings_col)["clean_text"]).drop(
            findings_col
        )

    def _mark(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """Return `docs` with a findings column accumulated over all chunks, and the column name."""
        findings_col = unique_column_name(docs, "found")
        annotated = docs.withColumn(
            findings_col, F.lit(None).cast(from_arrow_type(_FINDINGS))
        )
        *earlier_chunks, last_chunk = self._parts()
        if earlier_chunks:
            with short_lived_stages(docs.sparkSession) as scope:
                for chunk in earlier_chunks:
                    scanned = stage(
                        annotated.withColumn(
                            findings_col, self._scan(chunk, findings_col)
                        )
                    )
                    scope.release(annotated)
                    annotated = scanned
                scope.keep(annotated)
        return (
            annotated.withColumn(findings_col, self._scan(last_chunk, findings_col)),
            findings_col,
        )

    def _parts(self) -> list[DataFrame]:
        """Hash-partition the items into chunks, each verified to fit the broadcast limit."""
        items = self.benchmark.selectExpr(
            "string(item_id) AS item_id", "text"
        ).distinct()
        size, num_chunks = (
            F.octet_length("text") + F.octet_length(F.nvl("item_id", F.lit(""))),
            1,
        )
        while True:
            chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks))
            chunk_sizes = items.groupBy(chunk_id).agg(
                (F.sum(size) - F.max(size)).alias("size")
            )
            max_size = chunk_sizes.agg(F.max("size")).first()[0] or 0
            if max_size <= self.broadcast_bytes:
                return [items.where(chunk_id == i) for i in range(num_chunks)]
            num_chunks = ceil(num_chunks * max_size / self.broadcast_bytes)

    def _scan(self, items: DataFrame, findings_col: str) -> Column:
        ngram_index = _index(items.toArrow(), self.window_words)
        broadcast_index = items.sparkSession.sparkContext.broadcast(tuple(ngram_index))

        @F.arrow_udf(from_arrow_type(_FINDINGS))
        def find_benchmark_windows(texts: pa.Array, previous: pa.Array) -> pa.Array:
            index = _NgramIndex(*broadcast_index.value)
            blocks = (
                _findings(texts[rows], previous[rows], index)
                for rows in iter_block_slices(texts)
            )
            return pa.array([row for block in blocks for row in block], _FINDINGS)

        # Mark the UDF nondeterministic so Spark does not run it twice when filtering on its result.
        return find_benchmark_windows.asNondeterministic()("text", findings_col)


def _index(items: pa.Table, window_words: int) -> _NgramIndex:
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    item_indices = get_group_indices(words.counts)
    widths = np.minimum(words.counts, window_words)[item_indices]
    hashes = window_hashes(words.hashes(), words.counts, window_words)
    starts = np.flatnonzero(count_remaining_words(words.counts) >= widths)
    starts = starts[np.argsort(hashes[starts])]
    hashes, widths = hashes[starts], widths[starts]

    word_id_columns = (
        words.ids[starts + np.minimum(i, widths - 1)] for i in range(window_words)
    )
    unique_idx = find_run_starts(widths, *word_id_columns)
    postings = pa.ListArray.from_arrays(
        np.append(unique_idx, len(starts)), item_indices[starts].astype("i4")
    )
    flags = np.zeros(1 << (_FLAGS_PER_WINDOW * len(unique_idx)).bit_length(), bool)
    flags[hashes.view(np.int64) & (len(flags) - 1)] = True
    fields = (
        hashes[unique_idx],
        starts[unique_idx],
        widths[unique_idx],
        postings,
        flags,
    )
    return _NgramIndex(
        *fields, items["item_id"].combine_chunks(), words.vocabulary, words.ids
    )


def _find_ngram_matches(
    words: TokenizedTexts, index: _NgramIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and n-gram id of each match, sorted by position."""
    hashes = words.hashes()
    remaining = count_remaining_words(words.counts)
    vocab_map = pc.index_in(words.vocabulary, index.vocabulary).fill_null(-1).to_numpy()
    verified = [np.empty((2, 0), np.int64)]
    for width in np.flatnonzero(np.bincount(index.widths)):
        keys = window_hashes(hashes, words.counts, width)
        is_candidate = index.flags[keys.view(np.int64) & (len(index.flags) - 1)]
        positions = np.flatnonzero(is_candidate & (remaining >= width))
        lo, hi = (
            index.hashes.searchsorted(keys[positions], side)
            for side in ("left", "right")
        )
        hit_idx = get_group_indices(hi - lo)
        positions, ngram_ids = positions[hit_idx], hi[hit_idx] - count_remaining_words(
            hi - lo
        )
        is_match = index.widths[ngram_ids] == width
        for offset in range(width):
            expected = index.word_ids.take(
                index.starts[ngram_ids] + offset, mode="clip"
            )
            is_match &= vocab_map[words.ids[positions + offset]] == expected
        verified.append(np.stack([positions[is_match], ngram_ids[is_match]]))
    matches = np.concatenate(verified, axis=1)
    return tuple(matches[:, np.argsort(matches[0])])


def _findings(texts: pa.Array, previous: pa.Array, index: _NgramIndex) -> list[dict]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    positions, ngram_ids = _find_ngram_matches(words, index)
    word_offsets = get_group_offsets(words.counts)
    hit_offsets = np.searchsorted(positions, word_offsets)
    rows = [
        row or {"n_words": n_words, "n_hit": 0, "item_ids": [], "spans": []}
        for row, n_words in zip(previous.to_pylist(), words.counts.tolist())
    ]
    for text_idx in np.flatnonzero(np.diff(hit_offsets)):
        row, hits = rows[text_idx], slice(
            hit_offsets[text_idx], hit_offsets[text_idx + 1]
        )
        item_ids = index.item_ids.take(
            index.items.take(pc.unique(ngram_ids[hits])).flatten()
        )
        row["item_ids"] = sorted(
            {*row["item_ids"], *item_ids.unique().drop_null().to_pylist()}
        )

        starts = positions[hits] - word_offsets[text_idx]
        is_hit = _coverage_mask(
            starts, starts + index.widths[ngram_ids[hits]], row["n_words"]
        )
        for span in row["spans"]:
            is_hit[span["first_word"] : span["end_word"]] = True
        word_spans = (
            words.spans[word_offsets[text_idx] : word_offsets[text_idx + 1]]
            - words.text_starts[text_idx]
        )
        row |= _remove_contaminated_spans(
            texts[text_idx].as_buffer().to_pybytes(), word_spans, is_hit
        )
    return rows


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    opened, closed = (
        np.bincount(positions, minlength=length + 1) for positions in (starts, ends)
    )
    return np.cumsum(opened - closed)[:-1] > 0


def _remove_contaminated_spans(
    text: bytes, word_spans: np.ndarray, is_hit: np.ndarray
) -> dict:
    """Return the matched word count, the matched spans, and the text with those spans removed."""
    runs = np.flatnonzero(np.diff(is_hit, prepend=False, append=False)).reshape(-1, 2)
    bounds = np.column_stack(
        [word_spans[runs[:, 0], 0], word_spans[runs[:, 1] - 1, 1]]
    ).ravel()
    segments = [
        text[a:b].decode(errors="replace") for a, b in pairwise([0, *bounds, len(text)])
    ]
    ends = list(accumulate(map(len, segments)))
    spans = [
        (start, end, *run)
        for start, end, run in zip(ends[::2], ends[1::2], runs.tolist())
    ]
    return {
        "n_hit": int(is_hit.sum()),
        "spans": [dict(zip(_SPAN.names, span)) for span in spans],
        "clean_text": "".join(segments[::2]),
    }
