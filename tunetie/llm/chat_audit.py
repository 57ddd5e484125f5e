"""Conversation digests for verifying that formatting is lossless and the loss mask is exact."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunetie.llm.chat import ChatTemplate
from tunetie.llm.documents import iter_bounded_batches
from tunetie.operators.joins import skew_join
from tunetie.sources.stages import stage

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def round_trip_digests(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format `turns` and return their `conversation_digests` without materializing the tokens.

    Single-section conversations are formatted and decoded in the same task, so their text is
    shuffled only once. Nulls and duplicates are handled as in `ChatTemplate.format`.
    """
    df = turns.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("key")
    )
    section = F.struct(template.section_of("turn"))
    conversations = df.groupBy("key").agg(
        (F.min(section) < F.max(section)).alias("is_long")
    )
    multi_section_keys = stage(conversations.where("is_long").select("key"))
    single_section, multi_section = (
        template.format(skew_join(df, multi_section_keys, ["key"], how))
        for how in ("anti", "semi")
    )
    return _digest_parts(_parts(single_section, template)).union(
        conversation_digests(multi_section, template)
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one digest row per conversation, computed only from its token ids and loss mask.

    `turns_sha256` hashes every role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text selected by the loss mask. Parts are decoded in parallel.
    Hashing is sequential, so each conversation's parts are then streamed through the hash in order.
    """
    parts = _parts(formatted, template).repartition("conv_id")
    return _digest_parts(
        parts.sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
    )


def _parts(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    return template.read_back(formatted).withColumn("formatted", F.length("formatted"))


def _digest_parts(parts: DataFrame) -> DataFrame:
    """Hash each conversation. Its `parts` must be contiguous and sorted within one partition."""
    return parts.mapInArrow(
        lambda batches: iter_bounded_batches(
            _iter_digests(batches), _DIGEST_SCHEMA, "turns_sha256"
        ),
        from_arrow_schema(_DIGEST_SCHEMA),
    )


def _iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            for turn in part["turns"]:
                turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(part["loss_text"].encode())
            row["n_turns"] += len(part["turns"])
            row["loss_chars"] += len(part["loss_text"])
            row["formatted_chars"] += part["formatted"]
        yield row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
