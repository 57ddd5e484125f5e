"""A tokenizer for public byte-level BPE vocabularies that can be serialized into Spark tasks."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

GENERAL_RANK_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex these vocabularies use to split text before BPE merges.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder's regex engine overflows on about a million consecutive spaces.
_MAX_WHITESPACE_RUN = 1 << 18


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer holding a rank file's contents (about 1 MB) and a content-based `version`."""

    version: str
    ranks: bytes = field(repr=False)
    pattern: str = PRETOKENIZE_PATTERN

    @classmethod
    def load(
        cls, name: str = GENERAL_RANK_FILE, folder: str | None = None
    ) -> Tokenizer:
        """Load a rank file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        ranks = path.read_bytes()
        return cls(f"{path.stem}@{hashlib.sha256(ranks).hexdigest()[:8]}", ranks)

    @cached_property
    def first_free_id(self) -> int:
        """The first token ID past the vocabulary. Reserved IDs start here."""
        return max(map(int, self.ranks.split()[1::2])) + 1

    def encode(self, text: str | None) -> list[int]:
        """Encode `text` as token IDs (empty for null), chunking very long whitespace runs."""
        text, split_points = text or "", []
        if len(text) > _MAX_WHITESPACE_RUN:
            for run in re.finditer(r"\s+", text):
                split_points += range(run.start(), run.end(), _MAX_WHITESPACE_RUN)[1:]
        chunks = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        return list(chain.from_iterable(map(self._encoding.encode_ordinary, chunks)))

    def decode(self, ids: list[int]) -> str:
        """Decode token IDs into text."""
        return self._encoding.decode(ids)

    def count(self, text: Column | str) -> Column:
        """Return a column of token counts for `text`; invalid UTF-8 bytes count as U+FFFD."""

        @F.arrow_udf("bigint")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(self.encode(value.as_py())) for value in texts], pa.int64()
            )

        return count_tokens(F.make_valid_utf8(text))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = self.ranks.split()
        ranks = dict(zip(map(base64.b64decode, entries[::2]), map(int, entries[1::2])))
        return tiktoken.Encoding(
            self.version, pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )
