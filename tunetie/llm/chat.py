"""Token-level chat formatting for supervised fine-tuning.

Roles and texts are tokenized separately, with the template's markers inserted between them as
special token ids. No token spans a segment boundary and no content can produce a special token, so
the loss mask can be computed exactly from the prefix sums of the segment lengths. Marker strings in
content are also escaped, which keeps the rendered text unambiguous for tools that re-tokenize it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunetie.llm.documents import iter_bounded_batches
from tunetie.llm.tokenizer import Tokenizer
from tunetie.llm.words import get_group_offsets

_PART_KEY_FIELDS = {"conv_id": pa.int64(), "section": pa.int64(), "part": pa.int64()}
_FORMATTED_SCHEMA = pa.schema(
    _PART_KEY_FIELDS
    | {"input_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
)
_DECODED_SCHEMA = pa.schema(
    _PART_KEY_FIELDS
    | {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `<turn>role<text>content</turn>`, with one special token per marker.

    The loss mask covers the content of `trained_roles`, plus the closing marker if `train_on_end`.

    A conversation is normally one row. To bound task and row size, a new `section` starts every
    `section_turns` turn numbers, and a section rolls over to a new `part` once the current one
    reaches `part_tokens` tokens. Turns are never split or dropped.
    """

    tokenizer: Tokenizer
    markers: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False
    section_turns: int = 1024
    part_tokens: int = 1 << 20

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError(
                f"markers need two characters and no backslash: {self.markers}"
            )

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each marker."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def section_of(self, turn_col: str) -> Column:
        """Return the `section` index for the turn number in `turn_col`."""
        return F.expr(f"bigint(`{turn_col}`) div {self.section_turns} AS section")

    def format(self, turns: DataFrame) -> DataFrame:
        """Tokenize rows of `conv_id`, `turn`, `role` and `text` into `input_ids` and `loss_mask`.

        Turns are sorted by number (nulls last), then by role and text; duplicates are kept. A null
        role or text is treated as empty, and rows with a null `conv_id` form one conversation.
        Other columns are ignored. The result is keyed by `conv_id`, `section` and `part`; null
        sections come last. All parts of a section are emitted in order by a single task.
        """
        df = turns.select(
            F.expr("bigint(conv_id) AS conv_id"),
            self.section_of("turn"),
            "turn",
            F.expr("make_valid_utf8(nvl(role, '')) AS role"),
            F.expr("make_valid_utf8(nvl(text, '')) AS text"),
        )
        sorted_df = df.repartition("conv_id", "section").sortWithinPartitions(
            *df.columns
        )
        return sorted_df.mapInArrow(
            lambda batches: iter_bounded_batches(
                self._parts(batches), _FORMATTED_SCHEMA, "input_ids"
            ),
            from_arrow_schema(_FORMATTED_SCHEMA),
        )

    def read_back(self, formatted: DataFrame) -> DataFrame:
        """Decode each output row of `format` into `turns`, `loss_text` and `formatted` text."""
        return formatted.select(*_FORMATTED_SCHEMA.names).mapInArrow(
            lambda batches: iter_bounded_batches(
                self._decoded(batches), _DECODED_SCHEMA, "formatted"
            ),
            from_arrow_schema(_DECODED_SCHEMA),
        )

    @cached_property
    def _to_escape(self) -> re.Pattern:
        marker_patterns = (
            f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self.markers
        )
        return re.compile("|".join([r"\\", *marker_patterns]))

    def _parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (conv_id, section), turns in groupby(
            rows, lambda row: (row["conv_id"], row["section"])
        ):
            for part, segments in enumerate(self._segments_by_part(turns)):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                } | _concat_segments(segments)

    def _segments_by_part(
        self, turns: Iterable[dict]
    ) -> Iterator[list[tuple[list[int], bool]]]:
        """Yield each part's segments: a (token ids, loss flag) tuple per marker, role and text."""
        start_ids, separator_ids, end_ids = (
            [self.tokenizer.first_free_id + i] for i in range(3)
        )
        segments, token_count = [], 0
        for turn in turns:
            role_ids, text_ids = (
                self.tokenizer.encode(self.escape(turn[field]))
                for field in ("role", "text")
            )
            in_loss = turn["role"] in self.trained_roles
            segments += [
                (start_ids, False),
                (role_ids, False),
                (separator_ids, False),
                (text_ids, in_loss),
            ]
            segments += [(end_ids, in_loss and self.train_on_end)]
            token_count += len(role_ids) + len(text_ids) + len(self.markers)
            if token_count >= self.part_tokens:
                yield segments
                segments, token_count = [], 0
        if segments:
            yield segments

    def _decoded(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            part_keys = batch.select(list(_PART_KEY_FIELDS)).to_pylist()
            for part_key, ids, mask in zip(
                part_keys, batch["input_ids"], batch["loss_mask"]
            ):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(
                    zero_copy_only=False
                )
                marker_positions = np.flatnonzero(ids >= self.tokenizer.first_free_id)
                markers = (
                    self.markers[i]
                    for i in ids[marker_positions] - self.tokenizer.first_free_id
                )
                segments = [
                    self._text(ids[a + 1 : b])
                    for a, b in pairwise([*marker_positions, len(ids)])
                ]
                unescaped = [self.unescape(text) for text in segments]
                loss_spans = np.flatnonzero(
                    np.diff(mask, prepend=False, append=False)
                ).reshape(-1, 2)
                yield part_key | {
                    "turns": list(zip(unescaped[::3], unescaped[1::3])),
                    "loss_text": "".join(
                        self.unescape(self._text(ids[a:b])) for a, b in loss_spans
                    ),
                    "formatted": "".join(chain.from_iterable(zip(markers, segments))),
                }

    def _text(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids[ids < self.tokenizer.first_free_id].tolist())


def _concat_segments(segments: list[tuple[list[int], bool]]) -> dict[str, np.ndarray]:
    """Concatenate the segments' token ids and build a loss mask covering the flagged segments."""
    token_lists, loss_flags = zip(*segments)
    offsets = get_group_offsets(np.array([len(tokens) for tokens in token_lists]))
    start_counts, end_counts = (
        np.bincount(positions[list(loss_flags)], minlength=offsets[-1] + 1)
        for positions in (offsets[:-1], offsets[1:])
    )
    ids = np.fromiter(chain.from_iterable(token_lists), np.int32, offsets[-1])
    return {
        "input_ids": ids,
        "loss_mask": np.cumsum(start_counts - end_counts)[:-1] > 0,
    }
