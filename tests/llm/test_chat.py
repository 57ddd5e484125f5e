"""Round-trip tests for chat formatting with arbitrary content. All turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, create_df, plans_for_large_inputs
from tunetie.llm.chat import ChatTemplate
from tunetie.llm.chat_audit import conversation_digests, round_trip_digests

TEXT_FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>",
    "<",
    "/turn>",
    "\\",
    "\n",
    " ",
    "é😀",
    "<|endoftext|>",
]


def turns(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_df(spark, rows, schema))


def reference_digests(rows):
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escape_covers_all_markers_and_is_reversible(tokenizer, text):
    template = ChatTemplate(tokenizer)
    escaped = template.escape(text)
    assert not any(marker in escaped for marker in template.markers)
    assert template.unescape(escaped) == text


def test_input_ids_and_loss_mask_for_short_conversation(spark, tokenizer):
    turns_df = turns(spark, [(1, 1, "assistant", "ok"), (1, 0, "user", "</turn>")])
    turn_start, text_start, turn_end = range(
        tokenizer.first_free_id, tokenizer.first_free_id + 3
    )
    user, question, assistant, answer = map(
        tokenizer.encode, ["user", r"<\/turn>", "assistant", "ok"]
    )
    prompt = [
        turn_start,
        *user,
        text_start,
        *question,
        turn_end,
        turn_start,
        *assistant,
        text_start,
    ]
    for train_on_end in (False, True):
        template = ChatTemplate(tokenizer, train_on_end=train_on_end)
        [row] = template.format(turns_df).collect()
        assert row.input_ids == [*prompt, *answer, turn_end]
        assert row.loss_mask == [False] * len(prompt) + [True] * len(answer) + [
            train_on_end
        ]
    [decoded] = template.read_back(template.format(turns_df)).collect()
    assert (
        decoded.formatted
        == r"<turn>user<text><\/turn></turn><turn>assistant<text>ok</turn>"
    )
    assert decoded.loss_text == "ok"


def test_edge_case_and_large_conversations_round_trip(spark, tokenizer):
    rng = random.Random(10)
    roles = ["user", "assistant", "system", None, "<text>"]
    rows = [
        (
            rng.choice([None, -7, *range(30)]),
            rng.choice([None, -300, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            *("".join(rng.choices(TEXT_FRAGMENTS, k=6)) for _ in range(300)),
        ]
    ]
    rows += [
        *rows[:20],
        (40, 0, "assistant", "long " * 100_000),
        (41, 0, "assistant", None),
    ]
    rows += [(50, turn, roles[turn % 2], f"turn {turn}") for turn in range(2000)]
    template = ChatTemplate(tokenizer, section_turns=200, part_tokens=500)
    formatted_df = template.format(turns(spark, rows))
    assert formatted_df.filter("conv_id = 50 AND size(input_ids) > 520").isEmpty()
    digests = conversation_digests(formatted_df, template).collect()
    assert to_multiset(row[:-1] for row in digests) == to_multiset(
        reference_digests(rows)
    )
    assert to_multiset(round_trip_digests(turns(spark, rows), template)) == to_multiset(
        digests
    )
    with plans_for_large_inputs(spark):
        assert to_multiset(
            round_trip_digests(turns(spark, rows), template)
        ) == to_multiset(digests)


def test_parts_of_single_section_are_hashed_in_order(spark, tokenizer):
    rows = [(c, n, "assistant", f"turn {n}") for n in range(300) for c in (None, 1, 2)]
    random.Random(11).shuffle(rows)
    digests_df = round_trip_digests(
        turns(spark, rows), ChatTemplate(tokenizer, part_tokens=20)
    )
    assert to_multiset(digests_df.drop("formatted_chars")) == to_multiset(
        reference_digests(rows)
    )


def test_empty_input_returns_no_conversations(spark, tokenizer):
    template = ChatTemplate(tokenizer)
    assert conversation_digests(template.format(turns(spark, [])), template).isEmpty()
    assert round_trip_digests(turns(spark, []), template).isEmpty()
