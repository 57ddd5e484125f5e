"""Tests for PII detection, validation, scoring and masking. All test data is synthetic."""

from __future__ import annotations

import random
import re

from tests.llm.support import documents
from tests.support import to_multiset
from tunetie.llm.pii import PiiScanner

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str | None) -> list[tuple]:
    """Find spans of the core PII types using unoptimised regexes."""

    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        checksum = sum(
            sum(map(int, str(d * (1 + n % 2)))) for n, d in enumerate(digits[::-1])
        )
        return {
            "ip": kind == "ip" and max(map(int, candidate.split("."))) <= 255,
            "card": 12 <= len(digits) <= 19 and checksum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, m)
        for kind, p in REFERENCE_PATTERNS.items()
        for m in re.finditer(p, text or "")
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


def collect_spans(spark, texts) -> list[list]:
    findings_df = PiiScanner().find(documents(spark, enumerate(texts)))
    return [row.spans for row in sorted(findings_df.collect())]


def test_core_pii_types_match_reference_in_any_context(spark):
    rng = random.Random(4)
    fragments = [
        *"@@..+- _(é😀\n٣",
        "ab",
        "a.b",
        "1",
        "25",
        "0255",
        "256",
        "1.2.3",
        "+49 30",
        "555 0100",
    ]
    fragments += ["4111 1111 1111 1111", "378282246310005", " version ", " order "]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)] + [
        "a@b.c_d@e.f"
    ]
    actual = [
        [s[:3] for s in spans if s.kind in REFERENCE_PATTERNS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PATTERNS)


def test_other_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay DE89370400440532013000": ["iban"],
        "pay DE88370400440532013000": [],
        "my SSN is 219-09-9999": ["ssn"],
        "my SSN is 666-09-9999": [],
        "item 219-09-9999": [],
        "call (202) 555-0147": ["local_phone"],
        "lot 202-555-0147": [],
        'api_key = "0123abcd4567ef89"': ["secret"],
        "colour=0123abcd4567ef89": [],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": ["ipv6"],
    }
    assert [[span.kind for span in spans] for spans in collect_spans(spark, cases)] == [
        *cases.values()
    ]


def test_masks_ibans_and_cards_adjacent_to_other_tokens(spark):
    cases = {
        "pay BE68 5390 0754 7034 BIC ABCDBEBB": "pay [IBAN] BIC ABCDBEBB",
        "pay BE68 5390 0754 7034 1200 EUR": "pay [IBAN] 1200 EUR",
        # With this amount the digits also form a valid card number; overlapping spans are merged.
        "pay BE68 5390 0754 7034 2500 EUR": "pay [IBAN] EUR",
        "AB13 BE68 5390 0754 7034 BE68 5390 0754 7034": "AB13 [IBAN] [IBAN]",
        "card 4111 1111 1111 1111 12/27": "card [CARD_IN_DIGITS] 12/27",
        "card 2027 4111-1111-1111-1111": "card 2027 [CARD_IN_DIGITS]",
        "4111111111111111 378282246310005 amex": "[CARD_IN_DIGITS] [CARD_IN_DIGITS] amex",
        "card 4111 1111 1111 1111 today": "card [CARD] today",
    }
    non_pii_texts = [
        "BE69 5390 0754 7034 BIC",
        "rows 4111 1111 1111 1111 12",
        "card 1990 1991 1992",
    ]
    masked_df = PiiScanner().mask(documents(spark, enumerate([*cases, *non_pii_texts])))
    assert [row.text for row in sorted(masked_df.collect())] == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "server 10.0.0.1",
        "at 10.0.0.1",
        "version 10.0.0.1",
        f"server{' ' * 50}10.0.0.1",
    ]
    assert [spans[0].score for spans in collect_spans(spark, texts)] == [
        1.0,
        0.8,
        0.55,
        0.8,
    ]


def test_long_texts_are_fully_scanned_without_backtracking(spark):
    prefixes = [
        "a" * 500_000 + "@",
        "7" * 500_000 + ".1.1",
        "+1" + "( " * 250_000,
        "=a" * 250_000,
    ]
    actual = collect_spans(spark, [f"{prefix}\nx@example.org" for prefix in prefixes])
    assert [[span.start for span in spans] for spans in actual] == [
        [len(p) + 1] for p in prefixes
    ]


def test_masking_changes_only_pii_spans(spark):
    overlapping_pii = "😀 4111111111111111@example.org, 10.0.0.1."
    rows = [
        (1, overlapping_pii, "en", "a", 41),
        (None, None),
        (3, "", None, None, 0),
        (4, "fine"),
    ]
    docs = documents(spark, rows * 2)
    masked_df = PiiScanner().mask(docs)
    assert masked_df.dtypes == docs.dtypes
    assert to_multiset(masked_df) == to_multiset(
        documents(spark, [(1, "😀 [EMAIL], [IP].", "en", "a", 16), *rows[1:]] * 2)
    )


def test_empty_input_returns_no_findings(spark):
    scanner, docs = PiiScanner(), documents(spark, [])
    assert scanner.find(docs).isEmpty() and scanner.mask(docs).isEmpty()
