"""Simple, unoptimised reference implementations of the metrics, used to verify the library."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (a != b)))
    return row[-1]


def reference_lcs_length(left: str, right: str) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
    return row[-1]


def tokens(text: str) -> set[str]:
    return set(
        re.findall("[a-z0-9_]+", "".join(c for c in text if c.isascii()).lower())
    )


def token_set_score(left: str | None, right: str | None) -> int | None:
    if left is None or right is None:
        return None
    a, b = tokens(left), tokens(right)
    if not a or not b:
        return 0
    common, left_text, right_text = (
        " ".join(sorted(a & b) + sorted(diff)) for diff in (set(), a - b, b - a)
    )
    pairs = ((common, left_text), (common, right_text), (left_text, right_text))
    return round(
        max(Fraction(200 * reference_lcs_length(s, t), len(s + t)) for s, t in pairs)
    )


def add_typos(text: str, count: int, alphabet: str, rng: random.Random) -> str:
    for _ in range(count):
        position = rng.randrange(len(text) + 1)
        inserted, removed = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * inserted
            + text[position + removed :]
        )
    return text


def roc_auc(predictions: Iterable[Sequence]) -> float:
    """Compute ROC AUC from (probability, label) rows by pairwise comparison; ties count as 0.5."""
    predictions = list(predictions)
    positives, negatives = (
        [p for p, label in predictions if label is target] for target in (True, False)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
