"""Synthetic documents and reference implementations of the operators."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "place",
    "found",
    "masked",
    "row",
    "tag",
    "shard",
    "size",
    "first",
    "words",
    "n_words",
    "n_tokens",
    "kept",
    "spans",
    "score",
    "length",
    "tokenizer",
    "payload",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame plus conflicting columns. Rows may omit trailing fields."""
    return with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    rng: random.Random, n_words: int, prefix: str = "w", vocabulary: int = 400
) -> str:
    """Generate random text with a long-tailed word distribution."""
    return " ".join(
        f"{prefix}{int(vocabulary ** rng.random())}" for _ in range(n_words)
    )


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def get_shingles(text: str | None, width: int) -> frozenset:
    words = words_of(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_clusters(
    rows: Sequence[Sequence], width: int, percent: int
) -> list[tuple]:
    """Return (id, shingle count, smallest id in cluster) per row, using all-pairs comparison."""
    shingle_sets = [get_shingles(row[1], width) for row in rows]
    clusters = [{idx} for idx in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and j not in clusters[i]
                and 100 * len(left & right) >= percent * len(left | right)
            ):
                merged = clusters[i] | clusters[j]
                for idx in merged:
                    clusters[idx] = merged
    min_ids = (
        min({rows[n][0] for n in cluster} - {None}, default=None)
        for cluster in clusters
    )
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


class ReferenceKneserNey:
    """Reference Kneser-Ney model that applies the textbook recursion to word tuples."""

    START, END = " start", " end"

    def __init__(self, texts: Iterable[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self._discounts(Counter(c.values())) for n, c in self.counts.items()
        }
        self.total = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [self.START] * (self.order - 1) + words_of(text) + [self.END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if not self.total[context]:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[context] * lower_order_prob) / self.total[
            context
        ]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))

    @staticmethod
    def _discounts(count_freqs: Counter) -> list[float]:
        if all(count_freqs[count] for count in (1, 2, 3, 4)):
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            discounts = [
                k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]
