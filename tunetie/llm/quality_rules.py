"""Heuristic quality rules, evaluated once into a table of metrics and failure bitmasks.

Computing the metrics scans every text and is the only expensive step. Policies, which define the
failures a corpus tolerates, and ablations, which measure each rule's impact, are then bitwise
operations on the stored table. Only built-in Spark functions are used, and computing the metrics
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.operators.frames import with_columns_evaluated_once

# The failure condition for each rule. A rule's bit index is its position here, so add new rules at
# the end to stay compatible with stored metrics tables.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "many_exclamations": "100 * n_exclamations > 25 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}

_SPACE = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_SPACE}]+"


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the failure bitmask for the named rules."""
    rules = set(rules)
    if unknown := rules - RULES.keys():
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a text that fails no `fatal` rule and at most `tolerated` of the `minor` ones."""

    version: str
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true where `failure_bits` satisfies the policy."""
        minor_failures = F.bit_count(failure_bits.bitwiseAND(self.minor))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


MINIMAL = QualityPolicy("minimal-1", rule_bitmask(["too_short", "repeated_phrases"]))
STANDARD = QualityPolicy(
    "standard-1",
    fatal=MINIMAL.fatal | rule_bitmask(["odd_word_length", "many_symbols", "shouting"]),
    minor=rule_bitmask(["too_long", "many_exclamations", "few_letters"])
    | rule_bitmask(["repeated_lines", "mostly_bullets", "many_ellipses"]),
    tolerated=1,
)
STRICT = QualityPolicy("strict-1", STANDARD.fatal | STANDARD.minor)


def ledger(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, quality metrics over the full `text`, and `failure_bits` per row.

    Words are delimited by ASCII whitespace, and blank lines are not counted. Null or empty text
    has all-zero metrics and fails `too_short`. IDs may be null or duplicated, and other columns are
    ignored.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    split_cols = {
        "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    }
    df = with_columns_evaluated_once(df, split_cols)
    df = with_columns_evaluated_once(df, {"windows": _sorted_trigrams(words)})
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_letterless_words": F.size(words) - _count_matching(words, r"\p{L}"),
        "n_bullet_lines": _count_matching(lines, r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": _count_matching(lines, r"(?:\.\.\.|…)\s*+\z"),
    }
    bitmask_sql = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    columns = (value.cast("bigint").alias(name) for name, value in metrics.items())
    return df.select("doc_id", *columns).withColumn("failure_bits", F.expr(bitmask_sql))


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics of `docs` to the new directory `path` and read them back."""
    metrics_df = ledger(docs)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(metrics_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the `kept` flag, `policy` version and `failed_rules` columns to a metrics table."""
    bits = F.col("failure_bits")
    failed_rules = (
        F.when(bits.bitwiseAND(rule_bitmask([name])) != 0, name) for name in RULES
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy": F.lit(policy.version),
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }
    )


def compute_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """Compute the impact of each `rule` from the metrics aggregated by failure bitmask.

    `n_failed` documents fail the rule, and `n_failed_alone` fail only that rule. Without it,
    `policy` would keep `n_regained` more documents with `words_regained` words. `fails_with` is the
    bitmask of all other rules that fail with it on some document. Empty input returns no rows.
    """
    counts_by_bitmask = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_masks = F.create_map(
        *(F.lit(value) for name in RULES for value in (name, rule_bitmask([name])))
    )
    bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    fails_rule = bits.bitwiseAND(rule_bit) != 0
    other_failures = bits.bitwiseAND(F.bitwise_not(rule_bit))
    is_regained = policy.keeps(other_failures) & ~policy.keeps(bits)
    return (
        counts_by_bitmask.select("*", F.explode(rule_masks).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            _sum_if(fails_rule, "documents").alias("n_failed"),
            _sum_if(bits == rule_bit, "documents").alias("n_failed_alone"),
            _sum_if(is_regained, "documents").alias("n_regained"),
            _sum_if(is_regained, "words").alias("words_regained"),
            F.bit_or(F.when(fails_rule, other_failures).otherwise(0)).alias(
                "fails_with"
            ),
        )
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams as (`phrase`, `start`), sorted so that duplicates are adjacent."""

    def build_trigram(word: Column, start: Column) -> Column:
        phrase = F.concat_ws(" ", word, words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, build_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        return trigram["phrase"].isin(
            *(F.get(trigrams, index + offset)["phrase"] for offset in (-1, 1))
        )

    starts = F.filter(trigrams, is_duplicate)["start"]
    word_positions = F.transform(starts, lambda start: F.sequence(start, start + 2))
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _count_matching(texts: Column, pattern: str) -> Column:
    return F.size(F.filter(texts, lambda text: text.rlike(pattern)))


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
