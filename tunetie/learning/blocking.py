"""Learn blocking rules that generate song-asset candidate pairs.

Blocking on exact title misses every match with a typo or a version note, and a few common titles
account for most of its pairs. A rule defines a blocking key derived from the title and writer;
rows with equal keys become candidate pairs. Spark measures each rule's coverage of the confirmed
matches and its candidate pair count over the full tables. Greedy set cover then selects a few rules
(Bilenko, Kamath and Mooney, "Adaptive blocking", ICDM 2006).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.functions.text import remove_bracketed_notes
from tunetie.learning import verdicts
from tunetie.learning.verdicts import HOLDOUT_FROM
from tunetie.operators.frames import union_all
from tunetie.operators.joins import count_rows_per_key, bloom_prefilter, salted_join
from tunetie.operators.sizing import spread_if_small
from tunetie.sources.stages import run_concurrently, stage, stage_all

# A rule is a conjunction of named key parts.
BlockingRule = tuple[str, ...]
# Counts of confirmed matches, keyed by the set of rules that cover them.
Coverage = Counter[frozenset[BlockingRule]]

# SQL expressions over `_title` and the word arrays `_title_words` and `_writer_words`. A title is
# distinctive if it is too long to be a common word shared by many unrelated songs.
_DISTINCTIVE = "length(array_join(_title_words, ' ')) > 10"
KEY_PARTS = {
    "title": "_title",
    "title_words": "array_join(sort_array(_title_words), ' ')",
    "distinctive_title_words": f"if({_DISTINCTIVE}, array_join(sort_array(_title_words), ' '), '')",
    "distinctive_title_consonants": (
        f"if({_DISTINCTIVE}, regexp_replace(array_join(_title_words, ''), '[AEIOU]', ''), '')"
    ),
    "title_start": "left(get(_title_words, 0), 4)",
    "title_end": "right(try_element_at(_title_words, -1), 4)",
    "title_first_word": "get(_title_words, 0)",
    "title_last_word": "try_element_at(_title_words, -1)",
    "title_longest_word": "reduce(_title_words, '', (a, b) -> if(len(b) > len(a), b, a))",
    "writer_words": "array_join(sort_array(_writer_words), ' ')",
    "writer_last_word": "try_element_at(_writer_words, -1)",
    "writer_longest_word": "reduce(_writer_words, '', (a, b) -> if(len(b) > len(a), b, a))",
}

EQUAL_TITLES: BlockingRule = ("title",)
# Every rule includes a title part. Blocking on writer alone would pair up all works by a writer.
RULES: tuple[BlockingRule, ...] = (
    EQUAL_TITLES,
    ("distinctive_title_words",),
    ("distinctive_title_consonants",),
    ("title_longest_word",),
    ("title_start", "writer_longest_word"),
    ("title_end", "writer_longest_word"),
    ("title_words", "writer_last_word"),
    ("title_first_word", "writer_words"),
    ("title_last_word", "writer_words"),
    ("title_first_word", "writer_longest_word"),
    ("title_last_word", "writer_longest_word"),
    ("title_longest_word", "writer_last_word"),
)

WORD = r"[\p{L}\p{M}\p{N}]+"

# A counting task holds one key per row per rule, so rules are counted in batches of this size.
_RULES_PER_COUNT = 3

_REPORT_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "rule": pa.string(),
        "new_matches": pa.int64(),
        "rule_pairs": pa.int64(),
        "total_pairs": pa.int64(),
        "recall": pa.float64(),
        "held_out_recall": pa.float64(),
        "equal_title_pairs": pa.int64(),
        "equal_title_recall": pa.float64(),
    }
)


@dataclass(frozen=True)
class LearnedRules:
    """The `chosen` blocking rules in selection order, with their pair counts and coverage."""

    chosen: Sequence[BlockingRule]
    pairs: Mapping[BlockingRule, int]
    equal_title_pairs: int
    training: Coverage
    held_out: Coverage

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per selected rule, with cumulative recall and candidate pair counts.

        `rule_pairs` is an upper bound on the pairs a rule adds to those of earlier rules, and
        `total_pairs` is its running total. `recall` is measured on the training set and
        `held_out_recall` on the holdout set.
        """
        rows = []
        for step, rule in enumerate(self.chosen, start=1):
            rules = self.chosen[:step]
            rows.append(
                {
                    "step": step,
                    "rule": " + ".join(rule),
                    "new_matches": _found(self.training, rules)
                    - _found(self.training, rules[:-1]),
                    "rule_pairs": self.pairs[rule],
                    "total_pairs": sum(self.pairs[selected] for selected in rules),
                    "recall": _compute_recall(self.training, rules),
                    "held_out_recall": _compute_recall(self.held_out, rules),
                    "equal_title_pairs": self.equal_title_pairs,
                    "equal_title_recall": _compute_recall(
                        self.training, [EQUAL_TITLES]
                    ),
                }
            )
        return spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_SCHEMA))


def learn_rules(
    songs: DataFrame,
    assets: DataFrame,
    reviews: DataFrame,
    max_rules: int = 5,
    holdout_from: datetime = HOLDOUT_FROM,
) -> LearnedRules:
    """Select blocking rules within a candidate pair budget.

    The budget is the larger of the equal-title pair count and the input row count.
    """
    songs, assets = stage_all(
        _select_rule_keys(songs, "composer"), _select_rule_keys(assets, "writers")
    )
    (pair_counts, input_row_count), (training, held_out) = run_concurrently(
        songs.sparkSession,
        lambda: _count_candidate_pairs(songs, assets),
        lambda: _compute_coverage(reviews, holdout_from),
    )
    budget = max(pair_counts[EQUAL_TITLES], input_row_count, 1)
    rule_costs = choose_rules(
        training,
        pair_counts,
        budget,
        max_rules,
        lambda rule: _count_candidate_pairs(songs, assets, rule)[0],
    )
    return LearnedRules(
        [*rule_costs], rule_costs, pair_counts[EQUAL_TITLES], training, held_out
    )


def choose_rules(
    coverage: Coverage,
    pairs: Mapping[BlockingRule, int],
    budget: int,
    max_rules: int,
    shared_with: Callable[[BlockingRule], Mapping[BlockingRule, int]],
) -> dict[BlockingRule, int]:
    """Greedily select rules by new matches covered per share of `budget` and `max_rules` used.

    Return each selected rule with its cost: its pair count minus its largest overlap with any
    single previously selected rule, as reported by `shared_with`.
    """
    selected: dict[BlockingRule, int] = {}
    costs = dict(pairs)
    while len(selected) < max_rules:
        if selected:
            overlap = shared_with([*selected][-1])
            costs = {
                rule: min(cost, pairs[rule] - overlap[rule])
                for rule, cost in costs.items()
            }
        remaining_budget, covered = budget - sum(selected.values()), _found(
            coverage, [*selected]
        )
        scores = {
            rule: (_found(coverage, [*selected, rule]) - covered)
            / (cost / budget + 1 / max_rules)
            for rule, cost in costs.items()
            if cost <= remaining_budget
        }
        if not any(scores.values()):
            break
        best_rule = max(scores, key=scores.get)
        selected[best_rule] = costs[best_rule]
    return selected


def generate_candidate_pairs(
    songs: DataFrame, assets: DataFrame, rules: Sequence[BlockingRule]
) -> DataFrame:
    """Return the distinct pairs matching any of `rules`, with the asset title as `asset_title`."""
    assets = assets.withColumnRenamed("title", "asset_title")
    songs = stage(_explode_blocking_keys(songs, "title", "composer", rules))

    def prefilter_assets(rule_index: int) -> DataFrame:
        keyed_assets = _explode_blocking_keys(
            assets, "asset_title", "writers", [rules[rule_index]]
        )
        rule_songs = songs.filter(F.col("rule") == rule_index)
        return bloom_prefilter(keyed_assets, rule_songs, ["key"]).withColumn(
            "rule", F.lit(rule_index)
        )

    # The keys of all rules would saturate a single Bloom filter, so build one per rule and
    # broadcast them one at a time.
    filtered_assets = union_all(stage(prefilter_assets(i)) for i in range(len(rules)))
    join_keys = ["rule", "key"]
    return (
        salted_join(
            bloom_prefilter(songs, filtered_assets, join_keys),
            filtered_assets,
            join_keys,
        )
        .drop(*join_keys)
        .distinct()
    )


def _with_blocking_keys(
    rows: DataFrame,
    title: str,
    writer: str,
    rules: Sequence[BlockingRule],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, an array of one hashed key per rule (null if a part is null or empty)."""
    text_columns = {
        "_title": F.col(title),
        "_title_words": F.regexp_extract_all(
            remove_bracketed_notes(F.col(title)), F.lit(WORD), 0
        ),
        "_writer_words": F.regexp_extract_all(writer, F.lit(WORD), 0),
    }

    def build_key_sql(rule: BlockingRule) -> str:
        parts = [f"_{name}_part" for name in rule]
        all_non_empty = " AND ".join(f"{part} <> ''" for part in parts)
        return f"if({all_non_empty}, xxhash64({', '.join(parts)}), NULL)"

    return (
        rows.withColumns(text_columns)
        .selectExpr(
            "*", *(f"{part} AS _{name}_part" for name, part in KEY_PARTS.items())
        )
        .select(
            *rows.columns,
            F.expr(f"array({', '.join(map(build_key_sql, rules))})").alias(output_col),
        )
    )


def _explode_blocking_keys(
    rows: DataFrame, title: str, writer: str, rules: Sequence[BlockingRule]
) -> DataFrame:
    """Explode each row into one row per non-null blocking `key`, with its `rule` index."""
    rows = _with_blocking_keys(spread_if_small(rows), title, writer, rules, "keys")
    # A plain posexplode would make Catalyst recompute all keys to check for an empty array.
    rows = rows.selectExpr("* EXCEPT (keys)", "posexplode_outer(keys) AS (rule, key)")
    return rows.dropna(subset="key")


def _select_rule_keys(rows: DataFrame, writer: str) -> DataFrame:
    """Select the blocking keys for all `RULES` as columns `key_0`, `key_1` and so on."""
    keyed_df = _with_blocking_keys(
        spread_if_small(rows), "title", writer, RULES, "keys"
    )
    return keyed_df.selectExpr(*(f"keys[{i}] AS key_{i}" for i in range(len(RULES))))


def _count_candidate_pairs(
    songs: DataFrame, assets: DataFrame, overlap_rule: BlockingRule = ()
) -> tuple[dict[BlockingRule, int], int]:
    """Return the candidate pair count per rule and the number of input rows counted.

    Only the key columns from `_select_rule_keys` are needed. If `overlap_rule` is given, count
    only the pairs that it also generates.
    """
    key_expr = "key"
    if overlap_rule:
        overlap_key = f"key_{RULES.index(overlap_rule)}"
        assets = bloom_prefilter(
            assets.dropna(subset=overlap_key), songs, [overlap_key]
        )
        songs = bloom_prefilter(songs.dropna(subset=overlap_key), assets, [overlap_key])
        key_expr = f"xxhash64(key, {overlap_key}) AS key"
    rule_batches = batched(range(len(RULES)), _RULES_PER_COUNT)
    totals = union_all(
        _aggregate_rule_totals(songs, assets, batch, key_expr) for batch in rule_batches
    )
    pair_counts = dict.fromkeys(RULES, 0)
    input_row_count = 0
    for total in totals.collect():
        pair_counts[RULES[total.rule]] = int(total.pairs)
        input_row_count = max(input_row_count, int(total.rows))
    return pair_counts, input_row_count


def _aggregate_rule_totals(
    songs: DataFrame, assets: DataFrame, rule_indices: Sequence[int], key: str
) -> DataFrame:
    """For each given rule, count the input `rows` and the `pairs` matching on expression `key`."""
    stack_args = ", ".join(f"{i}, key_{i}" for i in rule_indices)
    unpivoted_dfs = (
        df.selectExpr("*", f"stack({len(rule_indices)}, {stack_args}) AS (rule, key)")
        .dropna(subset="key")
        .selectExpr("rule", key)
        for df in (songs, assets)
    )
    agg_exprs = (
        "sum(left_rows * right_rows) AS pairs",
        "sum(left_rows + right_rows) AS rows",
    )
    return (
        count_rows_per_key(*unpivoted_dfs).groupBy("rule").agg(*map(F.expr, agg_exprs))
    )


def _compute_coverage(
    reviews: DataFrame, holdout_from: datetime
) -> tuple[Coverage, Coverage]:
    """Return the training and holdout coverage, each with at most 2^len(RULES) entries."""
    pairs = verdicts.clean_reviews(reviews.filter("is_match"))
    pairs = _with_blocking_keys(pairs, "title", "composer", RULES, "song_keys")
    pairs = _with_blocking_keys(pairs, "asset_title", "writers", RULES, "asset_keys")
    agreements = F.expr("zip_with(song_keys, asset_keys, (a, b) -> nvl(a = b, false))")
    pattern_counts = pairs.groupBy(
        verdicts.is_held_out(holdout_from), agreements
    ).count()
    training, held_out = Counter(), Counter()
    for is_held_out, pattern, count in pattern_counts.collect():
        covering_rules = frozenset(
            rule for rule, agrees in zip(RULES, pattern) if agrees
        )
        (held_out if is_held_out else training)[covering_rules] = count
    return training, held_out


def _found(coverage: Coverage, rules: Sequence[BlockingRule]) -> int:
    return sum(
        count for rule_set, count in coverage.items() if not rule_set.isdisjoint(rules)
    )


def _compute_recall(coverage: Coverage, rules: Sequence[BlockingRule]) -> float | None:
    return _found(coverage, rules) / coverage.total() if coverage else None
