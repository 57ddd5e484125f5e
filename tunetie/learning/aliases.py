"""Collective entity resolution: learn abbreviations and misspellings of writer names from existing
matches, then use those aliases to find more matches.

An alias maps a `variant` token adjacent to a `neighbour` to a canonical catalog `word`. For
example, "a" next to "abbott" maps to "ada". Using adjacent tokens works for any list of names,
regardless of the delimiter or the order of first and last names.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.functions.tokens import tokens_in_order
from tunetie.operators.frames import union_all
from tunetie.operators.joins import skew_join
from tunetie.operators.scoring import score_threshold_join
from tunetie.plans import equal_title
from tunetie.plans.equal_title import MINIMUM_SCORE, PAIR_COLUMNS
from tunetie.sources.stages import stage, stage_all

_ALIAS_KEY = ["variant", "neighbour"]
_ASSET_COLUMNS = ["asset_id", "title", "writers"]
_SIMILARITY_CONDITION = (
    "variant = left(full.word, 1)"
    " OR (least(len(variant), len(full.word)) >= 4 AND levenshtein(variant, full.word, 2) >= 0)"
)


@dataclass(frozen=True)
class AliasLinkResult:
    """The `matches` and `aliases`, each with the `step` that found it (0 for initial matches)."""

    matches: DataFrame
    aliases: DataFrame


def link_with_aliases(
    songs: DataFrame,
    assets: DataFrame,
    min_score: int = MINIMUM_SCORE,
    min_neighbour_len: int = 3,
) -> AliasLinkResult:
    """Alternate between learning aliases and matching with them until no new matches are found.

    Each step learns only from the previous step's matches and relinks only the assets affected by
    its new aliases. An alias's `evidence` is its occurrence count across all steps. An alias is
    dropped as soon as it becomes ambiguous, but matches are retained, which guarantees termination.
    Tokens shorter than `min_neighbour_len`, such as initials or particles, are not used as
    neighbours because they do not identify a writer.
    """
    songs, assets = stage_all(
        songs.dropna(subset="composer"), assets.dropna(subset="writers")
    )
    assets = skew_join(assets, songs.select("title").distinct(), ["title"], "semi")
    initial_matches = equal_title.matches(songs, assets, min_score).selectExpr(
        *PAIR_COLUMNS, "writers AS resolved_writers", "score", "0 AS step"
    )
    # A full word that appears with the same neighbour in the catalog is another writer, not a typo.
    catalog_names = _explode_mentions(songs, "composer", min_neighbour_len).filter(
        "length(variant) > 1"
    )
    matches, mentions, catalog_names = stage_all(
        initial_matches,
        _explode_mentions(assets, "writers", min_neighbour_len),
        catalog_names.select(*_ALIAS_KEY).distinct(),
    )

    new_matches, counts_by_step = matches, []
    for step in count(1):
        counts = _count_alias_candidates(new_matches, min_neighbour_len).join(
            catalog_names, _ALIAS_KEY, "anti"
        )
        counts_by_step.append(stage(counts.withColumn("step", F.lit(step))))
        aliases = _filter_unambiguous_aliases(union_all(counts_by_step))

        resolved = stage(_resolve_aliases(mentions, aliases, step))
        pairs = score_threshold_join(
            songs, resolved, ["title"], ("composer", "resolved_writers"), min_score
        )
        pairs = pairs.join(matches, ["title", "composer", "writers"], "anti")
        new_matches = stage(pairs.withColumn("step", F.lit(step)))
        if new_matches.isEmpty():
            return AliasLinkResult(matches, aliases)
        matches = matches.unionByName(new_matches)


def _adjacent_words_sql(words_col: str, min_neighbour_len: int) -> str:
    """Build SQL that pairs each word in an array, and its position, with each adjacent word."""
    return (
        f"filter(flatten(transform({words_col}, (word, place) -> transform(array(-1, 1),"
        f" side -> struct(place, word, get({words_col}, place + side) AS neighbour)))),"
        f" mention -> length(mention.neighbour) >= {min_neighbour_len})"
    )


def _explode_mentions(df: DataFrame, text: str, min_neighbour_len: int) -> DataFrame:
    """Explode column `text` into one row per `variant` token, its `place` and its `neighbour`."""
    return df.withColumn("_words", tokens_in_order(F.col(text))).selectExpr(
        "* EXCEPT (_words)",
        f"inline({_adjacent_words_sql('_words', min_neighbour_len)}) AS (place, variant, neighbour)",
    )


def _count_alias_candidates(matches: DataFrame, min_neighbour_len: int) -> DataFrame:
    """Count how often an asset's variant shares a neighbour with a similar composer word."""
    writers_sql, composer_sql = (
        _adjacent_words_sql(col, min_neighbour_len) for col in ("written", "known")
    )
    pairs = matches.select(
        tokens_in_order(F.col("composer")).alias("known"),
        tokens_in_order(F.col("writers")).alias("written"),
    )
    return (
        pairs.selectExpr("*", f"inline({writers_sql}) AS (place, variant, neighbour)")
        .filter("NOT array_contains(known, variant)")
        .selectExpr("*", f"explode({composer_sql}) AS full")
        .filter("full.neighbour = neighbour AND NOT array_contains(written, full.word)")
        .filter(_SIMILARITY_CONDITION)
        .groupBy(*_ALIAS_KEY, F.col("full.word").alias("word"))
        .agg(F.count("*").alias("evidence"))
    )


def _filter_unambiguous_aliases(candidates: DataFrame) -> DataFrame:
    """Keep the aliases whose variant and neighbour map to exactly one canonical word."""
    return (
        candidates.groupBy(*_ALIAS_KEY)
        .agg(
            F.expr("if(min(word) = max(word), min(word), NULL) AS word"),
            F.sum("evidence").alias("evidence"),
            F.min("step").alias("step"),
        )
        .dropna(subset="word")
    )


def _resolve_aliases(mentions: DataFrame, aliases: DataFrame, step: int) -> DataFrame:
    """Return the assets affected by an alias learned in `step`, with all known aliases resolved."""
    resolved_sql = (
        "transform(_words, (written, place) ->"
        " nvl(array_min(filter(_fixes, fix -> fix.place = place)).word, written))"
    )
    return (
        skew_join(mentions, aliases, _ALIAS_KEY)
        .groupBy(*_ASSET_COLUMNS)
        .agg(
            F.collect_set(F.struct("place", "word")).alias("_fixes"),
            F.max("step").alias("step"),
        )
        .filter(F.col("step") == step)
        .withColumn("_words", tokens_in_order(F.col("writers")))
        .selectExpr(
            *_ASSET_COLUMNS,
            f"upper(array_join({resolved_sql}, ' ')) AS resolved_writers",
        )
    )
