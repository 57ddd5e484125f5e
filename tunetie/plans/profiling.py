"""Input profiling before a run: data quality, the effects of cleaning, and join cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.functions.text import Rule, strip_chars
from tunetie.operators.dedupe import keep_top_n
from tunetie.operators.frames import union_with_label
from tunetie.operators.joins import skew_join
from tunetie.operators.sizing import stage_unless_small
from tunetie.plans.cleaning import CleaningRules
from tunetie.sources.stages import stage


def profile_text_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, blank, padded, non-ASCII and garbled values in each text column."""
    value_counts = (
        raw.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholders ensure each column has an output row even if the table is empty.
    placeholders = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))), F.lit(None).cast("string"), "id"
    )
    value = F.col("value")
    checks = {
        "null_values": value.isNull(),
        "blank_values": strip_chars(value) == "",
        "padded_values": strip_chars(value) != value,
        "non_ascii_values": F.octet_length(value) > F.length(value),
        "question_values": value.contains("?"),
    }
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def count_rule_effects(
    raw: DataFrame, columns: Sequence[str], rules: Mapping[str, Rule]
) -> DataFrame:
    """Count, per text column, the values each rule changes or empties when applied in isolation."""
    value = F.col("value")
    effects = (
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(~F.col(name).eqNullSafe(value)).alias("changed_values"),
            F.expr(f"count_if(value <> '' AND nvl(`{name}`, '') = '')").alias(
                "emptied_values"
            ),
        )
        for name in rules
    )
    return (
        raw.unpivot([], list(columns), "column_name", "value")
        .withColumns({name: rule(value) for name, rule in rules.items()})
        .groupBy("column_name")
        .agg(F.count(value).alias("value_count"), F.array(*effects).alias("effects"))
        .select("column_name", "value_count", F.inline("effects"))
    )


def build_cleaning_funnel(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one row breaking the input count down into dropped (by reason), duplicate and kept."""
    group_counts = (
        rules.apply(raw)
        .withColumn("fault", rules.fault())
        .groupBy(
            "fault", *(F.when(F.isnull("fault"), F.col(name)) for name in rules.key)
        )
        .count()
    )
    null_checks = {
        "no_id": rules.id_column,
        "no_title": "title",
        "no_writer": rules.writer_column,
    }
    return group_counts.selectExpr(
        "nvl(sum(count), 0) AS input_rows",
        *(
            f"nvl(sum(count) FILTER (WHERE fault = 'no_{column}'), 0) AS {name}"
            for name, column in null_checks.items()
        ),
        "nvl(sum(count - 1) FILTER (WHERE fault IS NULL), 0) AS duplicates",
        "count_if(fault IS NULL) AS kept",
    )


def id_crosswalk(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Map each id dropped by deduplication to its canonical id, both as strings."""
    spellings = stage_unless_small(rules.spellings(raw))
    # A struct join key makes the join null-safe for missing writers.
    join_key = F.struct(*rules.key).alias("key")
    groups = spellings.groupBy(*rules.key).agg(
        F.min(rules.id_column).alias("kept_id"), F.count("*").alias("ids")
    )
    canonical_ids = stage_unless_small(
        groups.filter("ids > 1").select(join_key, "kept_id")
    )
    all_ids = spellings.select(join_key, F.col(rules.id_column).alias("dropped_id"))
    return (
        skew_join(all_ids, canonical_ids, ["key"])
        .filter("dropped_id <> kept_id")
        .selectExpr("string(dropped_id) AS dropped_id", "string(kept_id) AS kept_id")
        .distinct()
    )


def id_conflicts(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the ids that have multiple cleaned spellings, with their variant and title counts."""
    return (
        rules.spellings(raw)
        .groupBy(F.col(rules.id_column).cast("string").alias("record_id"))
        .agg(F.count("*").alias("variants"), F.count_distinct("title").alias("titles"))
        .filter("variants > 1")
    )


def count_pairs_per_title(songs: DataFrame, assets: DataFrame) -> DataFrame:
    """Count the songs, assets and pairs for each shared title, without materialising the pairs."""
    song_counts = songs.groupBy("title").agg(
        F.count("*").alias("songs"), F.count("composer").alias("credited_songs")
    )
    asset_counts = assets.groupBy("title").agg(
        F.count("*").alias("assets"), F.count("writers").alias("credited_assets")
    )
    return song_counts.join(asset_counts, "title").selectExpr(
        "title",
        "songs",
        "assets",
        "songs * assets AS pairs",
        "credited_songs * credited_assets AS scored_pairs",
    )


def compute_title_fanout(songs: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the output of `count_pairs_per_title` with each title's share of all pairs."""
    pair_counts = stage(count_pairs_per_title(songs, assets))
    total_pairs = pair_counts.agg(F.sum("pairs")).scalar()
    return pair_counts.withColumn("pair_share", F.col("pairs") / total_pairs)


def find_placeholder_writers(
    songs: DataFrame, assets: DataFrame, top_n: int = 100
) -> DataFrame:
    """Find likely placeholders: the writer strings that appear with the most titles per side."""
    writers = {"song": songs.select("composer"), "asset": assets.select("writers")}
    title_counts = (
        union_with_label(
            "side", {side: df.toDF("writer_text") for side, df in writers.items()}
        )
        .dropna()
        .groupBy("side", "writer_text")
        .agg(F.count("*").alias("titles"))
    )
    ranked = keep_top_n(
        title_counts, ["side"], [F.desc("titles"), "writer_text"], top_n
    )
    return ranked.select("side", "place", "writer_text", "titles")
