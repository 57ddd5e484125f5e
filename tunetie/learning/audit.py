"""Evaluate both pipelines against manual review labels to find where each drops true matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.learning import verdicts
from tunetie.operators.dedupe import keep_last
from tunetie.operators.frames import with_columns_evaluated_once
from tunetie.operators.scoring import score_token_set
from tunetie.plans.cleaning import fuzzy_title, fuzzy_writers
from tunetie.plans.equal_title import MINIMUM_SCORE, WRITER_COLUMNS
from tunetie.plans.near_title import MAX_TITLE_DISTANCE, MAX_WRITER_DISTANCE

FLOWS = ("exact", "fuzzy")
STAGES = ("no_title", "titles_differ", "no_writer", "writers_differ", "accepted")


def audit_flows(
    reviews: DataFrame,
    min_score: int = MINIMUM_SCORE,
    max_distance: int = MAX_TITLE_DISTANCE,
    max_writer_distance: int = MAX_WRITER_DISTANCE,
) -> DataFrame:
    """Count true and false pairs by pipeline and decision stage, using each pair's latest label.

    `true_share` is the fraction of all true pairs decided at the stage, and `true_rate` is the
    fraction of the stage's pairs that are true. At the "accepted" stage, these are the pipeline's
    recall and precision.
    """
    labeled = reviews.dropna(subset="is_match")
    pairs = keep_last(labeled, ["song_id", "asset_id"], ["reviewed_at", "review_id"])
    fuzzy_columns = {
        "fuzzy_title": fuzzy_title(F.col("song_title")),
        "fuzzy_asset_title": fuzzy_title(F.col("asset_title")),
        "fuzzy_composer": fuzzy_writers(F.col("composer")),
        "fuzzy_writers": fuzzy_writers(F.col("writers")),
    }
    pairs = verdicts.clean_reviews(with_columns_evaluated_once(pairs, fuzzy_columns))
    exact_stage = _decision_stage(
        F.expr("title = asset_title"), F.col("score") >= min_score
    )
    fuzzy_stage = _decision_stage(
        F.levenshtein("fuzzy_title", "fuzzy_asset_title", max_distance) >= 0,
        F.levenshtein("fuzzy_composer", "fuzzy_writers", max_writer_distance) >= 0,
    )
    stage_by_flow = F.map_from_arrays(
        F.lit(list(FLOWS)), F.array(exact_stage, fuzzy_stage)
    )
    decisions = score_token_set(pairs, *WRITER_COLUMNS).select(
        F.explode(stage_by_flow).alias("flow", "stage"), "is_match"
    )
    all_stages = (
        reviews.sparkSession.range(1)
        .select(F.explode(F.lit(list(FLOWS))).alias("flow"))
        .select("flow", F.explode(F.lit(list(STAGES))), F.lit(None))
    )
    return (
        decisions.union(all_stages)
        .groupBy("flow", "stage")
        .agg(
            F.expr("count_if(is_match) AS true_pairs"),
            F.expr("count_if(NOT is_match) AS false_pairs"),
        )
        .selectExpr(
            "*",
            "try_divide(true_pairs, sum(true_pairs) OVER (PARTITION BY flow)) AS true_share",
            "try_divide(true_pairs, true_pairs + false_pairs) AS true_rate",
        )
    )


def _decision_stage(titles_match: Column, writers_match: Column) -> Column:
    """Return the first applicable stage. Each predicate is null if either of its inputs is null."""
    conditions = (
        titles_match.isNull(),
        ~titles_match,
        writers_match.isNull(),
        ~writers_match,
        F.lit(True),
    )
    return F.coalesce(
        *(F.when(condition, stage) for condition, stage in zip(conditions, STAGES))
    )
