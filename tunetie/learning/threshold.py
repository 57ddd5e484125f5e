"""Tune the writer score threshold against human-labeled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetie.operators.scoring import score_token_set
from tunetie.plans.equal_title import WRITER_COLUMNS
from tunetie.plans.tuning import sweep_thresholds


def evaluate_thresholds(reviews: DataFrame) -> DataFrame:
    """Return the confusion counts and F1 score for each threshold.

    `is_best` marks the threshold with the highest F1, breaking ties in favor of the strictest.
    """
    scored = score_token_set(
        reviews.dropna(subset=["is_match", *WRITER_COLUMNS]), *WRITER_COLUMNS
    )
    metrics = sweep_thresholds(
        scored.groupBy("score", "is_match").count(),
        {
            "true_accepts": "is_match AND score >= minimum",
            "false_accepts": "NOT is_match AND score >= minimum",
            "missed": "is_match AND score < minimum",
        },
    )
    f1 = "try_divide(2 * true_accepts, 2 * true_accepts + false_accepts + missed)"
    metrics = metrics.selectExpr("*", f"nvl({f1}, 0D) AS f1")
    # An unpartitioned window is safe here: there is one row per threshold, 101 in total.
    rank_window = Window.orderBy(F.desc("f1"), F.desc("minimum"))
    return metrics.withColumn("is_best", F.row_number().over(rank_window) == 1)
