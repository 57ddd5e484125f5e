"""Prepare human-reviewed song-asset pairs as training and holdout examples."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.plans.cleaning import exact_composer, exact_title, exact_writers

# Reviews before this cutoff are used for training; the rest are held out for evaluation.
HOLDOUT_FROM = datetime(2025, 3, 1, tzinfo=timezone.utc)


def is_held_out(holdout_from: datetime = HOLDOUT_FROM) -> Column:
    """Return a predicate for holdout reviews, which must not be used for training."""
    return F.col("reviewed_at") >= F.lit(holdout_from)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Normalize the text columns as in the equal-title pipeline; `song_title` becomes `title`."""
    return reviews.withColumns(
        {
            "title": exact_title(F.col("song_title")),
            "asset_title": exact_title(F.col("asset_title")),
            "composer": exact_composer(F.col("composer")),
            "writers": exact_writers(F.col("writers")),
        }
    ).drop("song_title")


def training_examples(
    reviews: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Return the cleaned text columns and `is_match` for labeled reviews before `holdout_from`."""
    labeled = reviews.filter(~is_held_out(holdout_from)).dropna(subset="is_match")
    return clean_reviews(labeled).select(
        "title", "asset_title", "composer", "writers", "is_match"
    )
