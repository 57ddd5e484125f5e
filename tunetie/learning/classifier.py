"""Train match classifiers on human-labeled reviews and use them to rank review queues."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetie.functions.text import remove_bracketed_notes
from tunetie.learning import verdicts
from tunetie.learning.blocking import WORD
from tunetie.learning.logistic import LogisticModel
from tunetie.learning.verdicts import HOLDOUT_FROM
from tunetie.operators.frames import with_columns_evaluated_once
from tunetie.operators.joins import skew_join
from tunetie.operators.scoring import score_token_set
from tunetie.plans import equal_title
from tunetie.plans.equal_title import MINIMUM_SCORE, WRITER_COLUMNS
from tunetie.sources.stages import run_concurrently, save_stage, stage, stage_all

log = logging.getLogger(__name__)

# Short titles are mostly common words shared by many unrelated songs.
_SHORT_TITLE = "length(title) <= 10"
_TITLE_SIMILARITY = (
    "if(title = asset_title, 1D, round(1 - levenshtein(title, asset_title)"
    " / greatest(length(title), length(asset_title)), 1))"
)
# Parts of a numbered series have similar titles and the same writers, but are different songs.
_EXTRACT_NUMBERS_SQL = r"regexp_extract_all(regexp_replace({}, '[(\\[].*', ''), '[0-9]|\\b[IVX][IVX]+\\b', 0)"
_TITLE_NUMBER_MISMATCH = f"title <> asset_title AND {_EXTRACT_NUMBERS_SQL.format('title')} <> {_EXTRACT_NUMBERS_SQL.format('asset_title')}"
# If a writer is missing, in a different script or a single word, the match depends on the title.
_AMBIGUOUS_WRITER = (
    "(nvl(score, 0) = 0 OR NOT contains(composer, ' ') OR NOT contains(writers, ' '))"
)

# SQL expressions over `title`, `asset_title`, `composer`, `writers` and the token-set `score`.
PAIR_FEATURES = (
    "score div 5 / 20",
    "score >= 60",
    f"score >= {MINIMUM_SCORE}",
    "score = 0",
    "composer = writers",
    "score IS NULL",
    "title IS NULL OR asset_title IS NULL",
    "title <> asset_title AND (contains(title, asset_title) OR contains(asset_title, title))",
    _TITLE_SIMILARITY,
    _SHORT_TITLE,
    f"score IS NULL AND {_SHORT_TITLE}",
    "score IS NULL AND title = asset_title",
    _TITLE_NUMBER_MISMATCH,
    _AMBIGUOUS_WRITER,
    f"{_AMBIGUOUS_WRITER} AND {_SHORT_TITLE}",
)

# SQL expressions over the same text columns, plus the `songs` and `assets` counts for the title.
_MISSING_WRITER = "(composer IS NULL OR writers IS NULL)"
_TITLE_FREQUENCY_FEATURES = (
    _SHORT_TITLE,
    "floor(log2(songs))",
    "floor(log2(assets))",
    "title = asset_title",
)
REVIEW_FEATURES = (
    "composer IS NULL",
    "writers IS NULL",
    *_TITLE_FREQUENCY_FEATURES,
    *(
        f"if({_MISSING_WRITER}, double({feature}), 0D)"
        for feature in _TITLE_FREQUENCY_FEATURES
    ),
)


def train_pair_model(
    reviews: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> LogisticModel:
    """Train a pair classifier on title and writer features of reviews before `holdout_from`."""
    examples = score_token_set(
        verdicts.training_examples(reviews, holdout_from), *WRITER_COLUMNS
    )
    return LogisticModel.fit(examples, PAIR_FEATURES, "is_match")


def predict(model: LogisticModel, pairs: DataFrame) -> DataFrame:
    """Add the writer `score`, match `probability` and `predicted` label to cleaned pairs."""
    scored = score_token_set(pairs, *WRITER_COLUMNS)
    with_probability = with_columns_evaluated_once(
        scored, {"probability": model.probability()}
    )
    return with_probability.selectExpr("*", "probability >= 0.5 AS predicted")


def filter_similar_titles(pairs: DataFrame, max_edit_ratio: float = 0.2) -> DataFrame:
    """Keep the pairs whose `title` and `asset_title` are similar enough to be the same song.

    Reviewed pairs mostly have similar titles, so other pairs are out of distribution and the pair
    model would accept any two songs by the same writer. Titles are tokenized without bracketed
    notes and compared three ways: in original order, in sorted order, and with the asset title's
    trailing remark removed (cleaning leaves it after a double space). `max_edit_ratio` is the
    maximum Levenshtein distance as a fraction of the longer title's length.
    """

    def tokenize(title: Column) -> Column:
        return F.regexp_extract_all(remove_bracketed_notes(title), F.lit(WORD), 0)

    def build_predicate(left: str, right: str) -> str:
        a, b = (f"array_join({side}, '')" for side in (left, right))
        max_distance = f"{max_edit_ratio} * greatest(len({a}), len({b}))"
        return f"size({left}) > 0 AND levenshtein({a}, {b}) <= {max_distance}"

    token_columns = {
        "_song": tokenize(F.col("title")),
        "_asset": tokenize(F.col("asset_title")),
        "_main": tokenize(F.substring_index("asset_title", "  ", 1)),
    }
    variants = [
        ("_song", "_asset"),
        ("sort_array(_song)", "sort_array(_asset)"),
        ("_song", "_main"),
    ]
    is_similar = " OR ".join(
        ["title = asset_title", *(build_predicate(*variant) for variant in variants)]
    )
    return (
        with_columns_evaluated_once(pairs, token_columns)
        .filter(is_similar)
        .drop(*token_columns)
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the precision and recall of `predicted` against non-null `is_match`."""
    return predictions.dropna(subset="is_match").selectExpr(
        "count(*) AS verdicts",
        "try_divide(count_if(predicted AND is_match), count_if(predicted)) AS precision",
        "try_divide(count_if(predicted AND is_match), count_if(is_match)) AS recall",
    )


@dataclass(frozen=True)
class ClassifierJob:
    """Trains and evaluates the pair model.

    Each run overwrites the `model`, `predictions` and `quality` outputs.
    """

    spark: SparkSession
    output: str
    holdout_from: datetime = HOLDOUT_FROM

    def run(self, reviews: DataFrame) -> DataFrame:
        """Fit on the training set and return predictions for all holdout reviews."""
        model = train_pair_model(reviews, self.holdout_from)
        held_out = verdicts.clean_reviews(
            reviews.filter(verdicts.is_held_out(self.holdout_from))
        )
        held_out = predict(model, held_out).select(
            "review_id", "probability", "predicted", "is_match"
        )
        predictions, _ = run_concurrently(
            self.spark,
            lambda: save_stage(held_out, f"{self.output}/predictions"),
            lambda: model.save(self.spark, f"{self.output}/model"),
        )
        metrics = save_stage(quality(predictions), f"{self.output}/quality").first()
        log.info("on %s later verdicts: precision %s, recall %s", *metrics)
        return predictions.drop("is_match")

    def model(self) -> LogisticModel:
        """Load the model saved by the latest run."""
        return LogisticModel.load(self.spark, f"{self.output}/model")

    def quality(self) -> DataFrame:
        """Load the precision and recall metrics from the latest run."""
        return self.spark.read.parquet(f"{self.output}/quality")


def score_unreviewed_pairs(
    model: LogisticModel, scored_pairs: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the pair model's maximum `probability` for each unreviewed song-asset id pair."""
    id_columns = ["song_id", "asset_id"]
    return (
        scored_pairs.withColumn("asset_title", F.col("title"))
        .select(*id_columns, model.probability())
        .groupBy(*id_columns)
        .agg(F.max("probability").alias("probability"))
        .join(reviews.select(*id_columns).distinct(), id_columns, "anti")
    )


def select_most_uncertain(probabilities: DataFrame, count: int = 100) -> DataFrame:
    """Return the `count` pairs with probability closest to 0.5, for active learning."""
    sort_keys = [F.expr("abs(probability - 0.5D)"), "song_id", "asset_id"]
    selected = probabilities.orderBy(*sort_keys).limit(count)
    return selected.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
    )


def rank_review_queue(
    songs: DataFrame,
    assets: DataFrame,
    reviews: DataFrame,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Return the review queue with a predicted match `probability` for each pair.

    When a writer is missing, the best remaining signal is the title's frequency in each table.
    """
    songs, assets = stage_all(songs, assets)
    titles = songs.selectExpr("title", "true AS is_song").union(
        assets.selectExpr("title", "false")
    )
    title_counts = stage(
        titles.groupBy("title")
        .agg(
            F.expr("count_if(is_song) AS songs"),
            F.expr("count_if(NOT is_song) AS assets"),
        )
        .filter("songs > 0")
    )
    examples = verdicts.training_examples(reviews, holdout_from)
    examples = skew_join(
        examples.groupBy(*examples.columns).count(), title_counts, ["title"], "left"
    )
    model = LogisticModel.fit(
        examples, REVIEW_FEATURES, "is_match", copies=F.col("count")
    )
    queue = equal_title.get_review_candidates(
        stage(skew_join(songs, title_counts, ["title"])), assets
    )
    return queue.withColumn("asset_title", F.col("title")).select(
        *equal_title.PAIR_COLUMNS, model.probability()
    )
