"""Unsupervised match probabilities using the Fellegi-Sunter model and expectation-maximisation.

Pairs are modeled as a mixture of matches and non-matches. Each binary comparison agrees with
probability m for matches and u for non-matches. The model only sees a pair's agreement pattern, so
Spark counts the 16 possible patterns once and all EM iterations run on those counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.functions.tokens import tokens
from tunetie.operators.joins import skew_join
from tunetie.plans import equal_title
from tunetie.plans.equal_title import MINIMUM_SCORE, PAIR_COLUMNS
from tunetie.sources.stages import stage

COMPARISONS = (
    f"score >= {MINIMUM_SCORE}",
    "arrays_overlap(_composer_tokens, _writers_tokens)",
    "left(composer, 1) = left(writers, 1)",
    "title_songs = 1",
)

_INITIAL_PRIOR = 0.1
_INITIAL_M_PROBABILITY = 0.9
_INITIAL_U_PROBABILITY = 0.1


def match_probabilities(
    songs: DataFrame, assets: DataFrame, iterations: int = 20
) -> DataFrame:
    """Estimate the match `probability` of each equal-title pair with writers on both sides."""
    title_counts = songs.groupBy("title").agg(F.count("*").alias("title_songs"))
    songs = stage(skew_join(songs.dropna(subset="composer"), title_counts, ["title"]))
    pairs = equal_title.score_candidates(
        songs.withColumn("_composer_tokens", tokens(F.col("composer"))),
        assets.dropna(subset="writers").withColumn(
            "_writers_tokens", tokens(F.col("writers"))
        ),
    )
    pattern_sql = " + ".join(
        f"if({expr}, {1 << bit}, 0)" for bit, expr in enumerate(COMPARISONS)
    )
    pairs = stage(pairs.selectExpr(*PAIR_COLUMNS, f"{pattern_sql} AS pattern"))

    counts = np.zeros(1 << len(COMPARISONS))
    for pattern, count in pairs.groupBy("pattern").count().collect():
        counts[pattern] = count
    probabilities = F.lit(fit_mixture_model(counts, iterations).tolist())
    return pairs.select(
        *PAIR_COLUMNS, F.get(probabilities, "pattern").alias("probability")
    )


def fit_mixture_model(counts: np.ndarray, iterations: int) -> np.ndarray:
    """Run EM on the pair counts per agreement pattern and return each pattern's match probability.

    Bit i of a pattern's index is set if comparison i agrees. Laplace smoothing keeps every
    parameter estimate away from 0 and 1.
    """
    num_comparisons = len(counts).bit_length() - 1
    agreements = (np.arange(len(counts))[:, None] >> np.arange(num_comparisons)) & 1

    def compute_posteriors(
        prior: float, m_prob: np.ndarray | float, u_prob: np.ndarray | float
    ):
        match = prior * np.where(agreements, m_prob, 1 - m_prob).prod(axis=1)
        non_match = (1 - prior) * np.where(agreements, u_prob, 1 - u_prob).prod(axis=1)
        return match / (match + non_match)

    posteriors = compute_posteriors(
        _INITIAL_PRIOR, _INITIAL_M_PROBABILITY, _INITIAL_U_PROBABILITY
    )
    for _ in range(iterations):
        matches = counts * posteriors
        non_matches = counts * (1 - posteriors)
        posteriors = compute_posteriors(
            (matches.sum() + 1) / (counts.sum() + 2),
            (matches @ agreements + 1) / (matches.sum() + 2),
            (non_matches @ agreements + 1) / (non_matches.sum() + 2),
        )
    return posteriors
