"""Reports for choosing thresholds and matching flows: summaries, sweeps, samples and comparison."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetie.operators.dedupe import keep_top_n
from tunetie.operators.frames import union_with_label
from tunetie.plans import equal_title, near_title
from tunetie.plans.cleaning import (
    EXACT_ASSETS,
    EXACT_CATALOG,
    FUZZY_ASSETS,
    FUZZY_CATALOG,
)
from tunetie.plans.equal_title import MINIMUM_SCORE, MISSING_WRITER_SCORE
from tunetie.sources.stages import stage

MAX_SCORE = 100


def summarise_matches(
    scored_pairs: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Return one row with the pair count per outcome and the matched song and asset counts."""
    group_counts = (
        scored_pairs.withColumn("outcome", equal_title.outcome(min_score))
        .groupBy(
            "outcome",
            F.expr("if(outcome = 'match', song_id, NULL) AS matched_song"),
            F.expr("if(outcome = 'match', asset_id, NULL) AS matched_asset"),
        )
        .count()
    )
    return group_counts.selectExpr(
        "nvl(sum(count), 0) AS candidates",
        *(
            f"nvl(sum(if(outcome = '{outcome}', count, 0)), 0) AS {outcome}_pairs"
            for outcome in ("match", "review", "reject")
        ),
        "count(DISTINCT matched_song) AS matched_songs",
        "count(DISTINCT matched_asset) AS matched_assets",
    )


def sweep_thresholds(histogram: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Sum the `count` of a small `score` histogram for each `minimum` threshold from 0 to 100.

    `totals` maps each output column to a SQL condition on the histogram's columns and `minimum`.
    """
    thresholds = histogram.sparkSession.range(MAX_SCORE + 1, numPartitions=1)
    return (
        histogram.selectExpr("*", f"explode(sequence(0, {MAX_SCORE})) AS minimum")
        .unionByName(
            thresholds.selectExpr("int(id) AS minimum"), allowMissingColumns=True
        )
        .groupBy("minimum")
        .agg(
            *(
                F.expr(f"sum(if({cond}, count, 0)) AS {name}")
                for name, cond in totals.items()
            )
        )
    )


def sweep_score_thresholds(scored_pairs: DataFrame) -> DataFrame:
    """For each threshold, count the pairs with that score and the pairs, songs and assets retained.

    A song or asset is retained by every threshold up to its best score, so one pass is enough.
    """
    best_scores = (
        scored_pairs.dropna(subset=[*equal_title.WRITER_COLUMNS])
        .groupingSets(
            [["score"], ["song_id"], ["asset_id"]], "score", "song_id", "asset_id"
        )
        .agg(
            F.expr(
                "CASE 0 WHEN grouping(score) THEN 'pair' WHEN grouping(song_id) THEN 'song'"
                " ELSE 'asset' END AS unit"
            ),
            F.expr("max(score) AS best_score"),
            F.expr("if(grouping(score) = 0, count(*), 1) AS units"),
        )
    )
    histogram = best_scores.groupBy("unit", F.col("best_score").alias("score")).agg(
        F.sum("units").alias("count")
    )
    return sweep_thresholds(
        histogram,
        {
            "pairs_at": "unit = 'pair' AND score = minimum",
            "pairs_kept": "unit = 'pair' AND score >= minimum",
            "songs_kept": "unit = 'song' AND score >= minimum",
            "assets_kept": "unit = 'asset' AND score >= minimum",
        },
    )


def sweep_distance_thresholds(near_pairs: DataFrame, max_distance: int) -> DataFrame:
    """Return the pair count and cumulative count for each observed title and writer distance."""
    histogram = near_pairs.groupBy(
        F.col("title_distance").alias("own"), "distance"
    ).count()
    cumulative_window = Window.partitionBy("title_distance").orderBy("distance")
    return (
        histogram.selectExpr(
            "*", f"explode(sequence(own, {max_distance})) AS title_distance"
        )
        .withColumn("pairs_kept", F.sum("count").over(cumulative_window))
        .filter("own = title_distance")
        .selectExpr("title_distance", "distance", "count AS pairs_at", "pairs_kept")
    )


def sample_by_score(
    scored_pairs: DataFrame, per_band: int = 20, band_width: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to `per_band` pairs from each score `band`; unscored pairs form a separate band.

    Pairs are ordered by a seeded hash of their title and writers, so the sample is reproducible.
    """
    band = F.expr(
        f"nvl(int(score div {band_width}) * {band_width}, {MISSING_WRITER_SCORE})"
    )
    banded = stage(scored_pairs.withColumn("band", band))
    keys = [
        F.coalesce(name, F.lit("")) for name in ("title", *equal_title.WRITER_COLUMNS)
    ]
    sampled = keep_top_n(
        banded, ["band"], [F.xxhash64(F.lit(seed), *keys), *keys], per_band, "draw"
    )
    counts = banded.groupBy("band").agg(F.count("*").alias("band_pairs"))
    return sampled.join(counts, "band").select(
        "band", "draw", "band_pairs", *scored_pairs.columns
    )


def compare_flows(catalog: DataFrame, export: DataFrame) -> DataFrame:
    """Run exact and fuzzy matching on two raw tables and count each flow's songs per asset id."""
    matches_by_flow = {
        "exact": equal_title.matches(
            EXACT_CATALOG.clean(catalog), EXACT_ASSETS.spellings(export)
        ),
        "fuzzy": near_title.filter_by_writer_distance(
            FUZZY_CATALOG.with_id("song_id").clean(catalog),
            FUZZY_ASSETS.spellings(export),
        ),
    }
    ids = {
        flow: pairs.select("asset_id", "song_id")
        for flow, pairs in matches_by_flow.items()
    }
    return (
        union_with_label("flow", ids)
        .distinct()
        .groupBy("asset_id")
        .agg(
            *(
                F.expr(f"count_if(flow = '{flow}') AS {flow}_songs")
                for flow in matches_by_flow
            )
        )
        .selectExpr(
            "*",
            "CASE 0 WHEN fuzzy_songs THEN 'exact' WHEN exact_songs THEN 'fuzzy'"
            " ELSE 'both' END AS found_by",
        )
    )
