"""Low-cost estimates for a run, based on sketches and deterministic samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.operators.edit_join import near_pairs
from tunetie.operators.frames import union_all
from tunetie.operators.joins import skew_join
from tunetie.operators.scoring import score_token_set
from tunetie.plans import equal_title
from tunetie.plans.cleaning import CleaningRules
from tunetie.plans.profiling import count_pairs_per_title
from tunetie.plans.tuning import sweep_thresholds
from tunetie.sources.stages import stage, stage_all

# A theta sketch keeps the 2^14 smallest hashes, for a standard error of 0.8 percent. The retained
# hashes are unaffected by row order and duplicates.
_SKETCH_BITS = 14
# Sketches are pre-merged in this many groups, so that no task reads a sketch from every partition.
_MERGE_GROUPS = 256
# Maximum weight of a randomly sampled title, as a fraction of all equal-title pairs.
_MAX_DRAW_WEIGHT = 1 / 2000


def distinct_counts(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Estimate distinct titles, writer strings and rows after cleaning, shuffling only sketches."""
    exprs = {
        "titles": F.col("title"),
        "writer_texts": F.col(rules.writer_column),
        "kept_rows": F.xxhash64(*rules.key),
    }
    sketches = (
        F.theta_sketch_agg(exprs[name], _SKETCH_BITS).alias(name) for name in exprs
    )
    counts = (
        F.theta_sketch_estimate(F.theta_union_agg(n, _SKETCH_BITS)).alias(n)
        for n in exprs
    )
    return rules.usable(raw).groupBy(_merge_group()).agg(*sketches).agg(*counts)


def find_frequent_titles(df: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the titles that occur in at least 1/`one_in` of the rows, using a frequent-items sketch.

    There are no false negatives. Counts are never underestimated, and any overestimate is less
    than half the frequency threshold.
    """
    max_items = 10 * one_in
    sketches = df.groupBy(_merge_group()).agg(
        F.expr(f"approx_top_k_accumulate(title, {max_items}) AS sketch"),
        F.expr("count(*) AS n"),
    )
    # Use a single group instead of a global aggregate, because Spark cannot combine zero sketches.
    merged = sketches.groupBy(F.expr("n > 0")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        F.expr("sum(n) AS n"),
    )
    return (
        merged.selectExpr("n", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))")
        .filter(f"count * {one_in} >= n")
        .selectExpr("item AS title", "count AS estimated_rows")
    )


def estimate_near_pair_counts(
    songs: DataFrame,
    assets: DataFrame,
    max_distance: int = 3,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Estimate the number of near-title pairs for each threshold from 0 to `max_distance`.

    Equal titles are counted exactly. For the rest, catalog titles are sampled with probability
    proportional to their row count, and each pair is weighted by the inverse of that probability.
    Pairs that could dominate the estimate are always included: those of frequent asset titles, and
    those of short or frequent catalog titles, which have many near matches.
    """
    asset_titles = stage(assets.groupBy("title").agg(F.count("*").alias("assets")))
    song_titles = songs.groupBy("title").agg(F.count("*").alias("songs"))
    song_titles = stage(song_titles.join(asset_titles, "title", "left").fillna(0))
    totals = song_titles.selectExpr("nvl(sum(songs), 0)", "nvl(sum(songs * assets), 0)")
    song_count, equal_pair_count = totals.first()

    rate = sample_rows / max(song_count, sample_rows)
    is_frequent = F.col("assets") > max(rate * equal_pair_count * _MAX_DRAW_WEIGHT, 1)
    is_short = F.length("title") <= 2 * max_distance + 1
    probability = F.when(is_frequent | is_short, 1).otherwise(
        F.least(rate * F.col("songs"), F.lit(1))
    )
    song_titles = song_titles.select("title", "songs", probability.alias("chance"))
    asset_titles = asset_titles.withColumnRenamed("title", "asset_title")

    is_sampled = _uniform_hash("title") < F.col("chance")
    join_inputs = [(song_titles.filter(is_sampled), asset_titles)]
    if rate < 1:
        join_inputs.append(
            (song_titles.filter(~is_sampled), asset_titles.filter(is_frequent))
        )
    pairs = union_all(
        near_pairs(*dfs, "title", "asset_title", max_distance) for dfs in join_inputs
    )
    pairs = stage(
        skew_join(stage(pairs.filter("distance > 0")), song_titles, ["title"])
    )
    weighted = skew_join(pairs, asset_titles, ["asset_title"]).select(
        "distance",
        F.expr("songs * assets") / F.when(is_frequent, 1).otherwise(F.col("chance")),
    )
    # Sum as decimals so that the total does not depend on row order.
    return (
        songs.sparkSession.range(1)
        .selectExpr("0 AS distance", f"{equal_pair_count}D AS pairs")
        .union(weighted)
        .selectExpr(
            f"explode(sequence(distance, {max_distance})) AS max_distance", "pairs"
        )
        .groupBy("max_distance")
        .agg(F.expr("bigint(sum(cast(pairs AS decimal(28, 4)))) AS estimated_pairs"))
    )


def estimate_score_percentiles(
    songs: DataFrame, assets: DataFrame, sample_pairs: int = 100_000
) -> DataFrame:
    """Estimate percentiles 1 to 99 of the writer scores from a uniform sample of pairs.

    Songs and assets are hashed into buckets and joined within each bucket, so the join produces
    only the sampled pairs. Sampling is pairwise independent, so with 100,000 pairs the standard
    error of a rank is below a sixth of a percentage point.
    """
    songs, assets = stage_all(
        songs.select("title", "composer").dropna(),
        assets.select("title", "writers").dropna(),
    )
    pair_count = (
        count_pairs_per_title(songs, assets).agg(F.sum("pairs")).first()[0] or 0
    )
    sampled = sample_equal_title_pairs(
        songs, assets, one_in=max(1, pair_count // sample_pairs)
    )
    histogram = (
        score_token_set(sampled, *equal_title.WRITER_COLUMNS).groupBy("score").count()
    )
    reaches_percentile = "total > 0 AND 100 * at_or_below >= pct * total"
    return (
        sweep_thresholds(
            histogram, {"at_or_below": "score <= minimum", "total": "score >= 0"}
        )
        .selectExpr("*", "explode(sequence(1, 99)) AS pct")
        .groupBy("pct")
        .agg(F.expr(f"min(if({reaches_percentile}, minimum, NULL)) AS score"))
    )


def sample_equal_title_pairs(
    songs: DataFrame, assets: DataFrame, one_in: int
) -> DataFrame:
    """Sample equal-title pairs at a rate of 1/`one_in` by adding a hash bucket to the join key."""

    def with_bucket(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(
            "_cell", F.pmod(F.xxhash64(F.lit(column), "title", column), one_in)
        )

    bucketed = map(with_bucket, (songs, assets), equal_title.WRITER_COLUMNS)
    return skew_join(*bucketed, ["title", "_cell"]).drop("_cell")


def _uniform_hash(*columns: str) -> Column:
    """Hash `columns` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), _MERGE_GROUPS)
