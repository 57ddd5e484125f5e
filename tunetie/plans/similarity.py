"""Alternative similarity measures for songs missed by equal-title and near-title matching."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetie.functions.tokens import shingles, token_key, tokens, words
from tunetie.operators.frames import with_columns_evaluated_once
from tunetie.operators.joins import bloom_prefilter, skew_join
from tunetie.operators.relative_join import find_relative_distance_pairs
from tunetie.operators.scoring import score_threshold_join
from tunetie.operators.set_join import set_similarity_join, minhash_similarity_join
from tunetie.operators.sizing import fits_broadcast
from tunetie.plans import equal_title
from tunetie.plans.equal_title import MINIMUM_SCORE
from tunetie.sources.stages import stage, stage_all


def match_titles_by_relative_distance(
    songs: DataFrame, assets: DataFrame, threshold: Fraction = Fraction(85, 100)
) -> DataFrame:
    """Return title pairs with `similarity` (1 - normalised edit distance) >= `threshold`."""
    titles = stage_all(
        songs.select("title").distinct(), _select_asset_titles(assets).distinct()
    )
    pairs = find_relative_distance_pairs(
        *titles, "title", "asset_title", 1 - threshold, "title_distance"
    )
    return pairs.selectExpr(
        "*",
        "1 - title_distance / greatest(length(title), length(asset_title)) AS similarity",
    )


def match_titles_by_word_overlap(
    songs: DataFrame, assets: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Return title pairs whose word sets have a Jaccard similarity of at least `threshold`."""
    pairs = set_similarity_join(
        songs, _select_asset_titles(assets), "title", "asset_title", words, threshold
    )
    return pairs.withColumnsRenamed({"shared": "shared_words", "total": "all_words"})


def match_titles_by_trigram_overlap(
    songs: DataFrame, assets: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return title pairs with a character-trigram Jaccard similarity of at least `threshold`.

    The join uses MinHash, so a few qualifying pairs may be missed.
    """
    pairs = minhash_similarity_join(
        songs, _select_asset_titles(assets), "title", "asset_title", shingles, threshold
    )
    return pairs.selectExpr("title", "asset_title", "shared / total AS similarity")


def find_same_writer_matches(
    songs: DataFrame, assets: DataFrame, min_score: int = MINIMUM_SCORE
) -> DataFrame:
    """Return pairs with the same writer tokens, different titles and `title_score` >= `min_score`.

    Single-token writers are excluded because one token is too ambiguous to identify a writer.
    """

    def with_writer_key(df: DataFrame, column: str) -> DataFrame:
        df = with_columns_evaluated_once(df, {"_writers": token_key(F.col(column))})
        return df.filter("contains(_writers, ' ')")

    pairs = score_threshold_join(
        with_writer_key(songs, "composer"),
        with_writer_key(assets.withColumnRenamed("title", "asset_title"), "writers"),
        ["_writers"],
        ("title", "asset_title"),
        min_score,
        F.expr("title <> asset_title"),
    )
    return pairs.drop("_writers").withColumnRenamed("score", "title_score")


def score_idf_cosine(songs: DataFrame, assets: DataFrame) -> DataFrame:
    """Score equal-title pairs that have both writers by IDF-weighted token cosine `similarity`.

    A token found in n of N writer strings has weight ln(1 + N / n), so a shared rare surname
    contributes much more than a shared common first name.
    """
    songs, assets = stage_all(
        songs.dropna(subset="composer"), assets.dropna(subset="writers")
    )
    corpus = songs.selectExpr("composer AS text").union(assets.select("writers"))
    corpus_size = corpus.agg(F.count("*")).scalar()
    squared_idf = stage(
        corpus.select(F.explode(tokens(F.col("text"))).alias("token"))
        .groupBy("token")
        .count()
        .select(
            "token", F.pow(F.log(1 + corpus_size / F.col("count")), 2).alias("square")
        )
    )
    # IDF is computed over the full corpus, but only rows that join on title need their weights.
    assets = bloom_prefilter(assets, songs, ["title"])
    songs = bloom_prefilter(songs, assets, ["title"])
    songs, assets = stage_all(
        *(
            side.withColumn("_row", F.monotonically_increasing_id())
            for side in (songs, assets)
        )
    )
    weighted = stage_all(
        _with_idf_weights(songs, "composer", squared_idf, "song"),
        _with_idf_weights(assets, "writers", squared_idf, "asset"),
    )
    dot_product = (
        "aggregate(array_intersect(map_keys(_song_squares), map_keys(_asset_squares)), 0D,"
        " (total, token) -> total + _song_squares[token])"
    )
    return equal_title.candidates(*weighted).selectExpr(
        "* EXCEPT (_song_squares, _song_total, _asset_squares, _asset_total)",
        "if(arrays_overlap(map_keys(_song_squares), map_keys(_asset_squares)),"
        f" {dot_product} / sqrt(_song_total * _asset_total), 0D) AS similarity",
    )


def _with_idf_weights(
    df: DataFrame, text: str, squared_idf: DataFrame, side: str
) -> DataFrame:
    """Add a map from each token of `text` to its squared IDF weight, and the sum of its values.

    Exploded tokens carry only the staged `_row` id, so the weight join does not shuffle full rows.
    """
    row_tokens = df.select("_row", F.explode_outer(tokens(F.col(text))).alias("token"))
    lookup = (
        squared_idf
        if fits_broadcast(squared_idf)
        else bloom_prefilter(squared_idf, row_tokens, ["token"])
    )
    entries_expr = (
        "sort_array(collect_list(if(token IS NULL, NULL, struct(token, square))))"
    )
    weights = (
        skew_join(row_tokens, lookup, ["token"], "left")
        .groupBy("_row")
        .agg(F.expr(f"{entries_expr} AS entries"))
    )
    return df.join(weights.hint("merge"), "_row").selectExpr(
        "* EXCEPT (_row, entries)",
        f"map_from_entries(entries) AS _{side}_squares",
        f"aggregate(entries.square, 0D, (total, square) -> total + square) AS _{side}_total",
    )


def _select_asset_titles(assets: DataFrame) -> DataFrame:
    return assets.select(F.col("title").alias("asset_title"))
